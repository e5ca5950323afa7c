"""Block and allow pages by URL rules, and carry block decisions over to other URLs of the same page.

A redirect or a canonical link says that two URLs lead to the same page.  The URLs tied together by such
links, in any number of steps, are aliases: if a rule blocks one of them, those without a rule of their
own are blocked as well.  A rule for the URL itself always comes first, so an explicitly allowed URL stays
allowed whatever its aliases are.  All steps are DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstats.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Scheme, host and path of a URL; the query and the fragment follow.
URL_PARTS = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)"
#: Parts of a page whose markup does not count.
NOT_MARKUP = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
LINK_TAG, META_TAG = r"(?i)<link\b[^>]*>", r"(?i)<meta\b[^>]*>"
IS_CANONICAL = r"""(?i)\brel\s*=\s*["']?[^"'>]*\bcanonical\b"""
IS_REFRESH = r"""(?i)\bhttp-equiv\s*=\s*["']?\s*refresh\b"""
LINK_TARGET = r"""(?i)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
REFRESH_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'>\s]+)"""


class Rule(NamedTuple):
    """A verdict on the URLs of a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://` or URL."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty where the host has no meaning."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 3), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of `rule` (host and path) and `verdict`; null if none does."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r), reverse=True):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict {rule.verdict!r}")
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found.append(F.when(fits, own))
    return F.coalesce(*found)


def address(url: Column) -> Column:
    """The URL as a server sees it: scheme and host in lower case, no fragment; null if it has no `://`."""
    whole = F.regexp_extract(url, r"(?s)\A([^#]*)", 1)
    scheme = F.regexp_extract(url, URL_PARTS, 1)
    host = F.regexp_extract(url, URL_PARTS, 2)
    rest = F.substr(whole, F.length(scheme) + F.length(host) + 4)
    return F.when(F.contains(url, F.lit("://")),
                  F.concat(lower_ascii(scheme), F.lit("://"), lower_ascii(host),
                           F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest))))


def resolved(target: Column, url: Column) -> Column:
    """A link's target as a whole URL, seen from the page at `url`."""
    target = F.trim(F.regexp_replace(target, "&amp;", "&"))
    scheme = F.regexp_extract(url, URL_PARTS, 1)
    site = F.concat(scheme, F.lit("://"), F.regexp_extract(url, URL_PARTS, 2))
    folder = F.regexp_extract(path_of(url), r"(?s)\A(.*/)", 1)
    return (F.when(F.length(target) == 0, F.lit(None).cast("string"))
            .when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(scheme, F.lit(":"), target))
            .when(F.startswith(target, F.lit("/")), F.concat(site, target))
            .when(target.rlike(r"\A(#|[A-Za-z][A-Za-z0-9+.-]*:)"), F.lit(None).cast("string"))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))


def page_links(pages: DataFrame) -> DataFrame:
    """`url` and `target` of each page's canonical links and immediate or timed redirects, from `url` and `html`."""
    all_of = lambda text, pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    markup = F.regexp_replace("html", NOT_MARKUP, " ")
    canonical = F.transform(F.filter(all_of(markup, LINK_TAG), lambda tag: tag.rlike(IS_CANONICAL)), lambda tag: F.concat(
        *[F.regexp_extract(tag, LINK_TARGET, group) for group in (1, 2, 3)]))
    redirects = F.transform(F.filter(all_of(markup, META_TAG), lambda tag: tag.rlike(IS_REFRESH)),
                            lambda tag: F.regexp_extract(tag, REFRESH_TARGET, 1))
    # most pages have neither, so the whole text is only taken apart where one of the words occurs
    return (pages.filter(F.col("html").rlike("(?i)canonical|refresh"))
            .select("url", F.explode(F.concat(canonical, redirects)).alias("target"))
            .select("url", resolved(F.col("target"), F.col("url")).alias("target")).dropna())


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows of `pages` (`page_id`, `url`) with `host`, `path`, `rule` and `verdict`.

    links: `url` and `target` of redirects and canonical links, from `page_links` or a crawler's log; the
    URLs need not be among the pages.  Other columns of `pages` are not read.  Every row gets a verdict,
    repeated rows each their own; a URL that is null or has no `://` fits no rule and has no aliases.
    """
    ends = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    aliases = connected_components(ends)
    ruled = (aliases.withColumns({"host": host_of(F.col("node")), "path": path_of(F.col("node"))})
             .withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules)))
    blocked = ruled.filter(F.col("own.verdict") == BLOCK).select("component").distinct()
    carried = (ruled.filter("own is null").join(blocked, "component", "left_semi")
               .select(F.col("node").alias("address"), F.lit(BLOCK).alias("carried")))
    url = F.col("url")
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    return judged.join(carried, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "carried", F.lit(ALLOW)).alias("verdict"), "url")
