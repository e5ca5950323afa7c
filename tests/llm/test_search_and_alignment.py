"""Ranked search, URL rules and token alignment, each against a plain version.

All texts, pages and URLs are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from barstats.llm import alignment, ranked_search, url_rules
from barstats.llm.url_rules import Rule

DOCUMENTS = "doc_id long, text string, score string, rank string, n_a string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "Over", "ÉTÉ", "straße", "x1", "don't", "水", "a", "water", "I", "of", "12,5", "--", "\n", "  ", "\t", "naïve😀"]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)]
    return [*texts, texts[0], texts[0], None, "", " ", "...", "a▁b", "\n\n\n x\r\n", "<|endoftext|> <s> </s> <0x41>", "\0\x1f\x7f",
            " ".join(rng.choices(words, k=150_000))]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k + 1, t, "clash", "clash", "clash") for k, t in enumerate(texts)], DOCUMENTS).repartition(3)


# ranked search ------------------------------------------------------------------------------

def plain_terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in found]


def plain_ranking(documents: list[tuple[int, str | None]], query: str | None, k: int) -> list[tuple[int, int]]:
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text in documents]
    total = sum(c.total() for _, c in counted)
    held = sum(c.total() > 0 for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    scores = []
    for doc_id, own in counted:
        m = 75 + 25 * own.total() * held // max(total, 1)
        score = sum(math.floor(1000 * math.log((2 * held + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                    for t in plain_terms(query))
        if score > 0:
            scores.append((-score, doc_id))
    return [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]


QUERIES = ["the water of the straße", "ÉTÉ Été x1", "a", None, "", "nowhere", "水 naïve😀 I don't", "a", "12,5 Over OVER"]


@pytest.mark.parametrize(("coordinates", "block_bytes"), [(1_024, 4_000_000), (2, 500)])
def test_ranking_equals_scoring_every_document(spark, docs, texts, coordinates, block_bytes):
    queries = spark.createDataFrame([(f"q{k}", q) for k, q in enumerate(QUERIES)], "name string, text string")
    index = ranked_search.index_documents(docs, block_bytes)
    found = ranked_search.rank_documents(index, queries, 7, "name", coordinates).collect()
    documents = list(enumerate(texts, 1))
    expected = {(f"q{k}", rank, *row) for k, q in enumerate(QUERIES) for rank, row in enumerate(plain_ranking(documents, q, 7), 1)}
    assert {tuple(row) for row in found} == expected
    assert len(found) == len(expected)


def test_few_documents_are_scored_exactly(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(5_000)]
    rows = [(k, " ".join(rng.choices(words, k=60))) for k in range(2_000)]
    index = ranked_search.index_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    block = index.collect()
    own = [Counter(ranked_search.terms(rows[k][1])) for k in range(20)]
    queries = [ranked_search.Query(c, dict.fromkeys(c, 1000), 1_024) for c in own]
    best = [ranked_search.Best(1) for _ in queries]
    scored = sum(ranked_search.search_block(row.asDict(), queries, best, 2_000, 120_000, 1_024) for row in block)
    assert scored < 0.1 * len(rows) * len(queries)
    assert all(b.ids[0] == k for k, b in enumerate(best))


def test_ranking_without_documents_or_queries(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "the"), (1, "the")], "item_id int, text string")
    assert ranked_search.rank_documents(ranked_search.index_documents(nothing), queries, 3).count() == 0
    assert ranked_search.rank_documents(ranked_search.index_documents(docs), queries.limit(0), 3).count() == 0
    # repeated queries are answered each, and a document without an id comes last
    copies = spark.createDataFrame([(None, "the x"), (4, "the x"), (4, "the x"), (9, "y")], "doc_id long, text string")
    rows = ranked_search.rank_documents(ranked_search.index_documents(copies), queries, 3).orderBy("rank").collect()
    assert [row.doc_id for row in rows] == [4, 4, 4, 4, None, None]


# URL rules ----------------------------------------------------------------------------------

RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/"), Rule("allow", "a.com", "/de/ok"))


def test_rules_and_aliases(spark):
    link = '<html><head><LINK href="{}" rel=\'x canonical\'></head>'
    pages = [
        ("https://WWW.Example.org/es/1?x#y", None, ("www.example.org", "/es/1", "example.org/es/", "block")),
        ("http://b.net/1", link.format("http://shop.com/de/7"), ("b.net", "/1", None, "block")),
        ("http://c.net/1#part", '<meta content="0; URL=\'//b.net/1\'" http-equiv="Refresh">', ("c.net", "/1", None, "block")),
        ("http://c.net/2", link.format("/1"), ("c.net", "/2", None, "block")),
        ("http://c.net/dir/3", link.format("../2"), ("c.net", "/dir/3", None, "allow")),
        ("http://c.net/4", link.format("1"), ("c.net", "/4", None, "block")),
        ("http://a.com/de/ok", link.format("http://b.net/1"), ("a.com", "/de/ok", "a.com/de/ok", "allow")),
        ("http://d.net/", "<!-- " + link.format("http://b.net/1") + " --><script>'<link rel=canonical href=http://b.net/1>'</script>",
         ("d.net", "/", None, "allow")),
        ("http://e.net", link.format("http://free.org/x"), ("e.net", "", None, "allow")),
        ("http://notexample.org", None, ("notexample.org", "", None, "allow")),
        ("no scheme", link.format("http://b.net/1"), ("", "", None, "allow")),
        (None, link.format("http://b.net/1"), ("", "", None, "allow")),
        ("http://c.net/1", None, ("c.net", "/1", None, "block")),
        ("http://c.net/1", None, ("c.net", "/1", None, "block")),
    ]
    table = spark.createDataFrame([(k, url, html, "clash", "clash") for k, (url, html, _) in enumerate(pages)],
                                  "page_id long, url string, html string, host string, carried string")
    found = url_rules.judge_urls(table, url_rules.page_links(table), RULES).orderBy("page_id").collect()
    assert [(row.page_id, *row[1:5]) for row in found] == [(k, *expected) for k, (*_, expected) in enumerate(pages)]


def test_verdicts_without_pages(spark):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_rules.judge_urls(nothing, url_rules.page_links(nothing), RULES).count() == 0


def test_long_chains_of_redirects_carry_a_block(spark):
    urls = [f"http://n.net/{k}" for k in range(40)] + ["http://x.com/de/"]
    links = spark.createDataFrame([*zip(urls, urls[1:], strict=False)], "url string, target string")
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    assert {row.verdict for row in url_rules.judge_urls(pages, links, RULES).collect()} == {"block"}


# alignment ----------------------------------------------------------------------------------

def plain_alignment(texts: list[str | None], a_path: str, b_path: str) -> tuple[list[tuple], Counter]:
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    pieces = lambda k: (bytes([int(b_model.id_to_piece(k)[3:-1], 16)]) if b_model.is_byte(k)
                        else b_model.id_to_piece(k).replace("▁", " ").encode())
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    texts_links, rows = [], []
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes, b_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(k)) for k in a], [pieces(k) for k in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            texts_links.append([])
            rows.append((0, 0, 0, ""))
            continue
        groups, own, i, j, at, end = [], [], 0, 0, 0, 0
        first_i = first_j = 0
        while i < len(a):
            at, i = at + len(a_bytes[i]), i + 1
            while end < at:
                end, j = end + len(b_bytes[j]), j + 1
            if at == end:
                groups.append(",".join(map(str, a[first_i:i])) + "|" + ",".join(map(str, b[first_j:j])))
                own.append((a[i - 1], b[j - 1]))
                first_i, first_j = i, j
        texts_links.append(own)
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for own in texts_links for link in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, n, n, sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own), digest)
            for (n_a, n_b, n, digest), own in zip(rows, texts_links, strict=True)], counts


@pytest.mark.parametrize(("block_bytes", "part_chars"), [(4_000_000, 500_000), (2_000, 300)])
def test_alignment_equals_comparing_every_token(docs, texts, monkeypatch, block_bytes, part_chars):
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    monkeypatch.setattr(alignment, "PART_CHARS", part_chars)
    found, pairs = alignment.align_documents(docs, a_path, b_path, block_bytes)
    expected, counts = plain_alignment(texts, a_path, b_path)
    assert [tuple(row) for row in found.orderBy("doc_id").collect()] == [(k, *row) for k, row in enumerate(expected, 1)]
    twin = alignment.same_bytes(a_path, b_path)
    assert {(row.a, row.b): row.n for row in pairs.collect()} == {pair: n for pair, n in counts.items() if twin[pair[0]] != pair[1]}


def test_alignment_of_last_blanks_and_zero_characters(spark):
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    texts = ["one blank ", "two  ", " ", "a\0b a\0c a", "\n "]
    found = alignment.align_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), a_path, b_path)[0]
    expected = plain_alignment(texts, a_path, b_path)[0]
    assert [tuple(row) for row in found.orderBy("doc_id").collect()] == [(k, *row) for k, row in enumerate(expected)]
    assert all(n_a for n_a, *_ in expected)


def test_parts_of_a_long_text_are_tokenized_alike(texts):
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    assert "".join(alignment.text_parts(texts[-1])) == f" {texts[-1]}"
    assert len(alignment.text_parts("x" * 3 + " y" * alignment.PART_CHARS)) == 3
    assert (alignment.same_bytes(a_path, b_path) >= 0).sum() > 10_000


def test_alignment_of_an_empty_table(docs):
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found, pairs = alignment.align_documents(docs.limit(0), a_path, b_path)
    assert found.count() == pairs.count() == 0
