"""Mix documents to target domain weights with soft memberships.

A classifier learned from a labelled table gives every document a chance of belonging to each domain.
A document of t tokens that is used r times then adds r * t * chance tokens to each domain.  The rates
r, none below zero or a higher limit, are fitted by projected gradient steps on the squared gaps between
the domains' expected tokens and their targets.  A step needs one short sum per domain from all documents, and a
document's rate follows from its own chances and the steps taken, so no rate table is kept or joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.ngrams import FEATURES, ngram_counts
from barstats.llm.tables import limit_batches, stored

#: The fit ends when every domain is this close to its target, as a share of it, or after so many steps.
TOLERANCE, MOST_STEPS = 1e-3, 60


@dataclass
class DomainModel:
    """Naive Bayes over letter n-grams."""

    domains: list[str]
    log_prior: np.ndarray
    log_chance: np.ndarray

    def memberships(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each domain, one row per text, and the texts' counts of words."""
        chances, words = [np.zeros((0, len(self.domains)))], [np.zeros(0, np.int64)]
        for counts, n_words in ngram_counts(texts):
            # the mean evidence of an n-gram, for at most 100 of them, keeps mixed texts between their domains
            length = np.maximum(counts.sum(axis=1, keepdims=True), 1)
            score = self.log_prior + counts @ self.log_chance.T / length * np.minimum(length, 100)
            score = np.exp(score - score.max(axis=1, keepdims=True, initial=-np.inf))
            chances.append(score / score.sum(axis=1, keepdims=True))
            words.append(n_words)
        return np.concatenate(chances), np.concatenate(words)


def fit_domains(labelled: DataFrame) -> DomainModel:
    """Learn from all rows of the columns `text` and `domain`; rows with a null in either teach nothing."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            domains, at = np.array(batch.column("domain").to_pylist(), object), 0
            for counts, _ in ngram_counts(batch.column("text").to_pylist()):
                own = domains[at : at + len(counts)]
                at += len(counts)
                for domain in set(own):
                    chosen = counts[own == domain]
                    sums[domain] = sums.get(domain, 0) + np.append(float(len(chosen)), chosen.sum(axis=0, dtype=float))
        for domain, values in sums.items():
            yield pa.RecordBatch.from_pydict({"domain": [domain] * (FEATURES + 1), "feature": np.arange(FEATURES + 1),
                                              "total": values})

    found = (labelled.select("text", F.col("domain").cast("string")).dropna()
             .mapInArrow(totals, "domain string, feature long, total double")
             .groupBy("domain", "feature").agg(F.sum("total").alias("total")).toPandas())
    table = found.pivot(index="domain", columns="feature", values="total").reindex(columns=range(FEATURES + 1))
    counts, texts = table.to_numpy(float)[:, 1:] + 1, table[0].to_numpy(float)
    return DomainModel(list(table.index), np.log(texts / max(texts.sum(), 1)),
                       np.log(counts / counts.sum(axis=1, keepdims=True)))


@dataclass
class Rates:
    """The gradient steps so far; each moves a document by its chances of the domains that lack tokens."""

    steps: list[np.ndarray] = field(default_factory=list)
    least: float = 0.0

    def of(self, chances: np.ndarray) -> np.ndarray:
        rates = np.ones(len(chances))
        for step in self.steps:
            rates = np.maximum(rates + chances @ step, self.least)
        return rates


def raised_targets(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Token targets in the ratio of `weights` that ask no domain for less than it has."""
    return weights * (totals[weights > 0] / weights[weights > 0]).max(initial=0)


def fit_rates(members: DataFrame, weights: np.ndarray | None, power: float = 0.7, least: float = 0.0) -> Rates:
    """Rates for rows of `tokens` and `chances` whose expected domain totals are in the ratio of `weights`.

    Without weights each domain weighs its own total to the given power, which lifts the small ones.
    Targets are as large as the domain with the most tokens for its weight, so texts are repeated
    rather than lost; texts of mixed domains can still bring some rates below 1.  No rate is below `least`
    (0 to 1).  Above 0 it can leave a domain with more tokens than its target, and all targets rise to match.
    """
    def sums(rates: Rates, curvature: bool = False) -> np.ndarray:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                chances = np.array(batch.column("chances").to_pylist(), float).reshape(batch.num_rows, -1)
                weighted = chances * batch.column("tokens").to_numpy()[:, None]
                total = total + (weighted.T @ chances if curvature else rates.of(chances) @ weighted)
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

        found = members.mapInArrow(each, "place long, total double").groupBy("place").agg(F.sum("total")).orderBy("place")
        return np.array([row[1] for row in found.collect()])

    rates = Rates(least=least)
    now = sums(rates)
    if not now.sum():
        return rates
    asked = targets = raised_targets(now, now**power if weights is None else weights)
    # each domain's gap counts relative to its size; the largest eigenvalue bounds the step
    size = np.maximum(now, 1.0)
    curve = sums(rates, curvature=True).reshape(len(now), -1) / np.sqrt(size[:, None] * size)
    step = 1 / np.linalg.eigvalsh(curve).max()
    while len(rates.steps) < MOST_STEPS and (np.abs(targets - now) > TOLERANCE * np.maximum(targets, 1)).any():
        rates.steps.append(step * (targets - now) / size)
        now = sums(rates)
        if least:
            # the multiple of the first targets that is nearest to the present totals
            targets = asked * max(1.0, (asked * now / size).sum() / (asked**2 / size).sum())
    return rates


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, least_rate: float = 0.0) -> DataFrame:
    """All rows of `docs` with `n_tokens` (words), `memberships`, `rate` and `copies`.

    labelled: `text` and `domain` to learn from; weights: the domains' shares of all tokens, by default
    their present totals to the power 0.7; least_rate: 1 keeps at least one copy of every row.  `copies` is the rate rounded up or down by a hash of the
    text and id, right on average.  Texts without a letter have no tokens and follow the rate of their
    most likely domains.  Without any labelled text every rate is 1.  Columns of `docs` with one of the
    four names are replaced.
    """
    limit_batches(docs.sparkSession)
    model = fit_domains(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances, tokens = shared.value.memberships(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"tokens": tokens, "chances": pa.array(list(chances), pa.list_(pa.float64()))})

    rates = Rates()
    if model.domains:
        table = stored(docs.select("text").mapInArrow(members, "tokens long, chances array<double>"), "memberships")
        rates = fit_rates(table, weights and np.array([weights.get(d, 0.0) for d in model.domains]), least=least_rate)

    @F.pandas_udf("n_tokens long, memberships array<double>, rate double")
    def rated(texts: pd.Series) -> pd.DataFrame:
        chances, tokens = shared.value.memberships(texts.tolist())
        return pd.DataFrame({"n_tokens": tokens, "memberships": list(chances), "rate": rates.of(chances)})

    kept = [c for c in docs.columns if c not in ("n_tokens", "memberships", "rate", "copies")]
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    return (docs.select(*kept, rated("text").alias("_rated"), part.alias("_part")).select(*kept, "_rated.*", "_part")
            .withColumn("copies", F.floor(F.col("rate") + F.col("_part")).cast("int")).drop("_part"))


def repeat_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of each row of `mix` as often as its `copies` say."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*columns)
