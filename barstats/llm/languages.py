"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of letter n-grams with length one.  Each language is described by the
centres of a few clusters of its texts, so that short texts, lists or dialects can have a centre of
their own.  A text takes the language of the centre with the highest cosine.  It is rejected when it is farther from
every language than any labelled text of that language with a similar count of different n-grams: the
fewer a text has, the lower are its cosines.  Where few such texts are labelled, the limit is lower.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.llm.ngrams import FEATURES, ngram_counts
from barstats.llm.tables import limit_batches, map_batches

UNKNOWN = "und"
#: Texts of each language that its centres are fitted on; document frequencies cover all labelled texts.
FITTED_TEXTS = 600
CLUSTERS = 6
ROUNDS = 12
#: Texts are of similar size if their counts of different n-grams lie in the same or neighbouring powers of two.
SIZES = FEATURES.bit_length()
#: Cosines of one text differ by less than this between batches.
ROUNDING = 1e-5


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    #: One centre per row, ordered by language, and the number of its language.
    centres: np.ndarray
    language_of: np.ndarray
    #: The lowest cosine accepted for each language (row) and size of text (column).
    lowest: np.ndarray

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        """Cosine of each text with the nearest centre of each language."""
        firsts = np.flatnonzero(np.diff(self.language_of, prepend=-1))
        return np.maximum.reduceat(tfidf(counts, self.weights) @ self.centres.T, firsts, axis=1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The nearest language, its cosine, and whether the text is rejected; `und` for texts without a letter."""
        names, scores, rejected = [], [], []
        for counts, _ in ngram_counts(texts):
            blank = ~counts.any(axis=1)
            if len(self.centres):
                cosines = self.cosines(counts)
                best = cosines.argmax(axis=1)
                score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
                names += [UNKNOWN if b else self.languages[k] for b, k in zip(blank, best, strict=True)]
                rejected.append(blank | (cosines < self.lowest[:, sizes(counts)].T).all(axis=1))
                scores.append(np.where(blank, 0.0, score))
            else:
                names += [UNKNOWN] * len(counts)
                rejected.append(np.ones(len(counts), bool))
                scores.append(np.zeros(len(counts)))
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        return names, join(scores, float), join(rejected, bool)


def tfidf(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def sizes(counts: np.ndarray) -> np.ndarray:
    """The power of two of each text's count of different n-grams."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(np.int64)


def cluster(vectors: np.ndarray, clusters: int = CLUSTERS) -> np.ndarray:
    """Centres of length one of up to `clusters` groups; each start lies farthest from those before it."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.concatenate([centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]])
    for _ in range(ROUNDS):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def fit_languages(labelled: DataFrame, fitted_texts: int = FITTED_TEXTS) -> LanguageModel:
    """Learn from the columns `doc_id`, `text` and `lang`; rows with a null text or lang, or no letter, teach nothing."""
    limit_batches(labelled.sparkSession)
    rows = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, seen = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for counts, _ in ngram_counts(batch.column("text").to_pylist()):
                texts += len(counts)
                seen += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(-1, FEATURES), "texts": np.append(texts, seen)})

    found = (rows.select("text").mapInArrow(frequencies, "feature long, texts long")
             .groupBy("feature").agg(F.sum("texts").alias("texts")).orderBy("feature").toArrow())
    texts = found.column("texts").to_numpy()
    weights = (np.log((1 + texts[0]) / (1 + texts[1:])) + 1 if len(texts) else np.ones(FEATURES)).astype(np.float32)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = rows.select("doc_id", "lang").withColumn("place", place).filter(F.col("place") <= fitted_texts)
    # at most fitted_texts ids of each language
    sample = rows.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = np.concatenate([tfidf(c, weights) for c, _ in ngram_counts(batch.column("text").to_pylist())])
        return pa.RecordBatch.from_pydict({"lang": batch.column("lang"),
                                           "vector": pa.array([v.astype("<f4").tobytes() for v in made], pa.binary())})

    def centres(table: pa.Table) -> pa.Table:
        own = np.frombuffer(b"".join(table.column("vector").to_pylist()), "<f4").reshape(-1, FEATURES)
        own = own[own.any(axis=1)]
        made = cluster(own) if len(own) else own
        return pa.table({"lang": table.column("lang")[:1].to_pylist() * len(made),
                         "centre": pa.array([c.astype("<f4").tobytes() for c in made], pa.binary())})

    fitted = (map_batches(sample, vectors, "lang string, vector binary", "text").groupBy("lang")
              .applyInArrow(centres, "lang string, centre binary").toPandas().sort_values(["lang", "centre"]))
    languages = sorted(fitted.lang.unique())
    model = LanguageModel(languages, weights,
                          np.frombuffer(b"".join(fitted.centre), "<f4").reshape(-1, FEATURES),
                          np.array([languages.index(x) for x in fitted.lang], np.int64),
                          np.zeros((len(languages), SIZES)))
    if languages:
        model.lowest = lowest_cosines(rows, model)
    return model


def lowest_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """The lowest cosine accepted, by language and size of text.

    It is the lowest of all labelled texts of similar size with their own language, less a share of
    2 / sqrt(n), as n texts do not show how far others are.  Sizes without such a text take the limit of the
    next smaller one; below the smallest nothing is rejected.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lowest = shared.value, np.full((len(shared.value.languages), SIZES), np.inf)
        texts = np.zeros(lowest.shape, np.int64)
        numbers = {lang: k for k, lang in enumerate(model.languages)}
        for batch in batches:
            own, at = np.array([numbers.get(x, -1) for x in batch.column("lang").to_pylist()], np.int64), 0
            for counts, _ in ngram_counts(batch.column("text").to_pylist()):
                lang = own[at : at + len(counts)]
                at += len(counts)
                taught = np.flatnonzero((lang >= 0) & counts.any(axis=1))
                place = lang[taught], sizes(counts)[taught]
                np.minimum.at(lowest, place, model.cosines(counts)[taught, lang[taught]])
                np.add.at(texts, place, 1)
        lang, size = np.nonzero(texts)
        yield pa.RecordBatch.from_pydict({"lang": lang, "size": size, "lowest": lowest[lang, size], "texts": texts[lang, size]})

    # one more column on either side for the neighbours
    lowest = np.full((len(model.languages), SIZES + 2), np.inf)
    texts = np.zeros(lowest.shape)
    for lang, size, least, n in (labelled.select("text", "lang")
                                 .mapInArrow(found, "lang long, size long, lowest double, texts long")
                                 .groupBy("lang", "size").agg(F.min("lowest"), F.sum("texts")).collect()):
        lowest[lang, size + 1], texts[lang, size + 1] = least, n
    accepted = np.zeros((len(model.languages), SIZES))
    for size in range(SIZES):
        least, n = lowest[:, size : size + 3].min(axis=1), texts[:, size : size + 3].sum(axis=1)
        share = np.maximum(1 - 2 / np.sqrt(np.maximum(n, 1)), 0)
        accepted[:, size] = np.where(n > 0, np.where(n > 0, least, 0) * share - ROUNDING, accepted[:, size - 1])
    return accepted


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows of `docs` with `lang_pred`, `score` (cosine, 0 to 1) and `rejected`.

    Only `text` is looked at.  A text that is null or has no letter is `und`, scores 0 and is rejected.
    Columns of `docs` with one of the three names are replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores, rejected = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores, "rejected": rejected})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*kept, predict("text").alias("_found")).select(*kept, "_found.*")
