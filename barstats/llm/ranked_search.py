"""Ranked lexical search: the documents that score highest for each query, by hashed max-sketches.

The documents are split into terms once and stored in blocks.  A term's impact on a document depends on
its count and the document's length; a document's sketch holds, for each of a few hundred coordinates,
the largest impact of the terms that hash to it.  A batch of queries times a block of sketches gives an
upper bound of every score in one matrix product.  Each query's documents are then scored exactly in
order of falling bounds, until the next bound is below the k-th best score so far.  No document that
belongs to the result can be missed, and only few are scored term by term.

Scores are integers: a term's weight is floor(1000 * ln((2N + 2) / (2 df + 1))), its impact
(10^9 tf) div (1000 tf + 12 m) with m = 75 + (25 n N) div L, for N documents with terms, L terms in them
all, df documents with the term, tf occurrences in the document and n terms in it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barstats.llm.bpe import packed, unpacked
from barstats.llm.tables import by_size, stored

#: Text of the documents that are stored as one block.
BLOCK_BYTES = 4_000_000
#: Documents whose sketches and bounds a task holds at once.
SKETCHED_DOCUMENTS = 2_048
COORDINATES = 1_024
#: Queries searched for in one pass over the documents, and the terms they may have together.
BATCH_QUERIES = 1_024
BATCH_TERMS = 200_000
#: Documents scored exactly before the threshold is looked at again.
SCORED_AT_ONCE = 64

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Lower-cases A-Z and turns all other ASCII characters but letters and digits into blanks.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in _LETTERS)


def terms(text: str | None) -> list[bytes]:
    """The text's runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def index_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Stored blocks of documents: their ids, lengths in terms, and the count of each of their terms.

    `doc_id` must fit a long; a null one is kept.  A null text has no terms.  Other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", block_bytes):
            found = [terms(t) for t in batch.column("text").to_pylist()]
            lengths = np.array([len(x) for x in found], np.int64)
            every = np.empty(lengths.sum(), object)
            every[:] = [term for own in found for term in own]
            numbers, names = pd.factorize(every)
            keys = np.repeat(np.arange(len(found)), lengths) * max(len(names), 1) + numbers
            keys, counts = np.unique(keys, return_counts=True)
            rows, columns = np.divmod(keys, max(len(names), 1))
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "n_documents": pa.array([int((lengths > 0).sum())], pa.int64()),
                "n_terms": pa.array([int(lengths.sum())], pa.int64()),
                "lengths": pa.array([packed(lengths)], pa.binary()),
                "names": pa.array([zstandard.compress(b" ".join(names))], pa.binary()),
                "holders": pa.array([packed(np.bincount(columns, minlength=len(names)))], pa.binary()),
                "distinct": pa.array([packed(np.bincount(rows, minlength=len(found)))], pa.binary()),
                "numbers": pa.array([packed(columns)], pa.binary()),
                "counts": pa.array([packed(counts)], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.mapInArrow(
        count, "doc_ids array<long>, n_documents long, n_terms long, lengths binary, names binary, holders binary, "
        "distinct binary, numbers binary, counts binary"), "ranked_search")


def query_batches(queries: DataFrame, id_column: str) -> Iterator[list[tuple[object, Counter]]]:
    """The queries' ids and terms in batches of bounded size (one longer query at the least)."""
    batch, size = [], 0
    for row in queries.select(id_column, "text").toLocalIterator():
        own = Counter(terms(row[1]))
        if batch and (len(batch) == BATCH_QUERIES or size + len(own) > BATCH_TERMS):
            yield batch
            batch, size = [], 0
        batch.append((row[0], own))
        size += len(own)
    if batch:
        yield batch


def documents_holding(index: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of the wanted terms occurs."""
    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for names, holders in zip(batch.column("names").to_pylist(), batch.column("holders").to_pylist(), strict=True):
                for name, n in zip(zstandard.decompress(names).split(), unpacked(holders).tolist(), strict=True):
                    if name in wanted:
                        total[name] += n
        yield pa.RecordBatch.from_pydict({"term": pa.array(total.keys(), pa.binary()), "n": pa.array(total.values(), pa.int64())})

    counted = index.select("names", "holders").mapInArrow(hold, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(row.term): row.n for row in counted.toLocalIterator()}


class Query:
    """A query's weights by term, and by coordinate of the sketches."""

    def __init__(self, own: Counter, weights: dict[bytes, int], coordinates: int) -> None:
        self.names = [name for name in own if weights.get(name)]
        self.weights = np.array([own[name] * weights[name] for name in self.names], np.int64)
        self.by_coordinate = np.bincount(places(self.names, coordinates), self.weights, coordinates)


def places(names: list[bytes], coordinates: int) -> np.ndarray:
    """The sketch coordinate of each term."""
    column = np.empty(len(names), object)
    column[:] = names
    return (pd.util.hash_array(column, categorize=False) % np.uint64(coordinates)).astype(np.int64)


class Best:
    """The k best documents of one query so far."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document with a lower score cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.least
        scores, ids = np.append(self.scores, scores[near]), np.append(self.ids, ids[near])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


#: Stands for a null document id, which so comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def search_block(row: dict, queries: list[Query], best: list[Best], n_documents: int, n_terms: int,
                 coordinates: int) -> int:
    """Bring the queries' best documents up to date with one block; returns how many documents were scored exactly."""
    lengths, numbers, counts = (unpacked(row[name]).astype(np.int64) for name in ("lengths", "numbers", "counts"))
    names = zstandard.decompress(row["names"]).split()
    number_of = {name: k for k, name in enumerate(names)}
    where = places(names, coordinates)
    ends = np.append(0, np.cumsum(unpacked(row["distinct"]).astype(np.int64)))
    ids = np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
    doc_of = np.repeat(np.arange(len(ids)), np.diff(ends))
    m = 75 + 25 * lengths * n_documents // max(n_terms, 1)
    impacts = 10**9 * counts // (1000 * counts + 12 * m[doc_of])
    keys = doc_of * max(len(names), 1) + numbers
    by_coordinate = np.stack([q.by_coordinate for q in queries])
    present = [np.array([number_of.get(name, -1) for name in q.names], np.int64) for q in queries]
    scored = 0
    for start in range(0, len(ids), SKETCHED_DOCUMENTS):
        stop = min(start + SKETCHED_DOCUMENTS, len(ids))
        own = slice(ends[start], ends[stop])
        sketches = np.zeros((stop - start) * coordinates)
        np.maximum.at(sketches, (doc_of[own] - start) * coordinates + where[numbers[own]], impacts[own])
        # weights and impacts are integers whose sums stay far below 2**53, so the bounds are exact
        bounds = by_coordinate @ sketches.reshape(-1, coordinates).T
        for query, found, row_bounds, top in zip(queries, present, bounds, best, strict=True):
            known = found >= 0
            left = np.flatnonzero(row_bounds >= top.least)
            left = left[np.argsort(-row_bounds[left], kind="stable")]
            while len(left) and row_bounds[left[0]] >= top.least:
                docs, left = left[:SCORED_AT_ONCE] + start, left[SCORED_AT_ONCE:]
                wanted = docs[:, None] * len(names) + found[known]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                score = np.where(keys[at] == wanted, impacts[at], 0) @ query.weights[known]
                top.add(score, ids[docs])
                scored += len(docs)
    return scored


def search_batch(index: DataFrame, batch: list[tuple[object, Counter]], k: int, coordinates: int) -> DataFrame:
    """`query` (its place in the batch), `doc_id` and `score` of each query's k best documents in every task."""
    n_documents, n_terms = index.agg(F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = documents_holding(index, {name for _, own in batch for name in own})
    weights = {name: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for name, n in holders.items()}
    queries = [Query(own, weights, coordinates) for _, own in batch]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for records in batches:
            for at in range(records.num_rows):
                search_block(records.slice(at, 1).to_pylist()[0], queries, best, n_documents, n_terms, coordinates)
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
            "doc_id": pa.array(ids, pa.int64(), mask=ids == NO_ID),
            "score": np.concatenate([b.scores for b in best])})

    needed = index.filter("n_terms > 0").select("doc_ids", "lengths", "names", "distinct", "numbers", "counts")
    return needed.mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(index: DataFrame, queries: DataFrame, k: int, id_column: str = "item_id",
                   coordinates: int = COORDINATES) -> DataFrame:
    """`item_id`, `rank`, `doc_id`, `score`: the k documents with the highest score above 0 for each row of `queries`.

    index: from `index_documents`; queries: `text` and an id, whose name the result keeps.  Equal scores go to
    the smaller `doc_id`, a null one last.  Repeated rows of documents are ranked each, and repeated rows of
    queries are answered each.  A query without text or without a match has no row.
    """
    spark: SparkSession = index.sparkSession
    kind = dict(queries.dtypes)[id_column]
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    results = []
    for batch in query_batches(queries, id_column):
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(batch)], f"query int, {id_column} {kind}")
        found = (search_batch(index, batch, k, coordinates).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                 .join(names, "query").select(id_column, "rank", "doc_id", "score"))
        results.append(stored(found, "ranked_documents"))
    if not results:
        return spark.createDataFrame([], f"{id_column} {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)
