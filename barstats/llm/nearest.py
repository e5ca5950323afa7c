"""Exact top-k search by integer inner product, as tiled matrix products.

Queries are cut into blocks and candidates into shards.  One task multiplies one block with one shard
and keeps each query's best candidates of that tile; the short lists of all shards are then merged in
a tree.  Every query meets every candidate, and a task holds one tile, whatever the table's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a tile.
BLOCK_QUERIES = 2_048
SHARD_CANDIDATES = 16_384
#: Lists merged by one step of the tree.
MERGED_LISTS = 16


def scaled(vector: Column, factor: int = 256) -> Column:
    """floor(factor * x) of each component x as double; null for vectors that are null or hold null or non-finite ones."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def _rows(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids, ascending and once each, and the matrix of their vectors, by vector length."""
    ids, vectors = table.column("id").to_numpy(), table.column("vector").combine_chunks()
    lengths, flat = np.asarray(vectors.value_lengths()), vectors.flatten().to_numpy()
    ends = np.cumsum(lengths)
    found = {}
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        matrix = flat[(ends[own] - length)[:, None] + np.arange(length)]
        order = np.lexsort((*matrix.T[::-1], ids[own]))
        order = order[np.append(True, np.diff(ids[own][order]) != 0)] if len(order) else order
        found[length] = ids[own][order], matrix[order]
    return found


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where all sums stay below 2**53."""
    if not queries.size or not candidates.size:
        return np.zeros((len(queries), len(candidates)), np.int64)
    largest = float(np.abs(queries.astype(float)).max()) * float(np.abs(candidates.astype(float)).max())
    if largest * queries.shape[1] < 2**53:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    return queries @ candidates.T


def best_of_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each query's k best candidates of the tile, the smaller id first among equal scores."""
    query_ids, vec_ids, scores = [], [], []
    shards = _rows(candidates)
    for length, (own_ids, own) in _rows(queries).items():
        ids, vectors = shards.get(length, (np.zeros(0, np.int64),) * 2)
        if not len(ids):
            continue
        for start in range(0, len(own), 256):
            block = own_ids[start : start + 256]
            product = _products(own[start : start + 256], vectors)
            for query, row in zip(block.tolist(), product, strict=True):
                # all that reach the k-th best score, the query itself aside, then the ties in order
                n = min(k + 1, len(ids))
                least = np.partition(row, len(ids) - n)[len(ids) - n]
                near = np.flatnonzero(row >= least)
                near = near[ids[near] != query]
                near = near[np.lexsort((ids[near], -row[near]))][:k]
                query_ids.append(np.full(len(near), query))
                vec_ids.append(ids[near])
                scores.append(row[near])
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
    return pa.table({"query_id": join(query_ids), "vec_id": join(vec_ids), "score": join(scores)})


def top_k(vectors: DataFrame, is_query: Column, k: int, block_queries: int = BLOCK_QUERIES,
          shard_candidates: int = SHARD_CANDIDATES) -> DataFrame:
    """`query_id`, `rank`, `vec_id`, `score`: for each query the k other rows with the highest inner product.

    vectors: `id` (long) and `vector` (array of long); is_query marks the rows to search for.  Rows
    with a null id or vector take no part, only vectors of the same length are compared, and of
    several rows with one id the one with the smallest vector counts.  Equal scores go to the smaller
    id.  A query without any candidate has no row.
    """
    usable = vectors.select("id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")).dropna()
    n_rows, n_queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, shards = -(-n_queries // block_queries) or 1, -(-n_rows // shard_candidates) or 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = usable.filter("is_query").select("id", "vector", place(blocks).alias("block"), every(shards).alias("shard"))
    candidates = usable.select("id", "vector", place(shards).alias("shard"), every(blocks).alias("block"))
    found = (queries.groupBy("block", "shard").cogroup(candidates.groupBy("block", "shard"))
             .applyInArrow(_tile(k), "query_id long, shard int, vec_id long, score long"))
    # a sort of (negated score, id) gives the best first and breaks ties
    lists = found.groupBy("query_id", "shard").agg(F.array_sort(F.collect_list(F.struct(
        F.negative("score").alias("under"), "vec_id"))).alias("best"))
    while shards > 1:
        shards = -(-shards // MERGED_LISTS)
        lists = (lists.groupBy("query_id", F.floor(F.col("shard") / MERGED_LISTS).cast("int").alias("shard"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
    return (lists.select("query_id", F.posexplode("best").alias("place", "row"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "row.vec_id", F.negative("row.under").alias("score")))


def _tile(k: int):
    def tile(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        best = best_of_tile(queries, candidates, k) if queries.num_rows and candidates.num_rows else pa.table(
            {c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        return best.add_column(1, "shard", pa.array(np.full(best.num_rows, key[1].as_py(), np.int32)))

    return tile
