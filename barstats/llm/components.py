"""Connected components of a link table, found with joins and aggregates only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every end of the columns `a` and `b`, of any type with an order.

    Each round every node moves to its smallest neighbour, and the links are carried over to the
    nodes that are left, until no link remains.  Stars vanish in one round.  Every second round
    compares hashes instead of the nodes themselves, so that long chains shrink by a fixed share.
    Links of a node with itself give a component of one; links with a null end are ignored.
    """
    left = stored(links.select("a", "b").dropna().distinct(), "links")
    moves: DataFrame | None = None
    number = 0
    while not left.isEmpty():
        order = (lambda c: F.xxhash64(F.lit(number), c)) if number % 2 else (lambda c: c)
        ends = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                             F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))))
        moved = stored(ends.groupBy(F.col("col.a").alias("node"))
                       .agg(F.min(F.struct(order(F.col("col.b")).alias("rank"), F.col("col.b").alias("to"))).getField("to").alias("to")), "moves")
        left = stored(left.join(moved.select(F.col("node").alias("a"), F.col("to").alias("new_a")), "a")
                      .join(moved.select(F.col("node").alias("b"), F.col("to").alias("new_b")), "b")
                      .filter("new_a <> new_b")
                      .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
                      "links")
        moves = moved if moves is None else moves.join(moved.select(F.col("node").alias("to"), F.col("to").alias("next")),
                                                       "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        number += 1
    if moves is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = moves.groupBy("to").agg(F.min("node").alias("component"))
    return moves.join(smallest, "to").select("node", "component")


def joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of a task's own items after linking items `a` with items `b`; a root is its group's smallest item."""
    while True:
        from_a, from_b = roots[a], roots[b]
        apart = from_a != from_b
        if not apart.any():
            return roots
        a, b, from_a, from_b = a[apart], b[apart], from_a[apart], from_b[apart]
        np.minimum.at(roots, np.maximum(from_a, from_b), np.minimum(from_a, from_b))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up
