"""All pairs of vectors above a cosine, found by dual traversal of cover trees.

On unit vectors a cosine bound is a distance bound.  A cover tree nests levels of centres whose radii
halve; every node knows how far its own members reach.  Two nodes are skipped when even their nearest
members are too far apart, and taken whole when even the farthest are near enough, so what is compared
member by member are the pairs in between.

The top of the tree is spread over the cluster: the vectors of a label are dealt to the nearest of a
few pivots and then to nodes of bounded size, and only pairs of nodes that can hold a link are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from barstats.llm.components import connected_components, joined
from barstats.llm.tables import stored

#: Vectors in one top-level node, and the most pivots of a label; both bound memory and do not change the links.
NODE_SIZE = 4_096
MOST_PIVOTS = 256
#: Vectors that a task compares with the pivots at once.
PLACED_VECTORS = 8_192
#: Rounding allowed for when a bound decides without comparing members.
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """True for vectors with at least one component other than zero and no null or non-finite one."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    matrix = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), float).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class Node:
    """A centre, its members and how far they reach; `children` split the members at half the radius."""

    def __init__(self, rows: np.ndarray, members: np.ndarray, radius: float, smallest: float):
        self.centre, self.members = members[0], members
        away = distances(rows[members[:1]], rows[members])[0]
        self.reach = float(away.max()) if len(members) > 1 else 0.0
        self.children: list[Node] = []
        if self.reach > smallest:
            while radius >= self.reach:
                radius /= 2
            self.children = [Node(rows, part, radius, smallest) for part in _net(rows, members, radius)]
        self.centres = np.array([c.centre for c in self.children], np.int64)
        self.reaches = np.array([c.reach for c in self.children])


def _net(rows: np.ndarray, members: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Members in groups around centres that are more than `radius` apart."""
    left = members
    while len(left):
        near = distances(rows[left[:256]], rows[left]) <= radius
        free = np.ones(len(left), bool)
        for k in range(len(near)):
            if free[k]:
                near[k, k] = True
                own = near[k] & free
                free &= ~own
                yield np.concatenate([left[k : k + 1], left[own & (np.arange(len(left)) != k)]])
        left = left[free]


def node_links(a: np.ndarray, b: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For rows `a` and then `b`: links of each row and the first row that it is connected with.

    Links are those between `a` and `b`, or those within `a` if there is no `b`.
    """
    limit = math.sqrt(2 - 2 * cosine)
    rows = a if b is None else np.concatenate([a, b])
    counts, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
    tree = Node(rows, np.arange(len(a)), 2.0, limit)
    open_pairs = [(tree, tree if b is None else Node(rows, np.arange(len(a), len(rows)), 2.0, limit))]
    while open_pairs:
        left, right = open_pairs.pop()
        same = left is right
        apart = 0.0 if same else float(distances(rows[[left.centre]], rows[[right.centre]])[0, 0])
        if apart + left.reach + right.reach <= limit - SLACK:
            counts[left.members] += len(right.members) - same
            if not same:
                counts[right.members] += len(left.members)
            others = np.concatenate([left.members, right.members])
            roots = joined(roots, np.full(len(others), left.centre), others)
        elif left.children and right.children:
            gap = distances(rows[left.centres], rows[right.centres]) - left.reaches[:, None] - right.reaches
            near = np.argwhere(np.triu(gap <= limit + SLACK) if same else gap <= limit + SLACK)
            open_pairs += [(left.children[i], right.children[j]) for i, j in near.tolist()]
        elif left.children or right.children:
            open_pairs += [(c, right) for c in left.children] or [(left, c) for c in right.children]
        else:
            for start in range(0, len(left.members), 1024):
                own = left.members[start : start + 1024]
                i, j = np.nonzero(rows[own] @ rows[right.members].T >= cosine)
                i, j = own[i], right.members[j]
                i, j = (i[i != j], j[i != j]) if same else (i, j)
                counts += np.bincount(i, minlength=len(rows))
                if not same:
                    counts += np.bincount(j, minlength=len(rows))
                roots = joined(roots, i, j)
    return counts, roots


def linked_vectors(vectors: DataFrame, cosine: float, node_size: int = NODE_SIZE) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row of `vec_id`, `label`, `embedding`.

    Rows with the same label link when their cosine is at least `cosine`.  Rows with a null label or a
    vector that is null, zero or not finite throughout, and vectors of different lengths, link with
    nothing.  `component_id` is the smallest `vec_id` reachable over links.  Rows that repeat a
    `vec_id` count as one vector, the first by label and value; null ids are returned without links.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    ready = (rows.filter(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
             .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
             .withColumn("label", F.struct("label", F.size("vector").alias("length"))))
    ready = stored(ready, "vectors")
    nodes, dealt = _top_nodes(ready, node_size)
    limit = math.sqrt(2 - 2 * cosine)
    one, other = nodes.alias("one"), nodes.alias("other")
    apart = F.sqrt(F.aggregate(F.zip_with("one.pivot", "other.pivot", lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                               lambda s, x: s + x))
    pairs = (one.join(other, (F.col("one.label") == F.col("other.label")) & (F.col("one.node") <= F.col("other.node")))
             .filter(apart - F.col("one.reach") - F.col("other.reach") <= limit + SLACK)
             .select("one.label", F.col("one.node").alias("left"), F.col("other.node").alias("right")))
    sides = F.explode(F.array_distinct(F.array(F.struct(F.col("left").alias("node"), F.lit(0).alias("side")),
                                               F.struct(F.col("right").alias("node"),
                                                        (F.col("left") != F.col("right")).cast("int").alias("side")))))
    met = pairs.select("label", "left", "right", sides.alias("s")).select("label", "left", "right", "s.*").join(
        dealt, ["label", "node"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("side", "ascending"), ("vec_id", "ascending")])
        ids, unit = group.column("vec_id").to_numpy(), unit_rows(group.column("vector").combine_chunks())
        first = int((group.column("side").to_numpy() == 0).sum())
        counts, roots = node_links(unit[:first], unit[first:] if first < len(unit) else None, cosine)
        linked = counts > 0
        return pa.table({"vec_id": ids[linked], "links": counts[linked], "to": ids[roots[linked]]})

    found = stored(met.select("label", "left", "right", "side", "vec_id", "vector").groupBy("label", "left", "right")
                   .applyInArrow(compare, "vec_id long, links long, to long"), "vector_links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (rows.select("vec_id").join(links, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _top_nodes(ready: DataFrame, node_size: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with their pivot and reach, and every vector with its node."""
    kind = dict(ready.dtypes)["label"]
    sizes = ready.groupBy("label").agg(F.count("*").alias("n"))
    order = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("vec_id"), "vec_id")) - 1

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [unit_rows(batch.column("vector").slice(k, 1))[0] for k in range(batch.num_rows)]
            yield batch.set_column(2, "vector", pa.array(vectors, pa.list_(pa.float64())))

    pivots = stored(ready.withColumn("place", order).filter(F.col("place") < MOST_PIVOTS).join(sizes, "label")
                    .filter(F.col("place") < F.ceil(F.col("n") / node_size)).select("label", "place", "vector")
                    .mapInArrow(unit, f"label {kind}, place int, vector array<double>"), "pivots")
    # each part of a label's vectors gets the label's pivots once
    parts = F.ceil(F.col("n") / PLACED_VECTORS).cast("int")
    vectors = ready.join(sizes, "label").withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), parts).cast("int"))
    sent = pivots.join(sizes, "label").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def nearest(own: pa.Table, pivots: pa.Table) -> pa.Table:
        own, pivots = own.combine_chunks(), pivots.combine_chunks().sort_by("place")
        gaps = distances(unit_rows(own.column("vector").combine_chunks()), unit_rows(pivots.column("vector").combine_chunks()))
        return own.select(["label", "vec_id", "vector"]).append_column(
            "place", pa.array(gaps.argmin(axis=1), pa.int32())).append_column("away", pa.array(gaps.min(axis=1)))

    placed = stored(vectors.select("label", "part", "vec_id", "vector").groupBy("label", "part")
                    .cogroup(sent.select("label", "part", "place", "vector").groupBy("label", "part"))
                    .applyInArrow(nearest, f"label {kind}, vec_id long, vector array<double>, place int, away double"), "placed_vectors")
    parts = placed.groupBy("label", "place").agg(F.ceil(F.count("*") / node_size).alias("parts"))
    dealt = placed.join(parts, ["label", "place"]).withColumn(
        "node", F.struct("place", F.pmod(F.xxhash64("vec_id"), "parts").alias("part")))
    nodes = (dealt.groupBy("label", "place", "node").agg(F.max("away").alias("reach"))
             .join(pivots.withColumnRenamed("vector", "pivot"), ["label", "place"]).drop("place"))
    return nodes, dealt.select("label", "node", "vec_id", "vector")
