"""Vector search and vector links against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barstats.llm import nearest, vector_links
from barstats.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clusters of near copies, singles, ties, and vectors that cannot be compared."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    found = [centres[k % 12] + rng.normal(size=8) * (0.05 if k % 3 else 1) for k in range(150)] + [centres[0]] * 3
    kept = [(k, v.astype(np.float32).tolist(), k % 2 if k % 7 else 0, "clash") for k, v in enumerate(found)]
    return [*kept, (500, None, 1, ""), (510, [float("nan")] * 8, 1, ""), (520, [0.0] * 8, 1, ""), (530, [None] * 8, 1, ""),
            (540, kept[0][1], None, "")]


def test_top_k(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).select(F.col("vec_id").alias("id"), nearest.scaled(F.col("embedding")).alias("vector"))
    found = nearest.top_k(table, F.col("id") % 10 == 0, 5, block_queries=4, shard_candidates=9)
    usable = {r[0]: np.floor(256 * np.array(r[1], float)) for r in rows if r[0] not in (500, 510, 530)}
    expected = set()
    for query in (i for i in usable if i % 10 == 0):
        scores = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in found.collect()} == expected
    assert nearest.top_k(table.limit(0), F.lit(True), 5).isEmpty()


@pytest.mark.parametrize("node_size", [16, 4096])
def test_linked_vectors(spark, rows, node_size):
    found = vector_links.linked_vectors(spark.createDataFrame(rows, SCHEMA), 0.98, node_size)
    usable = [(r[0], np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)), r[2]) for r in rows if r[0] < 500]
    links = {i: [j for j, w, m in usable if j != i and m == label and v @ w >= 0.98] for i, v, label in usable}
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        group |= {i: min(group[j] for j in (i, *near)) for i, near in links.items()}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        i: (len(links.get(i, ())), g, i == g) for i, g in group.items()}
    assert vector_links.linked_vectors(spark.createDataFrame([], SCHEMA), 0.98).isEmpty()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200}
