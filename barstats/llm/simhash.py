"""Near-duplicate documents by 64-bit SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.components import connected_components
from barstats.llm.tables import limit_batches, map_batches, stored

SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 65_536
#: Fingerprints in one BK-tree.
TREE_SIZE = 20_000


def shingles(words: list[bytes], length: int) -> list[bytes]:
    """All runs of `length` words, repeats included; a shorter text is one shingle, an empty one has none."""
    if len(words) <= length:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[k:] for k in range(length)), strict=False)))


def fingerprint(text: str, length: int) -> int:
    """The bits set in over half of the shingles' hashes."""
    found = shingles(text.encode().lower().split(), length)
    if not found:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in found], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[start : start + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, kept: tuple[str, ...] = ()) -> DataFrame:
    """`doc_id` and the long `fingerprint` (its 64 bits) of every row; a null text is an empty one, with no bit set.

    A-Z are lower-cased and words end at ASCII white space.  `kept` names long columns to pass on; other
    columns of `docs` are not read.
    """
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                           "fingerprint": np.array(found, np.uint64).view(np.int64),
                                           **{c: batch.column(c) for c in kept}})

    limit_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"), *kept)
    return map_batches(rows, hashed, ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *kept)), "text")


class BKTree:
    """Fingerprints kept as a tree: a node's children are keyed by their Hamming distance to it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        own, children = self.root
        while (distance := (own ^ value).bit_count()) in children:
            own, children = children[distance]
        children[distance] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        """Values at most `radius` bits away; only edges that can lead to one are followed."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            own, children = open_nodes.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                found.append(own)
            open_nodes += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]
        return found


def fingerprint_links(values: DataFrame, max_distance: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links `a`, `b` that connect all distinct `fingerprint`s at most `max_distance` bits apart.

    The 64 bits are cut into ``max_distance + 1`` bands.  Two such fingerprints agree in a band, so a
    shard holds the fingerprints with the same bits in one band and searches them through a BK-tree.
    A crowded shard is dealt over several trees of about `tree_size` values, and all its fingerprints
    are sent to each of them.  Within a tree only links between groups that are still apart are
    returned, which keeps every connection without listing every pair.
    """
    n_bands = max_distance + 1
    edges = [64 * k // n_bands for k in range(n_bands + 1)]
    bands = F.array(*(F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("fingerprint", low).bitwiseAND(
        F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)).alias("bits"))
        for k, (low, high) in enumerate(pairwise(edges))))
    members = values.select("fingerprint", F.explode(bands).alias("shard")).select("fingerprint", "shard.*")
    crowded = (members.groupBy("band", "bits").count().filter(F.col("count") > tree_size)
               .select("band", "bits", F.ceil(F.col("count") / tree_size).cast("int").alias("trees")))
    dealt = (members.join(crowded, ["band", "bits"], "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "trees").cast("int"))
             .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
             .select("band", "bits", "tree", (F.col("own") == F.col("tree")).alias("held"), "fingerprint"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tree, above = None, BKTree(), {}

        def top(value: int) -> int:
            while (up := above.get(value, value)) != value:
                above[value] = value = above.get(up, up)
            return value

        for batch in batches:
            links = []
            columns = (batch.column(c).to_pylist() for c in ("band", "bits", "tree", "held"))
            values = batch.column("fingerprint").to_numpy().view(np.uint64).tolist()
            for band, bits, number, held, value in zip(*columns, values, strict=True):
                if (band, bits, number) != now:
                    now, tree, above = (band, bits, number), BKTree(), {}
                for group in {top(near) for near in tree.within(value, max_distance)} - {value}:
                    links.append((value, group))
                    if held:
                        above[group] = value
                if held:
                    tree.add(value)
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": ends[:, 0], "b": ends[:, 1]})

    return (dealt.repartition("band", "bits", "tree")
            .sortWithinPartitions("band", "bits", "tree", F.desc("held"), "fingerprint")
            .mapInArrow(search, "a long, b long"))


def _with_components(distinct: DataFrame, max_distance: int) -> DataFrame:
    """`distinct`, one row per `fingerprint`, with the `component` of each: the smallest fingerprint linked to it."""
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    return (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` of every row of `docs`.

    Rows are linked when their fingerprints differ in at most `max_distance` bits; `component_id` is the
    smallest `doc_id` reachable over links.  Equal texts, and all texts without a word, share a
    fingerprint and so a component.  Rows with a null `doc_id` are returned and never name a component
    that has an id.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = _with_components(distinct, max_distance)
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of `docs` of each group of near-duplicates: the one with the smallest `doc_id`, null coming last.

    Rows that share an id, or have none, are told apart by a hash of all their columns, so texts that are
    no near-duplicates stay whatever their ids are.
    """
    # a null adds nothing to the hash, so each column's flag goes before it
    rows = docs.withColumn("_row", F.xxhash64(*(x for c in docs.columns for x in (F.col(c).isNull(), F.col(c)))))
    prints = stored(fingerprints(rows, shingle_words, ("_row",)), "fingerprints")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    firsts = (_with_components(distinct, max_distance).groupBy("component").agg(F.min("first").alias("first"))
              .select(F.col("first.doc_id").alias("_first_id"), F.col("first._row").alias("_first_row")))
    same = F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_row") == F.col("_first_row"))
    return rows.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "_row"]).select(*docs.columns)
