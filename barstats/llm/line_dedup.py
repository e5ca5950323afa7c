"""Keep one of each group of near-equal lines, found by MinHash and checked exactly.

1. Equal lines are gathered under one key, so a line that occurs everywhere is handled once.
2. Every distinct line gets a MinHash signature of its character shingles, cut into bands.
3. Lines with an equal band form a bucket.  Buckets with the same members are compared once.
4. Within a bucket the shingle sets themselves are compared, and lines whose Jaccard similarity
   reaches the limit are linked, with one link to each group of lines that are linked already.
5. Linked lines form components, and only the first line of each, by document and position, stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.components import connected_components
from barstats.llm.tables import by_size, limit_batches, stored

SHINGLE = 9
SIMILARITY = 0.8
#: Lines at the limit share one of 12 bands of 4 values with a chance of 0.998.
BANDS, BAND_VALUES = 12, 4
BINS = BANDS * BAND_VALUES
#: Lines held in memory from one bucket; a larger bucket is dealt over several tasks.
HELD_LINES = 4_000
BATCH_CHARS = 250_000
#: Characters hashed at once at most.
TABLE_CHARS = 1_000_000
BASE = 0x9E3779B97F4A7C15
#: A line of white space only, in the sense of Python's `str.strip`.
BLANK_LINE = r"\A[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]*\z"


@cache
def _powers(base: int) -> np.ndarray:
    powers = np.full(TABLE_CHARS, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all character shingles, line by line, and how many each line has.

    A line shorter than a shingle is one shingle as a whole.
    """
    lengths = np.array([len(x) for x in lines], np.int64)
    counts = np.maximum(lengths - SHINGLE, 0) + 1
    # zeros part the lines, and fill up the short ones
    codes = np.frombuffer("".join(x + "\0" * SHINGLE for x in lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) > TABLE_CHARS:
        halves = [shingle_hashes(lines[: len(lines) // 2]), shingle_hashes(lines[len(lines) // 2 :])] if len(lines) > 1 else [
            _long_line_hashes(lines[0])]
        return np.concatenate([h for h, _ in halves]), counts
    starts = np.cumsum(lengths + SHINGLE) - lengths - SHINGLE
    at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * _powers(BASE)[: len(codes)], dtype=np.uint64))
    hashes = (sums[at + SHINGLE] - sums[at]) * _powers(pow(BASE, -1, 2**64))[at]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32)), counts


def _long_line_hashes(line: str) -> tuple[np.ndarray, np.ndarray]:
    """The same for one line that is longer than the table of powers, in overlapping parts."""
    step = TABLE_CHARS // 2
    parts = [shingle_hashes([line[k : k + step + SHINGLE - 1]])[0] for k in range(0, len(line) - SHINGLE + 1, step)]
    return np.concatenate(parts), np.array([sum(map(len, parts))])


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of BINS minimum hashes for each line of `shingle_hashes`.

    Each shingle falls into one bin by the upper bits of its hash; a bin keeps its least hash, and an
    empty one borrows from the next that is filled.
    """
    empty = np.iinfo(np.uint32).max
    found = np.full(len(counts) * BINS, empty, np.uint32)
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(found, np.repeat(np.arange(len(counts)) * BINS, counts) + bins, hashes.astype(np.uint32))
    found = found.reshape(-1, BINS)
    for _ in range(2):
        for k in range(BINS - 1, -1, -1):
            found[:, k] = np.where(found[:, k] == empty, found[:, (k + 1) % BINS], found[:, k])
    return found


class LinkedLines:
    """The lines of one bucket, the numbers of their shingles end to end, and the groups that they form so far."""

    def __init__(self, similarity: float):
        self.similarity = similarity
        self.lines: list[int] = []
        self.shingles, self.ends, self.groups = np.zeros(1024, np.int32), np.zeros(17, np.int64), np.zeros(16, np.int64)

    def held_shingles(self) -> np.ndarray:
        return self.shingles[: self.ends[len(self.lines)]]

    def links(self, line: int, own: np.ndarray, held: bool, marks: np.ndarray) -> list[tuple[int, int]]:
        """One link to each group that has a similar line; a held line joins them into one group.

        own: the numbers of the line's shingles; marks: a zero for every number, as it is again afterwards.
        """
        n = len(self.lines)
        places = np.arange(1, len(own) + 1, dtype=np.int32)
        marks[own] = places
        own = own[marks[own] == places]  # a repeated shingle counts once
        found = np.zeros(0, np.int64)
        if n:
            # how many shingles each earlier line shares with this one
            shared = np.add.reduceat(marks[self.held_shingles()] > 0, self.ends[:n], dtype=np.int32)
            together = np.diff(self.ends[: n + 1]) + len(own) - shared
            similar = shared >= self.similarity * together
            if similar.any():
                found = np.unique(self.groups[:n][similar])
        marks[own] = 0
        if held:
            if n == len(self.groups):
                self.ends, self.groups = np.resize(self.ends, 2 * n + 1), np.resize(self.groups, 2 * n)
            end = self.ends[n] + len(own)
            if end > len(self.shingles):
                self.shingles = np.resize(self.shingles, 2 * end)
            self.shingles[self.ends[n] : end], self.ends[n + 1], self.groups[n] = own, end, n
            self.lines.append(line)
            if len(found):
                self.groups[:n][np.isin(self.groups[:n], found)] = n
        return [(line, self.lines[group]) for group in found]


def first_lines(docs: DataFrame, similarity: float = SIMILARITY, held_lines: int = HELD_LINES) -> DataFrame:
    """`doc_id` and `position` of every line that is not blank and does not nearly equal an earlier one.

    Lines are compared without the white space around them.  Null and empty texts have no lines.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", BATCH_CHARS):
            ids, positions, lines = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for position, line in enumerate((text or "").split("\n")):
                    if line := line.strip():
                        ids.append(row)
                        positions.append(position)
                        lines.append(line)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(ids, pa.int64())), "position": pa.array(positions, pa.int32()),
                "key": pa.array([xxhash.xxh3_128_digest(x.encode()) for x in lines], pa.binary()),
                "line": pa.array(lines, pa.string())})

    kind = dict(docs.dtypes)["doc_id"]
    limit_batches(docs.sparkSession)
    lines = docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, position int, key binary, line string")
    # the stored numbers stand for the keys from here on, as they take less room in shuffles
    distinct = stored(lines.groupBy("key").agg(F.min(F.struct("doc_id", "position")).alias("at"), F.first("line").alias("line"))
                      .select(F.monotonically_increasing_id().alias("number"), "at", "line"), "distinct_lines")
    groups = connected_components(_links(distinct.select("number", "line"), similarity, held_lines))
    firsts = (distinct.select("number", "at").join(groups.withColumnRenamed("node", "number"), "number", "left")
              .groupBy(F.coalesce("component", "number").alias("component")).agg(F.min("at").alias("at")))
    return firsts.select("at.doc_id", "at.position")


def _links(distinct: DataFrame, similarity: float, held_lines: int) -> DataFrame:
    """Links `a`, `b` between numbers of similar lines that connect all that share a band."""
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "line", BATCH_CHARS):
            bands = signatures(*shingle_hashes(batch.column("line").to_pylist())).reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
            folded = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
            for k in range(BAND_VALUES):
                folded = (folded ^ bands[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                folded = folded ^ (folded >> np.uint64(29))
            yield pa.RecordBatch.from_pydict({
                "number": np.repeat(batch.column("number").to_numpy(), BANDS),
                "band": folded.ravel().view(np.int64)})

    bands = stored(distinct.mapInArrow(banded, "number long, band long"), "line_bands")
    shared = stored(bands.groupBy("band").count().filter("count > 1").select("band"), "shared_bands")
    members = stored(bands.join(shared, "band"), "bucket_members")
    # buckets with the same lines have the same count and hashes, and one of them is enough
    buckets = (members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("number")).alias("x"),
                                           F.bit_xor(F.xxhash64("number", F.lit(1))).alias("y"))
               .groupBy("n", "x", "y").agg(F.min("band").alias("band"))
               .select("band", F.ceil(F.col("n") / held_lines).cast("int").alias("parts")))
    compared = (members.join(buckets, "band").join(distinct, "number")
                .withColumn("own", F.pmod(F.xxhash64("number"), "parts").cast("int"))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select("band", "part", (F.col("own") == F.col("part")).alias("held"), "number", "line"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, bucket, distinct = None, LinkedLines(similarity), np.zeros(0, np.uint64)
        for batch in by_size(batches, "line", BATCH_CHARS):
            links = []
            hashes, counts = shingle_hashes(batch.column("line").to_pylist())
            # number the shingles of the batch, and anew those of a bucket that goes on in it
            earlier = bucket.held_shingles()
            numbers, distinct = pd.factorize(np.concatenate([distinct[earlier], hashes]))
            numbers = numbers.astype(np.int32)
            earlier[:] = numbers[: len(earlier)]
            marks = np.zeros(len(distinct), np.int32)
            columns = (batch.column(c).to_pylist() for c in ("band", "part", "held", "number"))
            for band, part, held, number, own in zip(*columns, np.split(numbers[len(earlier) :], np.cumsum(counts)[:-1]), strict=True):
                if (band, part) != now:
                    now, bucket = (band, part), LinkedLines(similarity)
                links += bucket.links(number, own, held, marks)
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": ends[:, 0], "b": ends[:, 1]})

    return (compared.repartition("band", "part").sortWithinPartitions("band", "part", F.desc("held"), "number")
            .mapInArrow(compare, "a long, b long"))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """All rows of `docs`, their `text` without lines that are near-equal to an earlier one.

    Earlier means a smaller `doc_id` (null is the smallest), or a place before it in the same text.  Blank lines stay.
    `n_lines_removed` is added, and `n_chars`, if there is one, counts the new text.  Null texts stay
    null.  Rows that repeat a `doc_id`, null included, are treated as one text: the lines at one position stay in
    all of them or in none.
    """
    kept = first_lines(docs, similarity).groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("position").alias("_kept"))
    # null ids match each other: a null sorts first, so such a line is the first of its group
    joined = docs.drop("n_lines_removed").join(kept, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").drop("_doc_id")
    # positions are put in order and looked up, so the time for a text grows with its lines and not their square
    lines = joined.withColumn("_lines", F.split("text", "\n"))
    blank = F.transform("_lines", lambda line, k: F.when(line.rlike(BLANK_LINE), k))
    stay = lines.withColumn("_stay", F.array_sort(F.array_union(F.array_compact(blank), F.coalesce("_kept", F.array().cast("array<int>")))))
    stay = stay.withColumn("_stay", F.filter("_stay", lambda k: k < F.size("_lines")))
    cleaned = (stay.withColumn("text", F.array_join(F.transform("_stay", lambda k: F.get("_lines", k)), "\n"))
               .withColumn("n_lines_removed", F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines") - F.size("_stay")))
               .drop("_kept", "_lines", "_stay"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"]))
    return cleaned.select(*(c for c in docs.columns if c != "n_lines_removed"), "n_lines_removed")
