"""Find and remove long byte strings that occur more than once, by bucket-pointer refinement.

A suffix array orders all positions of a text.  To find repeats of a fixed length it is enough to know
which positions start with the same bytes, and bucket-pointer refinement gets there from coarse
buckets: positions with the same first bytes share a bucket, and buckets are split by the bucket
numbers found at later offsets, which each step reuses from the one before.

Only positions that can matter are refined:

1. Every window of the wanted length names its least q-gram, by hash.  Equal windows name the same
   one at the same place, so neighbouring windows that name one q-gram are handled as one *context*,
   and the q-grams are the initial buckets.  A q-gram that occurs once rules its windows out.
2. Contexts that occur more than once as a whole are repeats in full and need no refinement.
3. The bytes of the other contexts are fetched, and their positions are refined bucket by bucket.
   A bucket with very many different contexts is counted window by window instead, all over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.tables import by_size, stored

QGRAM = 40
#: Bytes hashed at once; longer texts are cut into parts that share the windows' overlap.
PART_BYTES = 500_000
#: Different contexts of one bucket that a task refines, and bytes that it refines together.
CROWDED = 5_000
REFINED_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of `width` values, from least-so-far values of fixed blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1 : width - 1 + n])


class ContextFinder:
    """Splits bytes into contexts; keeps the tables of powers between calls."""

    def __init__(self, length: int):
        self.length, self.qgram = length, min(QGRAM, length)
        self.up = _powers(_BASE, 2 * PART_BYTES + length)
        self.down = _powers(pow(_BASE, -1, 2**64), 2 * PART_BYTES + length)

    def find(self, data: bytes, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Contexts of the windows that start at first[k] to last[k] of the data, for each k.

        Returns the place in k, the first and last window, the q-gram's hash and the context's hash.
        """
        codes = np.frombuffer(data, np.uint8)
        sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * self.up[: len(codes)], dtype=np.uint64))
        grams = _mixed((sums[self.qgram :] - sums[: -self.qgram]) * self.down[: len(codes) - self.qgram + 1])
        # the lower bits make the leftmost of equal q-grams the least
        places = np.uint64((1 << 23) - 1)
        least = _sliding_least((grams & ~places) | np.arange(len(grams), dtype=np.uint64), self.length - self.qgram + 1)
        named = (least & places).astype(np.int64)
        counts = last - first + 1
        of = np.repeat(np.arange(len(first)), counts)
        windows = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts - first, counts)
        named = named[windows]
        new = np.append(True, (named[1:] != named[:-1]) | (of[1:] != of[:-1]))
        at = np.flatnonzero(new)
        start, stop = windows[at], windows[np.append(at[1:], len(windows)) - 1]
        context = _mixed((sums[stop + self.length] - sums[start]) * self.down[start])
        return of[at], start, stop, grams[named[at]], context


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Joined parts of the texts, and for each the text's number, the part's place in the text and its end here."""
    held, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), PART_BYTES):
            part = text[at : at + PART_BYTES + length - 1]
            if size and size + len(part) > 2 * PART_BYTES:
                yield b"".join(held), rows
                held, rows, size = [], [], 0
            held.append(part)
            size += len(part)
            rows.append((row, at, size))
    if held:
        yield b"".join(held), rows


def contexts(texts: DataFrame, length: int) -> DataFrame:
    """One row per context of `doc`, `text_key`, `text`: where its windows start, its bucket and its own hash."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ContextFinder(length)
        for batch in by_size(batches, "text", PART_BYTES):
            data = [t.encode() for t in batch.column("text").to_pylist()]
            doc, key = batch.column("doc").to_numpy(), batch.column("text_key").to_numpy()
            for joined, rows in _parts(data, length):
                row, at, end = np.array(rows, np.int64).T
                begin = np.append(0, end[:-1])
                of, start, stop, bucket, context = finder.find(joined, begin, end - length)
                shift = (at - begin)[of]
                yield pa.RecordBatch.from_pydict({
                    "doc": doc[row[of]], "text_key": key[row[of]], "start": start + shift,
                    "windows": (stop - start + 1).astype(np.int32), "bucket": bucket.view(np.int64), "context": context.view(np.int64)})

    return texts.mapInArrow(found, "doc long, text_key long, start long, windows int, bucket long, context long")


def refined_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """A bucket number for every position, equal where the next `length` bytes are equal.

    Buckets of 8 bytes are refined to twice the width by the bucket number one width further on, as
    often as needed; the last step overlaps.  Positions too near the end have a number of their own kind.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    buckets = np.zeros(len(data), np.uint64)
    width = min(8, length)
    for k in range(width):
        buckets = (buckets << np.uint64(8)) | padded[k : k + len(data)]
    buckets = pd.factorize(buckets)[0].astype(np.uint64)
    while width < length:
        offset = min(width, length - width)
        later = np.append(buckets[offset:], np.full(min(offset, len(buckets)), len(buckets), np.uint64))
        buckets = pd.factorize(buckets * np.uint64(len(buckets) + 1) + later)[0].astype(np.uint64)
        width += offset
    return buckets.astype(np.int64)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def repeated_spans(texts: DataFrame, length: int, crowded: int = CROWDED) -> DataFrame:
    """`doc`, `text_key`, `start`, `stop`: stretches of bytes that windows with an equal elsewhere cover."""
    rows = contexts(texts, length)
    groups = stored(rows.groupBy("bucket", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "text_key", "start", "windows")).alias("at"))
        .withColumn("n", F.least("n", F.lit(2)).cast("byte")).join(
            rows.groupBy("bucket").agg(F.count("*").alias("rows")).filter("rows > 1").select("bucket"), "bucket"), "contexts")
    whole = rows.join(groups.filter("n > 1").select("bucket", "context"), ["bucket", "context"]).select(
        "doc", "text_key", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))
    # buckets in which contexts differ
    mixed = groups.groupBy("bucket").agg(F.count("*").alias("different")).filter("different > 1")
    wanted = (groups.join(mixed, "bucket").select("at.*", "bucket", "n", (F.col("different") > crowded).alias("crowded"))
              .groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "windows", "bucket", "n", "crowded")).alias("wanted")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", PART_BYTES):
            for doc, key, text, own in zip(*(batch.column(c).to_pylist() for c in ("doc", "text_key", "text", "wanted")), strict=True):
                data = text.encode()
                yield pa.RecordBatch.from_pydict({
                    "doc": np.full(len(own), doc), "text_key": np.full(len(own), key),
                    **{c: [x[c] for x in own] for c in ("start", "bucket", "crowded")},
                    "windows": pa.array([x["windows"] for x in own], pa.int32()), "n": pa.array([x["n"] for x in own], pa.int8()),
                    "data": [data[x["start"] : x["start"] + x["windows"] + length - 1] for x in own]})

    fetched = stored(texts.join(wanted, ["doc", "text_key"]).mapInArrow(
        fetch, "doc long, text_key long, start long, bucket long, crowded boolean, windows int, n byte, data binary"), "context_bytes")
    spans = "doc long, text_key long, start long, stop long"
    refined = (fetched.filter("not crowded").repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(_refine(length), spans))
    return whole.unionAll(refined).unionAll(_crowded_spans(fetched.filter("crowded"), length))


def _refine(length: int):
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.column("data").nbytes for b in held) > REFINED_BYTES:
                table = pa.Table.from_batches(held)
                # the last bucket may go on in the next batch
                bucket = table.column("bucket").to_numpy()
                cut = int(np.searchsorted(bucket, bucket[-1]))
                if cut:
                    yield _repeats(table.slice(0, cut), length)
                    held = table.slice(cut).to_batches()
        if held:
            yield _repeats(pa.Table.from_batches(held), length)

    return refine


def _repeats(table: pa.Table, length: int) -> pa.RecordBatch:
    """Stretches of the contexts that occur once whose windows also start in another context or place."""
    data = table.column("data").to_pylist()
    sizes, windows = np.array([len(x) for x in data]), table.column("windows").to_numpy().astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    buckets = refined_buckets(np.frombuffer(b"".join(data), np.uint8), length)
    of = np.repeat(np.arange(len(data)), windows)
    place = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    own = buckets[begin[of] + place]
    again = (np.bincount(own)[own] > 1) & (table.column("n").to_numpy()[of] == 1)
    # one flag more per context keeps the runs of neighbouring contexts apart
    flags = np.zeros(len(of) + len(data), bool)
    flags[np.arange(len(of)) + of] = again
    first, last = _runs(flags)
    origin = np.cumsum(windows + 1) - windows - 1
    k = np.searchsorted(origin, first, "right") - 1
    start = table.column("start").to_numpy()[k] - origin[k]
    return pa.RecordBatch.from_pydict({"doc": table.column("doc").to_numpy()[k], "text_key": table.column("text_key").to_numpy()[k],
                                       "start": start + first, "stop": start + last + length - 1})


def _crowded_spans(fetched: DataFrame, length: int) -> DataFrame:
    """The same for buckets with very many contexts: windows are counted by hash, combined before the shuffle."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, start, n, data in zip(*(batch.column(c).to_pylist() for c in ("doc", "text_key", "start", "n", "data")), strict=True):
                made = [xxhash.xxh3_128_digest(data[k : k + length]) for k in range(len(data) - length + 1)]
                yield pa.RecordBatch.from_pydict({
                    "doc": np.full(len(made), doc), "text_key": np.full(len(made), key), "start": start + np.arange(len(made)),
                    "n": pa.array([n] * len(made), pa.int8()), "window": pa.array(made, pa.binary())})

    rows = fetched.mapInArrow(windows, "doc long, text_key long, start long, n byte, window binary")
    again = rows.groupBy("window").agg(F.count("*").alias("places")).filter("places > 1").select("window")
    return rows.filter("n = 1").join(again, "window").select("doc", "text_key", "start", (F.col("start") + length).alias("stop"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` and the bytes `kept` of every row of `docs`.

    Each byte goes that is covered by a string of `length` bytes which also starts anywhere else, in
    the same text or another; the first occurrence goes too.  A null text is an empty one.  Rows
    repeated as a whole are copies of each other.  Other columns of `docs` are not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64("text").alias("text_key"))
    spans = (repeated_spans(rows.select("doc", "text_key", "text"), length).groupBy("doc", "text_key")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", PART_BYTES):
            kept, removed, n_spans, sizes = [], [], [], []
            for text, starts, stops in zip(*(batch.column(c) for c in ("text", "starts", "stops")), strict=True):
                data = text.as_py().encode()
                if starts.is_valid:
                    begin, end = merged(starts.values.to_numpy(), stops.values.to_numpy())
                    edges = [0, *np.stack([begin, end], axis=1).ravel().tolist(), len(data)]
                    kept.append(b"".join(data[edges[k] : edges[k + 1]] for k in range(0, len(edges), 2)))
                else:
                    begin = ()
                    kept.append(data)
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                n_spans.append(len(begin))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": sizes, "n_removed": removed,
                                              "n_spans": n_spans, "kept": pa.array(kept, pa.binary())})

    return rows.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "starts", "stops").mapInArrow(
        cut, f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches covered by the given ones; those that touch are one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(new[1:], True)]
