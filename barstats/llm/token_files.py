"""Token-id files with keyed access through a minimal perfect hash index.

A token folder is a Parquet table with one row per shard.  Shards hold documents in ascending
``doc_id`` order; ``(part, shard)`` orders them.  Columns:

* ``first_id``, ``last_id``  the shard's range of doc ids, which Spark compares before it reads a payload
* ``payload``       raw ids of all the shard's documents, little-endian unsigned integers of ``width`` bytes
* ``keys``          doc ids in payload order (little-endian 64-bit), for listing; null ids are ``NO_ID``
* ``levels``        the minimal perfect hash: bit tables, one after another, with their sizes in ``level_bits``
* ``fingerprints``, ``offsets``, ``lengths``  by hash slot: 32 bits of the key, first id and count of ids

A key is hashed into the first bit table where its bit is set; the count of set bits before it is
its slot.  A lookup reads a few bits and one slot, whatever the number of documents, and the stored
fingerprint rejects keys that the shard does not hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.llm.bpe import BATCH_CHARS, encode_words, gather, load_tokenizer, text_pieces, whole_words
from barstats.llm.tables import by_size
from barstats.llm.words import distinct_words

SHARD_TOKENS = 1_000_000
#: Words that a task keeps encoded between batches.
KEPT_WORDS = 400_000
NO_ID = np.iinfo(np.int64).min
SHARD_SCHEMA = ("part int, shard int, first_id long, last_id long, n_documents int, n_tokens long, width int, payload binary, keys binary, "
                "levels binary, level_bits array<int>, fingerprints binary, offsets binary, lengths binary")


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shard_keys(doc_ids: np.ndarray) -> np.ndarray:
    """A distinct key for every document: its id and, where an id repeats, its place among the repeats."""
    order = np.argsort(doc_ids, kind="stable")
    ordered = doc_ids[order]
    starts = np.append(True, ordered[1:] != ordered[:-1])
    place = np.arange(len(ordered)) - np.maximum.accumulate(np.where(starts, np.arange(len(ordered)), 0))
    keys = np.empty(len(ordered), np.uint64)
    keys[order] = mixed(ordered, 0) + mixed(place, 1)
    return keys


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        bits = np.concatenate([np.zeros(0, bool), *levels])
        self.ranks = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            place = mixed(left, 2 + len(levels)) % np.uint64(2 * len(left) + 8)
            alone = np.bincount(place.astype(np.int64), minlength=2 * len(left) + 8) == 1
            levels.append(alone)
            left = left[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or a slot whose fingerprint differs, for keys that were not built in."""
        found, before = np.full(len(keys), -1), 0
        for number, bits in enumerate(self.levels):
            place = (mixed(keys, 2 + number) % np.uint64(len(bits))).astype(np.int64)
            hit = (found < 0) & bits[place]
            found[hit] = self.ranks[before + place[hit]]
            before += len(bits)
        return found


def _shard(part: int, number: int, doc_ids: list[np.ndarray], ids: list[np.ndarray], counts: list[np.ndarray],
           width: int) -> pa.RecordBatch:
    doc_ids, ids, counts = np.concatenate(doc_ids), np.concatenate(ids), np.concatenate(counts)
    keys = shard_keys(doc_ids)
    index = PerfectHash.build(keys)
    slots = index.slots(keys)
    by_slot = np.empty(len(slots), np.int64)
    by_slot[slots] = np.arange(len(slots))
    return pa.RecordBatch.from_pylist([{
        "part": part, "shard": number, "first_id": int(doc_ids[0]), "last_id": int(doc_ids[-1]),
        "n_documents": len(doc_ids), "n_tokens": len(ids), "width": width,
        "payload": ids.astype(f"<u{width}").tobytes(), "keys": doc_ids.astype("<i8").tobytes(),
        "levels": np.packbits(np.concatenate(index.levels)).tobytes(), "level_bits": [len(b) for b in index.levels],
        "fingerprints": (keys[by_slot] >> np.uint64(32)).astype("<u4").tobytes(),
        "offsets": (np.cumsum(counts) - counts)[by_slot].astype("<i8").tobytes(),
        "lengths": counts[by_slot].astype("<i8").tobytes()}], schema=_ARROW_SCHEMA)


_ARROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("n_documents", pa.int32()), ("n_tokens", pa.int64()),
    ("width", pa.int32()), ("payload", pa.binary()), ("keys", pa.binary()), ("levels", pa.binary()),
    ("level_bits", pa.list_(pa.int32())), ("fingerprints", pa.binary()), ("offsets", pa.binary()), ("lengths", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text of `docs` and write the token folder `path`, which must not exist yet.

    `end_id` closes each document.  A null text is an empty one.  Rows with the same `doc_id` are all
    kept, next to each other in the order of their texts; rows without an id come first.  An empty
    table gives a folder without shards.  Other columns of `docs` are not read.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        width = 2 if load_tokenizer(tokenizer_path).get_vocab_size() <= 2**16 and end_id < 2**16 else 4
        encoded: dict[str, bytes] = {}
        number, held = 0, ([], [], [])
        for batch in by_size(batches, "text", BATCH_CHARS):
            doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            ids, counts = encode_texts(batch.column("text").to_pylist(), tokenizer_path, encoded, end_id)
            for kept, new in zip(held, (doc_ids, ids, counts), strict=True):
                kept.append(new)
            if sum(map(len, held[1])) >= shard_tokens:
                yield _shard(part, number, *held, width)
                number, held = number + 1, ([], [], [])
        if held[0]:
            yield _shard(part, number, *held, width)

    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def encode_texts(texts: list[str], tokenizer_path: str, encoded: dict[str, bytes], end_id: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each closed by `end_id`, and the count of each; `encoded` keeps words' ids."""
    parts, n_parts = text_pieces(texts)
    words, numbers, counts = distinct_words(parts, whole_words(tokenizer_path))
    if new := [w for w in words if w not in encoded]:
        if len(encoded) + len(new) > KEPT_WORDS:
            encoded.clear()
            new = words
        encoded.update(zip(new, (np.array(x, "<i4").tobytes() for x in encode_words(new, tokenizer_path)), strict=True))
    own = [encoded[w] for w in words] + [np.array([end_id], "<i4").tobytes()]
    lengths = np.array([len(x) // 4 for x in own])
    text_ends = np.cumsum(counts)[np.cumsum(n_parts) - 1]
    numbers = np.insert(numbers, text_ends, len(words))
    ids = gather(np.frombuffer(b"".join(own), "<i4"), (np.cumsum(lengths) - lengths)[numbers], lengths[numbers])
    per_text = np.diff(np.append(0, np.cumsum(lengths[numbers])[text_ends + np.arange(len(texts))]))
    return ids, per_text


class Shard:
    """One row of a token folder, open for lookups."""

    def __init__(self, row: dict):
        bits = np.unpackbits(np.frombuffer(row["levels"], np.uint8)).astype(bool)
        self.hash = PerfectHash(np.split(bits[: sum(row["level_bits"])], np.cumsum(row["level_bits"])[:-1]))
        self.doc_ids = np.frombuffer(row["keys"], "<i8")
        self.payload, self.width = row["payload"], row["width"]
        self.fingerprints, self.offsets, self.lengths = (
            np.frombuffer(row[k], t) for k, t in (("fingerprints", "<u4"), ("offsets", "<i8"), ("lengths", "<i8")))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of the keys, -1 for keys that the shard does not hold."""
        slots = self.hash.slots(keys)
        return np.where(self.fingerprints[slots] == (keys >> np.uint64(32)).astype(np.uint32), slots, -1)

    def ids(self, slot: int) -> np.ndarray:
        start = self.offsets[slot] * self.width
        return np.frombuffer(self.payload[start : start + self.lengths[slot] * self.width], f"<u{self.width}").astype("<u4")

    def get(self, doc_id: int) -> np.ndarray | None:
        """The ids of the document, of its first row if the id repeats; None if it is not here."""
        slot = self.find(shard_keys(np.array([doc_id])))[0]
        return None if slot < 0 else self.ids(slot)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def document_ids(shards: DataFrame, doc_id: int) -> np.ndarray | None:
    """The token ids of one document of a token folder, of its first row if the id repeats; None if it is not there.

    Only shards whose range holds the id are read: one, or several when copies of the id fill more.
    """
    holding = shards.filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).orderBy("part", "shard")
    found = (Shard(row.asDict()).get(doc_id) for row in holding.toLocalIterator())
    return next((ids for ids in found if ids is not None), None)


def shard_starts(shards: DataFrame) -> DataFrame:
    """For each shard the count of ids in all shards before it; one small row per shard is ordered."""
    return shards.select("part", "shard", F.expr(
        "coalesce(sum(n_tokens) OVER (ORDER BY part, shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    ).alias("shard_start"))
