"""Byte-level BPE encoding and decoding through tables of distinct words.

BPE merges never cross a word's edge, and a corpus repeats its words:

1. Each block of documents becomes a table of its distinct words and a sequence of word numbers.
   Both are stored, the words in groups by their hash.
2. Equal words of all blocks meet in one task, which encodes each distinct word once.  A word
   arrives once per block, however often it occurs.
3. The ids return to the blocks by the words' positions, and the sequences are filled in.
4. Ids are decoded through the table of the vocabulary's pieces.

The texts and sequences are never shuffled, and neither is a row per word occurrence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barstats.llm.tables import by_size, limit_batches, map_batches, stored_by_key
from barstats.llm.words import PIECE_CHARS, distinct_words, pieces

#: Text of the documents that share a word table; a longer document has its own.
BLOCK_BYTES = 8_000_000
#: Encoded words that a task remembers; with more, it starts afresh and may encode a word again.
SEEN_WORDS = 200_000
#: Words whose ids are filled in at once, unless one document has more.
FILLED_WORDS = 100_000
BATCH_CHARS = 1_000_000
WORDS_AT_ONCE = 200


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of the file, without truncation and padding; one thread, as Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def whole_words(path: str) -> tuple[str, ...]:
    """The tokenizer's special tokens, which are found in a text before it is split."""
    return tuple(token.content for token in load_tokenizer(path).get_added_tokens_decoder().values())


@cache
def piece_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all pieces end to end, and each id's offset and length in them.

    Byte-level vocabularies write printable bytes as themselves and the others, in order, as the
    characters from 256 on.
    """
    tokenizer = load_tokenizer(path)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    found = []
    for number in range(max(tokenizer.get_vocab().values()) + 1):
        piece = tokenizer.id_to_token(number) or ""
        found.append(piece.encode() if piece in special else bytes(byte_of[c] for c in piece))
    lengths = np.array([len(p) for p in found])
    return np.frombuffer(b"".join(found), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode_words(words: list[str], path: str) -> list[list[int]]:
    """Ids of each word.

    Words of a blank and letters split at their blanks, so many of them are encoded as one text and
    told apart by the pieces' lengths.
    """
    tokenizer, (_, _, lengths) = load_tokenizer(path), piece_table(path)
    found: list[list[int]] = [[]] * len(words)
    plain = [k for k, w in enumerate(words) if len(w) > 1 and w[0] == " " and w[1:].isalpha() and w.isascii()]
    runs = [plain[k : k + WORDS_AT_ONCE] for k in range(0, len(plain), WORDS_AT_ONCE)]
    joined = tokenizer.encode_batch_fast(["".join([words[k] for k in run]) for run in runs], add_special_tokens=False)
    for run, encoding in zip(runs, joined, strict=True):
        ids = encoding.ids
        ends = np.searchsorted(np.cumsum(lengths[ids]), np.cumsum([len(words[k]) for k in run])) + 1
        for k, start, stop in zip(run, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            found[k] = ids[start:stop]
    others = sorted({*range(len(words))} - {*plain})
    for k, encoding in zip(others, tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False),
                           strict=True):
        found[k] = encoding.ids
    return found


def gather(flat: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of `flat` that start at `offsets`, end to end."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(offsets - ends + lengths, lengths) + np.arange(ends[-1])]


def decoded_texts(ids: list[bytes], path: str) -> list[bytes]:
    """Decoded texts in UTF-8, special tokens included; bytes that form no character are replaced."""
    flat, offsets, lengths = piece_table(path)
    numbers = np.frombuffer(b"".join(ids), "<u4")
    data = gather(flat, offsets[numbers], lengths[numbers]).tobytes()
    ends = np.append(0, np.cumsum(lengths[numbers]))[np.append(0, np.cumsum([len(x) // 4 for x in ids]))]
    return [data[a:b].decode("utf-8", "replace").encode() for a, b in pairwise(ends.tolist())]


def text_pieces(texts: list[str]) -> tuple[list[str], list[int]]:
    """Texts, very long ones in parts, and the number of parts of each."""
    parts = [pieces(t) if len(t) > PIECE_CHARS else [t] for t in texts]
    return [p for own in parts for p in own], [len(own) for own in parts]


def _batched(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > PIECE_CHARS // 2:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    yield held


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed 32-bit integers; bytes of equal weight lie together, which packs far better."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def numbered_words(texts: list[str], whole: tuple[str, ...]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, most frequent first, the word number at each position, and each text's count of words."""
    parts, n_parts = text_pieces(texts)
    known: dict[str, int] = {}
    sequences, counts = [], []
    for part in _batched(parts):
        words, numbers, per_part = distinct_words(part, whole)
        own = np.array([known.setdefault(w, len(known)) for w in words], np.int32)
        sequences.append(own[numbers])
        counts.append(per_part)
    sequence = np.concatenate(sequences)
    by_count = np.argsort(-np.bincount(sequence, minlength=len(known)), kind="stable")
    rank = np.empty(len(known), np.int32)
    rank[by_count] = np.arange(len(known))
    words = list(known)
    ends = np.append(0, np.cumsum(np.concatenate(counts)))[np.append(0, np.cumsum(n_parts))]
    return [words[k] for k in by_count.tolist()], rank[sequence], np.diff(ends)


def word_blocks(texts: DataFrame, tokenizer_path: str, block_bytes: int) -> DataFrame:
    """Blocks of documents: their ids and counts of words, the sequence of word numbers, and the distinct words.

    Each entry of `words` holds the words of one hash `bucket` end to end; `buckets` has the bucket of each number.
    """
    n_buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(by_size(batches, "text", block_bytes), first):
            words, sequence, counts = numbered_words(batch.column("text").to_pylist(), whole_words(tokenizer_path))
            names = np.array(words, object)
            buckets = (pd.util.hash_array(names, categorize=False) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(buckets, kind="stable")
            cuts = np.append(np.flatnonzero(np.diff(buckets[order], prepend=-1)), len(words))
            groups = [{"bucket": int(buckets[order[a]]), "text": zstandard.compress("".join(names[order[a:b]]).encode()),
                       "lengths": packed(np.array([len(w) for w in names[order[a:b]]]))} for a, b in pairwise(cuts)]
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "n_words": pa.array([packed(counts)], pa.binary()), "sequence": pa.array([packed(sequence)], pa.binary()),
                "buckets": pa.array([packed(buckets)], pa.binary()),
                "words": pa.array([groups], pa.list_(pa.struct(
                    {"bucket": pa.int32(), "text": pa.binary(), "lengths": pa.binary()})))})

    return texts.mapInArrow(
        number, f"block long, doc_ids array<{dict(texts.dtypes)['doc_id']}>, n_words binary, sequence binary, "
        "buckets binary, words array<struct<bucket int, text binary, lengths binary>>")


def encoded_words(blocks: DataFrame, tokenizer_path: str) -> DataFrame:
    """For each `block` and `bucket`, the words' `sizes` in ids and their `ids` end to end."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            sizes, ids = [], []
            for text, lengths in zip(batch.column("text").to_pylist(), batch.column("lengths").to_pylist(), strict=True):
                text = zstandard.decompress(text).decode()
                words = [text[a:b] for a, b in pairwise([0, *np.cumsum(unpacked(lengths)).tolist()])]
                if len(seen) > SEEN_WORDS:
                    seen.clear()
                new = [w for w in words if w not in seen]
                seen.update(zip(new, encode_words(new, tokenizer_path), strict=True))
                found = [seen[w] for w in words]
                sizes.append(packed(np.array([len(x) for x in found])))
                ids.append(packed(np.array([*chain.from_iterable(found)])))
            yield pa.RecordBatch.from_pydict({
                "block": batch.column("block"), "bucket": batch.column("bucket"),
                "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})

    words = blocks.select("block", F.inline("words")).repartition("bucket")
    return words.mapInArrow(encode, "block long, bucket int, sizes binary, ids binary")


def encode_documents(docs: DataFrame, tokenizer_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`doc_id` and the token `ids` (little-endian unsigned 32-bit integers, as binary) of every row of `docs`.

    A null text is an empty one and gives no ids.  Repeated rows each keep their own result, and a
    null `doc_id` is carried like any other.  Other columns of `docs` are not read.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = stored_by_key(word_blocks(texts, tokenizer_path, block_bytes), "block", "word_blocks")
    found = encoded_words(blocks, tokenizer_path).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "sizes", "ids"))).alias("encoded"))
    whole = blocks.drop("words").join(found.hint("merge"), "block", "left")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of each text: those of its words in their order."""
        for batch in batches:
            for k in range(batch.num_rows):
                n_words, sequence, buckets = (unpacked(batch.column(name)[k].as_py())
                                              for name in ("n_words", "sequence", "buckets"))
                encoded = batch.column("encoded")[k].as_py() or []
                sizes, flat = (np.concatenate([np.zeros(0, np.int64), *(unpacked(part[name]) for part in encoded)])
                               for name in ("sizes", "ids"))
                order = np.argsort(buckets, kind="stable")
                offsets, lengths = np.zeros((2, len(order)), np.int64)
                offsets[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
                ends = np.append(0, np.cumsum(n_words))
                start = 0
                while start < len(n_words):
                    stop = max(start + 1, int(np.searchsorted(ends, ends[start] + FILLED_WORDS, "right")) - 1)
                    part = sequence[ends[start] : ends[stop]]
                    data = gather(flat, offsets[part], lengths[part]).astype("<u4").tobytes()
                    cuts = 4 * np.append(0, np.cumsum(lengths[part]))[ends[start : stop + 1] - ends[start]]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_ids")[k].values.slice(start, stop - start),
                        "ids": pa.array([data[a:b] for a, b in pairwise(cuts.tolist())], pa.binary())})
                    start = stop

    return whole.mapInArrow(assemble, f"doc_id {dict(texts.dtypes)['doc_id']}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """`doc_id` and the decoded `text` of rows as `encode_documents` returns them; special tokens are kept."""
    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t.decode() for t in decoded_texts([x or b"" for x in batch.column("ids").to_pylist()], tokenizer_path)]
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return map_batches(encoded, decode, f"doc_id {dict(encoded.dtypes)['doc_id']}, text string", "ids", 8_000_000)
