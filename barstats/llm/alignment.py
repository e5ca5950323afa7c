"""Align the tokens of two tokenizers over a corpus, and count which ids stand for each other.

A is a byte-level BPE vocabulary, B one of pieces with a byte fallback.  Both split the same bytes (a blank
and the text).  Wherever a token of A and one of B end at the same byte, the text is cut; the tokens between
two cuts form a group, and its last two tokens, which end together, form a link.

Most groups hold one token of each side with equal bytes.  A table made once from the vocabularies gives the
B id for each such A id, so these links are counted in vectors as long as the vocabulary.  Only the links of
the other groups are shuffled as pairs of ids, once per block of documents and distinct pair.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.bpe import encode_words, gather, packed, piece_table, unpacked
from barstats.llm.tables import by_size, stored, stored_by_key
from barstats.llm.words import distinct_words, numbered

#: Text of the documents that share a table of links.
BLOCK_BYTES = 4_000_000
#: Characters aligned at once; longer texts are cut where both tokenizers start a new token.
PART_CHARS = 500_000
#: Words whose ids a task remembers per tokenizer.
SEEN_WORDS = 200_000
#: Stands for a blank within the pieces of B.
BLANK_PIECE = "▁"

#: Runs of blanks with what follows them; no piece of B has a blank after another character.
_BLANK_WORD = re.compile(r" +[^ ]*")
_CUT = re.compile(r"(?<=\S) ")


@cache
def load_pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@cache
def piece_bytes(path: str) -> list[bytes]:
    """The bytes that each id of B stands for."""
    model = load_pieces(path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    if any(BLANK_PIECE in name.lstrip(BLANK_PIECE) for name in names):
        raise ValueError("pieces with a blank after another character cannot be encoded word by word")
    return [bytes([int(name[3:-1], 16)]) if model.is_byte(k) else name.replace(BLANK_PIECE, " ").encode()
            for k, name in enumerate(names)]


@cache
def same_bytes(a_path: str, b_path: str) -> np.ndarray:
    """For each A id the B id with the same bytes, or -1; whole pieces come before single bytes."""
    model, numbers = load_pieces(b_path), {}
    for k, value in enumerate(piece_bytes(b_path)):
        if not (model.is_control(k) or model.is_unknown(k)) and (value not in numbers or not model.is_byte(k)):
            numbers[value] = k
    flat, offsets, lengths = piece_table(a_path)
    data = flat.tobytes()
    return np.array([numbers.get(data[s : s + n], -1) for s, n in zip(offsets.tolist(), lengths.tolist(), strict=True)])


@cache
def written_ids(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids below `size` in decimal with a comma after each, end to end, and their offsets and lengths."""
    found = [b"%d," % k for k in range(size)]
    lengths = np.array([len(x) for x in found])
    return np.frombuffer(b"".join(found), np.uint8), np.cumsum(lengths) - lengths, lengths


class WordIds:
    """Ids of words, which are encoded only once while they are remembered.

    values: bytes of the tokenizer's pieces, as `piece_table` returns them.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], values: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        self.encode, self.values = encode, values
        self.forget()

    def forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.ids, self.sizes, self.right = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def learn(self, words: list[str]) -> None:
        found = self.encode(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
        flat, offsets, lengths = self.values
        data = gather(flat, offsets[ids], lengths[ids]).tobytes()
        ends = np.append(0, np.cumsum(lengths[ids]))[np.append(0, np.cumsum(sizes))].tolist()
        right = np.fromiter((data[a:b] == w.encode() for w, (a, b) in zip(words, pairwise(ends), strict=True)), bool, len(words))
        self.seen.update(zip(words, range(len(self.seen), len(self.seen) + len(words)), strict=True))
        self.ids, self.sizes, self.right = (np.append(old, new) for old, new in (
            (self.ids, ids), (self.sizes, sizes), (self.right, right)))

    def sequence(self, distinct: list[str], numbers: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of texts end to end, each text's count of them, and whether they give back its bytes.

        numbers: the place in `distinct` of every word of the texts; per_text: each text's count of words.
        """
        if len(self.seen) > SEEN_WORDS:
            self.forget()
        self.learn([w for w in distinct if w not in self.seen])
        places = np.fromiter(map(self.seen.__getitem__, distinct), np.int64, len(distinct))[numbers]
        sizes, ends = self.sizes[places], np.append(0, np.cumsum(per_text))
        counts = np.append(0, np.cumsum(sizes))[ends]
        wrong = np.append(0, np.cumsum(~self.right[places]))[ends]
        return gather(self.ids, (np.cumsum(self.sizes) - self.sizes)[places], sizes), np.diff(counts), np.diff(wrong) == 0


def _a_words(path: str) -> WordIds:
    return WordIds(lambda words: encode_words(words, path), piece_table(path))


def _b_words(path: str) -> WordIds:
    model, values = load_pieces(path), piece_bytes(path)
    lengths = np.array([len(x) for x in values])
    blank = [model.piece_to_id(BLANK_PIECE)]
    # the model puts a blank before every text but an empty one, which here is the word's own first one
    return WordIds(lambda words: [ids or blank for ids in model.encode([w[1:] for w in words], num_threads=1)],
                   (np.frombuffer(b"".join(values), np.uint8), np.cumsum(lengths) - lengths, lengths))


def text_parts(text: str) -> list[str]:
    """A blank and the text, cut into parts that can be tokenized on their own."""
    text, cuts = f" {text}", [0]
    while len(text) - cuts[-1] > PART_CHARS and (found := _CUT.search(text, cuts[-1] + PART_CHARS)):
        cuts.append(found.start())
    return [text[a:b] for a, b in pairwise([*cuts, len(text)])]


def _kept(ids: np.ndarray, counts: np.ndarray, keep: np.ndarray) -> np.ndarray:
    return ids if keep.all() else ids[np.repeat(keep, counts)]


class Aligned:
    """The tokens, groups and links of texts that lie end to end."""

    def __init__(self, parts: list[str], a_words: WordIds, b_words: WordIds, a_lengths: np.ndarray, b_lengths: np.ndarray) -> None:
        words, numbers, per_part = distinct_words(parts)
        a, self.n_a, right_a = a_words.sequence(words, numbers, per_part)
        split = [_BLANK_WORD.findall(p) for p in parts]
        numbers, words = numbered(chain.from_iterable(split))
        b, self.n_b, right_b = b_words.sequence(words, numbers, np.array([len(own) for own in split], np.int64))
        self.usable = right_a & right_b
        self.a, self.b = _kept(a, self.n_a, self.usable), _kept(b, self.n_b, self.usable)
        self.n_a, self.n_b = self.n_a * self.usable, self.n_b * self.usable
        a_ends, b_ends = np.cumsum(a_lengths[self.a]), np.cumsum(b_lengths[self.b])
        at = np.searchsorted(b_ends, a_ends)
        # places of each group's last tokens
        self.last_a = np.flatnonzero(b_ends[at] == a_ends) if len(a_ends) else at
        self.last_b = at[self.last_a]
        self.n_groups = np.diff(np.searchsorted(self.last_a, np.append(0, np.cumsum(self.n_a))))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of each link, and whether its group has one token on each side."""
        single = (np.diff(self.last_a, prepend=-1) == 1) & (np.diff(self.last_b, prepend=-1) == 1)
        return self.a[self.last_a], self.b[self.last_b], single

    def written(self, size: int) -> list[bytes]:
        """Each text's groups as `a1,a2|b1;a3|b2,b3;`."""
        counts_a, counts_b = np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)
        place_a = np.arange(len(self.a)) + np.repeat(np.append(0, self.last_b + 1)[:-1], counts_a)
        place_b = np.arange(len(self.b)) + np.repeat(self.last_a + 1, counts_b)
        tokens = np.empty(len(self.a) + len(self.b), np.int64)
        tokens[place_a], tokens[place_b] = self.a, self.b
        flat, offsets, lengths = written_ids(size)
        data, ends = gather(flat, offsets[tokens], lengths[tokens]).copy(), np.cumsum(lengths[tokens])
        data[ends[place_a[self.last_a]] - 1] = ord("|")
        data[ends[place_b[self.last_b]] - 1] = ord(";")
        cuts = np.append(0, ends)[np.append(0, np.cumsum(self.n_a + self.n_b))].tolist()
        return [data[x:y].tobytes() for x, y in pairwise(cuts)]


def _batched(parts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of parts that are aligned at once."""
    start, size = 0, 0
    for k, part in enumerate(parts):
        if size and size + len(part) > PART_CHARS:
            yield start, k
            start, size = k, 0
        size += len(part)
    if start < len(parts):
        yield start, len(parts)


def aligned_blocks(docs: DataFrame, a_path: str, b_path: str, block_bytes: int) -> DataFrame:
    """Blocks of documents with their counts and group digests, the links in order, and the distinct links' ids and counts.

    The distinct links of single tokens come first (`same`: A ids, `same_counts`), then the `pairs`.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_words, b_words = _a_words(a_path), _b_words(b_path)
        a_lengths, b_lengths = piece_table(a_path)[2], np.array([len(x) for x in piece_bytes(b_path)])
        twin, size = same_bytes(a_path, b_path), max(len(a_lengths), len(b_lengths))
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(by_size(batches, "text", block_bytes), first):
            parts = [text_parts(t) if t else [] for t in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(parts)), [len(own) for own in parts])
            every = [p for own in parts for p in own]
            totals = np.zeros((3, len(parts)), np.int64)
            digests = [hashlib.sha256() for _ in parts]
            usable = np.ones(len(parts), bool)
            keys = []
            for start, stop in _batched(every):
                found = Aligned(every[start:stop], a_words, b_words, a_lengths, b_lengths)
                own = owner[start:stop]
                for total, counts in zip(totals, (found.n_a, found.n_b, found.n_groups), strict=True):
                    np.add.at(total, own, counts)
                np.logical_and.at(usable, own, found.usable)
                for k, written, last in zip(own.tolist(), found.written(size), np.append(np.diff(owner), 1)[start:stop] > 0, strict=True):
                    digests[k].update(written[:-1] if last else written)
                a, b, single = found.links()
                # single tokens with equal bytes are known by the A id alone
                keys.append(np.where(single & (twin[a] == b), a, (a + 1) * size + b))
            links = np.concatenate([np.zeros(0, np.int64), *keys])
            if not usable.all():
                links = links[np.repeat(usable, totals[2])]
                totals[:, ~usable] = 0
            distinct, numbers, counts = np.unique(links, return_inverse=True, return_counts=True)
            n_same = int(np.searchsorted(distinct, size))
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            a, b = np.divmod(distinct[n_same:], size)
            pairs = pa.StructArray.from_arrays([pa.array(rank[n_same:], pa.int32()), pa.array(a - 1, pa.int32()), pa.array(b, pa.int32()),
                                                pa.array(counts[n_same:], pa.int64())], ["place", "a", "b", "n"])
            ids, has_tokens = batch.column("doc_id"), totals[0] > 0
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "doc_ids": whole(ids),
                **{name: whole(pa.array(total)) for name, total in zip(("n_a", "n_b", "n_groups"), totals, strict=True)},
                "digests": whole(pa.array([d.hexdigest() if has else "" for d, has in zip(digests, has_tokens, strict=True)], pa.string())),
                "links": pa.array([packed(rank[numbers])], pa.binary()),
                "same": pa.array([packed(distinct[:n_same])], pa.binary()), "same_places": pa.array([packed(rank[:n_same])], pa.binary()),
                "same_counts": pa.array([packed(counts[:n_same])], pa.binary()), "pairs": whole(pairs)})

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        align, f"block long, doc_ids array<{id_type}>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>, "
        "links binary, same binary, same_places binary, same_counts binary, pairs array<struct<place int, a int, b int, n long>>")


def single_counts(blocks: DataFrame, a_path: str) -> np.ndarray:
    """How often each A id is linked with the B id of the same bytes, in a vector as long as the vocabulary."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(piece_table(a_path)[2]), np.int64)
        for batch in batches:
            for ids, counts in zip(batch.column("same").to_pylist(), batch.column("same_counts").to_pylist(), strict=True):
                total[unpacked(ids)] += unpacked(counts)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"a": pa.array(held, pa.int32()), "n": total[held]})

    total = np.zeros(len(piece_table(a_path)[2]), np.int64)
    for row in blocks.select("same", "same_counts").mapInArrow(add, "a int, n long").groupBy("a").agg(F.sum("n").alias("n")).collect():
        total[row.a] = row.n
    return total


def align_documents(docs: DataFrame, a_path: str, b_path: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Per document its tokens, groups and links; and the table of linked ids with their counts.

    The first has a row for every row of `docs`: `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links
    whose pair is the most frequent one of its B id, ties included), `count_sum` (the pairs' counts, summed over
    the links) and `groups_sha256`.  The second has `a`, `b` and `n` of the pairs of ids that single equal tokens
    do not form.  A text that is null, empty or not given back by B's pieces (which write a blank as U+2581, so
    that character is lost) has no tokens: its counts are 0 and its digest is empty.  Other columns are not read.
    """
    blocks = stored_by_key(aligned_blocks(docs, a_path, b_path, block_bytes), "block", "aligned_blocks")
    pairs = blocks.select("block", F.inline("pairs"))
    totals = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("n")), "linked_ids")
    same, twin = single_counts(blocks, a_path), same_bytes(a_path, b_path)
    # both vectors are as long as a vocabulary, whatever the corpus
    best = np.zeros(len(piece_bytes(b_path)), np.int64)
    np.maximum.at(best, twin[same > 0], same[same > 0])
    for row in totals.groupBy("b").agg(F.max("n").alias("n")).collect():
        best[row.b] = max(best[row.b], row.n)
    found = pairs.select("block", "place", "a", "b").join(totals, ["a", "b"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "b", "n")).alias("found"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                column = lambda name: batch.column(name)[k].values
                ids, places, links = (unpacked(batch.column(name)[k].as_py()) for name in ("same", "same_places", "links"))
                counts = np.zeros(int(links.max(initial=-1)) + 1, np.int64)
                is_best = np.zeros(len(counts), np.int64)
                counts[places], is_best[places] = same[ids], same[ids] == best[twin[ids]]
                if batch.column("found")[k].is_valid:
                    place, b, n = (x.to_numpy() for x in column("found").flatten())
                    counts[place], is_best[place] = n, n == best[b]
                ends = np.append(0, np.cumsum(column("n_groups").to_numpy()))
                over = lambda values: np.diff(np.append(0, np.cumsum(values[links]))[ends])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": column("doc_ids"), "n_a": column("n_a"), "n_b": column("n_b"), "n_groups": column("n_groups"),
                    "n_links": column("n_groups"), "n_best": over(is_best), "count_sum": over(counts), "groups_sha256": column("digests")})

    id_type = dict(docs.dtypes)["doc_id"]
    documents = blocks.drop("pairs", "same_counts").join(found.hint("merge"), "block", "left").mapInArrow(
        count, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return documents, totals
