"""Counts of letter n-grams, hashed into a fixed number of features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from barstats.llm.words import LETTER, character_classes

FEATURES = 4_096
NGRAM = 3
#: Texts and characters counted at once.
TEXTS, CHARS = 256, 1_000_000


def ngram_counts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of texts their n-gram counts, one row per text, and their counts of words.

    Every letter is counted with the characters beside it, so only texts without a letter have no n-gram.
    Texts are lower-cased and every other character counts as a blank.  Whole texts are counted,
    very long ones in overlapping parts.
    """
    for start in range(0, len(texts), TEXTS):
        run = [(t or "").lower() for t in texts[start : start + TEXTS]]
        counts, words = np.zeros((len(run), FEATURES), np.float32), np.zeros(len(run), np.int64)
        held, rows = [], []
        for row, text in enumerate(run):
            for at in range(0, len(text), CHARS):
                # a part also holds the last characters before it, whose own n-grams lie in the part before
                held.append(text[max(0, at - NGRAM + 1) : at + CHARS])
                rows.append(row)
                if sum(map(len, held)) >= CHARS:
                    _add(held, rows, counts, words)
                    held, rows = [], []
        _add(held, rows, counts, words)
        yield counts, words


def _add(parts: list[str], rows: list[int], counts: np.ndarray, words: np.ndarray) -> None:
    # blanks between the parts keep their n-grams apart, and those at the end let the last letter count
    joined = "".join(" " * NGRAM + p for p in parts) + " " * (NGRAM - 1)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = character_classes()[codes] == LETTER
    codes = np.where(letter, codes, np.uint32(32))
    row = np.repeat(np.array(rows, np.int64), [len(p) + NGRAM for p in parts])
    first, second, third = codes[:-3], codes[1:-2], codes[2:-1]
    some = letter[1:-2]
    feature = ((first * np.uint32(0x9E3779B1) ^ second * np.uint32(0x85EBCA77)) * np.uint32(5) + third * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    key = (row[: len(feature)] * FEATURES + feature)[some]
    counts += np.bincount(key, minlength=counts.size).reshape(counts.shape)
    starts = letter[1:] & ~letter[:-1]
    words += np.bincount(row[: len(starts)][starts[: len(row)]], minlength=len(words))
