"""Split texts into the words a byte-level BPE tokenizer merges within.

The split follows the published pattern of byte-level BPE vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No token reaches over a word's edge, so a word's ids do not depend on its neighbours and each
distinct word needs encoding only once.  The pattern's decisions depend on two neighbouring
characters, which lets a whole batch of texts be split with array operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: Letters that an apostrophe draws into its own word.
SHORT_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Characters handled at once; longer texts are cut before white space, where a word always starts.
PIECE_CHARS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@cache
def character_classes() -> np.ndarray:
    """The pattern's class of every code point."""
    classes = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            members = np.frombuffer(found[0].encode("utf-32-le"), np.uint32)
            classes[members] = kind
    return classes


@cache
def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Flags of the characters that start a word.

    codes: code points of texts laid end to end; first: flags of each text's first character.
    """
    kind = character_classes()[codes]
    space = kind == SPACE
    last = np.append(first[1:], True)
    before = np.append(OTHER, kind[:-1]).astype(np.uint8)
    before_space = before == SPACE
    blank = codes == 32
    before_blank = np.append(False, blank[:-1])
    next_solid = np.append(~space[1:], False) & ~last
    starts = np.where(
        space,
        ~before_space | next_solid,
        np.where(before_space, ~before_blank, kind != before),
    )
    starts |= first
    marks = np.flatnonzero((codes == 39) & starts & ~last)
    for ending in SHORT_ENDINGS:
        at = marks[marks + len(ending) < len(codes)]
        for k, letter in enumerate(ending, 1):
            at = at[(codes[at + k] == ord(letter)) & ~first[at + k]]
        starts[at + 1] = False
        after = at + len(ending) + 1
        starts[after[after < len(codes)]] = True
    return starts


def pieces(text: str) -> list[str]:
    """The text in parts of about PIECE_CHARS characters that split into the same words."""
    cuts = [0]
    while len(text) - cuts[-1] > PIECE_CHARS:
        found = regex.compile(r"(?<=\P{White_Space})\p{White_Space}").search(text, cuts[-1] + PIECE_CHARS)
        if not found:
            break
        cuts.append(found.start())
    return [text[a:b] for a, b in pairwise([*cuts, len(text)])]


def numbered(values: Iterable[str]) -> tuple[np.ndarray, list[str]]:
    """Each value's number among the distinct values, and these in order; zero characters count like any others."""
    known: dict[str, int] = {}
    numbers = [known.setdefault(value, len(known)) for value in values]
    return np.array(numbers, np.int64), list(known)


def distinct_words(texts: list[str], whole: tuple[str, ...] = ()) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the number of the word at each position, and the count of words of each text.

    whole: strings that are always words of their own, such as a tokenizer's special tokens.
    """
    joined = "".join(texts)
    if not joined:
        return [], np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    first = np.zeros(len(codes) + 1, bool)
    first[0] = True
    first[ends] = True
    inner = []
    if whole and any(w in joined for w in whole):
        for found in re.finditer("|".join(map(re.escape, whole)), joined):
            if not first[found.start() + 1 : found.end()].any():
                first[[found.start(), found.end()]] = True
                inner.append(np.arange(found.start() + 1, found.end()))
    first = first[:-1]
    flags = word_starts(codes, first)
    for at in inner:
        flags[at] = False
    starts = np.flatnonzero(flags)
    stops = np.append(starts[1:], len(codes))
    if len(codes) <= 2 * PIECE_CHARS:
        # one polynomial over all characters gives every word's hash as a scaled difference
        # two lengths only, as both stay in memory; most batches need the shorter one
        count = PIECE_CHARS // 2 if len(codes) <= PIECE_CHARS // 2 else 2 * PIECE_CHARS
        sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * _powers(_BASE, count)[: len(codes)], dtype=np.uint64))
        keys = (sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, count)[starts]
        numbers, found = pd.factorize(keys)
        where = np.empty(len(found), np.int64)
        where[numbers[::-1]] = np.arange(len(numbers))[::-1]
        words = [joined[a:b] for a, b in zip(starts[where].tolist(), stops[where].tolist(), strict=True)]
    else:
        numbers, words = numbered(joined[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True))
    per_text = np.diff(np.searchsorted(starts, np.append(0, ends)))
    return words, numbers.astype(np.int64), per_text
