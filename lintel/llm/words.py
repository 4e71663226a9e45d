"""Tokenize and shingle small batches of texts into flat arrays of 64-bit hashes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

SEPARATOR = 0

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Unicode has no letters or digits beyond its fourth plane.
_LETTERS_END = 0x40000


@cache
def split_at_spaces() -> np.ndarray:
    """Build a code point lookup table that splits on ASCII whitespace and case-folds A-Z."""
    char_map = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    char_map[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    char_map[list(b" \t\n\v\f\r")] = SEPARATOR
    return char_map


@cache
def keep_categories(categories: str) -> np.ndarray:
    """Build a case-folding lookup table that splits on all but these major Unicode categories."""
    char_map = np.full(sys.maxunicode + 1, SEPARATOR, np.uint32)
    char_map[:_LETTERS_END] = [
        (
            ord(char.upper().lower()[0])
            if unicodedata.category(char)[0] in categories
            else SEPARATOR
        )
        for char in map(chr, range(_LETTERS_END))
    ]
    return char_map


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a well-mixed hash of each ordered pair of 64-bit integers."""
    mixed = left.view(np.uint64) * _GOLDEN
    mixed += right.view(np.uint64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def permute_hashes(hashes: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """Yield the hashes under each of ``count`` fixed permutations of the 64-bit integers."""
    seeds = np.arange(1, count + 1)
    return (hashes * multiplier for multiplier in pair_hash(seeds, seeds) | 1)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def hash_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each consecutive segment of ``values``. Segments must be non-empty."""
    return np.add.reduceat(
        pair_hash(concat_ranges(0, lengths), values), np.cumsum(lengths) - lengths
    )


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable = pair_hash
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two halves that may overlap."""
    if width == 1:
        return values
    halves = sliding_reduce(values, (width + 1) // 2, combine)
    right_halves = halves[width // 2 :]
    return combine(halves[: len(right_halves)], right_halves)


def distinct(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the first occurrence of each (group, value) pair."""
    return np.sort(np.unique(pair_hash(group_ids, values), return_index=True)[1])


def to_code_points(texts: Sequence[str], gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one code point array, with ``gap`` newlines around each.

    Returns the array and each text's start offset. A final offset marks the end of the array.
    """
    joined = ("\n" * gap).join(["", *texts, ""])
    offsets = np.cumsum([gap, *(len(text) + gap for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch."""

    hashes: np.ndarray
    # Start and end offsets of each word, in code points relative to its own text.
    starts: np.ndarray
    ends: np.ndarray
    # Index of the first word of each text and each line with words; both end with the word count.
    text_bounds: np.ndarray
    line_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], char_map: np.ndarray) -> TokenizedTexts:
        """Tokenize texts on the separators defined by ``char_map``."""
        code_points, offsets = to_code_points(texts)
        normalised = char_map.take(code_points)
        in_word = normalised != SEPARATOR
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_bounds = np.searchsorted(starts, offsets)
        line_bounds = np.unique(
            np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
        )
        text_offsets = np.repeat(offsets[:-1], np.diff(text_bounds))
        hashes = hash_segments(normalised[in_word].astype(np.int64), ends - starts)
        return cls(
            hashes, starts - text_offsets, ends - text_offsets, text_bounds, line_bounds
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and the count per text.

        A shorter text is padded to a single shingle, unless it has no words.
        """
        word_counts = np.diff(self.text_bounds)
        pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        padded = np.insert(self.hashes, np.repeat(self.text_bounds[1:], pad_lengths), 0)
        starts = self.text_bounds[:-1] + np.cumsum(pad_lengths) - pad_lengths
        counts = np.maximum(word_counts + pad_lengths - width + 1, 0)
        return sliding_reduce(padded, width)[concat_ranges(starts, counts)], counts

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in one flat array, and the count per text."""
        shingles, counts = self.shingles(width)
        text_idx = segment_ids(counts)
        unique_idx = distinct(text_idx, shingles)
        return shingles[unique_idx], np.bincount(
            text_idx[unique_idx], minlength=len(counts)
        )
