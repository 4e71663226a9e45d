"""Executor-side passage hashing, comparison and removal for text deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from lintel.llm.words import (
    TokenizedTexts,
    segment_ids,
    pair_hash,
    permute_hashes,
    concat_ranges,
    hash_segments,
    sliding_reduce,
    split_at_spaces,
)

# Maximum number of shingles per matrix multiplication.
_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class DedupSettings:
    """Duplicate detection settings. Words are split on ASCII whitespace, ignoring ASCII case.

    A paragraph is a line with at least ``min_words`` words. Two paragraphs are near-duplicates if
    the Jaccard similarity of their shingles is at least ``similarity``. A pair at that threshold is
    detected with probability ``recall``, using at most ``max_hashes`` MinHashes. A window is any
    sequence of ``min_words`` consecutive words. ``block_size`` only affects performance.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    block_size: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A passage must hold at least one shingle")
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("Similarity and recall must lie between 0 and 1")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the most selective LSH ``(num_bands, rows_per_band)`` that meets ``recall``."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            band_miss_prob = 1 - self.similarity**rows_per_band
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - band_miss_prob**num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


class DedupUnits(NamedTuple):
    """Word spans eligible for removal, each with its text index and content digest."""

    text_no: np.ndarray
    first: np.ndarray
    length: np.ndarray
    digest: np.ndarray

    def take(self, indexer: np.ndarray) -> DedupUnits:
        """Select units by index array or boolean mask."""
        return DedupUnits(*(values[indexer] for values in self))


class Passages:
    """Full-text, paragraph and sliding-window deduplication units for a batch of texts."""

    def __init__(self, texts: Sequence[str], settings: DedupSettings) -> None:
        self.texts, self.repeats = texts, settings
        self.words = TokenizedTexts.of(texts, split_at_spaces())

    @cached_property
    def wholes(self) -> DedupUnits:
        """Full texts with at least ``min_words`` words."""
        bounds = self.words.text_bounds
        digests = np.array(
            [xxh64_intdigest(text.encode()) for text in self.texts], np.uint64
        )
        units = DedupUnits(
            np.arange(len(digests)),
            bounds[:-1],
            np.diff(bounds),
            digests.view(np.int64),
        )
        return units.take(units.length >= self.repeats.min_words)

    @cached_property
    def paragraphs(self) -> DedupUnits:
        """Lines with at least ``min_words`` words."""
        bounds = self.words.line_bounds
        has_min_words = np.diff(bounds) >= self.repeats.min_words
        starts = bounds[:-1][has_min_words]
        lengths = np.diff(bounds)[has_min_words]
        text_indices = np.searchsorted(self.words.text_bounds, starts, "right") - 1
        digests = hash_segments(
            self.words.hashes[concat_ranges(starts, lengths)], lengths
        )
        return DedupUnits(text_indices, starts, lengths, digests)

    @cached_property
    def windows(self) -> DedupUnits:
        """Sliding windows of ``min_words`` words, including those that span line breaks."""
        bounds = self.words.text_bounds
        window_size = self.repeats.min_words
        counts = np.maximum(np.diff(bounds) - window_size + 1, 0)
        starts = concat_ranges(bounds[:-1], counts)
        digests = sliding_reduce(self.words.hashes, window_size)[starts]
        return DedupUnits(
            segment_ids(counts), starts, np.full(len(starts), window_size), digests
        )

    def band_keys(self, paragraphs: DedupUnits) -> np.ndarray:
        """Return LSH bucket keys, with one row per paragraph and one column per MinHash band."""
        num_bands, rows_per_band = self.repeats.banding()
        counts = paragraphs.length - self.repeats.shingle_words + 1
        shingles = sliding_reduce(self.words.hashes, self.repeats.shingle_words)
        shingles, starts = (
            shingles[concat_ranges(paragraphs.first, counts)],
            np.cumsum(counts) - counts,
        )
        minhashes = [
            np.minimum.reduceat(p, starts)
            for p in permute_hashes(shingles, num_bands * rows_per_band)
        ]
        signatures = np.stack(minhashes, axis=1).ravel()
        return hash_segments(
            signatures, np.full(len(counts) * num_bands, rows_per_band)
        ).reshape(-1, num_bands)

    def window_keys(self) -> np.ndarray:
        """Return one MinHash per window, using shingles of half the window size.

        Identical windows get the same key, and most windows share a key with the previous window.
        """
        shingle_size = math.ceil(self.repeats.min_words / 2)
        shingles = sliding_reduce(self.words.hashes, shingle_size)
        return sliding_reduce(
            shingles, self.repeats.min_words - shingle_size + 1, np.minimum
        )[self.windows.first]

    def wording(self, units: DedupUnits) -> list[str]:
        """Return the original text of each unit."""
        starts = self.words.starts[units.first]
        ends = self.words.ends[units.first + units.length - 1]
        return [
            self.texts[i][start:end]
            for i, start, end in zip(units.text_no, starts, ends)
        ]

    def without(self, text_indices: np.ndarray, digests: np.ndarray) -> Iterator[tuple]:
        """Remove the given units, yielding each cleaned text, its removed word count and spans."""
        removal_keys = pair_hash(text_indices, digests)
        coverage_deltas = np.zeros(len(self.words.hashes) + 1, np.int64)
        for units in (self.wholes, self.paragraphs, self.windows):
            matched = units.take(
                np.isin(pair_hash(units.text_no, units.digest), removal_keys)
            )
            coverage_deltas[matched.first] += 1
            coverage_deltas[matched.first + matched.length] -= 1
        is_removed = np.cumsum(coverage_deltas) > 0
        for text, (low, high) in zip(self.texts, pairwise(self.words.text_bounds)):
            bounds = low + np.flatnonzero(
                np.diff(is_removed[low:high], prepend=False, append=False)
            )
            starts = self.words.starts[bounds[::2]]
            ends = self.words.ends[bounds[1::2] - 1]
            spans = list(zip(starts.tolist(), ends.tolist()))
            yield _remove_spans(text, spans), int(is_removed[low:high].sum()), spans


def _remove_spans(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """Remove character spans and join the remaining parts with a single space.

    A newline is used instead if the span or its surrounding whitespace contained one.
    """
    whitespace = " \t\n\v\f\r"
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    parts, prev_end = [], None
    for start, end in zip(bounds[::2], bounds[1::2]):
        if start > 0:
            start = end - len(text[start:end].lstrip(whitespace))
        if end < len(text):
            end = start + len(text[start:end].rstrip(whitespace))
        if start < end:
            if prev_end is not None:
                parts.append("\n" if "\n" in text[prev_end:start] else " ")
            parts.append(text[start:end])
            prev_end = end
    return "".join(parts)


def jaccard_matrix(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between non-empty shingle sets.

    ``shingles`` holds the concatenated sets, and ``sizes`` gives the size of each.
    """
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = segment_ids(sizes)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    num_shared = int(columns.max(initial=-1)) + 1
    intersections = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, num_shared, _CHUNK_SIZE):
        in_chunk = (offset <= columns) & (columns < offset + _CHUNK_SIZE)
        presence = np.zeros(
            (len(sizes), min(_CHUNK_SIZE, num_shared - offset)), np.float32
        )
        presence[rows[in_chunk], columns[in_chunk] - offset] = 1
        intersections += presence @ presence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
