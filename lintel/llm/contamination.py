"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash collision probability equals Jaccard similarity, which is tiny between a short item and a
long document even if the document contains the whole item. Items are therefore partitioned by size
in powers of two, and each partition splits a document into consecutive windows of its upper size
bound. This turns the containment threshold into a collision rate that is independent of document
length and of where the item's shingles occur. Candidates are verified against the shingles of the
whole document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.batches import pieces, make_text_udf
from lintel.llm.frames import column, stored, sanitize_text
from lintel.llm.words import (
    TokenizedTexts,
    keep_categories,
    segment_ids,
    permute_hashes,
    concat_ranges,
)

_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ContainmentSettings:
    """Search settings. A match requires at least ``threshold`` of an item's distinct shingles.

    Words are case-insensitive runs of letters and digits. A text shorter than one shingle is
    treated as a single shingle, so such an item only matches a document with exactly the same
    words. The false negative probability for a match at the threshold is below ``miss_rate``.

    Each broadcast index covers about ``index_bytes`` of item text. Larger benchmarks are split
    into blocks of that size, each requiring its own pass over the documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    index_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("Threshold and miss rate must lie between 0 and 1")

    @property
    def hashes(self) -> int:
        """The MinHash signature length, with one LSH band per hash.

        An item's minimum-hash shingle is in the document with probability ``threshold``. Its window
        is at most twice the item's size, so it is also the window's minimum a third of the time.
        """
        return math.ceil(math.log(self.miss_rate) / math.log(1 - self.threshold / 3))


def _words(texts: Sequence[str]) -> TokenizedTexts:
    return TokenizedTexts.of(
        [text.casefold() for text in texts], keep_categories("LMN")
    )


class _SizePartition:
    """MinHash index of the items whose shingle count is in ``[window / 2, window)``."""

    def __init__(self, window: int, items: np.ndarray, signatures: np.ndarray) -> None:
        order = np.argsort(signatures, axis=None)
        self.window = window
        self._keys = signatures.ravel()[order]
        self._items = items[order // signatures.shape[1]]
        self._screen = np.zeros(
            2 ** max(_PREFILTER_BITS, len(order).bit_length() + 2), bool
        )
        self._screen[self._keys & (len(self._screen) - 1)] = True

    def collisions(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window, item) index pairs that collide, given one MinHash per window."""
        windows = np.flatnonzero(self._screen.take(minhashes & (len(self._screen) - 1)))
        starts = np.searchsorted(self._keys, minhashes[windows])
        counts = np.searchsorted(self._keys, minhashes[windows], "right") - starts
        return np.repeat(windows, counts), self._items[concat_ranges(starts, counts)]


class BenchmarkIndex:
    """Containment search index over one block of benchmark items."""

    def __init__(
        self, ids: Sequence, texts: Sequence[str], settings: ContainmentSettings
    ) -> None:
        self._ids, self._containment = ids, settings
        chunks = pieces(np.array([len(text) for text in texts]))
        shingle_sets = [
            _words(texts[chunk]).shingle_sets(settings.shingle_words)
            for chunk in chunks
        ]
        self._shingles, self._sizes = map(np.concatenate, zip(*shingle_sets))
        self._starts = np.cumsum(self._sizes) - self._sizes

        items = np.flatnonzero(self._sizes)
        permuted = permute_hashes(self._shingles, settings.hashes)
        signatures = np.stack(
            [np.minimum.reduceat(p, self._starts[items]) for p in permuted], 1
        )
        window_sizes = 2 ** np.frexp(self._sizes[items])[1]
        self._partitions = [
            _SizePartition(
                size, items[window_sizes == size], signatures[window_sizes == size]
            )
            for size in np.unique(window_sizes).tolist()
        ]

    def _candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) index pairs that collide, sorted by text."""
        # Each partition's windows are unions of the previous partition's, so their MinHashes can
        # be computed from the previous ones.
        layouts = []
        prev_starts = np.arange(len(shingles))
        for partition in self._partitions:
            windows = -(-counts // partition.window)
            text_indices = segment_ids(windows)
            starts = (np.cumsum(counts) - counts)[
                text_indices
            ] + partition.window * concat_ranges(0, windows)
            layouts.append(
                (partition, text_indices, np.searchsorted(prev_starts, starts))
            )
            prev_starts = starts
        pairs = [np.empty(0, np.int64)]
        for minhashes in permute_hashes(shingles, self._containment.hashes):
            for partition, text_indices, starts in layouts:
                minhashes = np.minimum.reduceat(minhashes, starts)
                windows, items = partition.collisions(minhashes)
                pairs.append(text_indices[windows] * len(self._ids) + items)
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._ids))

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the (item id, exact containment score) matches for each text."""
        shingles, counts = _words(texts).shingles(self._containment.shingle_words)
        offsets = np.r_[0, np.cumsum(counts)]
        text_indices, candidates = self._candidates(shingles, counts)
        unique_indices, group_starts = np.unique(text_indices, return_index=True)
        matches: list[list[tuple]] = [[] for _ in texts]
        for text_idx, items in zip(
            unique_indices, np.split(candidates, group_starts[1:])
        ):
            sizes = self._sizes[items]
            item_shingles = self._shingles[concat_ranges(self._starts[items], sizes)]
            in_text = np.isin(
                item_shingles, shingles[offsets[text_idx] : offsets[text_idx + 1]]
            )
            scores = np.bincount(segment_ids(sizes), in_text) / sizes
            is_match = scores >= self._containment.threshold
            matches[text_idx] = [
                (self._ids[i], score)
                for i, score in zip(items[is_match], scores[is_match])
            ]
        return matches


def _search_index(index: Broadcast, texts: Sequence[str]) -> list[list[tuple]]:
    return index.value.search(texts)


def _iter_search_udfs(
    items: DataFrame, settings: ContainmentSettings
) -> Iterator[Callable[[Column], Column]]:
    """Yield one UDF per benchmark block that maps a text column to its matches."""
    spark = items.sparkSession
    items = items.select("item_id", sanitize_text("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    # An item's signature uses as much index memory as a few hundred bytes of its text.
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + 8 * settings.hashes)
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / settings.index_bytes))
    for block in range(num_blocks):
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).collect()
        index = BenchmarkIndex(*zip(*rows or [(None, "")]), settings)
        search = partial(_search_index, spark.sparkContext.broadcast(index))
        yield make_text_udf(
            spark, search, f"array<struct<item_id: {id_type}, containment: double>>"
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a (key, ``item_id``, ``containment``) row for each item found in a document.

    ``items`` has the columns ``item_id`` and ``text``. Documents are read in full, with no shuffle.
    Null texts and texts without words never match, on either side. Null keys and item ids are
    preserved. Duplicate documents produce duplicate rows, while items are deduplicated. Other
    columns are not read. If either input is empty, the result is empty.
    """
    search_udfs = _iter_search_udfs(items, settings)
    match_dfs = (
        docs.select(column(key), F.inline(search_udf(sanitize_text(text_col))))
        for search_udf in search_udfs
    )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would match, preserving all columns.

    Each row is filtered on its own text, so null and empty texts are kept, and duplicate rows are
    either all kept or all dropped. An empty benchmark removes nothing.
    """
    for block, search_udf in enumerate(_iter_search_udfs(items, settings)):
        # Materialize between blocks: filters in one stage would need all indexes in memory at once.
        docs = stored(docs, "uncontaminated") if block else docs
        docs = docs.where(F.size(search_udf(sanitize_text(text_col))) == 0)
    return docs
