"""Executor-side operations on blocks of binned rows. All aggregates are sums of bounded size."""

from __future__ import annotations

import gc
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lintel.boosting.bundles import bundles_of
from lintel.boosting.trees import (
    ColumnAccessor,
    Ensemble,
    Feature,
    Tree,
    get_code_dtype,
    make_column_accessor,
    encode,
    in_range,
)

# Binned rows are shuffled as serialized blocks, small enough to spread evenly across partitions.
SERIALIZED_BLOCK_SCHEMA = (
    "codes binary, labels binary, key_hashes binary, folds array<binary>"
)
_PARCEL_ROWS, _PARCELS_AT_ONCE = 1000, 300
# Blocks are split by fold if the folds average at least _FOLD_BLOCK_ROWS rows.
_BLOCK_ROWS, _FOLD_BLOCK_ROWS = 50_000, 10_000
# Histograms are accumulated in chunks small enough for temporary arrays to fit in the CPU cache.
_CHUNK_ROWS = 1024
# A chunk's count and its sum of residuals (each up to 2 ** RESIDUAL_BITS) fit in a single int64.
RESIDUAL_BITS = 40
_COUNT_BITS = _CHUNK_ROWS.bit_length()
# Merging after every addition would convert the running total to dense and back once per task.
_MAX_UNMERGED_COPIES = 16


class Block(NamedTuple):
    """A batch of binned rows: feature codes, labels, key hashes and fold ids."""

    codes: np.ndarray
    labels: np.ndarray
    key_hashes: np.ndarray
    folds: Mapping[str, np.ndarray]

    def take(self, rows: np.ndarray) -> Block:
        """Return the rows at the given indices, with the codes in column-major order."""
        folds = {name: column.take(rows) for name, column in self.folds.items()}
        codes = self.codes.T.take(rows, axis=1).T
        return Block(codes, self.labels.take(rows), self.key_hashes.take(rows), folds)


def pack_parcels(
    features: Sequence[Feature], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin batches of feature, label, key hash and fold columns into ``SERIALIZED_BLOCK_SCHEMA``."""

    def serialize(values: np.ndarray) -> list[bytes]:
        offsets = range(0, len(values), _PARCEL_ROWS)
        return [values[offset : offset + _PARCEL_ROWS].tobytes() for offset in offsets]

    for batch in filter(len, batches):
        feature_cols, other_cols = (
            batch.columns[: len(features)],
            batch.columns[len(features) :],
        )
        labels, key_hashes, *folds = (
            serialize(column.to_numpy()) for column in other_cols
        )
        folds_by_block = [[column[i] for column in folds] for i in range(len(labels))]
        yield pa.record_batch(
            {
                "codes": serialize(encode(features, feature_cols, len(batch))),
                "labels": labels,
                "key_hashes": key_hashes,
                "folds": pa.array(folds_by_block, pa.list_(pa.binary())),
            }
        )


def _split_into_blocks(rows: Block) -> Iterator[Block]:
    """Split rows into blocks, grouping large inputs by the first fold column for block skipping."""
    groups = [np.arange(len(rows.labels))]
    if rows.folds:
        fold_ids = next(iter(rows.folds.values()))
        folds = np.unique(fold_ids)
        if len(fold_ids) >= _FOLD_BLOCK_ROWS * len(folds):
            groups = [np.flatnonzero(fold_ids == fold) for fold in folds]
    for group in groups:
        yield from map(
            rows.take, np.array_split(group, math.ceil(len(group) / _BLOCK_ROWS))
        )


def unpack_parcels(
    features: Sequence[Feature], fold_names: Sequence[str], parcels: Iterable[tuple]
) -> Iterator[Block]:
    """Deserialize a partition's serialized blocks and combine them into training blocks."""

    def deserialize(buffers: Iterable[bytes], dtype: np.dtype | type) -> np.ndarray:
        return np.frombuffer(b"".join(buffers), dtype)

    for batch in batched(parcels, _PARCELS_AT_ONCE):
        codes, labels, key_hashes, folds = zip(*batch)
        merged_block = Block(
            np.asfortranarray(
                deserialize(codes, get_code_dtype(features)).reshape(-1, len(features))
            ),
            deserialize(labels, np.float64),
            deserialize(key_hashes, np.uint64),
            {
                name: deserialize(buffers, np.int16)
                for name, buffers in zip(fold_names, zip(*folds))
            },
        )
        yield from _split_into_blocks(merged_block)


def bundled_codes(sizes: tuple[int, ...], block: Block) -> np.ndarray:
    """Return a block's bundled feature codes, the only block data that histograms need."""
    return bundles_of(sizes).pack(block.codes)


def _splitmix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def checksum(block: Block) -> int:
    """Return the sum of the row hashes, covering every field used in training."""
    hashes = block.key_hashes
    for column in (block.labels.view(np.uint64), *block.folds.values(), *block.codes.T):
        hashes = _splitmix64(hashes + column.astype(np.uint64))
    return int(hashes.sum())


class Rows(NamedTuple):
    """A row subset: the ``folds`` of a fold ``column``, or all rows, sampled at rate ``share``.

    Sampling is deterministic and depends only on the row key and the 64-bit seed ``draw``.
    """

    column: str | None = None
    folds: Sequence[int] = ()
    share: float = 1.0
    draw: int = 0

    def mask(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the block's rows that belong to this subset."""
        selected = np.ones(len(block.labels), bool)
        if self.column is not None:
            selected &= np.isin(block.folds[self.column], self.folds, kind="sort")
        if self.share < 1:
            selected &= _splitmix64(block.key_hashes ^ self.draw) < int(
                self.share * 2**64
            )
        return selected

    def may_meet(self, block: Block) -> bool:
        """Return whether any row of the block matches this subset before sampling."""
        return bool(self._replace(share=1.0).mask(block).any())


def needed_codes(sizes: tuple[int, ...], rows: Rows, block: Block) -> np.ndarray:
    """Return ``bundled_codes``, or an empty array if the block contains none of ``rows``."""
    return bundled_codes(
        sizes, block if rows.may_meet(block) else block.take(np.arange(0))
    )


def in_units(values: np.ndarray, unit: float, limit: float) -> np.ndarray:
    """Quantize to clipped integer multiples of ``unit``, so sums are exact in any reduce order."""
    return np.maximum(np.minimum(np.rint(values / unit), limit), -limit).astype(
        np.int64
    )


class BlockTrainingState(NamedTuple):
    """A block's residuals and next-iteration sample mask for each model being trained.

    Both arrays are empty for a model with no training rows in the block.
    """

    residuals: Sequence[np.ndarray]
    taking_part: Sequence[np.ndarray]


def begin(
    ensembles: Sequence[Ensemble], samples: Sequence[Rows], block: Block
) -> BlockTrainingState:
    """Initialize a block's training state from the current ensembles."""
    residuals = [
        block.labels - ensemble.base if sample.may_meet(block) else np.empty(0)
        for ensemble, sample in zip(ensembles, samples)
    ]
    initial_state = BlockTrainingState(residuals, [])
    return advance(
        [ensemble.trees for ensemble in ensembles], samples, (block, initial_state)
    )


def _update_residuals(
    block_state: BlockTrainingState,
    new_trees: Sequence[Sequence[Tree]],
    columns: ColumnAccessor,
) -> list[np.ndarray]:
    """Return each model's residuals after subtracting the predictions of its new trees."""
    residuals = list(block_state.residuals)
    for model_idx, trees in enumerate(new_trees):
        if num_rows := len(residuals[model_idx]):
            for tree in trees:
                residuals[model_idx] = residuals[model_idx] - tree.leaf_values(
                    columns, num_rows
                )
    return residuals


def advance(
    new_trees: Sequence[Sequence[Tree]],
    samples: Sequence[Rows],
    state: tuple[Block, BlockTrainingState],
) -> BlockTrainingState:
    """Return a block's residuals and sample masks after applying each model's new trees."""
    block, block_state = state
    residuals = _update_residuals(
        block_state, new_trees, make_column_accessor(block.codes)
    )
    empty_mask = np.empty(0, bool)
    masks = [
        sample.mask(block) if len(r) else empty_mask
        for sample, r in zip(samples, residuals)
    ]
    return BlockTrainingState(residuals, masks)


def advance_bundled(
    new_trees: Sequence[Sequence[Tree]],
    sizes: tuple[int, ...],
    state: tuple[np.ndarray, BlockTrainingState],
) -> BlockTrainingState:
    """Like ``advance``, but use only ``bundled_codes``. Valid while sample masks are unchanged."""
    packed, block_state = state
    columns = bundles_of(sizes).columns(packed)
    return block_state._replace(
        residuals=_update_residuals(block_state, new_trees, columns)
    )


class NodeFilter(NamedTuple):
    """Selects the rows of a ``leaf``, optionally on one side of a split (feature, low, high)."""

    leaf: int
    split: tuple[int, int, int] | None = None
    right: bool = False

    def select(self, columns: ColumnAccessor, leaf_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the leaf's rows that match this filter."""
        if self.split is None:
            return leaf_mask
        right_mask = leaf_mask & in_range(columns, *self.split)
        return right_mask if self.right else leaf_mask ^ right_mask


class HistogramRequest(NamedTuple):
    """A request for one histogram per node filter on a model's partially grown ``tree``."""

    model: int
    unit: float
    limit: float
    tree: Tree
    probes: Sequence[NodeFilter]


@dataclass(frozen=True)
class SparseHistogram:
    """Row counts and residual sums for the non-empty bins of a flat histogram of ``size`` bins.

    Deep in a tree, a task populates few of a node's bins, and transferring the zeros would cost
    more than the aggregation. The histogram is the sum of its ``parts``: (indices, counts, totals).
    """

    size: int
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, counts: np.ndarray, totals: np.ndarray) -> SparseHistogram:
        """Build a sparse histogram from flat, dense arrays of counts and totals."""
        indices = np.flatnonzero(counts != 0)
        downcast = (
            a.astype(np.min_scalar_type(a.max(initial=0)))
            for a in (indices, counts[indices])
        )
        return cls(len(counts), [(*downcast, totals[indices])])

    def dense(self) -> np.ndarray:
        """Return the counts and totals as a dense array of shape ``(2, size)``."""
        sums = np.zeros((2, self.size), np.int64)
        for indices, *values in self.parts:
            # Indices are unique within a part, and ``add.at`` is 10x slower on unpickled arrays.
            indices = indices.astype(np.intp)
            for target, increments in zip(sums, values):
                target[indices] += increments.astype(np.int64, copy=False)
        return sums

    def slices(self, length: int) -> Iterator[tuple[int, SparseHistogram]]:
        """Yield (slice index, histogram) pairs for consecutive slices of ``length`` bins."""
        for slice_idx, start in enumerate(range(0, self.size, length)):
            size, parts = min(length, self.size - start), []
            for indices, counts, totals in self.parts:
                span = slice(
                    bisect_left(indices, start), bisect_left(indices, start + size)
                )
                if span.start < span.stop:
                    parts.append((indices[span] - start, counts[span], totals[span]))
            yield slice_idx, SparseHistogram(size, parts)

    def compacted(self, max_copies: int = 1) -> SparseHistogram:
        """Return this histogram, merging its parts if they exceed ``max_copies * size`` entries."""
        is_compact = (
            sum(len(indices) for indices, _, _ in self.parts) <= max_copies * self.size
        )
        return self if is_compact else SparseHistogram.of(*self.dense())

    def __add__(self, other: SparseHistogram) -> SparseHistogram:
        return SparseHistogram(self.size, self.parts + other.parts).compacted(
            _MAX_UNMERGED_COPIES
        )


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so garbage collection after each task skips imported modules."""
    gc.freeze()


def add_piece(
    counts: np.ndarray, totals: np.ndarray, places: np.ndarray, residuals: np.ndarray
) -> None:
    """Accumulate a chunk's row counts and residuals in place at the bin indices in ``places``."""
    num_features = places.shape[1]
    places = places.ravel().astype(np.intp)
    if len(places) < len(counts):
        np.add.at(counts, places, 1)
        np.add.at(totals, places, residuals.repeat(num_features))
    else:
        # Bit-pack counts and totals to use one scatter-add, at the cost of unpacking every bin.
        packed_sums = np.zeros_like(counts)
        np.add.at(
            packed_sums, places, ((residuals << _COUNT_BITS) + 1).repeat(num_features)
        )
        counts += packed_sums & (2**_COUNT_BITS - 1)
        totals += packed_sums >> _COUNT_BITS


def _iter_filtered_rows(
    tree: Tree,
    indexed_filters: Iterable[tuple[NodeFilter, int]],
    columns: ColumnAccessor,
    sample_mask: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (filter index, row indices) for each node filter whose leaf is non-empty."""
    filters_by_leaf = defaultdict(list)
    for node_filter, filter_idx in indexed_filters:
        filters_by_leaf[node_filter.leaf].append((node_filter, filter_idx))
    for leaf, leaf_mask in tree.sort_rows(columns, sample_mask):
        for node_filter, filter_idx in filters_by_leaf[leaf]:
            yield filter_idx, np.flatnonzero(node_filter.select(columns, leaf_mask))


def sum_histograms(
    requests: Sequence[HistogramRequest],
    sizes: tuple[int, ...],
    partition: Iterable[tuple[np.ndarray, BlockTrainingState]],
) -> Iterator[SparseHistogram]:
    """Aggregate a partition's row counts and residual sums by node filter, feature and code.

    The partition contains ``bundled_codes``. For each filter, feature f has ``sizes[f]`` bins.
    """
    _freeze_gc()
    bundles = bundles_of(sizes)
    index_dtype = np.min_scalar_type(bundles.starts[-1])
    offsets = np.tile(bundles.starts[:-1].astype(index_dtype), (_CHUNK_ROWS, 1))
    shape = sum(len(request.probes) for request in requests), bundles.starts[-1]
    counts = np.zeros(shape, np.int64)
    totals = np.zeros(shape, np.int64)
    for packed, block_state in partition:
        columns = bundles.columns(packed)
        filter_indices = count()
        for model_idx, unit, limit, tree, filters in requests:
            indexed_filters = zip(filters, filter_indices)
            for i, rows in _iter_filtered_rows(
                tree, indexed_filters, columns, block_state.taking_part[model_idx]
            ):
                residuals = in_units(
                    block_state.residuals[model_idx].take(rows), unit, limit
                )
                codes = (
                    packed if len(rows) == len(packed) else packed.take(rows, axis=0)
                )
                for start in range(0, len(rows), _CHUNK_ROWS):
                    chunk = slice(start, start + _CHUNK_ROWS)
                    bin_indices = codes[chunk] + offsets[: len(rows) - start]
                    add_piece(counts[i], totals[i], bin_indices, residuals[chunk])
    counts = bundles.by_feature(counts)
    totals = bundles.by_feature(totals)
    yield SparseHistogram.of(counts.ravel(), totals.ravel())


def staged_squared_errors(
    ensemble: Ensemble, sets: Sequence[Rows], block: Block
) -> np.ndarray:
    """Return each subset's row count, then its sum of squared errors after 0, 1, 2, ... trees."""
    masks = np.array([subset.mask(block) for subset in sets], float)
    residuals = block.labels - ensemble.base
    sums = [masks.sum(axis=1), masks @ residuals**2]
    for tree in ensemble.trees:
        residuals = residuals - tree.predict(block.codes)
        sums.append(masks @ residuals**2)
    return np.array(sums).T


def squared_errors(checks: Sequence[tuple[Ensemble, Rows]], block: Block) -> np.ndarray:
    """Return the row count and sum of squared errors for each (model, row subset) pair."""
    sums = []
    for ensemble, subset in checks:
        mask = subset.mask(block)
        if not mask.any():
            sums.append((0, 0.0))
            continue
        eval_block = block if mask.all() else block.take(np.flatnonzero(mask))
        residuals = eval_block.labels - ensemble.predict_codes(eval_block.codes)
        sums.append((len(residuals), residuals @ residuals))
    return np.array(sums)


def leaf_counts(trees: Sequence[Tree], rows: Rows, block: Block) -> np.ndarray:
    """Count the selected rows in each leaf, indexed by tree and node."""
    counts = np.zeros((len(trees), max(len(tree.branches) for tree in trees)), np.int64)
    mask = rows.mask(block)
    for tree_idx, tree in enumerate(trees):
        for leaf, leaf_mask in tree.sort_rows(make_column_accessor(block.codes), mask):
            counts[tree_idx, leaf] = np.count_nonzero(leaf_mask)
    return counts
