"""Gradient boosting loop. Multiple models are trained together and share each pass over the data."""

from __future__ import annotations

import math
import operator
import threading
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from lintel.boosting.binned import BinnedTable, cached_singly
from lintel.boosting.blocks import (
    RESIDUAL_BITS,
    Block,
    BlockTrainingState,
    HistogramRequest,
    Rows,
    SparseHistogram,
    advance,
    advance_bundled,
    begin,
    in_units,
    squared_errors,
    staged_squared_errors,
    sum_histograms,
)
from lintel.boosting.growth import GROWERS, TreeGrower
from lintel.boosting.memory import get_memory_budget, reserved
from lintel.boosting.settings import BoosterSettings
from lintel.boosting.trees import Ensemble, Tree
from lintel.sources.files import remove_checkpoint

CHECKPOINT_EVERY = 10
# Maximum size of the histograms returned by a single Spark job.
JOB_BYTES = 48 * 2**20
# Maximum combined size of all tasks' histograms that can be aggregated on a single node.
GATHERED_BYTES = 96 * 2**20

# NumPy releases the GIL on every small operation, so concurrent fits select splits faster
# when serialized than when contending for it.
_split_selection_lock = threading.Lock()


class FitSpec(NamedTuple):
    """Hyperparameters and training row filter for one model."""

    settings: BoosterSettings
    rows: Rows = Rows()

    def sample(self, tree_index: int) -> Rows:
        """Return the row subsample used to train the given tree."""
        if self.settings.row_share == 1:
            return self.rows._replace(share=1.0)
        seeds = [self.settings.seed, tree_index // self.settings.resample_every]
        sample_seed = int(np.random.SeedSequence(seeds).generate_state(1, np.uint64)[0])
        return self.rows._replace(share=self.settings.row_share, draw=sample_seed)


class _LabelScale(NamedTuple):
    """A fit's label mean and the fixed-point scale used to sum its residuals."""

    mean: float
    unit: float
    limit: float


def _compute_label_scales(
    table: BinnedTable, fits: Sequence[FitSpec]
) -> list[_LabelScale]:
    """Compute each fit's label mean and the finest fixed-point unit that avoids 64-bit overflow."""
    row_filters = [fit.rows._replace(folds=tuple(fit.rows.folds)) for fit in fits]
    # Deduplicate, since hyperparameter search candidates share a few training subsets.
    subsets = list(dict.fromkeys(row_filters))

    def compute_label_stats(block: Block) -> np.ndarray:
        labels = [block.labels[rows.mask(block)] for rows in subsets]
        return np.array(
            [(len(y), y.min(initial=np.inf), y.max(initial=-np.inf)) for y in labels]
        ).T

    def merge_stats(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.array([a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])])

    empty_stats = np.array([(0, np.inf, -np.inf)] * len(subsets)).T
    counts, mins, maxes = table.blocks.map(compute_label_stats).fold(
        empty_stats, merge_stats
    )
    if not counts.all():
        raise ValueError("A model has no labelled rows to learn from")
    limits = 2.0 ** np.minimum(RESIDUAL_BITS, 62 - np.ceil(np.log2(counts)))
    units = (
        2.0 ** np.ceil(np.log2(np.where(maxes > mins, maxes - mins, 1.0)) + 1) / limits
    )

    def sum_scaled_labels(block: Block) -> np.ndarray:
        offsets = (
            block.labels[rows.mask(block)] - y_min for rows, y_min in zip(subsets, mins)
        )
        scaled = map(in_units, offsets, units, limits)
        return np.array([values.sum() for values in scaled])

    means = mins + table.blocks.map(sum_scaled_labels).sum() * units / counts
    scales = dict(
        zip(subsets, map(_LabelScale, means.tolist(), units.tolist(), limits.tolist()))
    )
    return [scales[rows] for rows in row_filters]


class _ResidualCache:
    """Cached per-block training state, replaced after every tree.

    The state takes nine bytes per row per model and is zipped with the immutable blocks. Each
    version derives from the previous one, so lost partitions can be recomputed. Periodic
    checkpoints truncate the lineage, and each new checkpoint replaces the previous one.
    """

    def __init__(self, table: BinnedTable, codes: RDD, initial_state: RDD) -> None:
        self._table, self._codes = table, codes
        self._current = cached_singly(initial_state)
        self._with_codes = codes.zip(self._current)
        self._previous: RDD | None = None
        self._checkpoints: list[RDD] = []
        self._steps = 0

    def histograms(self, requests: Sequence[HistogramRequest]) -> list[np.ndarray]:
        """Compute one histogram per probe, in request order."""
        candidates, results = self._table.candidates, []
        for batch in _batch_requests(
            requests, max(1, JOB_BYTES // candidates.histogram_bytes)
        ):
            sums = self._with_codes.mapPartitions(
                partial(sum_histograms, batch, candidates.sizes)
            )
            counts_and_totals = self._added(
                sums, sum(len(request.probes) for request in batch)
            )
            results.extend(
                counts_and_totals.reshape(2, -1, candidates.starts[-1]).swapaxes(0, 1)
            )
        self._release(keep_checkpoints=1)
        return results

    def step(
        self, trees: Sequence[Sequence[Tree]], new_samples: Sequence[Rows] | None
    ) -> None:
        """Lazily apply new trees and any new samples; the next histogram job evaluates them."""
        if new_samples is None:
            sizes = self._table.candidates.sizes
            state = self._with_codes.map(partial(advance_bundled, trees, sizes))
        else:
            state = self._table.blocks.zip(self._current).map(
                partial(advance, trees, new_samples)
            )
        self._previous, self._current = self._current, cached_singly(state)
        self._with_codes = self._codes.zip(self._current)
        self._steps += 1
        if self._steps % CHECKPOINT_EVERY == 0:
            self._current.checkpoint()
            self._checkpoints.append(self._current)

    def close(self) -> None:
        """Unpersist the cached state and delete its checkpoints."""
        self._current.unpersist()
        self._release(keep_checkpoints=0)

    def _added(self, sums: RDD, probes: int) -> np.ndarray:
        """Sum the per-task histograms. Large ones are sliced so each task reduces one slice."""
        candidates = self._table.candidates
        num_partitions = sums.getNumPartitions()
        if num_partitions * probes * candidates.histogram_bytes <= GATHERED_BYTES:
            return self._table.total(sums).dense()
        slice_length = math.ceil(probes * candidates.starts[-1] / num_partitions)
        slices = sums.flatMap(lambda histogram: histogram.slices(slice_length))
        totals = slices.reduceByKey(operator.add, num_partitions)
        totals_by_slice = totals.mapValues(SparseHistogram.compacted).collectAsMap()
        return np.hstack([totals_by_slice[i].dense() for i in sorted(totals_by_slice)])

    def _release(self, keep_checkpoints: int) -> None:
        if self._previous is not None:
            self._previous.unpersist()
            self._previous = None
        while len(self._checkpoints) > keep_checkpoints:
            remove_checkpoint(self._table.spark, self._checkpoints.pop(0))


def _batch_requests(
    requests: Sequence[HistogramRequest], probes_per_job: int
) -> Iterator[list[HistogramRequest]]:
    """Split requests into batches of at most ``probes_per_job`` histograms, preserving order."""
    batch: list[HistogramRequest] = []
    for request in requests:
        for start in range(0, len(request.probes), probes_per_job):
            chunk = request._replace(
                probes=request.probes[start : start + probes_per_job]
            )
            if sum(len(item.probes) for item in (*batch, chunk)) > probes_per_job:
                yield batch
                batch = []
            batch.append(chunk)
    yield batch


def _grow_trees(
    residuals: _ResidualCache,
    growers: dict[int, TreeGrower],
    scales: Sequence[_LabelScale],
) -> dict[int, Tree]:
    """Grow one tree per model, with one pass over the data per level."""
    while requests := [
        HistogramRequest(i, scales[i].unit, scales[i].limit, *grower.request())
        for i, grower in growers.items()
        if not grower.is_finished
    ]:
        histograms = iter(residuals.histograms(requests))
        with _split_selection_lock:
            for request in requests:
                growers[request.model].receive(
                    [next(histograms) for _ in request.probes]
                )
    return {i: grower.tree() for i, grower in growers.items()}


def _estimate_histogram_bytes(table: BinnedTable, fits: Sequence[FitSpec]) -> int:
    """Estimate the peak histogram memory needed to grow trees for ``fits``."""
    return (
        sum(fit.settings.leaf_limit for fit in fits) * table.candidates.histogram_bytes
    )


def max_concurrent_fits(table: BinnedTable, fits: Sequence[FitSpec]) -> int:
    """Return how many copies of the largest fit the memory budget allows at once (minimum 1)."""
    max_fit_bytes = max(_estimate_histogram_bytes(table, [fit]) for fit in fits)
    return max(1, get_memory_budget(table.spark) // max_fit_bytes)


def boost(
    table: BinnedTable,
    fits: Sequence[FitSpec],
    resume: Sequence[Ensemble] | None = None,
) -> Iterator[list[Ensemble]]:
    """Train ``fits`` and yield all models after each boosting round.

    The trees depend only on the data and settings, not on partitioning or task order. Resuming
    from the models in ``resume`` therefore gives the same result as an uninterrupted run.
    """
    if any(fit.settings.max_bins != table.max_bins for fit in fits):
        raise ValueError(f"The table was binned for max_bins={table.max_bins}")
    scales = _compute_label_scales(table, fits)
    init_trees = [ensemble.trees for ensemble in resume] if resume else [()] * len(fits)
    models = [
        Ensemble(table.features, s.mean, list(trees))
        for s, trees in zip(scales, init_trees)
    ]

    def get_samples() -> list[Rows]:
        return [fit.sample(len(model.trees)) for fit, model in zip(fits, models)]

    def create_growers() -> dict[int, TreeGrower]:
        return {
            i: GROWERS[settings.growth](
                table.candidates, settings, scale.unit, len(model.trees)
            )
            for i, ((settings, _), scale, model) in enumerate(zip(fits, scales, models))
            if len(model.trees) < settings.trees
        }

    codes = table.bundled_for([fit.rows for fit in fits])
    residuals = _ResidualCache(
        table, codes, table.blocks.map(partial(begin, models, get_samples()))
    )
    try:
        while unfinished := [
            f for f, m in zip(fits, models) if len(m.trees) < f.settings.trees
        ]:
            with reserved(table.spark, _estimate_histogram_bytes(table, unfinished)):
                tree_by_model = _grow_trees(residuals, create_growers(), scales)
            new_trees = [
                [tree_by_model[i]] if i in tree_by_model else []
                for i in range(len(fits))
            ]
            previous_samples = get_samples()
            models = [
                m._replace(trees=m.trees + trees) for m, trees in zip(models, new_trees)
            ]
            residuals.step(
                new_trees, None if get_samples() == previous_samples else get_samples()
            )
            yield models
    finally:
        residuals.close()


def train(table: BinnedTable, fits: Sequence[FitSpec]) -> list[Ensemble]:
    """Train ``fits`` in batches sized to the memory budget and return the final models."""
    batches = batched(fits, max_concurrent_fits(table, fits))
    return [
        model
        for batch in batches
        for model in deque(boost(table, batch), maxlen=1).pop()
    ]


def compute_final_errors(
    table: BinnedTable, eval_pairs: Sequence[tuple[Ensemble, Rows]]
) -> list[tuple[int, float | None]]:
    """Compute the row count and RMSE for each (model, row subset) pair in a single pass."""
    sums = table.total(table.blocks.map(partial(squared_errors, eval_pairs)))
    return [
        (int(count), math.sqrt(sse / count) if count else None) for count, sse in sums
    ]


class StagedErrors(NamedTuple):
    """Row count of an evaluation set and a model's RMSE on it after 0, 1, 2, ... trees."""

    rows: int
    rmse: list[float | None]


def compute_staged_errors(
    table: BinnedTable, ensemble: Ensemble, eval_sets: Sequence[Rows]
) -> list[StagedErrors]:
    """Compute the RMSE after each tree for every evaluation set in a single pass."""
    sums = table.total(
        table.blocks.map(partial(staged_squared_errors, ensemble, eval_sets))
    )
    return [
        StagedErrors(
            int(count),
            [math.sqrt(sse / count) if count else None for sse in staged_sse],
        )
        for count, *staged_sse in sums
    ]
