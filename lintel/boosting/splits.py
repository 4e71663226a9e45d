"""Candidate split generation and gain computation for binned features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from lintel.boosting.settings import BoosterSettings
from lintel.boosting.trees import Feature

# Gains below this fraction of the parent node's score are treated as floating-point noise.
_EPSILON = 1e-12


class ResidualStats(NamedTuple):
    """Row count and residual sum, with the sum in the fit's fixed-point units."""

    rows: int
    residual: int


class FeatureSplits(NamedTuple):
    """A feature and its candidate splits, each a range of bin codes routed to the right child."""

    feature: Feature
    ranges: Sequence[tuple[int, int]]


def build_numeric_splits(
    name: str, bins: pd.DataFrame, total_rows: int
) -> FeatureSplits:
    """Build candidate splits with thresholds at the midpoints between adjacent bins.

    ``total_rows`` includes rows with missing values. If there are any, they are tried on each side
    of a split and on their own. Otherwise, missing values at prediction time go to the larger side.
    """
    lower = bins.high.to_numpy()[:-1]
    upper = bins.low.to_numpy()[1:]
    midpoints = lower / 2 + upper / 2
    feature = Feature(
        name, edges=np.where(midpoints < upper, midpoints, lower).tolist()
    )
    null_bin = feature.gap_code
    non_null_rows = bins.rows.sum()
    ranges = []
    for low, left_rows in enumerate(bins.rows.cumsum()[:-1], start=1):
        high, alt_high = (
            (null_bin - 1, null_bin)
            if 2 * left_rows >= non_null_rows
            else (null_bin, null_bin - 1)
        )
        ranges += (
            [(low, high), (low, alt_high)]
            if non_null_rows < total_rows
            else [(low, high)]
        )
    return FeatureSplits(feature, [*ranges, (null_bin, null_bin)])


def build_indicator_splits(name: str, levels: Sequence[str]) -> FeatureSplits:
    """Build one-vs-rest category splits, equivalent to one-hot encoding with one code per row."""
    return FeatureSplits(
        Feature(name, levels=list(levels)), [(i, i) for i in range(len(levels))]
    )


class SplitCandidates:
    """All candidate splits, indexed in tie-breaking order."""

    def __init__(self, feature_splits: Sequence[FeatureSplits]) -> None:
        self.features = [splits.feature for splits in feature_splits]
        self.sizes = tuple(feature.gap_code + 1 for feature in self.features)
        self.starts = np.cumsum([0, *self.sizes])
        self.splits = [
            (i, low, high)
            for i, (_, ranges) in enumerate(feature_splits)
            for low, high in ranges
        ]
        feature_ids, low, high = np.array(self.splits, np.intp).reshape(-1, 3).T
        self._first, self._last = (
            self.starts[feature_ids] + low,
            self.starts[feature_ids] + high,
        )

        # Feature sampling treats each numeric column and each one-hot indicator as one feature.
        is_indicator = np.array([f.levels is not None for f in self.features])[
            feature_ids
        ]
        sampling_keys = np.where(is_indicator, self._first, self.starts[feature_ids])
        self._draws, self._draw_of = np.unique(sampling_keys, return_inverse=True)

    @property
    def histogram_bytes(self) -> int:
        """Size of one node's histogram in bytes."""
        return 16 * int(self.starts[-1])

    def draw(self, fraction: float, rng: np.random.Generator) -> np.ndarray:
        """Sample a ``fraction`` of the features and return the indices of their splits."""
        num_features = len(self._draws)
        is_sampled = rng.permutation(num_features) < max(
            1, round(fraction * num_features)
        )
        return np.flatnonzero(is_sampled[self._draw_of])

    def leaders(
        self, split_ids: np.ndarray, gains: np.ndarray, top_k: int
    ) -> list[int]:
        """Return the best split for each of the ``top_k`` features, by descending gain.

        Only splits with more than half the maximum gain are considered.
        """
        eligible = np.flatnonzero(gains > gains.max() / 2)
        ranked = split_ids[eligible[np.argsort(-gains[eligible], kind="stable")]]
        _, first_indices = np.unique(self._draw_of[ranked], return_index=True)
        return ranked[np.sort(first_indices)[:top_k]].tolist()

    def totals(self, histogram: np.ndarray) -> ResidualStats:
        """Return the total row count and residual sum of a histogram."""
        return ResidualStats(*histogram[:, : self.starts[1]].sum(axis=1).tolist())

    def sides(
        self, histogram: np.ndarray, stats: ResidualStats, split_id: int
    ) -> tuple[ResidualStats, ResidualStats]:
        """Return the residual statistics of a split's left and right children."""
        start, stop = self.bounds(split_id)
        right = ResidualStats(*histogram[:, start:stop].sum(axis=1).tolist())
        return (
            ResidualStats(stats.rows - right.rows, stats.residual - right.residual),
            right,
        )

    def bounds(self, split_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, stop)`` histogram indices of each split's right child."""
        return self._first[split_ids], self._last[split_ids] + 1


class Objective:
    """Computes leaf values and split gains for squared-error loss with L1 and L2 regularization."""

    def __init__(self, settings: BoosterSettings, unit: float) -> None:
        self._l1 = settings.l1 / unit
        self._l2 = settings.l2
        self._step = settings.learning_rate * unit
        self._least_rows = settings.min_leaf_rows

    def leaf_value(self, stats: ResidualStats) -> float:
        """Return a leaf's contribution to the prediction, given its residual statistics."""
        return self._step * self._shrunk(stats) / (max(stats.rows, 1) + self._l2)

    def gains(
        self,
        histogram: np.ndarray,
        stats: ResidualStats,
        bounds: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return each split's gain, or zero if a child would be smaller than ``min_leaf_rows``."""
        starts, stops = bounds
        prefix_sums = np.cumulative_sum(histogram, axis=1, include_initial=True)
        right_rows = prefix_sums[0].take(stops) - prefix_sums[0].take(starts)
        smaller_child_rows = np.minimum(right_rows, stats.rows - right_rows)
        valid = np.flatnonzero(smaller_child_rows >= self._least_rows)

        right_rows = right_rows.take(valid).astype(float)
        right_sum = prefix_sums[1].take(stops.take(valid)) - prefix_sums[1].take(
            starts.take(valid)
        )
        child_scores = self._score(right_rows, right_sum)
        child_scores += self._score(stats.rows - right_rows, stats.residual - right_sum)
        parent_score = self._shrunk(stats) ** 2 / (stats.rows + self._l2)
        gains = np.zeros(len(starts))
        gains[valid] = np.maximum(child_scores - (1 + _EPSILON) * parent_score, 0)
        return gains

    def _shrunk(self, stats: ResidualStats) -> float:
        return math.copysign(max(abs(stats.residual) - self._l1, 0.0), stats.residual)

    def _score(self, row_counts: np.ndarray, residual_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.maximum(
            np.abs(residual_sums.astype(float)) - self._l1, 0.0
        )
        return soft_thresholded * soft_thresholded / (row_counts + self._l2)
