"""Per-partition pairwise moments of Arrow batches, used to build a correlation matrix."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MOMENTS_SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# Recompute a column pair separately if centring its sum of squares loses more than four
# significant digits to floating-point cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class _Moments(NamedTuple):
    """Pairwise moments stored as square matrices.

    Entry [a, b] describes column a over the rows where both a and b are non-missing.
    """

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def merge(self, other: _Moments) -> _Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        counts = self.rows + other.rows
        weight = other.rows / np.maximum(counts, 1)
        delta = other.means - self.means
        return _Moments(
            counts,
            self.means + delta * weight,
            self.squares + other.squares + self.rows * weight * delta * delta,
            self.products + other.products + self.rows * weight * delta * delta.T,
        )


def _compute_moments(values: np.ndarray) -> tuple[_Moments, np.ndarray]:
    """Return pairwise moments and a mask of the pairs that lost precision to cancellation.

    ``values`` has shape (columns, rows). Each column is shifted by one of its own values, so a
    constant column has a sum of squares of exactly zero.
    """
    is_finite = np.isfinite(values)
    shift = np.nan_to_num(
        np.take_along_axis(values, is_finite.argmax(axis=1)[:, None], axis=1)
    )
    shifted = np.where(is_finite, values - shift, 0.0)
    weights = is_finite.astype(float)
    counts, sums, raw_squares = (
        term @ weights.T for term in (weights, shifted, shifted * shifted)
    )
    offsets = sums / np.maximum(counts, 1)
    squares = raw_squares - sums * offsets
    moments = _Moments(
        counts,
        (shift + offsets) * (counts > 0),
        squares,
        shifted @ shifted.T - sums * offsets.T,
    )
    return moments, squares < _CANCELLATION_THRESHOLD * raw_squares


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    moments, is_imprecise = _compute_moments(values)
    for a, b in np.argwhere(np.triu(is_imprecise | is_imprecise.T, 1)):
        pair = values[[a, b]]
        pair_moments, _ = _compute_moments(pair[:, np.isfinite(pair).all(axis=0)])
        for matrix, pair_matrix in zip(moments, pair_moments):
            matrix[a, b], matrix[b, a] = pair_matrix[0, 1], pair_matrix[1, 0]
    return moments


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's batches of double columns to one row per column pair with a <= b."""
    total = None
    for batch in filter(len, batches):
        moments = _batch_moments(batch)
        total = moments if total is None else total.merge(moments)
    if total is not None:
        a, b = np.triu_indices(len(total.rows))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": total.rows[a, b].astype(np.int64),
                "mean_a": total.means[a, b],
                "mean_b": total.means[b, a],
                "squares_a": total.squares[a, b],
                "squares_b": total.squares[b, a],
                "products": total.products[a, b],
            }
        )
