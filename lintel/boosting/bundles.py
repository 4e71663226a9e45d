"""Bundle low-cardinality features into one byte, so a single histogram update covers them all."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from lintel.boosting.trees import ColumnAccessor

_MAX_BUNDLE_CODES = 255


class _BundlePosition(NamedTuple):
    """A feature's digit in a mixed-radix ``bundle`` code: place value ``stride``, base ``size``."""

    bundle: int
    stride: int
    size: int

    def of(self, codes: np.ndarray) -> np.ndarray:
        # In NumPy, division by a constant is many times faster than modulo.
        shifted = codes // self.stride
        return shifted - shifted // self.size * self.size


class FeatureBundles:
    """Losslessly packs features with cardinalities ``sizes`` into fewer columns.

    In a bundled histogram, bundle b occupies the bins ``starts[b]:starts[b + 1]``.
    """

    def __init__(self, sizes: Sequence[int]) -> None:
        self._sizes: list[int] = []
        positions = {}
        for feature, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
            eligible = (
                i
                for i, used in enumerate(self._sizes)
                if used * size <= _MAX_BUNDLE_CODES
            )
            bundle = next(eligible, len(self._sizes))
            if bundle == len(self._sizes):
                self._sizes.append(1)
            positions[feature] = _BundlePosition(bundle, self._sizes[bundle], size)
            self._sizes[bundle] *= size
        self._digits = [positions[feature] for feature in range(len(sizes))]
        self.starts = np.cumsum([0, *self._sizes])

        # Map each bin of the per-feature histogram to the bundled bins that sum to it.
        sources, lengths = [], []
        for bundle, stride, size in self._digits:
            bin_indices = np.arange(self.starts[bundle], self.starts[bundle + 1])
            sources.append(bin_indices.reshape(-1, size, stride).swapaxes(0, 1).ravel())
            lengths.append(np.full(size, len(bin_indices) // size))
        sources = np.concatenate(sources)
        lengths = np.concatenate(lengths)
        self._first_sources = sources[np.cumsum(lengths) - lengths]
        self._shared = np.flatnonzero(lengths > 1)
        self._shared_sources = sources[np.repeat(lengths > 1, lengths)]
        self._shared_starts = np.cumsum(lengths[self._shared]) - lengths[self._shared]

    def pack(self, codes: np.ndarray) -> np.ndarray:
        """Pack a (rows, features) code matrix into a (rows, bundles) matrix."""
        packed = np.zeros((len(self._sizes), len(codes)), codes.dtype)
        for position, column in zip(self._digits, codes.T):
            packed[position.bundle] += column * position.stride
        return np.ascontiguousarray(packed.T)

    def columns(self, packed: np.ndarray) -> ColumnAccessor:
        """Return an accessor that lazily unpacks and caches each feature's codes."""

        @cache
        def get_column(feature: int) -> np.ndarray:
            position = self._digits[feature]
            codes = np.ascontiguousarray(packed[:, position.bundle])
            return (
                codes
                if position.size == self._sizes[position.bundle]
                else position.of(codes)
            )

        return get_column

    def by_feature(self, bundled_sums: np.ndarray) -> np.ndarray:
        """Convert each row from a bundled histogram to a per-feature histogram."""
        sums = bundled_sums.take(self._first_sources, axis=1)
        for out, row in zip(sums, bundled_sums):
            out[self._shared] = np.add.reduceat(
                row.take(self._shared_sources), self._shared_starts
            )
        return sums


@lru_cache(maxsize=4)
def bundles_of(sizes: tuple[int, ...]) -> FeatureBundles:
    """Return ``FeatureBundles`` cached per worker, so a fit's jobs only need to send the sizes."""
    return FeatureBundles(sizes)
