"""Binned features and the trees over them, as tasks use them on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ColumnAccessor = Callable[[int], np.ndarray]
"""Gives all rows' codes of a feature."""


class Feature(NamedTuple):
    """How a column's values become small integer codes.

    A number gets the index of the first of ``edges`` that it does not exceed. Text gets its index
    in ``levels``. The last code is for gaps and unknown levels.
    """

    name: str
    edges: Sequence[float] | None = None
    levels: Sequence[str] | None = None

    @property
    def gap_code(self) -> int:
        """The code of a missing value, which is also the greatest code."""
        return len(self.edges) + 1 if self.levels is None else len(self.levels)

    def encode(self, values: pa.Array) -> np.ndarray:
        """The code of each value."""
        if self.levels is not None:
            found = pc.index_in(values, value_set=pa.array(self.levels, values.type))
            return found.fill_null(self.gap_code).to_numpy()
        numbers = values.to_numpy(zero_copy_only=False)
        return np.where(
            np.isfinite(numbers), np.searchsorted(self.edges, numbers), self.gap_code
        )


def get_code_dtype(features: Sequence[Feature]) -> np.dtype:
    """The narrowest type that holds the codes of all features."""
    return np.min_scalar_type(
        max((feature.gap_code for feature in features), default=0)
    )


def encode(
    features: Sequence[Feature], columns: Sequence[pa.Array], rows: int
) -> np.ndarray:
    """The rows-by-features matrix of codes, from one column of values per feature."""
    codes = np.empty((rows, len(features)), get_code_dtype(features), order="F")
    for no, (feature, column) in enumerate(zip(features, columns, strict=True)):
        codes[:, no] = feature.encode(column)
    return codes


def make_column_accessor(codes: np.ndarray) -> ColumnAccessor:
    """The columns of a rows-by-features matrix, which is best stored column by column."""
    return lambda feature: codes[:, feature]


def in_range(columns: ColumnAccessor, feature: int, low: int, high: int) -> np.ndarray:
    """Whether each row's code of a feature is from ``low`` to ``high``."""
    # Codes are unsigned, so those below ``low`` wrap around and fail the comparison.
    return columns(feature) - low <= high - low


class Branch(NamedTuple):
    """Rows whose code of ``feature`` is from ``low`` to ``high`` go to node ``left + 1``."""

    feature: int
    low: int
    high: int
    left: int


class Tree(NamedTuple):
    """Nodes by number, the root first: each one's branch (``None`` at a leaf) and value."""

    branches: Sequence[Branch | None]
    values: Sequence[float]

    @property
    def leaves(self) -> int:
        """The number of leaves."""
        return (len(self.branches) + 1) // 2

    def sort_rows(
        self, columns: ColumnAccessor, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that any of ``rows`` reaches, with those rows.

        Sets of rows are masks, since comparing a whole column is faster than picking from it.
        """
        # All nodes of a symmetric tree's level ask the same question.
        pending, goes_right = [(0, rows)], {}
        while pending:
            node, rows = pending.pop()
            if not np.count_nonzero(rows):
                continue
            if self.branches[node] is None:
                yield node, rows
                continue
            split = self.branches[node][:3]
            left = self.branches[node].left
            if split not in goes_right:
                goes_right[split] = in_range(columns, *split)
            right = rows & goes_right[split]
            pending += [(left, rows ^ right), (left + 1, right)]

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """The value of each row's leaf."""
        return self.leaf_values(make_column_accessor(codes), len(codes))

    def leaf_values(self, columns: ColumnAccessor, rows: int) -> np.ndarray:
        """``predict`` for ``rows`` rows that are given column by column.

        From the leaves up, each branch picks between the leaf numbers that its children offer.
        That takes half as many operations as sorting the rows from the root down.
        """
        number = np.min_scalar_type(len(self.branches)).type
        pending = [0]
        order = []
        while pending:
            order.append(node := pending.pop())
            if branch := self.branches[node]:
                pending += [branch.left, branch.left + 1]
        offers = []
        for node in reversed(order):
            if branch := self.branches[node]:
                right, left = offers.pop(), offers.pop()
                offer = in_range(columns, *branch[:3]).view(np.uint8) * (left ^ right)
                offer ^= left
                offers.append(offer)
            else:
                offers.append(number(node))
        return np.array(self.values, float).take(np.broadcast_to(offers.pop(), rows))


class Ensemble(NamedTuple):
    """A trained model: a prediction is ``base`` plus one leaf value of every tree."""

    features: Sequence[Feature]
    base: float
    trees: list[Tree]

    def predict(self, columns: Sequence[pa.Array], rows: int) -> np.ndarray:
        """The prediction for each row, from one column of values per feature."""
        return self.predict_codes(encode(self.features, columns, rows))

    def predict_codes(self, codes: np.ndarray) -> np.ndarray:
        """The prediction for each row of a matrix of codes."""
        codes, predictions = np.asfortranarray(codes), np.full(len(codes), self.base)
        for tree in self.trees:
            predictions += tree.predict(codes)
        return predictions

    @classmethod
    def from_dict(cls, stored: Mapping[str, Any]) -> Ensemble:
        """The ensemble whose ``_asdict`` went through JSON."""
        trees = [
            Tree([branch and Branch(*branch) for branch in branches], values)
            for branches, values in stored["trees"]
        ]
        return cls(
            [Feature(*feature) for feature in stored["features"]], stored["base"], trees
        )
