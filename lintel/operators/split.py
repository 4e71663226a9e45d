"""Exact-size holdout sets and folds that are independent of partitioning and row order.

There is no global sort or ranking. Only the few boundary rows between splits are looked up; each
row is then assigned to a split by comparing it with those boundaries. Keys must be unique.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from lintel.functions.sql import literal, quote
from lintel.functions.values import shuffle_sort_key
from lintel.operators.columns import NUMBER, SchemaError, columns_of_kind, with_columns
from lintel.operators.quantiles import RankedValue, order_statistics

SUBSET = "subset"
SEARCH_FOLD = "search_fold"
FINAL_FOLD = "final_fold"
FIT, HOLDOUT = "fit", "holdout"


class _SplitPoints(NamedTuple):
    """A row ordering, by ``position`` and then key, and the ranks at which new splits start."""

    position: str
    starts: Callable[[int], Sequence[int]]


def _boundary_conditions(
    df: DataFrame, key: str, orderings: Mapping[str, _SplitPoints]
) -> dict[str, list[str]]:
    """For each ordering, build one SQL predicate per split boundary, true for rows at or past it."""
    positions_df = df.selectExpr(
        f"{quote(key)} AS _key",
        *(f"double({points.position}) AS {name}" for name, points in orderings.items()),
    )

    def find_boundary_key(name: str, boundary: RankedValue) -> str:
        """Return the tie-breaking key, as a SQL literal, for a boundary among tied positions."""
        tied_df = positions_df.where(f"{name} = {literal(boundary.value)}").orderBy(
            "_key"
        )
        return literal(tied_df.offset(boundary.equal_before).first()["_key"])

    def build_condition(name: str, boundary: RankedValue) -> str:
        position = f"double({orderings[name].position})"
        value = literal(boundary.value)
        if not boundary.equal_before:
            return f"({position} >= {value})"
        tie_breaker = f"{quote(key)} >= {find_boundary_key(name, boundary)}"
        return f"({position} > {value} OR {position} = {value} AND {tie_breaker})"

    stats = order_statistics(
        positions_df, {name: points.starts for name, points in orderings.items()}
    )
    return {
        name: [build_condition(name, boundary) for boundary in stats[name].at.values()]
        for name in orderings
    }


def _fold_expr(boundaries: Sequence[str]) -> str:
    """Build the fold index expression, which counts the boundaries a row is at or past."""
    return " + ".join(["0", *(f"int({condition})" for condition in boundaries)])


def _is_fit(boundaries: Sequence[str]) -> str:
    """Build a predicate for rows after the holdout, which comes first in the shuffled order."""
    return boundaries[0] if boundaries else "false"


def _subset_expr(boundaries: Sequence[str]) -> str:
    return f"IF({_is_fit(boundaries)}, '{FIT}', '{HOLDOUT}')"


def fold_starts(num_rows: int, num_folds: int) -> list[int]:
    """Return the offsets of folds 1, 2, ...; the first ``num_rows % num_folds`` folds get an extra row."""
    fold_size, remainder = divmod(num_rows, num_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)]


@dataclass(frozen=True)
class Split:
    """Configuration for splitting labelled rows for tuning and evaluation.

    In a seeded random order, the first ``holdout_share`` of the rows, rounded up, are held out, and
    the rest are divided into search folds. Final folds divide all rows in key order.
    """

    holdout_share: float = 0.2
    folds: int = 5
    seed: int = 2020

    def __post_init__(self) -> None:
        if not 0 < self.holdout_share < 1 or self.folds < 2:
            raise ValueError(
                "A split needs a holdout share between 0 and 1 and at least two folds"
            )

    def holdout_rows(self, num_rows: int) -> int:
        """Return the holdout size for a table of ``num_rows`` rows."""
        return math.ceil(num_rows * Fraction(str(self.holdout_share)))

    def columns(self, df: DataFrame, key: str) -> dict[str, str]:
        """Build the ``subset``, ``final_fold`` and ``search_fold`` SQL expressions for ``df``.

        They reference only the key, so they are valid for any table derived from these rows.
        """
        if not columns_of_kind(df, NUMBER, [key]):
            raise SchemaError(
                f"Folds in key order need a numeric key, which {key} is not"
            )

        def get_shuffled_offsets(num_rows: int) -> list[int]:
            holdout_size = self.holdout_rows(num_rows)
            return [
                holdout_size,
                *(
                    holdout_size + start
                    for start in fold_starts(num_rows - holdout_size, self.folds)
                ),
            ]

        orderings = {
            "shuffled": _SplitPoints(
                shuffle_sort_key(quote(key), self.seed), get_shuffled_offsets
            ),
            "by_key": _SplitPoints(
                quote(key), lambda num_rows: fold_starts(num_rows, self.folds)
            ),
        }
        shuffled_boundaries, key_boundaries = _boundary_conditions(
            df, key, orderings
        ).values()
        return {
            SUBSET: _subset_expr(shuffled_boundaries),
            FINAL_FOLD: _fold_expr(key_boundaries),
            SEARCH_FOLD: f"IF({_is_fit(shuffled_boundaries)}, {_fold_expr(shuffled_boundaries[1:])}, NULL)",
        }


def holdout_split(df: DataFrame, key: str, split: Split = Split()) -> DataFrame:
    """Add a ``subset`` column that marks each row as 'holdout' or 'fit'."""
    points = _SplitPoints(
        shuffle_sort_key(quote(key), split.seed),
        lambda num_rows: [split.holdout_rows(num_rows)],
    )
    boundaries = _boundary_conditions(df, key, {"shuffled": points})["shuffled"]
    return with_columns(df, {SUBSET: _subset_expr(boundaries)})


def assign_folds(df: DataFrame, key: str, split: Split = Split()) -> DataFrame:
    """Add the ``subset``, ``final_fold`` and ``search_fold`` (null for holdout rows) columns."""
    return with_columns(df, split.columns(df, key))
