"""Exact order statistics and equal-frequency binning for columns of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lintel.operators.cells import Cells, CellScanner
from lintel.runtime import local_table

QUARTILE_PROBABILITIES = (0.25, 0.5, 0.75)


class RankedValue(NamedTuple):
    """The value at a given rank and the number of equal values at lower ranks."""

    value: float
    equal_before: int


class OrderStatistics(NamedTuple):
    """A column's count of finite values and its values at the requested ranks."""

    rows: int
    at: dict[int, RankedValue]


class Quartiles(NamedTuple):
    """A column's count of finite values and its quartiles, which are ``None`` if the count is 0."""

    rows: int
    q1: float | None = None
    median: float | None = None
    q3: float | None = None


def order_statistics(
    df: DataFrame, rank_fns: Mapping[str, Callable[[int], Sequence[int]]]
) -> dict[str, OrderStatistics]:
    """Find the values at the requested zero-based ranks in each column's ascending order.

    ``rank_fns`` maps each column to a function that takes its count of finite values and returns
    the ranks to look up. Out-of-range ranks are omitted.
    """

    def locate_ranks(name: str, cells: pd.DataFrame) -> tuple[list[int], np.ndarray]:
        count = int(cells.rows.sum())
        ranks = [rank for rank in rank_fns[name](count) if 0 <= rank < count]
        return ranks, cells.rows.cumsum().searchsorted(ranks, side="right")

    def needs_refinement(columns: Cells) -> dict[str, np.ndarray]:
        return {
            name: cells.index.isin(locate_ranks(name, cells)[1])
            for name, cells in columns.items()
        }

    stats = {}
    for name, cells in CellScanner(df, list(rank_fns)).refine(needs_refinement).items():
        start_ranks = cells.rows.cumsum() - cells.rows
        values_by_rank = {
            rank: RankedValue(
                float(cells.low[cell_idx]), rank - int(start_ranks[cell_idx])
            )
            for rank, cell_idx in zip(*locate_ranks(name, cells))
        }
        stats[name] = OrderStatistics(int(cells.rows.sum()), values_by_rank)
    return stats


def quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute exact quartiles, linearly interpolating quantile p at position p * (n - 1)."""

    def get_positions(count: int) -> list[float]:
        return [p * (count - 1) for p in QUARTILE_PROBABILITIES] if count else []

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn(pos)
            for pos in get_positions(count)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(values: Mapping[int, RankedValue], pos: float) -> float:
        lower = values[math.floor(pos)].value
        upper = values[math.ceil(pos)].value
        return lower + (pos % 1) * (upper - lower)

    return {
        name: Quartiles(
            count, *(interpolate(values, pos) for pos in get_positions(count))
        )
        for name, (count, values) in order_statistics(
            df, dict.fromkeys(columns, get_adjacent_ranks)
        ).items()
    }


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], error: float
) -> dict[str, tuple[int, list[float | None]]]:
    """Return each column's count n of finite values and its quantiles within ``error`` * n ranks.

    Probabilities 0 and 1 return the exact minimum and maximum. One scan is usually enough, and its
    counts are aggregated in parallel, whereas ``percentile_approx`` merges sketches in one task.
    """

    def locate_cells(cells: pd.DataFrame) -> np.ndarray:
        return cells.rows.cumsum().searchsorted(
            np.multiply(probabilities, cells.rows.sum())
        )

    def needs_refinement(columns: Cells) -> dict[str, np.ndarray]:
        return {
            name: cells.index.isin(locate_cells(cells))
            & (cells.rows > error * cells.rows.sum()).values
            for name, cells in columns.items()
        }

    def estimate_quantiles(cells: pd.DataFrame) -> list[float | None]:
        if cells.empty:
            return [None] * len(probabilities)
        target_cells = cells.iloc[locate_cells(cells)]
        return np.where(
            np.equal(probabilities, 0), target_cells.low, target_cells.high
        ).tolist()

    refined = CellScanner(df, columns, resolution=math.ceil(2.5 / error)).refine(
        needs_refinement
    )
    return {
        name: (int(cells.rows.sum()), estimate_quantiles(cells))
        for name, cells in refined.items()
    }


def equal_weight_bins(df: DataFrame, columns: Sequence[str], max_bins: int) -> Cells:
    """Split each column's finite values into at most ``max_bins`` equal-frequency bins.

    Each bin has ``low``, ``high`` and ``rows``. A column with at most ``max_bins`` distinct values
    gets one bin per value. Otherwise each bin holds less than 1.5 / ``max_bins`` of all values,
    excluding those equal to its maximum. Bins depend only on the values, so models trained on them
    are reproducible.
    """

    def needs_refinement(columns: Cells) -> dict[str, np.ndarray]:
        return {
            name: (cells.rows > cells.rows.sum() / (2 * max_bins)).to_numpy()
            | (len(cells) <= max_bins)
            for name, cells in columns.items()
        }

    def merge_cells(cells: pd.DataFrame) -> pd.DataFrame:
        if len(cells) <= max_bins:
            return cells[["low", "high", "rows"]]
        bin_no = (cells.rows.cumsum() - cells.rows) * max_bins // cells.rows.sum()
        bins = cells.groupby(bin_no.to_numpy()).agg(
            {"low": "min", "high": "max", "rows": "sum"}
        )
        return bins.reset_index(drop=True)

    # At this resolution, centred features usually need only one scan.
    scanner = CellScanner(df, columns, resolution=2 * max_bins, fan_out=32)
    return {
        name: merge_cells(cells)
        for name, cells in scanner.refine(needs_refinement).items()
    }


def feature_bins(
    df: DataFrame, columns: Sequence[str], max_bins: int = 200
) -> DataFrame:
    """Return ``equal_weight_bins`` as a DataFrame with one row per column and bin."""
    rows = []
    for name, bins in equal_weight_bins(df, columns, max_bins).items():
        non_missing_count = int(bins.rows.sum())
        rows += [(name, *bin_row, non_missing_count) for bin_row in bins.itertuples()]
    return local_table(
        df.sparkSession,
        rows,
        "column_name string, bin_no int, min_value double, max_value double, "
        "row_count bigint, present_rows bigint",
    )
