"""Boosted decision stumps with exact thresholds, giving a small, interpretable additive model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lintel.functions.sql import literal, quote
from lintel.functions.values import bounded_mean
from lintel.operators.cells import Cells, CellScanner
from lintel.operators.columns import restore_column_names, number
from lintel.operators.ranking import running_totals
from lintel.runtime import cached, checkpointed, local_table, repartition_for_cores

# Relative tolerance for ties with the best gain. Boosting also stops if no gain exceeds this value.
TOLERANCE = 1e-9
# The first scan uses the highest resolution this cell budget allows, so a second is rarely needed.
_CELL_BUDGET = 500_000
# Candidate cells are refined and collected to the driver only up to this total row count.
_COLLECTED_ROWS = 200_000
_MIN_TASK_ROWS = 10_000


class _SplitSearch(NamedTuple):
    """Evaluates candidate splits over ``rows`` rows whose residuals sum to zero."""

    rows: int
    min_side_rows: int

    def gain(self, left_sum: np.ndarray, left_rows: np.ndarray) -> np.ndarray:
        """Return the split gain, or zero if either side has fewer than ``min_side_rows`` rows.

        The gain is L^2/l + R^2/r for residual sums L and R = -L, and row counts l and r.
        """
        right_rows = self.rows - left_rows
        is_valid = np.minimum(left_rows, right_rows) >= self.min_side_rows
        weight = 1 / np.maximum(left_rows, 1) + 1 / np.maximum(right_rows, 1)
        return np.where(is_valid, left_sum**2 * weight, 0.0)

    def edges(self, columns: Cells) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return each column's cumulative residual sum and row count at the end of every cell."""
        return {
            name: (
                np.cumsum((c.over + c.under).to_numpy(float)),
                np.cumsum(c.rows.to_numpy()),
            )
            for name, c in columns.items()
        }

    def best_gain(self, columns: Cells) -> float:
        """Return the maximum gain among thresholds at cell upper bounds."""
        return max(
            self.gain(*stats).max(initial=0.0) for stats in self.edges(columns).values()
        )

    def may_hide_the_best(self, columns: Cells) -> dict[str, np.ndarray]:
        """Return per-column masks of cells whose interior splits could reach the best known gain.

        Within a cell, the left sum is bounded by including all positive or all negative residuals.
        The gain is convex in the left sum and row count, so their extremes give an upper bound.
        """
        min_gain = max(self.best_gain(columns), TOLERANCE) * (1 - 2 * TOLERANCE)
        masks = {}
        for name, (cum_sums, cum_rows) in self.edges(columns).items():
            cells = columns[name]
            max_abs_sum = np.abs(
                cum_sums - cells[["over", "under"]].to_numpy(float).T
            ).max(axis=0)
            min_rows = np.maximum(
                cum_rows - cells.rows.to_numpy() + 1, self.min_side_rows
            )
            max_rows = np.minimum(cum_rows - 1, self.rows - self.min_side_rows)
            bound = np.maximum(
                self.gain(max_abs_sum, min_rows), self.gain(max_abs_sum, max_rows)
            )
            masks[name] = (min_rows <= max_rows) & (bound >= min_gain)
        return masks


class Stump(NamedTuple):
    """A decision tree with a single split.

    Rows with ``feature <= threshold`` get ``left_value``. All others, including rows with missing
    values, get ``right_value``.
    """

    feature: str
    threshold: float
    left_rows: int
    gain: float
    left_value: float
    right_value: float

    @property
    def value(self) -> str:
        """SQL expression for the stump's contribution to the prediction. Assumes no NaN input."""
        goes_left = f"{quote(self.feature)} <= {literal(self.threshold)}"
        return (
            f"IF({goes_left}, {literal(self.left_value)}, {literal(self.right_value)})"
        )


class _Split(NamedTuple):
    feature: str
    threshold: float
    left_sum: float
    left_rows: int


def _find_best_split_local(columns: Cells, search: _SplitSearch) -> _Split | None:
    best_gain = search.best_gain(columns)
    cum_stats = search.edges(columns)
    if best_gain <= TOLERANCE:
        return None
    name, idx = min(
        (name, idx)
        for name, stats in cum_stats.items()
        for idx in np.flatnonzero(search.gain(*stats) >= best_gain * (1 - TOLERANCE))
    )
    return _Split(
        name,
        float(columns[name].high[idx]),
        *(stat[idx].item() for stat in cum_stats[name]),
    )


def _find_best_split_distributed(
    cells_df: DataFrame, features: Sequence[str], search: _SplitSearch
) -> _Split | None:
    sum_exprs = {"left_sum": "`over` + under", "left_rows": "`rows`"}
    right_rows = f"({search.rows} - left_rows)"
    splits_df = restore_column_names(
        running_totals(cells_df, "high", "column_no", sum_exprs), features
    )
    valid_df = splits_df.where(
        f"least(left_rows, {right_rows}) >= {max(search.min_side_rows, 1)}"
    )
    gain_expr = f"left_sum * left_sum * (1 / left_rows + 1 / {right_rows}) AS gain"
    gains_df = checkpointed(
        valid_df.selectExpr("column_name", "high", *sum_exprs, gain_expr)
    )
    best_gain = gains_df.selectExpr("coalesce(max(gain), 0D)").first()[0]
    if best_gain <= TOLERANCE:
        return None
    tied_df = gains_df.where(f"gain >= {literal(best_gain * (1 - TOLERANCE))}")
    return _Split(*tied_df.drop("gain").orderBy("column_name", "high").first())


def _find_best_stump(
    scanner: CellScanner, search: _SplitSearch, learning_rate: float
) -> Stump | None:
    """Return the highest-gain stump, breaking ties by smallest feature name, then threshold.

    When the signal is weak, the gain bounds prune few cells. Their values are then searched on the
    executors instead of being collected to the driver.
    """
    cells = scanner.scan()
    masks = search.may_hide_the_best(cells)
    candidate_row_count = sum(
        c.rows[masks[name] & (c.low < c.high)].sum() for name, c in cells.items()
    )
    if candidate_row_count <= _COLLECTED_ROWS:
        split = _find_best_split_local(
            scanner.refine(search.may_hide_the_best, cells), search
        )
    else:
        split = _find_best_split_distributed(
            scanner.dissolved(cells, masks), scanner.columns, search
        )
    if split is None:
        return None
    return Stump(
        feature=split.feature,
        threshold=split.threshold,
        left_rows=split.left_rows,
        gain=float(search.gain(split.left_sum, split.left_rows)),
        left_value=learning_rate * split.left_sum / split.left_rows,
        right_value=-learning_rate * split.left_sum / (search.rows - split.left_rows),
    )


def fit_boosted_stumps(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    stumps: int = 20,
    learning_rate: float = 0.1,
    min_side_rows: int = 20,
) -> DataFrame:
    """Fit boosted stumps and return one row per round, in order, with the resulting training RMSE.

    The base prediction is the mean label, and every feature value is a candidate threshold. To
    avoid a full sort, residuals are aggregated into cells (value ranges), and only cells whose
    upper bound on the gain reaches the best known gain are refined.
    """
    numeric_df = df.selectExpr(
        *(f"{number(df, c)} AS {quote(c)}" for c in [label, *features])
    )
    labelled_df = numeric_df.where(f"{quote(label)} IS NOT NULL")
    agg_exprs = ("count(*)", bounded_mean(quote(label)), f"var_pop({quote(label)})")
    row_count, mean, mse = labelled_df.selectExpr(*agg_exprs).first()
    search = _SplitSearch(row_count, min_side_rows)
    fitted: list[Stump] = []
    report_rows = []
    with cached(
        repartition_for_cores(labelled_df, row_count, _MIN_TASK_ROWS)
    ) as train_df:
        coarse_scanner = CellScanner(train_df, features)
        scale = _CELL_BUDGET // max(1, sum(map(len, coarse_scanner.scan().values())))
        make_scanner = partial(
            CellScanner,
            train_df,
            features,
            coarse_scanner.resolution * min(max(scale, 1), 128),
        )

        while len(fitted) < stumps:
            residual = f"({' - '.join([quote(label), literal(mean), *(s.value for s in fitted)])})"
            sum_exprs = {
                "over": f"greatest({residual}, 0D)",
                "under": f"least({residual}, 0D)",
            }
            stump = _find_best_stump(
                make_scanner(sums=sum_exprs), search, learning_rate
            )
            if stump is None:
                break
            fitted.append(stump)
            mse -= (2 - learning_rate) * learning_rate * stump.gain / row_count
            report_rows.append((len(fitted), *stump, math.sqrt(max(mse, 0.0))))
    return local_table(
        df.sparkSession,
        report_rows,
        "round_no int, feature string, threshold double, left_rows bigint, gain double, "
        "left_value double, right_value double, rmse double",
    )
