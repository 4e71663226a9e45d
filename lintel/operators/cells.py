"""Exact order statistics computed by iterative histogram refinement.

A *cell* is a histogram bucket for one column, described by its minimum (``low``), maximum
(``high``) and row count (``rows``). The initial scan buckets values on a log scale. Later scans
split only the cells that contain a target value, until each of those has one distinct value.

Every scan is a hash aggregate with a bounded number of groups. Raw values are never sorted or
shuffled, heavily skewed values add no cost, and the result is independent of partitioning.
Quantiles, binning, exact-size splits and decision stumps are all built on this module.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.sql import quote
from lintel.operators.columns import aggregate, melt_numbers
from lintel.runtime import local_table

Cells = dict[str, pd.DataFrame]
"""Mapping of column name to its cells, sorted by value."""

# Offset that makes the natural logarithm of every positive double positive.
_LOG_SHIFT = 746
# Maximum number of cells returned by one refinement scan, regardless of how many need splitting.
MAX_PARTS = 1_000_000


def _select_cells_to_split(
    cells: Cells, requested: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Select up to ``MAX_PARTS // 2`` requested cells with multiple values, deferring the rest."""
    masks, budget = {}, MAX_PARTS // 2
    for name, mask in requested.items():
        splittable = mask & (cells[name].low < cells[name].high).to_numpy()
        masks[name] = splittable & (splittable.cumsum() <= budget)
        budget -= masks[name].sum()
    return masks


@dataclass(frozen=True)
class CellScanner:
    """Builds and refines histogram cells over the finite values of numeric columns.

    The initial scan uses ``resolution`` bands per power of e. Later scans split a cell into at
    most ``fan_out`` parts. ``sums`` maps output names to extra SQL expressions to sum per cell.
    """

    df: DataFrame
    columns: Sequence[str]
    resolution: int = 32
    fan_out: int = 4096
    sums: Mapping[str, str] = field(default_factory=dict)

    def scan(self) -> Cells:
        """Run the initial scan and return each column's cells."""
        return (
            self._collect(self._values(self.columns), self.columns, [])
            if self.columns
            else {}
        )

    def refine(
        self,
        select_cells: Callable[[Cells], Mapping[str, np.ndarray]],
        initial_cells: Cells | None = None,
    ) -> Cells:
        """Repeatedly split the cells chosen by ``select_cells`` until each has one distinct value."""
        cells = self.scan() if initial_cells is None else dict(initial_cells)
        while True:
            masks = _select_cells_to_split(cells, select_cells(cells))
            parents = {
                name: cells[name][mask] for name, mask in masks.items() if mask.any()
            }
            if not parents:
                return cells
            for name, children in self._split(parents).items():
                merged = pd.concat([cells[name][~masks[name]], children])
                cells[name] = merged.sort_values("low", ignore_index=True)

    def dissolved(
        self, initial_cells: Cells, masks: Mapping[str, np.ndarray]
    ) -> DataFrame:
        """Return the initial cells, splitting selected ones by distinct value, with no size limit."""
        selected_bands = [
            (column_no, band, True)
            for column_no, name in enumerate(self.columns)
            for band in initial_cells[name].band[masks[name]]
        ]
        bands_df = local_table(
            self.df.sparkSession,
            selected_bands,
            "column_no int, band bigint, marked boolean",
        )
        values = self._values(self.columns).join(
            F.broadcast(bands_df), ["column_no", "band"], "left"
        )
        return self._counted(
            values.selectExpr("*", "IF(marked, value, NULL) AS part"), ["part"]
        )

    def _values(self, columns: Sequence[str]) -> DataFrame:
        passthrough = [f"{sql} AS {quote(name)}" for name, sql in self.sums.items()]
        magnitude = f"floor((ln(abs(value)) + {_LOG_SHIFT}) * {self.resolution})"
        band = f"IF(value = 0, 0, IF(value > 0, 1, -1) * {magnitude}) AS band"
        return melt_numbers(self.df, columns, passthrough).selectExpr("*", band)

    def _split(self, parents: Cells) -> Cells:
        """Split cells into equal-width parts, or by distinct value if they have few rows."""
        num_parts = min(self.fan_out, MAX_PARTS // sum(map(len, parents.values())))
        ranges_df = local_table(
            self.df.sparkSession,
            [
                (column_no, cell.band, cell.low, cell.high, cell.rows <= num_parts)
                for column_no, cells in enumerate(parents.values())
                for cell in cells.itertuples()
            ],
            "column_no int, band bigint, start double, stop double, is_small boolean",
        )
        part_index = f"least(floor((value - start) / (stop - start) * {num_parts}), {num_parts - 1})"
        in_range_df = (
            self._values(list(parents))
            .join(F.broadcast(ranges_df), ["column_no", "band"])
            .where("value BETWEEN start AND stop")
            .selectExpr("*", f"IF(is_small, value, {part_index}) AS part")
        )
        return self._collect(in_range_df, list(parents), ["start", "part"])

    def _counted(self, values: DataFrame, extra_keys: list[str]) -> DataFrame:
        agg_exprs = {"low": "min(value)", "high": "max(value)", "rows": "count(*)"}
        agg_exprs.update({name: f"sum({quote(name)})" for name in self.sums})
        return aggregate(values, ["column_no", "band", *extra_keys], agg_exprs).drop(
            *extra_keys
        )

    def _collect(
        self, values: DataFrame, columns: Sequence[str], extra_keys: list[str]
    ) -> Cells:
        counts_df = self._counted(values, extra_keys)
        cells = counts_df.toArrow().to_pandas().sort_values(["column_no", "low"])
        offsets = cells.column_no.searchsorted(range(len(columns) + 1))
        cells = cells.drop(columns="column_no")
        return {
            name: cells.iloc[start:stop].reset_index(drop=True)
            for name, start, stop in zip(columns, offsets, offsets[1:])
        }
