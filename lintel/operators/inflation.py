"""Variance inflation factors (VIF) for detecting multicollinearity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lintel.functions.sql import array_of, literal
from lintel.operators.columns import as_numbers
from lintel.runtime import local_table, ship_package

CONSTANT = "constant"
DEPENDENT = "dependent"
MEASURED = "measured"

# Merge the per-partition R factors in this many groups first, so no single task receives them all.
_MERGE_GROUPS = 256
# Singular values below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-10


def _qr_reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches to their QR factor R: the same Gram matrix in at most one row per column."""
    r_factor = None
    for batch in filter(len, batches):
        rows = np.column_stack([column.to_numpy() for column in batch.columns])
        r_factor = np.linalg.qr(
            rows if r_factor is None else np.vstack([r_factor, rows]), mode="r"
        )
        names = batch.schema.names
    if r_factor is not None:
        yield pa.record_batch(list(r_factor.T.copy()), names)


def _unexplained_variance_ratios(design_df: DataFrame) -> list[float]:
    """Return 1 - R^2 for each column regressed on the others, skipping the leading intercept.

    Using QR decomposition instead of the normal equations preserves twice as many digits.
    """
    ship_package(design_df.sparkSession)
    factors_df = design_df.mapInArrow(_qr_reduce, design_df.schema)
    grouped_df = factors_df.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_GROUPS} AS task_group"
    )
    merged_df = (
        grouped_df.repartition("task_group")
        .drop("task_group")
        .mapInArrow(_qr_reduce, design_df.schema)
    )
    centred = np.linalg.qr(np.array(merged_df.collect()), mode="r")[1:, 1:]
    centred /= np.linalg.norm(centred, axis=0)
    ratios = []
    for i, column in enumerate(centred.T):
        predictors = np.delete(centred, i, axis=1)
        residual = (
            column
            - predictors @ np.linalg.lstsq(predictors, column, rcond=_RANK_TOLERANCE)[0]
        )
        ratios.append(min(float(residual @ residual), 1.0))
    return ratios


def variance_inflation(
    df: DataFrame, columns: Sequence[str], min_tolerance: float = 1e-6
) -> DataFrame:
    """Compute each column's ``status`` and ``vif`` over the ``complete_rows`` (no missing values).

    VIF is 1 / (1 - R^2), from regressing a column on the others. It is null for a 'constant'
    column, and for a 'dependent' one, whose tolerance (1 - R^2) is below ``min_tolerance``.
    """
    aliases = [f"x{i}" for i in range(len(columns))]
    numeric_df = df.selectExpr(
        *(f"{sql} AS {x}" for sql, x in zip(as_numbers(df, columns), aliases))
    )
    complete_df = numeric_df.dropna()
    bound_exprs = (array_of(f"{agg}({x})" for x in aliases) for agg in ("min", "max"))
    row_count, lows, highs = complete_df.selectExpr("count(*)", *bound_exprs).first()
    # Halve before subtracting so the difference between two doubles cannot overflow.
    scaled_exprs = {
        name: f"({x} / 2 - {literal(low / 2)}) / {literal(high / 2 - low / 2)} AS {x}"
        for name, x, low, high in zip(columns, aliases, lows, highs)
        if row_count and low / 2 < high / 2
    }
    design_df = complete_df.selectExpr("1D AS intercept", *scaled_exprs.values())
    ratios = (
        dict(zip(scaled_exprs, _unexplained_variance_ratios(design_df)))
        if scaled_exprs
        else {}
    )

    def get_status_and_vif(name: str) -> tuple[str, float | None]:
        if name not in ratios:
            return CONSTANT, None
        return (
            (DEPENDENT, None)
            if ratios[name] < min_tolerance
            else (MEASURED, 1 / ratios[name])
        )

    return local_table(
        df.sparkSession,
        [(name, row_count, *get_status_and_vif(name)) for name in columns],
        "column_name string, complete_rows bigint, status string, vif double",
    )
