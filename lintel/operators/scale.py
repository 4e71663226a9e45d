"""Outlier-robust feature scaling using the median and interquartile range (IQR)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from lintel.functions.sql import literal
from lintel.operators.columns import number, require_columns, with_columns
from lintel.operators.quantiles import (
    QUARTILE_PROBABILITIES,
    Quartiles,
    approx_quantiles,
    quartiles,
)
from lintel.runtime import local_table
from lintel.sources.files import read_json, write_json
from lintel.stages import StoredModel


def _iqr_divisor(stats: Quartiles) -> float | None:
    """Return the IQR, or ``None`` for a column with no values.

    An IQR of 0 falls back to 1 to preserve the column's rare values.
    """
    return (stats.q3 - stats.q1 or 1.0) if stats.rows else None


class RobustScalerModel(StoredModel):
    """Scales each fitted column to (x - median) / IQR.

    A column that had no finite values at fit time becomes all null.
    """

    def __init__(self, column_quartiles: Mapping[str, Quartiles]) -> None:
        super().__init__()
        self.boxes = dict(column_quartiles)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.boxes)
        scaled_exprs = {
            name: f"({number(dataset, name)} - {literal(stats.median)}) / {literal(_iqr_divisor(stats))}"
            for name, stats in self.boxes.items()
        }
        return with_columns(dataset, scaled_exprs)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per column."""
        return local_table(
            spark,
            [(name, *stats, _iqr_divisor(stats)) for name, stats in self.boxes.items()],
            "column_name string, present_rows bigint, q1 double, median_value double, q3 double, "
            "divisor double",
        )

    def write_state(self, spark: SparkSession, folder: str) -> None:
        write_json(
            spark,
            f"{folder}/scaler.json",
            {c: q._asdict() for c, q in self.boxes.items()},
        )

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> RobustScalerModel:
        state = read_json(spark, f"{folder}/scaler.json")
        return cls({name: Quartiles(**stats) for name, stats in state.items()})


class RobustScaler(Estimator):
    """Fits a ``RobustScalerModel`` from each column's quartiles.

    Exact quartiles take two or three scans. Approximate ones (``exact=False``) usually take one.
    """

    def __init__(self, columns: Sequence[str], exact: bool = True) -> None:
        super().__init__()
        self.columns, self.exact = columns, exact

    def _fit(self, dataset: DataFrame) -> RobustScalerModel:
        require_columns(dataset, self.columns)
        if self.exact:
            return RobustScalerModel(quartiles(dataset, self.columns))
        estimates = approx_quantiles(
            dataset, self.columns, QUARTILE_PROBABILITIES, error=0.001
        )
        return RobustScalerModel(
            {c: Quartiles(n, *values) for c, (n, values) in estimates.items()}
        )


def robust_scale(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Scale ``columns`` using the quartiles of ``fit_on``, which defaults to ``df``."""
    return RobustScaler(columns).fit(df if fit_on is None else fit_on).transform(df)
