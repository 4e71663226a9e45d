"""Feature selection: detect and drop low-information features."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from lintel.functions.sql import is_in, literal
from lintel.operators.columns import (
    NUMBER,
    aggregate,
    columns_of_kind,
    drop_columns,
    melt,
    restore_column_names,
    value_hash,
)
from lintel.operators.correlation import ROUNDED_R, correlation_matrix
from lintel.operators.profile import column_profile, dominant_share, missing_counts
from lintel.runtime import checkpointed
from lintel.sources.files import read_json, write_json
from lintel.stages import StoredModel

_BUCKETS = 16


def near_constant_columns(
    df: DataFrame, columns: Sequence[str], percent: float = 96
) -> list[str]:
    """Return the columns where one non-missing value occurs in more than ``percent`` of all rows.

    Counting every value of every column would shuffle most of a large table. Values are counted by
    hash bucket first, and only columns with a bucket above the threshold are then counted exactly.
    """
    if not columns:
        return []
    buckets_df = melt(
        df, (f"{value_hash(df, name)} & {_BUCKETS - 1}" for name in columns)
    )
    counts = restore_column_names(
        buckets_df.groupBy("column_no", "value").count(), columns
    ).collect()
    total = sum(count for name, _, count in counts if name == columns[0])
    candidates = {
        name
        for name, bucket, n in counts
        if bucket is not None and 100 * n > percent * total
    }
    exact_counts = (
        dominant_share(df, sorted(candidates), percent).collect() if candidates else []
    )
    confirmed_cols = {row.column_name for row in exact_counts if row.near_constant}
    return [name for name in columns if name in confirmed_cols]


def sparse_report(
    df: DataFrame, columns: Sequence[str], percent: float = 90
) -> DataFrame:
    """Report missing values per column, setting ``dropped`` if they exceed ``percent`` of rows."""
    return missing_counts(df, columns).selectExpr(
        "column_name",
        "missing_rows",
        "try_divide(missing_rows, total_rows) AS missing_share",
        f"100 * missing_rows > {literal(percent)} * total_rows AS dropped",
    )


class ColumnDropper(StoredModel):
    """Drops the columns identified by a pruner."""

    def __init__(self, dropped: Sequence[str]) -> None:
        super().__init__()
        self.dropped = list(dropped)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_columns(dataset, self.dropped)

    def write_state(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/dropped.json", self.dropped)

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> ColumnDropper:
        return cls(read_json(spark, f"{folder}/dropped.json"))


class NearConstantPruner(Estimator):
    """Identifies the ``columns`` where one value occurs in more than ``percent`` of all rows."""

    def __init__(self, columns: Sequence[str], percent: float = 96) -> None:
        super().__init__()
        self.columns, self.percent = columns, percent

    def _fit(self, dataset: DataFrame) -> ColumnDropper:
        return ColumnDropper(near_constant_columns(dataset, self.columns, self.percent))


class SparsePruner(Estimator):
    """Identifies the ``columns`` with missing values in more than ``percent`` of all rows."""

    def __init__(self, columns: Sequence[str], percent: float = 90) -> None:
        super().__init__()
        self.columns, self.percent = columns, percent

    def _fit(self, dataset: DataFrame) -> ColumnDropper:
        report = sparse_report(dataset, self.columns, self.percent).collect()
        return ColumnDropper([row.column_name for row in report if row.dropped])


def drop_near_constant(
    df: DataFrame, columns: Sequence[str], percent: float = 96
) -> DataFrame:
    """Drop any of ``columns`` that are near-constant in ``df``."""
    return NearConstantPruner(columns, percent).fit(df).transform(df)


def drop_sparse(
    df: DataFrame, columns: Sequence[str], percent: float = 90
) -> DataFrame:
    """Drop any of ``columns`` with missing values in more than ``percent`` of all rows."""
    return SparsePruner(columns, percent).fit(df).transform(df)


def _correlation_flags(
    train: DataFrame,
    columns: Sequence[str],
    label: str,
    weak_below: float,
    collinear_above: float,
) -> DataFrame:
    """Compute the ``weak`` and ``collinear`` flags for numeric columns."""
    corr_df = checkpointed(
        correlation_matrix(train, [*columns, label]).selectExpr(
            "col_a AS column_name",
            "col_b AS rival",
            f"coalesce(abs({ROUNDED_R}), 0D) AS overlap",
        )
    )
    label_corr_df = corr_df.where(f"rival = {literal(label)} AND column_name != rival")
    pairs_df = corr_df.join(
        label_corr_df.selectExpr("column_name", "overlap AS own"), "column_name"
    ).join(
        label_corr_df.selectExpr("column_name AS rival", "overlap AS theirs"), "rival"
    )
    prefer_other = "(theirs > own OR theirs = own AND rival < column_name)"
    return aggregate(
        pairs_df,
        ["column_name"],
        {
            "weak": f"max(own) < {literal(weak_below)}",
            "collinear": f"bool_or(overlap > {literal(collinear_above)} AND {prefer_other})",
        },
    )


def suggest_drop_list(
    df: DataFrame,
    train: DataFrame,
    columns: Sequence[str],
    label: str,
    codes: Collection[str] = (),
    *,
    sparse_percent: float = 90,
    constant_percent: float = 96,
    weak_below: float = 0.05,
    collinear_above: float = 0.8,
) -> DataFrame:
    """Flag columns as sparse, near-constant, weak or collinear, and ``suggested`` if any apply.

    The first two flags are computed on ``df`` and the correlation flags on the labelled ``train``
    set. In a collinear pair, the column less correlated with the label is flagged. ``codes`` lists
    numerically encoded categorical columns, which can only be flagged as sparse.
    """
    numeric_cols = [
        name for name in columns_of_kind(df, NUMBER, columns) if name not in codes
    ]
    corr_flags_df = _correlation_flags(
        train, numeric_cols, label, weak_below, collinear_above
    )
    is_near_constant = f"100 * top_rows > {literal(constant_percent)} * total_rows"
    flags_df = (
        column_profile(df, columns)
        .join(corr_flags_df, "column_name", "left")
        .selectExpr(
            "column_name",
            f"100 * missing_rows > {literal(sparse_percent)} * total_rows AS sparse",
            f"{is_near_constant} AND NOT {is_in('column_name', codes)} AS near_constant",
            "coalesce(weak, false) AS weak",
            "coalesce(collinear, false) AS collinear",
        )
    )
    return flags_df.selectExpr(
        "*", "sparse OR near_constant OR weak OR collinear AS suggested"
    )
