"""Compact summary statistics for box plots, histograms and scatter plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.sql import literal, quote
from lintel.functions.values import is_positive
from lintel.operators.columns import (
    aggregate,
    melt_with_label,
    melt_numbers,
    restore_column_names,
    number,
    summarize_columns,
)
from lintel.operators.quantiles import quartiles


def _double_literal(value: float | None) -> str:
    return f"double({literal(value)})"


def box_stats(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each column.

    The fences are ``whisker`` times the IQR below Q1 and above Q3. Whiskers are the minimum and
    maximum values within the fences (inclusive); values outside the fences are outliers.
    """
    column_quartiles = quartiles(df, columns)

    def build_stats(name: str) -> dict[str, str]:
        q1, median, q3 = map(_double_literal, column_quartiles[name][1:])
        value = number(df, name)
        margin = f"{_double_literal(whisker)} * ({q3} - {q1})"
        within_fences = f"({value} >= {q1} - {margin} AND {value} <= {q3} + {margin})"
        return {
            "present_rows": f"count({value})",
            "q1": q1,
            "median_value": median,
            "q3": q3,
            "low_whisker": f"min({value}) FILTER (WHERE {within_fences})",
            "high_whisker": f"max({value}) FILTER (WHERE {within_fences})",
            "outlier_rows": f"count(*) FILTER (WHERE NOT {within_fences})",
        }

    return summarize_columns(df, columns, build_stats)


def target_skew(df: DataFrame, label: str) -> DataFrame:
    """Compute mean, exact median and population skewness of 'raw' and 'log' positive labels."""
    value = quote(label)
    labels_df = df.where(is_positive(value)).selectExpr(
        f"double({value}) AS raw", f"ln({value}) AS log"
    )
    label_quartiles = quartiles(labels_df, labels_df.columns)
    summary_df = summarize_columns(
        labels_df,
        labels_df.columns,
        lambda name: {
            "row_count": "count(*)",
            "mean_value": f"avg({name})",
            "median_value": _double_literal(label_quartiles[name].median),
            "skew": f"CASE WHEN min({name}) < max({name}) THEN skewness({name}) END",
        },
    )
    return summary_df.withColumnRenamed("column_name", "form")


def _with_bins(melted_df: DataFrame, axes: Sequence[str], bins: int) -> DataFrame:
    """Add ``<axis>_bin``, using ``bins`` equal-width bins from min to max per melted column."""
    bound_exprs = {
        f"{agg}_{axis}": f"{agg}({axis})" for axis in axes for agg in ("min", "max")
    }
    bounds_df = aggregate(melted_df, ["column_no"], bound_exprs)

    def build_bin_expr(axis: str) -> str:
        bin_index = (
            f"floor({bins:d} * ({axis} - min_{axis}) / (max_{axis} - min_{axis}))"
        )
        return f"int(IF(min_{axis} = max_{axis}, 0, least({bin_index}, {bins - 1}))) AS {axis}_bin"

    return melted_df.join(F.broadcast(bounds_df), "column_no").selectExpr(
        "*", *map(build_bin_expr, axes)
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Return the row count, minimum and maximum of each non-empty equal-width bin per column."""
    counts_df = aggregate(
        _with_bins(melt_numbers(df, columns), ["value"], bins),
        ["column_no", "value_bin"],
        {"row_count": "count(*)", "min_value": "min(value)", "max_value": "max(value)"},
    )
    return restore_column_names(counts_df, columns).withColumnRenamed(
        "value_bin", "bin_no"
    )


def scatter_grid(
    df: DataFrame, columns: Sequence[str], label: str, bins: int = 20
) -> DataFrame:
    """Bin each column against the label in 2D and return counts and centroids of non-empty bins."""
    melted_df = melt_with_label(df, columns, label)
    grid_df = aggregate(
        _with_bins(melted_df, ["value", "label"], bins),
        ["column_no", "value_bin", "label_bin"],
        {
            "row_count": "count(*)",
            "mean_value": "avg(value)",
            "mean_label": "avg(label)",
        },
    )
    return restore_column_names(grid_df, columns).withColumnRenamed(
        "value_bin", "feature_bin"
    )
