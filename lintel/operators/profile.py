"""Exact column counts and summary statistics. Null, NaN and infinite values count as missing."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.sql import literal, quote
from lintel.operators.columns import (
    NUMBER,
    SchemaError,
    aggregate,
    as_numbers,
    columns_of_kind,
    melt,
    restore_column_names,
    number,
    null_if_non_finite,
    summarize_columns,
)
from lintel.operators.ranking import add_row_numbers, top_rows
from lintel.runtime import checkpointed, local_table

_VALUE_COUNTS_SCHEMA = (
    "column_name string, text_value string, number_value double, row_count bigint"
)
_HAS_VALUE = "(text_value IS NOT NULL OR number_value IS NOT NULL)"


def table_shape(df: DataFrame, name: str, keys: Collection[str] = ()) -> DataFrame:
    """Return one row with the table's row count and its column count excluding ``keys``."""
    num_cols = len(set(df.columns) - set(keys))
    return df.selectExpr(
        f"{literal(name)} AS table_name",
        "count(*) AS row_count",
        f"{num_cols} AS column_count",
    )


def column_roles(
    df: DataFrame,
    columns: Sequence[str],
    discrete_cols: Collection[str] = (),
    codes: Collection[str] = (),
) -> DataFrame:
    """Return each column's one-based position, data type and role, using only the schema.

    Non-numeric columns and those in ``codes`` are 'categorical'. Other numeric columns are
    'discrete' if listed in ``discrete_cols`` and 'continuous' otherwise.
    """
    numeric_cols = set(columns_of_kind(df, NUMBER, columns)) - set(codes)
    dtypes = dict(df.dtypes)

    def get_role(name: str) -> str:
        if name not in numeric_cols:
            return "categorical"
        return "discrete" if name in discrete_cols else "continuous"

    return local_table(
        df.sparkSession,
        [
            (name, pos, dtypes[name], get_role(name))
            for pos, name in enumerate(columns, start=1)
        ],
        "column_name string, column_no int, data_type string, column_role string",
    )


def column_info(
    df: DataFrame,
    columns: Sequence[str],
    discrete_cols: Collection[str] = (),
    codes: Collection[str] = (),
) -> DataFrame:
    """Return ``column_roles`` joined with each column's count of non-missing values."""
    counts_df = summarize_columns(
        df,
        columns,
        lambda name: {"present_rows": f"count({null_if_non_finite(df, name)})"},
    )
    return column_roles(df, columns, discrete_cols, codes).join(
        counts_df, "column_name"
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``missing_rows`` and ``total_rows`` for each column."""
    return summarize_columns(
        df,
        columns,
        lambda name: {
            "missing_rows": f"count(*) - count({null_if_non_finite(df, name)})",
            "total_rows": "count(*)",
        },
    )


def rank_missing(counts_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` rows of a column report by ``missing_rows``, breaking ties by name."""
    ranked_df = top_rows(counts_df, [F.desc("missing_rows"), "column_name"], top_n)
    return ranked_df.select("column_name", "place", "missing_rows")


def null_counts(df: DataFrame, columns: Sequence[str], top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` columns with the most missing values."""
    return rank_missing(missing_counts(df, columns), top_n)


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and value, including missing values.

    A zero-count placeholder row per column ensures that every column appears in the result.
    """
    numeric_cols = columns_of_kind(df, NUMBER, columns)
    text_cols = [name for name in columns if name not in numeric_cols]
    dfs = [
        local_table(
            df.sparkSession, [(c, None, None, 0) for c in columns], _VALUE_COUNTS_SCHEMA
        )
    ]
    for output_col, names, exprs in (
        ("number_value", numeric_cols, as_numbers(df, numeric_cols)),
        (
            "text_value",
            text_cols,
            (f"CAST({quote(name)} AS STRING)" for name in text_cols),
        ),
    ):
        if names:
            counts_df = aggregate(
                melt(df, exprs), ["column_no", "value"], {"row_count": "count(*)"}
            )
            dfs.append(
                restore_column_names(counts_df, names).withColumnRenamed(
                    "value", output_col
                )
            )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-missing values, ranked by descending frequency and then by value.

    Numeric columns populate ``number_value``; all others populate ``text_value``.
    """
    order_by = [F.desc("row_count"), "number_value", "text_value"]
    ranked_df = add_row_numbers(
        _count_values(df, columns).where(_HAS_VALUE), order_by, within=["column_name"]
    )
    return ranked_df.select(
        "column_name", "place", "text_value", "number_value", "row_count"
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing count, distinct count and mode frequency.

    Numeric columns also report their minimum, mean and maximum.
    """
    mode_count = f"max(IF({_HAS_VALUE}, row_count, 0))"
    non_missing_count = f"sum(IF({_HAS_VALUE}, row_count, 0))"
    return aggregate(
        _count_values(df, columns),
        ["column_name"],
        {
            "total_rows": "sum(row_count)",
            "missing_rows": f"sum(row_count) - {non_missing_count}",
            "distinct_values": f"count_if({_HAS_VALUE})",
            "top_rows": mode_count,
            "top_percent": f"coalesce(try_divide(100D * {mode_count}, sum(row_count)), 0D)",
            "min_value": "min(number_value)",
            "mean_value": f"try_divide(sum(number_value * row_count), {non_missing_count})",
            "max_value": "max(number_value)",
        },
    )


def dominant_share(
    df: DataFrame, columns: Sequence[str], percent: float = 96
) -> DataFrame:
    """Compute the percentage of all rows containing each column's most frequent non-missing value.

    A column is flagged ``near_constant`` if that percentage is strictly above ``percent``.
    """
    return column_profile(df, columns).selectExpr(
        "column_name",
        "top_rows",
        "total_rows",
        "top_percent",
        f"100 * top_rows > {literal(percent)} * total_rows AS near_constant",
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and mean of the non-missing values in each numeric column."""
    return summarize_columns(
        df,
        columns,
        lambda name: {
            "present_rows": f"count({number(df, name)})",
            "mean_value": f"avg({number(df, name)})",
        },
    )


def group_means(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mean per non-null group, along with its mean over all rows."""
    sums_df = checkpointed(
        aggregate(
            melt(df, as_numbers(df, columns), [f"{quote(by)} AS _group"]),
            ["_group", "column_no"],
            {"present_rows": "count(value)", "total": "sum(value)"},
        )
    )
    overall_df = aggregate(
        sums_df,
        ["column_no"],
        {"overall_mean": "try_divide(sum(total), sum(present_rows))"},
    )
    means_df = sums_df.where("_group IS NOT NULL").join(
        F.broadcast(overall_df), "column_no"
    )
    return restore_column_names(means_df, columns).selectExpr(
        f"_group AS {quote(by)}",
        "column_name",
        "present_rows",
        "try_divide(total, present_rows) AS group_mean",
        "overall_mean",
    )


def modes_from_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's non-null mode from a frequency table of ``value`` and ``row_count``.

    Ties resolve to the smallest value.
    """
    non_null_count = "IF(value IS NULL, 0, row_count)"
    return aggregate(
        counts_df,
        by,
        {
            "mode_value": f"min_by(value, struct(-{non_null_count}, value))",
            "mode_rows": f"max({non_null_count})",
            "present_rows": f"sum({non_null_count})",
        },
    )


def group_modes(df: DataFrame, by: str | None, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mode per non-null group, or over all rows if ``by`` is ``None``.

    Values are pre-aggregated into counts, so no task has to hold all values of a group.
    """
    if len({df.schema[name].dataType for name in columns}) > 1:
        raise SchemaError(
            f"Modes are computed for columns of one type, unlike {list(columns)}"
        )
    group_cols = [by] if by else []
    filtered_df = df.where(f"{quote(by)} IS NOT NULL") if by else df
    values_df = melt(filtered_df, map(quote, columns), map(quote, group_cols))
    counts_df = aggregate(
        values_df, [*group_cols, "column_no", "value"], {"row_count": "count(*)"}
    )
    return restore_column_names(
        modes_from_counts(counts_df, [*group_cols, "column_no"]), columns
    )
