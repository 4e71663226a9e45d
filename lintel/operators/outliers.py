"""Filters that remove outliers and invalid labels from training data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lintel.functions.sql import literal, quote
from lintel.functions.values import is_positive
from lintel.operators.columns import is_floating, require_columns, with_columns


def within_bounds(df: DataFrame, upper_bounds: Mapping[str, float]) -> str:
    """Return a SQL predicate that is true when no non-missing value exceeds its upper bound.

    The predicate never evaluates to null and supports predicate pushdown.
    """
    require_columns(df, upper_bounds)

    def build_check(name: str, bound: float) -> str:
        column = quote(name)
        non_finite_clause = (
            f" OR {column} >= double('inf')" if is_floating(df, name) else ""
        )
        return f"({column} IS NULL OR {column} <= {literal(bound)}{non_finite_clause})"

    return (
        "("
        + (" AND ".join(build_check(*item) for item in upper_bounds.items()) or "true")
        + ")"
    )


def drop_outliers(df: DataFrame, upper_bounds: Mapping[str, float]) -> DataFrame:
    """Drop rows where any non-missing value exceeds its upper bound."""
    return df.where(within_bounds(df, upper_bounds))


def label_rejection_reason(label: str) -> str:
    """Return a SQL expression giving the reason a label cannot be log-transformed, or null."""
    label_col = quote(label)
    return f"""CASE
        WHEN {label_col} IS NULL OR isnan({label_col}) THEN 'missing_label'
        WHEN abs({label_col}) = double('inf') THEN 'infinite_label'
        WHEN {label_col} <= 0 THEN 'non_positive_label' END"""


def log_target(df: DataFrame, label: str, output_col: str) -> DataFrame:
    """Keep rows with a finite, positive label and add its natural logarithm as ``output_col``."""
    return with_columns(
        df.where(is_positive(quote(label))), {output_col: f"ln({quote(label)})"}
    )


def rejected_labels(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return the key, label and rejection ``reason`` for each row that ``log_target`` drops."""
    reasons_df = df.selectExpr(
        quote(key), quote(label), f"{label_rejection_reason(label)} AS reason"
    )
    return reasons_df.where("reason IS NOT NULL")
