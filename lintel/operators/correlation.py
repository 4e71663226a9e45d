"""Pearson correlations over pairwise-complete rows.

``r`` is null when undefined: there are fewer than two such rows, or either column is constant.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.sql import array_of, literal
from lintel.operators.columns import (
    aggregate,
    melt_with_label,
    restore_column_names,
    number,
)
from lintel.operators.moments import MOMENTS_SCHEMA, partition_moments
from lintel.operators.ranking import top_rows
from lintel.runtime import local_table, ship_package

# Compare correlations at nine decimals so floating-point summation order cannot break ties.
ROUNDED_R = "round(r, 9)"


def _pearson(products: str, squares_a: str, squares_b: str) -> str:
    r = f"({products}) / (sqrt({squares_a}) * sqrt({squares_b}))"
    return f"CASE WHEN {squares_a} > 0 AND {squares_b} > 0 THEN least(greatest({r}, -1D), 1D) END"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_rows`` and ``r`` for each ordered pair of numeric columns ``col_a``, ``col_b``.

    The cost per row is quadratic in the number of columns, so each task uses matrix products
    on Arrow batches. Only one row of moments per task and pair is shuffled.
    """
    spark = df.sparkSession
    ship_package(spark)
    numeric_df = df.selectExpr(
        *(f"{number(df, name)} AS c{i}" for i, name in enumerate(columns))
    )
    pairs = combinations_with_replacement(range(len(columns)), 2)
    placeholder_df = local_table(
        spark, [(a, b, 0, *[0.0] * 5) for a, b in pairs], MOMENTS_SCHEMA
    )
    moments_df = numeric_df.mapInArrow(partition_moments, MOMENTS_SCHEMA).unionByName(
        placeholder_df
    )

    # Centre on the largest partition's mean to avoid catastrophic cancellation with large offsets.
    centred_df = moments_df.selectExpr(
        "*",
        "mean_a - max_by(mean_a, n) OVER (PARTITION BY a, b) AS gap_a",
        "mean_b - max_by(mean_b, n) OVER (PARTITION BY a, b) AS gap_b",
    )

    def pool_moments(moment: str, x: str, y: str) -> str:
        return f"sum({moment} + n * {x} * {y}) - try_divide(sum(n * {x}) * sum(n * {y}), sum(n))"

    r = _pearson(
        pool_moments("products", "gap_a", "gap_b"),
        pool_moments("squares_a", "gap_a", "gap_a"),
        pool_moments("squares_b", "gap_b", "gap_b"),
    )
    names = array_of(map(literal, columns))
    return (
        aggregate(centred_df, ["a", "b"], {"pair_rows": "sum(n)", "r": r})
        .selectExpr(
            "explode(array_distinct(array(array(a, b), array(b, a)))) AS pair", "*"
        )
        .selectExpr(
            f"{names}[int(pair[0])] AS col_a",
            f"{names}[int(pair[1])] AS col_b",
            "pair_rows",
            "IF(a = b, signum(r), r) AS r",
        )
    )


def collinear_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Return unique pairs of distinct columns whose absolute correlation exceeds ``threshold``."""
    return correlation_matrix(df, columns).where(
        f"col_a < col_b AND abs({ROUNDED_R}) > {literal(threshold)}"
    )


def target_correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Rank columns by their signed correlation ``r`` with the label, descending with nulls last."""
    melted_df = melt_with_label(df, columns, label)
    r = _pearson(*(f"regr_{suffix}(label, value)" for suffix in ("sxy", "sxx", "syy")))
    both_vary = "min(value) < max(value) AND min(label) < max(label)"
    corr_df = aggregate(
        melted_df,
        ["column_no"],
        {"n": "count(*)", "r": f"CASE WHEN {both_vary} THEN {r} END"},
    )
    all_columns_df = local_table(
        df.sparkSession, zip(range(len(columns))), "column_no int"
    )
    report_df = restore_column_names(
        all_columns_df.join(F.broadcast(corr_df), "column_no", "left"), columns
    )
    order = [F.expr(ROUNDED_R).desc_nulls_last(), "column_name"]
    return top_rows(report_df, order, len(columns)).selectExpr(
        "column_name", "place", "coalesce(n, 0) AS pair_rows", "r"
    )


def lowest_correlations(
    df: DataFrame, columns: Sequence[str], label: str, count: int = 10
) -> DataFrame:
    """Return the bottom ``count`` rows of ``target_correlations``, by signed (not absolute) r."""
    return target_correlations(df, columns, label).where(
        f"place > {len(columns) - count:d}"
    )
