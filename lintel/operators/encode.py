"""Stateless row-level conversions and derived features. None of these requires fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lintel.functions.sql import quote, map_values
from lintel.functions.values import parse_double, nullify_missing_tokens
from lintel.operators.columns import (
    TEXT,
    as_numbers,
    columns_of_kind,
    is_floating,
    number,
    with_columns,
)


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], junk_count: str | None = None
) -> DataFrame:
    """Cast columns to double; strings that do not parse as a finite number become null.

    If set, ``junk_count`` names an extra column that counts the parse failures in each row,
    excluding recognized missing-value tokens.
    """
    text_columns = columns_of_kind(df, TEXT, columns)
    cast_exprs = {
        c: parse_double(quote(c)) if c in text_columns else number(df, c)
        for c in columns
    }
    if junk_count is None:
        return with_columns(df, cast_exprs)

    def count_non_null(values: Sequence[str]) -> str:
        return " + ".join(["0", *(f"int({value} IS NOT NULL)" for value in values)])

    input_count = count_non_null(
        [nullify_missing_tokens(quote(name)) for name in text_columns]
    )
    coerced_df = with_columns(df, {**cast_exprs, junk_count: input_count})
    failure_count = f"{quote(junk_count)} - ({count_non_null([quote(name) for name in text_columns])})"
    return with_columns(coerced_df, {junk_count: failure_count})


def category_text(df: DataFrame, name: str) -> str:
    """Return a SQL expression casting a column to category strings; 20 and 20.0 become '20'."""
    if not is_floating(df, name):
        return f"CAST({quote(name)} AS STRING)"
    value = number(df, name)
    int_value = f"try_cast({value} AS BIGINT)"
    return f"IF({int_value} = {value}, CAST({int_value} AS STRING), CAST({value} AS STRING))"


def as_category(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric codes to strings so that they are encoded as categories instead of scaled."""
    return with_columns(df, {name: category_text(df, name) for name in columns})


def encode_ordinal(df: DataFrame, scales: Mapping[str, Sequence[str]]) -> DataFrame:
    """Encode each level as its 0-based index in the column's scale; unknown levels become null."""
    rank_exprs = {
        name: map_values(quote(name), {level: rank for rank, level in enumerate(scale)})
        for name, scale in scales.items()
    }
    return with_columns(df, rank_exprs)


def add_sums(df: DataFrame, sums: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add row-wise sums of columns as doubles. A sum is null if any of its inputs is missing."""
    sum_exprs = {
        name: " + ".join(as_numbers(df, terms)) for name, terms in sums.items()
    }
    return with_columns(df, sum_exprs)


def flag_name(name: str) -> str:
    """Return the name of a column's presence flag."""
    return f"{name}_bin"


def add_presence_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_bin``: 1 if the value is positive, 0 if it is non-positive or missing."""
    return with_columns(
        df, {flag_name(c): f"IF({number(df, c)} > 0, 1, 0)" for c in columns}
    )
