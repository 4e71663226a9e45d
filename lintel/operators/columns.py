"""Helpers for selecting, transforming and reshaping the columns of wide DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from lintel.functions.sql import array_of, literal, quote, record
from lintel.functions.values import finite_or_null

NUMBER, TEXT, BOOLEAN, OTHER = KINDS = ("number", "text", "boolean", "other")


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unsupported type."""


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "The table"
) -> None:
    """Raise ``SchemaError`` listing any of ``names`` that are missing from ``df``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by name, treating dots as literal characters."""
    return df.selectExpr(*map(quote, names))


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns, given as SQL expressions, in a single projection."""
    projection = {name: quote(name) for name in df.columns}
    projection.update(
        {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())


def aggregate(
    df: DataFrame, by: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by the named columns and compute aggregates given as SQL expressions."""
    agg_exprs = [F.expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]
    return df.groupBy(*map(quote, by)).agg(*agg_exprs)


def get_type_kind(data_type: DataType) -> str:
    """Classify a Spark data type as 'number', 'text', 'boolean' or 'other'."""
    if isinstance(data_type, NumericType):
        return NUMBER
    if isinstance(data_type, StringType):
        return TEXT
    return BOOLEAN if isinstance(data_type, BooleanType) else OTHER


def columns_of_kind(
    df: DataFrame, kind: str, subset: Iterable[str] | None = None
) -> list[str]:
    """Return the names of columns of the given type kind, optionally limited to ``subset``."""
    names = df.columns if subset is None else subset
    return [name for name in names if get_type_kind(df.schema[name].dataType) == kind]


def select_by_type(
    df: DataFrame,
    include: Collection[str] = KINDS,
    exclude: Collection[str] = (),
    keep: Collection[str] = (),
) -> DataFrame:
    """Select columns whose type kind is in ``include`` but not ``exclude``, plus those in ``keep``."""
    unknown = {*include, *exclude} - set(KINDS)
    if unknown:
        raise ValueError(f"Unknown kinds {sorted(unknown)}; choose from {KINDS}")
    kinds = set(include) - set(exclude)
    return select_columns(
        df,
        [
            f.name
            for f in df.schema
            if f.name in keep or get_type_kind(f.dataType) in kinds
        ],
    )


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether a column is a float or double, and so can hold NaN and infinities."""
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def null_if_non_finite(df: DataFrame, name: str) -> str:
    """Return a SQL expression for a column of any type, mapping NaN and infinities to null."""
    return finite_or_null(quote(name)) if is_floating(df, name) else quote(name)


def number(df: DataFrame, name: str) -> str:
    """Return a SQL expression casting a numeric or boolean column to a finite double or null."""
    if get_type_kind(df.schema[name].dataType) not in (NUMBER, BOOLEAN):
        raise SchemaError(
            f"{name} is no numeric column; coerce_numeric turns text into one"
        )
    return f"CAST({null_if_non_finite(df, name)} AS DOUBLE)"


def as_numbers(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``number`` expression for each of the named columns."""
    return [number(df, name) for name in names]


def value_hash(df: DataFrame, name: str) -> str:
    """Return a 64-bit hash expression for a column of any type; missing values map to null."""
    return f"CASE WHEN {null_if_non_finite(df, name)} IS NOT NULL THEN xxhash64({quote(name)}) END"


def clean_missing(df: DataFrame) -> DataFrame:
    """Normalize NaN and infinities to null so that missing values have a single representation."""
    return with_columns(
        df, {c: finite_or_null(quote(c)) for c in df.columns if is_floating(df, c)}
    )


def melt(df: DataFrame, values: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Unpivot to one row per input row and expression: ``keep``, 0-based ``column_no``, ``value``.

    A single grouped aggregate over the result covers all columns in one scan. The exploded rows
    exist only within a stage, since partial aggregation combines them before any shuffle.
    """
    # Project first so the generator stays in whole-stage codegen however wide ``df`` is.
    projected_df = df.selectExpr(*keep, f"{array_of(values)} AS _values")
    id_columns = map(quote, projected_df.columns[:-1])
    # With a non-outer explode, Spark would infer a filter that duplicates every expression.
    return projected_df.selectExpr(
        *id_columns, "posexplode_outer(_values) AS (column_no, value)"
    )


def melt_numbers(
    df: DataFrame, columns: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, keeping only finite values."""
    return melt(df, as_numbers(df, columns), keep).where("value IS NOT NULL")


def melt_with_label(df: DataFrame, columns: Iterable[str], label: str) -> DataFrame:
    """Apply ``melt_numbers`` to rows with a finite label, including it as the ``label`` column."""
    return melt_numbers(df, columns, [f"{number(df, label)} AS label"]).where(
        "label IS NOT NULL"
    )


def restore_column_names(melted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index produced by ``melt`` with ``column_name``."""
    name_expr = f"{array_of(map(literal, columns))}[column_no] AS column_name"
    return melted_df.selectExpr(
        *(name_expr if c == "column_no" else quote(c) for c in melted_df.columns)
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per column with the aggregates defined by ``statistics(name)``.

    All columns are aggregated in one scan. Empty input still produces one row per column.
    """
    structs = [
        record({"column_name": literal(name), **statistics(name)}) for name in columns
    ]
    return df.selectExpr(f"{array_of(structs)} AS summaries").selectExpr(
        "inline(summaries)"
    )
