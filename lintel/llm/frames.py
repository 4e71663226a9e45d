"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.sql import quote
from lintel.runtime import (
    scratch_path,
    session_settings,
    disable_broadcast,
    write_table,
)
from lintel.sources.files import resolve_path

# A step's shuffle files are not read again once its result is materialized, so they can be deleted
# without waiting for the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Paths written by ``stored`` during the innermost active ``materialize_with_cleanup`` call.
_temp_tables: ContextVar[list[str]] = ContextVar("working_tables")


def column(name: str) -> Column:
    """Return the column ``name``, quoted so that dots are treated literally."""
    return F.col(quote(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator expression, to be selected as a column.

    This ensures it is evaluated once per row. The optimizer would otherwise inline the expression
    into every filter that references it.
    """
    return F.explode(F.array(value))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate an expensive struct once per row and add or replace a column for each field."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, evaluate_once(struct_col))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def stored(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory so that it survives executor loss."""
    path = scratch_path(df.sparkSession, step_name)
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        materialized_df = write_table(df, path)
    _temp_tables.get([]).append(path)
    return materialized_df


def materialize_with_cleanup(
    compute: Callable[[], DataFrame], step_name: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it wrote.

    Tables created before the call are never touched. Nothing is deleted after a failure.
    """
    temp_paths: list[str] = []
    token = _temp_tables.set(temp_paths)
    try:
        result = compute()
    finally:
        _temp_tables.reset(token)
    result = stored(result, step_name)
    for path in temp_paths:
        fs, resolved_path = resolve_path(result.sparkSession, path)
        fs.delete(resolved_path, True)
    return result


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from an
    exchange. A lookup table just grouped by the key would skip its exchange, so the key is
    recomputed to force one. Both sides grow with the corpus, so neither is broadcast.
    """
    return rows.join(
        disable_broadcast(lookup_df.withColumn(on, F.greatest(on, on))), on, how
    )


def uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(2**52)
