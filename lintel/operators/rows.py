"""Unions, joins, and key-based filtering and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lintel.functions.sql import Scalar, literal, quote, struct_of
from lintel.operators.columns import (
    SchemaError,
    aggregate,
    drop_columns,
    select_columns,
)
from lintel.operators.ranking import top_rows
from lintel.runtime import disable_broadcast

ORIGIN = "origin"
TRAIN, TEST = "train", "test"


def stack_tables(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets by column name, tagging each row with its ``origin``.

    Columns missing from one input, such as the label, are filled with nulls.
    """
    if ORIGIN in {*train_df.columns, *test_df.columns}:
        raise SchemaError(f"Rename the column {ORIGIN}; stacking needs that name")
    tagged_train_df = train_df.selectExpr(f"'{TRAIN}' AS {ORIGIN}", "*")
    tagged_test_df = test_df.selectExpr(f"'{TEST}' AS {ORIGIN}", "*")
    return tagged_train_df.unionByName(tagged_test_df, allowMissingColumns=True)


def split_label(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a features DataFrame and a (key, label) DataFrame."""
    return drop_columns(df, [label]), select_columns(df, [key, label])


def attach_label(features_df: DataFrame, labels_df: DataFrame, key: str) -> DataFrame:
    """Inner join features with their labels. The join key must be unique in both inputs."""
    return features_df.join(disable_broadcast(labels_df), key)


def select_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key appears in ``keys_df``. Keys are deduplicated before the semi join."""
    return df.join(
        disable_broadcast(select_columns(keys_df, [key]).distinct()), key, "left_semi"
    )


def lookup_row(df: DataFrame, key: str, value: Scalar) -> DataFrame:
    """Return the row with the given key, if any. The filter is pushed down to the scan."""
    return df.where(f"{quote(key)} = {literal(value)}")


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows by ascending key, with row numbers in ``place``."""
    return top_rows(df, [quote(key)], num_rows)


def latest_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Rows with a null key are dropped. Uses an aggregation rather than a window so that skewed keys
    are partially aggregated in each task before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]
    agg_exprs = {"_latest": f"max_by({struct_of(value_cols)}, {struct_of(order_by)})"}
    non_null_df = df.where(f"{quote(key)} IS NOT NULL")
    return aggregate(non_null_df, [key], agg_exprs).selectExpr(quote(key), "_latest.*")
