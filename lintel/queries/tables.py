"""Readers for the tables in a data directory, and output projections shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel import housing
from lintel.functions.sql import array_of
from lintel.operators.rows import TRAIN, stack_tables
from lintel.plans.loading import merge_new_labels
from lintel.plans.preparation import PreparationModel
from lintel.runtime import run_concurrently, scratch_path
from lintel.sources.csv import write_lines
from lintel.sources.versions import VersionedFolder

_WAREHOUSE = ("warehouse_train", "warehouse_test")

# Numeric features produced by preprocessing, assuming none are dropped as near-constant.
PREPARED_NUMBERS = [
    name
    for name in [*housing.FEATURES, *housing.RECIPE.derived]
    if name not in {*housing.NOMINAL, *housing.RECIPE.drop_reasons}
]


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's Parquet path in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a Parquet table from the data directory, optionally with an explicit schema."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, table_name))


def labelled_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the homes labelled with a sale price."""
    return read(spark, data_dir, "homes_train")


def unlabelled_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled homes to be scored."""
    return read(spark, data_dir, "homes_test")


def train_test_homes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the labelled (train) and unlabelled (test) homes."""
    return labelled_homes(spark, data_dir), unlabelled_homes(spark, data_dir)


def stacked_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the labelled and unlabelled homes."""
    return stack_tables(*train_test_homes(spark, data_dir))


def home_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the home feature messages, including duplicate deliveries."""
    return read(spark, data_dir, "home_feed", housing.HOME_FEED_SCHEMA)


def price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sale price messages, including duplicate deliveries."""
    return read(spark, data_dir, "price_feed", housing.PRICE_FEED_SCHEMA)


def write_as_text_files(
    spark: SparkSession, data_dir: str, *table_names: str, order: str | None = "line_id"
) -> list[str]:
    """Write tables of raw lines as text files and return each table's output directory."""
    output_dirs = [scratch_path(spark, name) for name in table_names]
    tables = (read(spark, data_dir, name) for name in table_names)
    run_concurrently(
        spark,
        [
            partial(write_lines, df, path, order)
            for df, path in zip(tables, output_dirs)
        ],
    )
    return output_dirs


def csv_folders(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the labelled and unlabelled CSV files and return their directories.

    Line order does not matter for these files, so they are not sorted.
    """
    return write_as_text_files(spark, data_dir, "csv_train", "csv_test", order=None)


def warehouse_paths(data_dir: str) -> list[str]:
    """Return the paths of the raw labelled and unlabelled warehouse tables."""
    return [table_path(data_dir, name) for name in _WAREHOUSE]


def warehouse_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw labelled and unlabelled warehouse tables."""
    return [read(spark, data_dir, name) for name in _WAREHOUSE]


def merged_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the labelled homes, merge both feeds into it and return the result."""
    output_dir = scratch_path(spark, "labelled")
    VersionedFolder(spark, output_dir).publish({TRAIN: labelled_homes(spark, data_dir)})
    homes_df = home_feed(spark, data_dir)
    prices_df = price_feed(spark, data_dir)
    return merge_new_labels(homes_df, prices_df, housing.RECIPE, output_dir).rows


def home_records(
    df: DataFrame, leading_exprs: Sequence[str], trailing_exprs: Sequence[str] = ()
) -> DataFrame:
    """Select the raw features between ``leading_exprs`` and ``trailing_exprs``.

    Ordinal features are combined into a single ``grades`` array column.
    """
    grades_expr = f"{array_of(housing.ORDINAL)} AS grades"
    feature_exprs = dict.fromkeys(
        grades_expr if c in housing.ORDINAL else c for c in housing.FEATURES
    )
    return df.selectExpr(*leading_exprs, *feature_exprs, *trailing_exprs)


def prepared_records(
    encoded_df: DataFrame, model: PreparationModel, leading_exprs: Sequence[str]
) -> DataFrame:
    """Project preprocessed features onto a fixed, data-independent schema.

    Pruned numeric features are null, and ``indicators`` lists the active one-hot indicators.
    """
    numeric_exprs = [
        c if c in model.features else f"double(NULL) AS {c}" for c in PREPARED_NUMBERS
    ]
    return model.encoder.list_indicators(encoded_df).selectExpr(
        *leading_exprs, *numeric_exprs, "indicators"
    )
