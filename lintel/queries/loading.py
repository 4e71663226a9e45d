"""Raw data ingestion, key validation, and queries that select or combine home records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel import housing
from lintel.housing import KEY, LABEL, LABELLED_SCHEMA, RECIPE
from lintel.operators import encode, feeds, keys, rows
from lintel.operators.columns import clean_missing
from lintel.operators.rows import ORIGIN
from lintel.plans import loading
from lintel.queries.tables import (
    train_test_homes,
    csv_folders,
    home_feed,
    home_records,
    labelled_homes,
    write_as_text_files,
    merged_homes,
    price_feed,
    read,
    unlabelled_homes,
    warehouse_paths,
    warehouse_tables,
)
from lintel.runtime import scratch_path
from lintel.sources import csv
from lintel.sources.versions import VersionedFolder

TEXT_NUMBERS = [*housing.FILLED_BY_LOCAL_MEAN, *housing.FILLED_BY_MEAN]


def _published_homes(inputs: loading.Inputs) -> DataFrame:
    published = inputs.publish(scratch_path(inputs.train.sparkSession, "loaded"))
    return home_records(
        rows.stack_tables(published.train, published.test), [ORIGIN, KEY], [LABEL]
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed home record per id from the CSV files, quarantining invalid lines.

    Malformed lines should not fail the whole load. Exact duplicates are deduplicated, while an id
    with conflicting records is rejected entirely because there is no way to tell which record is
    correct.
    """
    folders = csv_folders(spark, data_dir)
    return _published_homes(
        loading.load_csv_files(spark, *folders, RECIPE, LABELLED_SCHEMA)
    )


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled CSV files, inferring column names and types."""
    return csv.read_csv(
        spark, *write_as_text_files(spark, data_dir, "csv_train"), KEY
    ).rows


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports using the source's headers and inferred types, returning one row per id.

    Column order varies between files, some files lack a column, and quoted fields span lines.
    """
    return csv.read_csv(
        spark,
        *write_as_text_files(spark, data_dir, "export_train"),
        KEY,
        multiline=True,
    ).rows


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV column's inferred type along with its field counts by type.

    A single non-numeric value makes a column a string, so the counts show whether an unexpected
    type comes from a few fields or from most of them.
    """
    return rows.stack_tables(
        csv.count_field_types(
            read(spark, data_dir, "csv_train"), LABELLED_SCHEMA.names
        ),
        csv.count_field_types(
            read(spark, data_dir, "csv_test"), housing.UNLABELLED_SCHEMA.names
        ),
    )


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed home record per id from the raw warehouse tables, quarantining invalid rows.

    The warehouse uses null tokens, stores some numbers as strings and has no key constraint. Rows
    are cleaned before deduplication, so a reloaded row counts as a duplicate, not a conflict.
    """
    source_paths = warehouse_paths(data_dir)
    inputs = loading.load_warehouse_tables(
        spark, *source_paths, RECIPE, LABELLED_SCHEMA
    )
    return _published_homes(inputs)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse ids that are null, duplicated or present in both tables.

    This previews what a load will do: an id with one distinct record is deduplicated, and an id
    with conflicting records is rejected.
    """
    return keys.key_violations(*warehouse_tables(spark, data_dir), KEY)


def with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled homes after checking that id is a valid primary key."""
    homes = keys.with_key(labelled_homes(spark, data_dir), KEY)
    return home_records(clean_missing(homes), [KEY], [LABEL])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the warehouse's numeric strings to doubles and count unparseable values per row.

    A value is unparseable if it is neither a number nor a known null token. It becomes null, and
    the ``junk_values`` count makes that data loss visible.
    """
    raw_df = rows.stack_tables(*warehouse_tables(spark, data_dir))
    strings_df = raw_df.select(ORIGIN, KEY, *TEXT_NUMBERS)
    return encode.coerce_numeric(strings_df, TEXT_NUMBERS, junk_count="junk_values")


def stack_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the features of labelled and unlabelled homes, writing the labels separately.

    Cleaning both together keeps their schemas consistent. The same id may refer to different homes
    in the two tables, so ``origin`` is part of the composite key.
    """
    train, test = map(clean_missing, train_test_homes(spark, data_dir))
    features, labels = rows.split_label(train, KEY, LABEL)
    VersionedFolder(spark, scratch_path(spark, "labels")).publish({"labels": labels})
    return home_records(rows.stack_tables(features, test), [ORIGIN, KEY])


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled home's id and price, replacing non-finite prices with null."""
    return clean_missing(
        rows.split_label(labelled_homes(spark, data_dir), KEY, LABEL)[1]
    )


def select_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled homes whose ids appear in the feed.

    These stored records may be stale. Feed updates are not applied to them.
    """
    homes = unlabelled_homes(spark, data_dir)
    feed = home_feed(spark, data_dir)
    return home_records(clean_missing(rows.select_by_keys(homes, feed, KEY)), [KEY])


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build new labelled homes by joining each id's latest record to its latest valid price.

    Messages are ranked by send order, not arrival order, so late and duplicate deliveries do not
    affect the result.
    """
    homes = home_feed(spark, data_dir)
    prices = price_feed(spark, data_dir)
    return home_records(
        feeds.labelled_records(homes, prices, KEY, LABEL), [KEY], [LABEL]
    )


def lookup_row(spark: SparkSession, data_dir: str, home_id: int = 609) -> DataFrame:
    """Look up a labelled home by id."""
    home = rows.lookup_row(labelled_homes(spark, data_dir), KEY, home_id)
    return home_records(clean_missing(home), [KEY], [LABEL])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five labelled homes, ordered by id."""
    preview_df = rows.preview(labelled_homes(spark, data_dir), KEY)
    return home_records(clean_missing(preview_df), ["place", KEY], [LABEL])


def merge_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price corrections and new sales into the labelled homes, with a change type per row.

    Use the result for retraining. The merge runs against a stored copy and commits a new version of
    it; invalid prices are quarantined with a rejection reason.
    """
    return home_records(
        merged_homes(spark, data_dir), [KEY, feeds.CHANGE_KIND], [LABEL]
    )
