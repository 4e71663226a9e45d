"""Build labelled rows from feeds of record and label messages.

Each message has ``message_id``, ``sent_at`` and ``received_at`` in addition to its payload.
Messages may arrive late, out of order or more than once; redeliveries are exact duplicates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from lintel.functions.sql import quote
from lintel.functions.values import is_positive
from lintel.operators.columns import clean_missing, select_columns, with_columns
from lintel.operators.outliers import label_rejection_reason
from lintel.operators.rows import attach_label, latest_by_key, select_by_keys
from lintel.runtime import checkpointed, disable_broadcast

MESSAGE_ID, SENT_AT, RECEIVED_AT = ENVELOPE = ("message_id", "sent_at", "received_at")
MESSAGE_ORDER = (SENT_AT, MESSAGE_ID)
CHANGE_KIND = "change_kind"
UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"


def feed_schema(payload_schema: StructType) -> StructType:
    """Return the message schema: the envelope fields followed by the payload fields."""
    envelope = zip(ENVELOPE, (LongType(), TimestampNTZType(), TimestampNTZType()))
    return StructType(
        [
            *(StructField(name, data_type) for name, data_type in envelope),
            *payload_schema,
        ]
    )


def latest_messages(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest message per non-null key by ``sent_at``, then by highest ``message_id``."""
    return latest_by_key(feed, key, MESSAGE_ORDER)


def latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest payload per key. Missing values are never filled from older messages."""
    return clean_missing(latest_messages(records, key).drop(*ENVELOPE))


def _latest_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    return latest_messages(labels.where(is_positive(quote(label))), key)


def labelled_records(
    records: DataFrame, labels: DataFrame, key: str, label: str
) -> DataFrame:
    """Inner join each key's latest record with its latest finite, positive label."""
    valid_labels_df = select_columns(_latest_labels(labels, key, label), [key, label])
    return attach_label(latest_records(records, key), valid_labels_df, key)


class MergeResult(NamedTuple):
    """The merged rows with their ``change_kind``, and the rejected labels with their reasons."""

    rows: DataFrame
    rejected: DataFrame


def merge_labels(
    labelled: DataFrame, records: DataFrame, labels: DataFrame, key: str, label: str
) -> MergeResult:
    """Upsert label corrections and newly labelled records into a labelled table.

    Existing rows keep their features and take their latest valid label. A new key needs both a
    record and a label. Feeds are deduplicated to one message per key first to avoid join skew.
    """
    existing_df = clean_missing(labelled.drop(CHANGE_KIND))
    latest_labels_df = checkpointed(_latest_labels(labels, key, label))
    new_labels_df = latest_labels_df.join(
        disable_broadcast(select_columns(existing_df, [key])), key, "left_anti"
    )

    corrections_df = latest_labels_df.selectExpr(
        quote(key), f"{quote(label)} AS _correction"
    )
    corrected_df = with_columns(
        existing_df.join(disable_broadcast(corrections_df), key, "left"),
        {
            label: f"coalesce(_correction, {quote(label)})",
            CHANGE_KIND: f"IF(_correction IS NULL, '{UNCHANGED}', '{UPDATED}')",
        },
    )
    inserted_df = attach_label(
        latest_records(records, key), select_columns(new_labels_df, [key, label]), key
    ).selectExpr("*", f"'{INSERTED}' AS {CHANGE_KIND}")
    columns = [key, CHANGE_KIND, *(name for name in existing_df.columns if name != key)]
    merged_df = select_columns(corrected_df, columns).union(
        select_columns(inserted_df, columns)
    )

    reason_expr = (
        f"IF({quote(key)} IS NULL, 'no_key', {label_rejection_reason(label)}) AS reason"
    )
    invalid_labels_df = (
        labels.selectExpr("*", reason_expr).where("reason IS NOT NULL").distinct()
    )
    valid_labels_df = labels.where(
        f"{quote(key)} IS NOT NULL AND {is_positive(quote(label))}"
    )
    record_keys_df = select_columns(records, [key]).distinct()
    unknown_keys_df = new_labels_df.join(
        disable_broadcast(record_keys_df), key, "left_anti"
    )
    unmatched_df = select_by_keys(valid_labels_df, unknown_keys_df, key).distinct()
    return MergeResult(
        merged_df,
        invalid_labels_df.unionByName(
            unmatched_df.selectExpr("*", "'unknown_key' AS reason")
        ),
    )
