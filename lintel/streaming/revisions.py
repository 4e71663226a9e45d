"""Convert a message stream into a changelog of each key's latest values."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType, StructType

from lintel.functions.sql import quote, struct_of
from lintel.operators.feeds import MESSAGE_ID, SENT_AT
from lintel.runtime import ship_package

WEIGHT = "_weight"
# Bucket adjacent integer keys into one state entry, since each entry requires a Python call.
_KEYS_PER_ENTRY = 256
_NO_STATE_TIMEOUT = GroupStateTimeout.NoTimeout


def _deduplicate_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each key's latest message per Arrow batch to reduce hot-key skew before the shuffle."""
    for pdf in frames:
        yield pdf.sort_values(["sent", "message"]).drop_duplicates("key", keep="last")


def _update_revision_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_state = json.loads(state.get[0]) if state.exists else {}
    updates = {}
    for pdf in frames:
        columns = (pdf[name].tolist() for name in ("key", "sent", "message", "content"))
        for key, *message in zip(*columns):
            latest_message = updates.get(key) or previous_state.get(key)
            if latest_message is None or message[:2] > latest_message[:2]:
                updates[key] = message
    if updates:
        state.update((json.dumps(previous_state | updates),))
        additions = [(content, 1) for *_, content in updates.values()]
        retractions = [
            (previous_state[key][-1], -1) for key in updates if key in previous_state
        ]
        yield pd.DataFrame(additions + retractions, columns=["content", WEIGHT])


def build_revision_stream(
    messages_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build a changelog of ``columns`` with ``_weight`` 1 for new values and -1 for retractions.

    Stale, duplicate and null-key messages are ignored. The latest values are held in keyed state,
    so each batch reads and writes only the entries for its own keys.
    """
    ship_package(messages_df.sparkSession)
    is_integer = isinstance(messages_df.schema[key].dataType, IntegralType)
    since_epoch = f"{SENT_AT} - TIMESTAMP_NTZ '1970-01-01'"
    encoded_df = messages_df.where(f"{quote(key)} IS NOT NULL").selectExpr(
        (
            f"{quote(key)} div {_KEYS_PER_ENTRY} AS entry"
            if is_integer
            else f"{quote(key)} AS entry"
        ),
        f"string({quote(key)}) AS key",
        f"bigint(CAST({since_epoch} AS DECIMAL(20, 6)) * 1000000) AS sent",
        f"{MESSAGE_ID} AS message",
        f"to_json({struct_of(columns)}) AS content",
    )
    grouped = encoded_df.mapInPandas(_deduplicate_batches, encoded_df.schema).groupBy(
        "entry"
    )
    schemas = f"content string, {WEIGHT} bigint", "latest string"
    changes_df = grouped.applyInPandasWithState(
        _update_revision_state, *schemas, "append", _NO_STATE_TIMEOUT
    )
    content = F.from_json(
        "content", StructType([messages_df.schema[name] for name in columns])
    )
    return changes_df.select(content.alias("content"), WEIGHT).select(
        "content.*", WEIGHT
    )
