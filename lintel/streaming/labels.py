"""Stream-stream join of incoming records with their delayed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lintel.functions.sql import quote
from lintel.operators.columns import clean_missing, select_columns
from lintel.operators.feeds import MESSAGE_ID, MESSAGE_ORDER, SENT_AT
from lintel.operators.outliers import log_target
from lintel.plans.recipe import Recipe
from lintel.streaming.messages import EVENT_TIME, first_deliveries
from lintel.streaming.salts import Salts, as_first_started
from lintel.streaming.sinks import StreamOptions, append_rows

LABEL_MESSAGE_ID = "label_message_id"


def attach_label_stream(
    records: DataFrame,
    labels: DataFrame,
    recipe: Recipe,
    output: str,
    options: StreamOptions = StreamOptions(),
    within_days: int = 30,
    record_salts: Salts = Salts(usual=4),
    label_salts: Salts = Salts(),
) -> StreamingQuery:
    """Join records by key to valid labels sent up to ``within_days`` later and append each match.

    Output rows contain the record's columns, the label, the target, ``label_message_id`` and
    ``wait_seconds``. Each side salts its own messages and replicates them across the other side's
    salt buckets, so every pair matches exactly once. Salts are fixed on the first run; use
    ``Salts.measure`` to size them from historical messages.
    """
    key = recipe.key
    has_key = f"{quote(recipe.key)} IS NOT NULL"
    record_salts, label_salts = as_first_started(
        records.sparkSession, output, [record_salts, label_salts]
    )
    left_df = first_deliveries(
        clean_missing(records.where(has_key)), options
    ).selectExpr(
        "*",
        f"{record_salts.one_part(key, MESSAGE_ID)} AS _record_part",
        f"{label_salts.every_part(key)} AS _meets_label_part",
    )
    valid_labels_df = log_target(labels.where(has_key), recipe.label, recipe.target)
    targets_df = select_columns(
        valid_labels_df, [key, recipe.label, recipe.target, *MESSAGE_ORDER]
    )
    label_aliases = {
        key: "_label_key",
        SENT_AT: "_label_sent_at",
        EVENT_TIME: "_label_time",
    }
    right_df = (
        first_deliveries(targets_df, options)
        .selectExpr(
            "*",
            f"{label_salts.one_part(key, MESSAGE_ID)} AS _label_part",
            f"{record_salts.every_part(key)} AS _meets_record_part",
        )
        .withColumnsRenamed({**label_aliases, MESSAGE_ID: LABEL_MESSAGE_ID})
    )

    label_delay = f"(_label_sent_at - {SENT_AT})"
    join_conditions = [
        f"{quote(key)} = _label_key",
        "_record_part = _meets_record_part AND _meets_label_part = _label_part",
        f"{label_delay} >= INTERVAL 0 DAYS AND {label_delay} <= INTERVAL {within_days:d} DAYS",
    ]
    if options.max_lateness:
        # Spark uses these bounds to evict join state. The one-day margin covers clock changes.
        join_conditions.append(f"_label_time >= {EVENT_TIME} - INTERVAL 1 DAY")
        join_conditions.append(
            f"_label_time <= {EVENT_TIME} + INTERVAL {within_days + 1:d} DAYS"
        )
    joined_df = left_df.join(
        right_df, F.expr(" AND ".join(join_conditions))
    ).selectExpr(
        *map(quote, [*records.columns, recipe.label, recipe.target, LABEL_MESSAGE_ID]),
        f"bigint({label_delay}) AS wait_seconds",
    )
    return append_rows(joined_df, output, options)
