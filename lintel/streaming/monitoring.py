"""Monitor incoming data quality and the prediction error of a deployed model.

Late messages update the day or week in which they were sent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lintel.functions.sql import quote
from lintel.operators.columns import aggregate, null_if_non_finite, select_columns
from lintel.operators.feeds import (
    ENVELOPE,
    MESSAGE_ID,
    MESSAGE_ORDER,
    RECEIVED_AT,
    SENT_AT,
)
from lintel.operators.metrics import PREDICTION, pool_metrics, regression_metrics
from lintel.operators.outliers import log_target, within_bounds
from lintel.plans.recipe import Recipe
from lintel.sources.versions import VersionedFolder
from lintel.streaming.messages import first_deliveries, read_feed
from lintel.streaming.salts import Salts, as_first_started
from lintel.streaming.sinks import ROWS, StreamOptions, maintain_report


def track_daily_quality(
    records: DataFrame,
    recipe: Recipe,
    output: str,
    options: StreamOptions = StreamOptions(),
    late_after_minutes: int = 60,
) -> StreamingQuery:
    """Maintain a data quality ``report`` per ``sent_day``.

    The report counts messages, null keys, late arrivals, outliers and missing values.
    """
    features = recipe.features(records.drop(*ENVELOPE))
    late_threshold = f"INTERVAL {late_after_minutes:d} MINUTES"
    metrics = {
        "messages": "1",
        "without_key": f"int({quote(recipe.key)} IS NULL)",
        "late_messages": f"int({RECEIVED_AT} - {SENT_AT} > {late_threshold})",
        "outlier_messages": f"int(NOT {within_bounds(records, recipe.upper_bounds)})",
        "missing_values": " + ".join(
            f"int({null_if_non_finite(records, c)} IS NULL)" for c in features
        ),
    }
    # Compute metrics first so deduplication shuffles only a few values per message.
    metrics_df = records.selectExpr(
        *MESSAGE_ORDER,
        f"date({SENT_AT}) AS sent_day",
        *(f"{sql} AS {name}" for name, sql in metrics.items()),
    )
    sum_by_day = partial(
        aggregate, by=["sent_day"], expressions={c: f"sum({c})" for c in metrics}
    )
    return maintain_report(
        first_deliveries(metrics_df, options), output, sum_by_day, sum_by_day, options
    )


def _create_snapshot_stream(df: DataFrame, snapshot_dir: str) -> DataFrame:
    """Stream a one-time snapshot of ``df``, taken on the first call for ``snapshot_dir``."""
    store = VersionedFolder(df.sparkSession, snapshot_dir)
    if not store.versions():
        store.publish({ROWS: df})
    return read_feed(df.sparkSession, f"{store.current()}/{ROWS}", df.schema)


def track_errors(
    labels: DataFrame,
    predictions: DataFrame,
    recipe: Recipe,
    output: str,
    options: StreamOptions = StreamOptions(),
    salts: Salts = Salts(),
) -> StreamingQuery:
    """Maintain a ``report`` of ``regression_metrics`` per ``week_start`` (Monday).

    ``predictions`` must have one ``prediction`` per key. It can be a stream or a static table,
    which is snapshotted on the first run. Predictions are held in keyed state, so each batch looks
    up only its own keys. Every valid label message with a matching prediction is counted, including
    corrections. ``salts`` distribute the labels of hot keys and are fixed on the first run.
    """
    key = recipe.key
    [salts] = as_first_started(labels.sparkSession, output, [salts])
    valid_df = log_target(
        labels.where(f"{quote(key)} IS NOT NULL"), recipe.label, recipe.target
    )
    deduped_df = first_deliveries(
        select_columns(valid_df, [key, recipe.target, *MESSAGE_ORDER]), options
    )
    scored_df = select_columns(predictions, [key, PREDICTION]).where(
        f"{PREDICTION} IS NOT NULL"
    )
    if not scored_df.isStreaming:
        scored_df = _create_snapshot_stream(scored_df, f"{output}/predictions")

    salted_df = deduped_df.selectExpr(
        *map(quote, [key, recipe.target]),
        f"trunc(date({SENT_AT}), 'week') AS week_start",
        f"{salts.one_part(key, MESSAGE_ID)} AS _part",
    )
    replicated_df = scored_df.selectExpr("*", f"{salts.every_part(key)} AS _part")
    summarize = partial(regression_metrics, label=recipe.target, by=["week_start"])
    combine = partial(pool_metrics, by=["week_start"])
    return maintain_report(
        salted_df.join(replicated_df, [key, "_part"]),
        output,
        summarize,
        combine,
        options,
    )
