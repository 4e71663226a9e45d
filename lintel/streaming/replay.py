"""Backfill streaming jobs by replaying historical data in successive batches (deliveries)."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lintel.operators.feeds import MESSAGE_ID, RECEIVED_AT
from lintel.operators.sketches import frequent_values
from lintel.runtime import run_concurrently, scratch_path
from lintel.sources.csv import write_lines
from lintel.sources.files import list_names, make_folder, move
from lintel.streaming.sinks import StreamOptions

NUM_DELIVERIES = 3
_MESSAGES_PER_CORE = 25_000
_MESSAGES_PER_PARTITION = 5_000_000


class StagedHistory(NamedTuple):
    """Paths and statistics for historical data to be moved from ``staging`` to ``landing``.

    ``messages`` is the total row count, including duplicates. ``most_copies`` is the row count of
    the most duplicated message.
    """

    staging: str
    landing: str
    messages: int = 0
    most_copies: int = 0


def _create_history(spark: SparkSession) -> StagedHistory:
    replay_dir = scratch_path(spark, "replay")
    history = StagedHistory(f"{replay_dir}/staging", f"{replay_dir}/landing")
    make_folder(spark, history.landing)
    return history


def stage_feed(feed: DataFrame) -> StagedHistory:
    """Stage a stored feed for replay, partitioned into equal arrival-time intervals."""
    arrival = f"bigint({RECEIVED_AT} - TIMESTAMP_NTZ '1970-01-01')"
    stats_df = feed.selectExpr("count(*)", f"min({arrival})", f"max({arrival})")
    actions = [stats_df.first, partial(frequent_values, feed, MESSAGE_ID, 1)]
    (row_count, min_ts, max_ts), top_messages = run_concurrently(
        feed.sparkSession, actions
    )
    max_copies = sum(count for _, count in top_messages)
    history = _create_history(feed.sparkSession)._replace(
        messages=row_count, most_copies=max_copies
    )
    if row_count:
        delivery = f"({arrival} - ({min_ts})) * {NUM_DELIVERIES} div {max_ts - min_ts + 1} AS delivery"
        feed.selectExpr("*", delivery).write.partitionBy("delivery").parquet(
            history.staging
        )
    else:
        feed.write.parquet(f"{history.staging}/delivery=0")
    return history


def stage_files(lines_df: DataFrame) -> StagedHistory:
    """Stage stored CSV lines for replay, grouped by source file."""
    history = _create_history(lines_df.sparkSession)
    write_lines(lines_df, history.staging)
    return history


def _build_stream_options(
    spark: SparkSession, histories: Sequence[StagedHistory]
) -> StreamOptions:
    """Size state partitions and deduplication salts from message volume and duplicate skew."""
    row_count = sum(history.messages for history in histories)
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MESSAGES_PER_CORE
    )
    num_partitions = max(2, parallelism, row_count // _MESSAGES_PER_PARTITION)
    max_duplicate_ratio = max(history.most_copies for history in histories) / max(
        row_count, 1
    )
    return StreamOptions(
        state_partitions=num_partitions,
        copy_salts=max(1, math.ceil(2 * num_partitions * max_duplicate_ratio)),
        count_state_rows=False,
    )


def replay(
    spark: SparkSession,
    histories: Sequence[StagedHistory],
    start_query: Callable[[StreamOptions], StreamingQuery],
) -> None:
    """Move staged data to the landing directories, running the query after each delivery.

    Each run resumes from the checkpoint and stops once it has caught up, like a scheduled job.
    """
    options = _build_stream_options(spark, histories)
    partition_dirs = [
        [name for name in list_names(spark, h.staging) if "=" in name]
        for h in histories
    ]
    for delivery in range(NUM_DELIVERIES):
        for history, names in zip(histories, partition_dirs):
            for index, name in enumerate(names):
                if index * NUM_DELIVERIES // len(names) == delivery:
                    move(
                        spark, f"{history.staging}/{name}", f"{history.landing}/{name}"
                    )
        start_query(options).awaitTermination()
