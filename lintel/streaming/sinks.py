"""Start streaming queries and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lintel.runtime import session_settings, write_table
from lintel.session import wide_rows
from lintel.sources.versions import VersionedFolder

ROWS, REPORT = "rows", "report"

WriteBatch = Callable[[DataFrame, str, str | None], object]

# Keep state on executor disks instead of the JVM heap, and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Attributes:
        interval: Trigger interval, such as '1 minute'. If unset, the query processes all available
            data and then stops.
        state_partitions: Number of state partitions, fixed on the first run. Defaults to the
            session's shuffle partition count.
        max_lateness: Watermark delay, such as '15 days'. Lets Spark evict old state and drop
            messages that lag the latest event time by more than this. If unset, late messages are
            never dropped and state grows with the number of messages.
        copy_salts: Number of salt buckets for deduplication. Values above 1 add a salted first
            pass so a heavily duplicated message does not overload a single task. This doubles the
            deduplication state and cannot be enabled or disabled after the first run.
        count_state_rows: Whether progress reports include the state row count, which costs a
            read before every state store write.
    """

    interval: str | None = None
    state_partitions: int | None = None
    max_lateness: str | None = None
    copy_salts: int = 1
    count_state_rows: bool = True


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, options: StreamOptions
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    settings = {
        **_STATE_STORE_SETTINGS,
        _TRACK_STATE_ROWS_KEY: str(options.count_state_rows).lower(),
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # The query copies the session settings at startup, so they can be restored immediately.
    with session_settings(spark, settings), wide_rows(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )


def append_rows(
    stream_df: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to the Parquet table read by ``read_appended_rows``."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{output}/{ROWS}")
    return _start_query(stream_df.sparkSession, writer, output, options)


def read_appended_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows from all batches committed by ``append_rows``."""
    return spark.read.parquet(f"{output}/{ROWS}")


class BatchCommitter:
    """An idempotent ``foreachBatch`` handler that commits batch n as version n + 1 of ``store``.

    ``write_batch`` receives the batch, the new version path and the previous version path, if any.
    Its tables are committed atomically, and a batch that Spark replays after a failure is not
    applied twice. Versions are listed once at startup rather than on every batch.
    """

    def __init__(self, store: VersionedFolder, write_batch: WriteBatch) -> None:
        self._store, self._write = store, write_batch
        self._number, self._newest = max(store.versions().items(), default=(0, None))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._number:
            # Upstream stateful operators only commit their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self._store.new_version(batch_id + 1) as version_dir:
            self._write(batch_df, version_dir, self._newest)
        self._number, self._newest = batch_id + 1, version_dir


def commit_batches(
    stream_df: DataFrame, output: str, write_batch: WriteBatch, options: StreamOptions
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` once per batch through a ``BatchCommitter``."""
    committer = BatchCommitter(
        VersionedFolder(stream_df.sparkSession, output), write_batch
    )
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(committer),
        output,
        options,
    )


def maintain_report(
    stream_df: DataFrame,
    output: str,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    options: StreamOptions,
) -> StreamingQuery:
    """Incrementally update a small ``report``, merging in each batch's summary with ``combine``."""

    def write_batch(
        batch_df: DataFrame, version_dir: str, previous_dir: str | None
    ) -> None:
        report_df = summarize(batch_df)
        if previous_dir is not None:
            previous_df = batch_df.sparkSession.read.schema(report_df.schema).parquet(
                f"{previous_dir}/{REPORT}"
            )
            report_df = combine(report_df.union(previous_df))
        write_table(report_df, f"{version_dir}/{REPORT}")

    return commit_batches(stream_df, output, write_batch, options)


def read_current_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report as of the latest committed batch."""
    return VersionedFolder(spark, output).read(REPORT)
