"""Streaming upserts into a versioned table that holds the latest message per key."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lintel.functions.sql import quote
from lintel.operators.columns import clean_missing, select_columns, with_columns
from lintel.operators.feeds import (
    CHANGE_KIND,
    INSERTED,
    MESSAGE_ID,
    RECEIVED_AT,
    SENT_AT,
    UNCHANGED,
    UPDATED,
    latest_messages,
)
from lintel.runtime import run_concurrently, write_table
from lintel.sources.files import read_json, write_json
from lintel.sources.versions import VersionedFolder
from lintel.sources.warehouse import NO_KEY
from lintel.streaming.sinks import StreamOptions, commit_batches

SNAPSHOT = "snapshot"
CHANGES = "changes"
REJECTED = "rejected"
_MANIFEST = "manifest.json"


class _DeltaRun(NamedTuple):
    """A table of changes, with its path relative to the store root and its compaction level."""

    path: str
    level: int


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key.

    Each row has a ``change_kind`` and the ``sent_at`` and ``message_id`` of its source message.

    A batch appends a delta run of its latest messages without reading or rewriting the table, and
    readers resolve the latest message per key. Once a level has ``compact_after`` runs, they are
    compacted into one run at the next level, so the run count and write amplification grow
    logarithmically with the number of batches. Each version has a manifest of its active runs.
    """

    store: VersionedFolder
    key: str
    compact_after: int = 16

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot unless a version exists. Any message supersedes its rows."""
        if self.store.versions():
            return
        null_metadata = {
            SENT_AT: "CAST(NULL AS TIMESTAMP_NTZ)",
            MESSAGE_ID: "bigint(NULL)",
        }
        with self.store.new_version(0) as version_dir:
            snapshot_df = with_columns(clean_missing(df), null_metadata)
            self._record(
                version_dir, self._write(snapshot_df, f"{version_dir}/{SNAPSHOT}"), []
            )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        snapshot_path, runs = self._manifest(self.store.current())
        snapshot_df = self._read(snapshot_path)
        unchanged_df = with_columns(snapshot_df, {CHANGE_KIND: f"'{UNCHANGED}'"})
        if not runs:
            return unchanged_df
        messages_df = self._read(*(run.path for run in runs))
        existing_keys_df = with_columns(
            select_columns(snapshot_df, [self.key]).distinct(), {"_known": "true"}
        )
        latest_df = latest_messages(messages_df, self.key).join(
            existing_keys_df, self.key, "left"
        )
        changed_df = with_columns(
            latest_df, {CHANGE_KIND: f"IF(_known, '{UPDATED}', '{INSERTED}')"}
        )
        unmatched_df = unchanged_df.join(
            select_columns(messages_df, [self.key]), self.key, "left_anti"
        )
        return unmatched_df.unionByName(changed_df.drop("_known"))

    def merge(
        self, messages_df: DataFrame, version_dir: str, previous_dir: str | None = None
    ) -> None:
        """Merge a batch with the previous version, writing to the uncommitted ``version_dir``."""
        snapshot_path, runs = self._manifest(previous_dir or self.store.current())
        incoming_df = clean_missing(
            latest_messages(messages_df.drop(RECEIVED_AT), self.key)
        )
        runs.append(_DeltaRun(self._write(incoming_df, f"{version_dir}/{CHANGES}"), 0))
        for level in count():
            level_paths = [run.path for run in runs if run.level == level]
            if len(level_paths) < max(self.compact_after, 2):
                break
            compacted_df = latest_messages(self._read(*level_paths), self.key)
            runs = [run for run in runs if run.level != level]
            runs.append(
                _DeltaRun(
                    self._write(compacted_df, f"{version_dir}/merged-{level + 1}"),
                    level + 1,
                )
            )
        self._record(version_dir, snapshot_path, runs)

    def _read(self, *paths: str) -> DataFrame:
        return self.store.spark.read.parquet(
            *(f"{self.store.root}/{path}" for path in paths)
        )

    def _write(self, df: DataFrame, path: str) -> str:
        write_table(df, path)
        return path.removeprefix(f"{self.store.root}/")

    def _manifest(self, version_dir: str) -> tuple[str, list[_DeltaRun]]:
        manifest = read_json(self.store.spark, f"{version_dir}/{_MANIFEST}")
        return manifest[SNAPSHOT], [_DeltaRun(*run) for run in manifest["runs"]]

    def _record(
        self, version_dir: str, snapshot_path: str, runs: list[_DeltaRun]
    ) -> None:
        write_json(
            self.store.spark,
            f"{version_dir}/{_MANIFEST}",
            {SNAPSHOT: snapshot_path, "runs": runs},
        )


def upsert_stream(
    records: DataFrame,
    initial: DataFrame,
    key: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert each micro-batch into a table initialized from ``initial``.

    A message replaces the entire row for its key, including nulls, but never overwrites a newer
    message. Messages with a null key are written to ``rejected``. The table itself handles
    duplicate and late messages, so the stream needs no other state.
    """
    UpsertTable(VersionedFolder(initial.sparkSession, output), key).initialize(initial)

    def write_batch(
        batch_df: DataFrame, version_dir: str, previous_dir: str | None
    ) -> None:
        table = UpsertTable(VersionedFolder(batch_df.sparkSession, output), key)
        rejected_df = batch_df.where(f"{quote(key)} IS NULL").selectExpr(
            "*", f"'{NO_KEY}' AS reason"
        )
        write_rejected = partial(write_table, rejected_df, f"{version_dir}/{REJECTED}")
        run_concurrently(
            batch_df.sparkSession,
            [partial(table.merge, batch_df, version_dir, previous_dir), write_rejected],
        )

    return commit_batches(records, output, write_batch, options)


def read_upserted_rows(spark: SparkSession, output: str, key: str) -> DataFrame:
    """Read the table maintained by ``upsert_stream``."""
    return UpsertTable(VersionedFolder(spark, output), key).read()


def read_keyless_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the distinct messages that ``upsert_stream`` rejected for having a null key."""
    return VersionedFolder(spark, output).read_all(REJECTED).distinct()
