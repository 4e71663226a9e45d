"""Streaming CSV ingestion with a per-file audit ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lintel.functions.sql import is_in
from lintel.operators.columns import aggregate
from lintel.runtime import cached, local_table
from lintel.sources import csv
from lintel.sources.versions import VersionedFolder, write_tables
from lintel.sources.warehouse import NO_KEY
from lintel.streaming.messages import file_reader
from lintel.streaming.sinks import ROWS, StreamOptions, commit_batches

REJECTED, LEDGER = "rejected", "ledger"

_MALFORMED_STATUSES = [csv.BAD_QUOTING, csv.WRONG_WIDTH, csv.BAD_HEADER]
_AUDIT_STATUSES = {
    "blank_lines": [csv.BLANK],
    "broken_lines": _MALFORMED_STATUSES,
    "header_lines": [csv.HEADER],
    "bad_id_lines": [NO_KEY],
    "loaded_lines": [csv.RECORD],
}


def ingest_csv(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    output: str,
    options: StreamOptions = StreamOptions(),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each batch's typed ``rows``, ``rejected`` lines and audit ``ledger`` to ``output``.

    Lines and keys are not deduplicated. Read the tables with ``VersionedFolder.read_all``.
    """
    count_exprs = {"total_lines": "count(*)"} | {
        name: f"count_if({is_in('status', statuses)})"
        for name, statuses in _AUDIT_STATUSES.items()
    }

    def write_batch(
        batch_df: DataFrame, version_dir: str, previous_dir: str | None
    ) -> None:
        with cached(csv.classify_lines(batch_df, schema)) as lines_df:
            rejected_df = lines_df.where(
                is_in("status", [*_MALFORMED_STATUSES, NO_KEY])
            )
            tables = {
                ROWS: csv.typed_records(lines_df, schema),
                REJECTED: rejected_df.selectExpr(
                    "file_name", "line_text", "status AS reason"
                ),
                LEDGER: aggregate(lines_df, ["file_name"], count_exprs),
            }
            write_tables(version_dir, tables)

    stream_df = csv.read_lines(file_reader(spark, files_per_batch), landing)
    return commit_batches(stream_df, output, write_batch, options)


def read_ingest_audit(spark: SparkSession, output: str) -> DataFrame:
    """Sum each ingested file's line counts by status. Multipart files may span several batches."""
    store = VersionedFolder(spark, output)
    count_cols = ["total_lines", *_AUDIT_STATUSES]
    if not store.versions():
        ddl_fields = ["file_name string", *(f"{name} bigint" for name in count_cols)]
        return local_table(spark, [], ", ".join(ddl_fields))
    return aggregate(
        store.read_all(LEDGER), ["file_name"], {c: f"sum({c})" for c in count_cols}
    )
