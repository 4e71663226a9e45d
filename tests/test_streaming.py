import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from lintel.plans.recipe import Recipe
from lintel.sources import versions
from lintel.sources.versions import VersionedFolder
from lintel.streaming import ingest, sinks
from lintel.streaming.fill_statistics import FillStatistics, track_fill_statistics
from lintel.streaming.labels import attach_label_stream
from lintel.streaming.monitoring import track_daily_quality, track_errors
from lintel.streaming.sinks import StreamOptions
from tests.support import assert_rows_equal

RECIPE = Recipe("id", "price", upper_bounds={"area": 100})
OPTIONS = StreamOptions(state_partitions=2)
HOME = "id bigint, zone string, area double, roof string"


@pytest.fixture(params=["before", "after"])
def crash(request, monkeypatch):
    """Return a runner that makes a stream fail just before or after committing a batch's output."""

    def run_until_failure(start_stream):
        def failing_commit(*args):
            if request.param == "after":
                original_commit(*args)
            raise InterruptedError

        original_commit = versions.write_bytes
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(versions, "write_bytes", failing_commit)
            start_stream().awaitTermination()

    return run_until_failure


def test_csv_ingest_is_exactly_once_after_crash(spark, tmp_path, output, crash):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def start_stream():
        schema = StructType.fromDDL("id bigint, area double")
        return ingest.ingest_csv(
            spark, str(landing_dir), schema, output, files_per_batch=1
        )

    # Synthetic test data with intentionally malformed lines.
    Path(landing_dir, "a.csv").write_text("id,area\n1,5\n1,5\n\nx,2\n")
    Path(landing_dir, "b.csv").write_text('id,area\n2,NA\n3,"4\n')
    crash(start_stream)
    start_stream().awaitTermination()
    store = VersionedFolder(spark, output)
    assert_rows_equal(store.read_all(sinks.ROWS), [(1, 5.0), (1, 5.0), (2, None)])
    expected_rejected = [("a.csv", "x,2", "no_key"), ("b.csv", '3,"4', "bad_quoting")]
    assert_rows_equal(store.read_all(ingest.REJECTED), expected_rejected)
    expected_audit = [("a.csv", 5, 1, 0, 1, 1, 2), ("b.csv", 3, 0, 1, 1, 0, 1)]
    assert_rows_equal(ingest.read_ingest_audit(spark, output), expected_audit)


def test_ingest_audit_is_empty_before_first_file(spark, output):
    assert ingest.read_ingest_audit(spark, output).isEmpty()
