"""Spark settings tuned for Lintel's jobs. They affect performance but not results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

WIDE_ROW_SETTINGS = {
    # Whole-stage codegen fuses a stage into one method, which the JVM won't JIT-compile above
    # 8,000 bytes. Exclude wide operators from it while keeping narrow downstream operators fused.
    "spark.sql.codegen.maxFields": "30",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
QUERY_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    # A megabyte of Parquet holds about 30,000 wide rows, which is enough work for a task.
    "spark.sql.files.openCostInBytes": "1m",
}
STARTUP_SETTINGS = {
    # Boosting runs many short Python tasks; TCP's delayed acknowledgements would stall each one.
    "spark.python.unix.domain.socket.enabled": "true",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_query_settings(spark: SparkSession) -> SparkSession:
    """Apply the default query settings to a running session without overriding explicit values."""
    for name, value in QUERY_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply codegen settings that keep jobs on wide schemas JIT-compiled.

    Explicit settings are preserved. Each ``with`` block unsets only the keys it set, so blocks can
    nest or overlap across threads and still restore the session's original configuration.
    """
    unset_keys = [
        name for name in WIDE_ROW_SETTINGS if spark.conf.get(name, None) is None
    ]
    try:
        for name in unset_keys:
            spark.conf.set(name, WIDE_ROW_SETTINGS[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def build_session(
    app_name: str = "lintel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    config = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=config)
    return apply_query_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )
