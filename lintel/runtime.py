"""Session-level helpers for shared scratch storage, checkpointing and concurrent jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.session import wide_rows
from lintel.sources.files import write_bytes

LARGE_TASK_ROWS = 2_000_000

_settings_lock = threading.RLock()
_ship_package_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lintel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark)}/lintel/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so it survives executor loss, preserving its partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and return a DataFrame that reads it back."""
    with wide_rows(df.sparkSession):
        # Coalesce local DataFrames to avoid writing one small file per core.
        (df.coalesce(1) if df.isLocal() else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a scratch table so later jobs can read it with column pruning."""
    return write_table(df, scratch_path(df.sparkSession, purpose))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither of two potentially large tables is broadcast.

    Spark estimates sizes from compressed files and ignores the rows added by generators, so it
    can mistake a multi-gigabyte table for a small one and collect it on the driver.
    """
    return df.hint("merge")


def repartition_for_cores(df: DataFrame, rows: int, min_task_rows: int) -> DataFrame:
    """Partition ``df`` by its row count, ``rows``, before caching it for repeated passes.

    Small tables are repartitioned because they have too few files to use all cores. Large tables
    are coalesced, without a shuffle, into full waves of large tasks, since every pass incurs
    per-task overhead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if waves := rows // (cores * LARGE_TASK_ROWS):
        return df.coalesce(waves * cores)
    return df.repartition(max(2, min(cores, rows // min_task_rows)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, holding a lock until they are restored."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so reads need no Python tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], limit: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2 or limit < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(limit, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    package = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_package_lock:
        # If the package is not a directory, it came from an archive already shipped by --py-files.
        if app_id in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = scratch_path(spark, "package") + ".zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)
