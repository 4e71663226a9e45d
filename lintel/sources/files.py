"""Small-file I/O on Hadoop-compatible file systems (HDFS, object stores, local disks)."""

from __future__ import annotations

import json
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within a file system. ``target`` must not exist."""
    fs, source_path = resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write JSON to a new file, failing if it already exists."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint this application wrote for ``rdd``, if any."""
    path = rdd.getCheckpointFile()
    if path is not None:
        fs, hadoop_path = resolve_path(spark, path)
        fs.delete(hadoop_path, True)
