"""Versioned output directories with atomic commits."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from lintel.runtime import run_concurrently, write_table
from lintel.session import wide_rows
from lintel.sources.files import exists, list_names, write_bytes

_COMMIT_MARKER_DIR = "_committed"
_VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]+")

log = logging.getLogger(__name__)


def write_tables(
    directory: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a new subdirectory, and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{directory}/{name}") for name, df in tables.items()
    ]
    with wide_rows(spark):
        return dict(zip(tables, run_concurrently(spark, writes)))


@dataclass(frozen=True)
class VersionedFolder:
    """A directory where each run writes a numbered version and commits it with a marker file.

    Readers only see committed versions, so a successful rerun supersedes the previous output and
    a failed run leaves it intact. Nothing is renamed or deleted, so commits are also atomic on
    object stores. Cleanup of old versions is left to the storage retention policy.
    """

    spark: SparkSession
    root: str

    def versions(self) -> dict[int, str]:
        """Return committed version paths keyed by version number, oldest first."""
        names = list_names(self.spark, f"{self.root}/{_COMMIT_MARKER_DIR}")
        matches = filter(None, map(_VERSION_NAME.fullmatch, names))
        return dict(
            sorted((int(match[1]), f"{self.root}/{match[0]}") for match in matches)
        )

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No finished output in {self.root}")
        return versions[max(versions)]

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table. Versions may omit unchanged tables."""
        return self.spark.read.parquet(next(self._newest_first(name)))

    def read_all(self, name: str) -> DataFrame:
        """Read a table across all committed versions, for append-only outputs."""
        return self.spark.read.parquet(*self._newest_first(name))

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[str]:
        """Yield a new version path and commit it if the ``with`` block succeeds."""
        if number is None:
            number = max(self.versions(), default=0) + 1
        name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        write_bytes(self.spark, f"{self.root}/{_COMMIT_MARKER_DIR}/{name}", b"")
        log.info("Committed %s/%s", self.root, name)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write and commit ``tables`` as a new version and return the stored tables."""
        with self.new_version() as version_dir:
            return write_tables(version_dir, tables)

    def _newest_first(self, name: str) -> Iterator[str]:
        paths = (
            f"{version_dir}/{name}"
            for version_dir in reversed(self.versions().values())
        )
        existing_paths = (path for path in paths if exists(self.spark, path))
        latest_path = next(existing_paths, None)
        if latest_path is None:
            raise FileNotFoundError(f"No finished table {name} in {self.root}")
        return chain([latest_path], existing_paths)
