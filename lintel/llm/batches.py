"""Helpers for passing Arrow batches to NumPy in chunks sized independently of session config."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from lintel.runtime import ship_package

# Small enough for the arrays built from one chunk to fit in the CPU cache.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 64


def pieces(sizes: np.ndarray, rows: int = CHUNK_ROWS) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` bytes or ``rows`` rows, never splitting a row."""
    if len(sizes):
        chunk_ids = (
            np.cumsum(sizes + CHUNK_BYTES // rows, dtype=np.int64) // CHUNK_BYTES
        )
        boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
        yield from (
            slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def text_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def make_text_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one value per text.

    The first input column holds the texts. Any other columns are passed as Arrow arrays.
    """
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_cols = batch if isinstance(batch, tuple) else (batch,)
            for chunk in pieces(text_sizes(texts)):
                values = func(
                    texts[chunk].to_pylist(), *(col[chunk] for col in extra_cols)
                )
                yield pa.array(values, arrow_type)
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, spark_type)


def map_texts(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over chunks of a DataFrame that has a ``text`` column.

    ``func`` yields dicts of column name to values. Omitted columns are filled with nulls.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(text_sizes(batch["text"])):
                for columns in func(batch[chunk]):
                    num_rows = len(next(iter(columns.values())))
                    nulls = {
                        field.name: pa.nulls(num_rows, field.type)
                        for field in arrow_schema
                    }
                    yield pa.RecordBatch.from_pydict(nulls | columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that end on key boundaries.

    Complete key groups are flushed as soon as the buffer reaches ``target_bytes``.
    """
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        if buffer.nbytes >= target_bytes:
            keys = buffer[key].to_numpy()
            if split_idx := int(np.searchsorted(keys, keys[-1])):
                yield buffer[:split_idx]
                buffer = buffer[split_idx:]
    if buffer is not None and len(buffer):
        yield buffer


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
