"""Row numbering and running totals that avoid sorting a large table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.runtime import checkpointed


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], num_rows: int
) -> DataFrame:
    """Return the first ``num_rows`` rows in sort order, with a one-based row number in ``place``.

    Each task keeps only its local top rows, so the window processes at most ``num_rows`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(num_rows).select(row_number.alias("place"), "*")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a one-based row number per group. The ``within`` columns must be non-null.

    Range partitioning spreads large groups across tasks. A row's number is its position in its own
    partition plus the group's row count in preceding partitions. Range boundaries are sampled and
    can change on recomputation, so the sorted rows are checkpointed before reading positions and
    counts.
    """
    sort_keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = checkpointed(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )
    counts_df = indexed_df.groupBy("_slice", *within).agg(
        F.expr("count(*) AS _rows"), F.expr("max(_position) AS _last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_slice"))
    offsets_df = counts_df.select(
        "_slice", *within, (running_count - F.col("_last")).alias("_shift")
    )
    joined_df = indexed_df.join(offsets_df, ["_slice", *within])
    return joined_df.selectExpr("_position + _shift AS place", "*").drop(
        "_slice", "_position", "_shift"
    )


def running_totals(
    df: DataFrame, order_by: str, within: str, exprs: Mapping[str, str]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named SQL expression.

    As in ``add_row_numbers``, a group can span many partitions. ``order_by`` must be unique within
    each group.
    """
    partitioned_df = df.repartitionByRange(within, order_by)
    indexed_df = checkpointed(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
    )
    sums_df = indexed_df.groupBy("_slice", within).agg(
        *(F.expr(f"sum({sql})").alias(f"_{name}") for name, sql in exprs.items())
    )
    group_window = Window.partitionBy(within).orderBy("_slice")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = sums_df.withColumns(
        {f"_{name}": F.sum(f"_{name}").over(preceding) for name in exprs}
    )
    partition_window = Window.partitionBy("_slice", within).orderBy(order_by)
    totals = {
        name: F.zeroifnull(f"_{name}") + F.expr(f"sum({sql})").over(partition_window)
        for name, sql in exprs.items()
    }
    joined_df = indexed_df.join(offsets_df, ["_slice", within]).withColumns(totals)
    return joined_df.drop("_slice", *(f"_{name}" for name in exprs))
