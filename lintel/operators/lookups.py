"""Skew-tolerant joins against lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lintel.functions.sql import Scalar, quote, map_values
from lintel.runtime import local_table, materialized, disable_broadcast

# A lookup can be inlined in the query plan up to INLINE_ROWS, needs no scratch table within the
# COLLECTED_* limits, and is broadcast if it is within both BROADCAST_* limits.
INLINE_ROWS = 128
COLLECTED_ROWS, COLLECTED_ROW_BYTES = 10_000, 1024
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 2**20
MIN_SALTS = 8

# Row size estimate that works for any column type.
_ROW_BYTES = "octet_length(to_json(struct(*)))"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, whose size determines the join strategy.

    Attributes:
        table: The lookup data, which can be reused without recomputation.
        key: The unique join key column.
        row_count: The number of rows.
        size: The estimated total size in bytes.
        rows: The rows collected to the driver, if within the collection limits.
    """

    table: DataFrame
    key: str
    row_count: int
    size: int
    rows: Sequence[Row] = ()

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Lookup:
        """Materialize and measure ``df``, using a scratch table if it is too large to collect."""
        capped_row_expr = f"IF({_ROW_BYTES} <= {COLLECTED_ROW_BYTES}, struct(*), NULL)"
        head = df.selectExpr(capped_row_expr, _ROW_BYTES).take(COLLECTED_ROWS + 1)
        rows = [row for row, _ in head]
        if len(rows) <= COLLECTED_ROWS and None not in rows:
            local_df = local_table(df.sparkSession, rows, df.schema)
            return cls(local_df, key, len(rows), sum(size for _, size in head), rows)
        stored_df = materialized(df, "lookup")
        return cls(
            stored_df,
            key,
            *stored_df.selectExpr("count(*)", f"sum({_ROW_BYTES})").first(),
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast row and size limits."""
        return self.row_count <= BROADCAST_ROWS and self.size <= BROADCAST_BYTES

    @property
    def is_tiny(self) -> bool:
        """Whether ``expression`` can inline the table: it has few rows and only scalar values."""
        fits_inline = self.is_small and 0 < len(self.rows) <= INLINE_ROWS
        return fits_inline and all(
            isinstance(value, Scalar) for row in self.rows for value in row
        )

    def expression(self, on: str, column: str) -> str:
        """Inline a column of a tiny lookup as a map literal. Unlike a join, it copies no wide rows."""
        entries = {row[self.key]: row[column] for row in self.rows}
        data_type = self.table.schema[column].dataType.simpleString()
        return f"CAST({map_values(on, entries)} AS {data_type})"

    def attach(self, df: DataFrame, on: str, values: Mapping[str, str]) -> DataFrame:
        """Left join where ``on`` equals the lookup key, adding the lookup expressions in ``values``.

        Unmatched rows get nulls. A large lookup uses a salted join, with the salt derived from
        the input partition ID, so that a hot or null key is spread across many tasks.
        """
        value_exprs = [f"{sql} AS {quote(name)}" for name, sql in values.items()]
        lookup_df = self.table.selectExpr(
            f"{quote(self.key)} AS _lookup_key", *value_exprs
        )
        condition = f"{on} = _lookup_key"
        if self.is_small:
            return df.join(F.broadcast(lookup_df), F.expr(condition), "left").drop(
                "_lookup_key"
            )
        num_salts = self._salts()
        replicated_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS _lookup_salt"
        )
        salted_df = df.selectExpr(
            "*", f"pmod(spark_partition_id(), {num_salts}) AS _salt"
        )
        joined_df = salted_df.join(
            disable_broadcast(replicated_df),
            F.expr(f"{condition} AND _salt = _lookup_salt"),
            "left",
        )
        return joined_df.drop("_lookup_key", "_lookup_salt", "_salt")

    def _salts(self) -> int:
        """Return the salt count for a ``BROADCAST_BYTES`` budget per core, at least ``MIN_SALTS``."""
        cores = self.table.sparkSession.sparkContext.defaultParallelism
        return max(
            MIN_SALTS, cores * BROADCAST_BYTES // max(self.size, BROADCAST_BYTES)
        )
