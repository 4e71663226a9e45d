"""Incrementally maintain group means and modes as records are inserted and updated.

An update retracts the key's previous values and adds the new ones. Subtracting from a running sum
of doubles is inexact, so values are summed as integer multiples of a power of two, with one partial
aggregate per exponent. These aggregates grow with the number of groups and categories, not keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lintel.functions.sql import quote, record
from lintel.operators.columns import SchemaError, aggregate, melt, number
from lintel.operators.encode import category_text
from lintel.operators.impute import FillRule
from lintel.runtime import write_table
from lintel.streaming.revisions import WEIGHT, build_revision_stream
from lintel.streaming.sinks import REPORT, StreamOptions, commit_batches

_COUNTS_TABLE = "tallies"


@dataclass(frozen=True)
class FillStatistics:
    """Imputation statistics per non-null ``by`` value: numeric ``means``, categorical ``modes``."""

    by: str
    means: Sequence[str]
    modes: Sequence[str]

    @classmethod
    def of(cls, rules: Sequence[FillRule], by: str) -> FillStatistics:
        """Derive the statistics needed by the imputation rules that group by the column ``by``."""
        fills = [
            (rule.method, name)
            for rule in rules
            if rule.by == by
            for name in rule.columns
        ]
        if not fills:
            raise SchemaError(f"No fill groups by {by}")
        return cls(
            by,
            *(
                [c for method, c in fills if method == stat]
                for stat in ("mean", "mode")
            ),
        )

    @property
    def columns(self) -> list[str]:
        """The input columns required to compute the statistics."""
        return [self.by, *self.means, *self.modes]

    def tallies(self, df: DataFrame) -> DataFrame:
        """Unpivot weighted rows into one partial aggregate per value, including nulls."""
        values = [
            record({"number": number(df, c), "text": "string(NULL)"})
            for c in self.means
        ]
        category_exprs = [category_text(df, name) for name in self.modes]
        values += [
            record({"number": "double(NULL)", "text": expr}) for expr in category_exprs
        ]
        keyed_df = df.where(f"{quote(self.by)} IS NOT NULL")
        # A double has 53 significant bits, and the logarithm may be rounded up by one.
        exponent = "greatest(floor(log2(abs(value.number))) - 54, -1022 - 52)"
        values = melt(keyed_df, values, [quote(self.by), WEIGHT]).selectExpr(
            "*", f"IF(value.number IS NULL, NULL, pow(2, {exponent})) AS unit"
        )
        return values.selectExpr(
            quote(self.by),
            "column_no",
            "unit",
            "value.text",
            f"{WEIGHT} AS row_count",
            f"CAST({WEIGHT} * bigint(value.number / unit) AS DECIMAL(38, 0)) AS units",
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates and drop those whose rows have all been retracted."""
        sums = {"row_count": "sum(row_count)", "units": "sum(units)"}
        totals_df = aggregate(partials_df, [self.by, "column_no", "unit", "text"], sums)
        return totals_df.where("row_count > 0")

    def report(self, totals_df: DataFrame) -> DataFrame:
        """Compute ``row_count``, ``<column>_mean`` and ``<column>_mode`` for each group."""
        column_stats_df = aggregate(
            totals_df,
            [self.by, "column_no"],
            {
                "row_count": "sum(row_count)",
                "mean": "sum(units * unit) / sum(IF(unit IS NULL, NULL, row_count))",
                "mode": "min_by(text, struct(text IS NULL, -row_count, text))",
            },
        )
        statistics = [
            *((c, "mean") for c in self.means),
            *((c, "mode") for c in self.modes),
        ]
        pivot_exprs = {
            f"{name}_{statistic}": f"max({statistic}) FILTER (WHERE column_no = {index})"
            for index, (name, statistic) in enumerate(statistics)
        }
        return aggregate(
            column_stats_df, [self.by], {"row_count": "max(row_count)", **pivot_exprs}
        )


def track_fill_statistics(
    records: DataFrame,
    key: str,
    statistics: FillStatistics,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a ``report`` of imputation values computed from the latest message per key."""

    def write_batch(
        batch_df: DataFrame, version_dir: str, previous_dir: str | None
    ) -> None:
        partials_df = statistics.tallies(batch_df)
        if previous_dir is not None:
            reader = batch_df.sparkSession.read.schema(partials_df.schema)
            partials_df = partials_df.union(
                reader.parquet(f"{previous_dir}/{_COUNTS_TABLE}")
            )
        totals_df = write_table(
            statistics.combine(partials_df), f"{version_dir}/{_COUNTS_TABLE}"
        )
        write_table(statistics.report(totals_df), f"{version_dir}/{REPORT}")

    return commit_batches(
        build_revision_stream(records, key, statistics.columns),
        output,
        write_batch,
        options,
    )
