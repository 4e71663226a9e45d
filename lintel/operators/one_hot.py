"""One-hot encoding without dropping a reference level.

A level is a distinct non-null value, compared exactly. A slot is a level's zero-based index across
all columns, ordered by input column and then by code point. Null and unseen values set no
indicator.

The wide format uses one column per level, so it requires a reasonably small vocabulary. The
vocabulary table and the sparse format (an array of active slots per row) support any cardinality.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from lintel.functions.sql import array_of, literal, quote
from lintel.operators.columns import (
    aggregate,
    melt,
    restore_column_names,
    require_columns,
    with_columns,
)
from lintel.operators.encode import category_text
from lintel.operators.lookups import Lookup
from lintel.operators.ranking import add_row_numbers
from lintel.runtime import checkpointed, run_concurrently
from lintel.sources.files import read_json, write_json
from lintel.stages import StoredModel

_UNSAFE_IN_NAME = "[^A-Za-z0-9_]+"
# Default limits on the number of wide-format columns and the number of levels a model collects.
MAX_WIDE_LEVELS = 10_000
MAX_LEARNED_LEVELS = 1_000_000


class Indicator(NamedTuple):
    """An indicator variable for one level of a categorical column."""

    slot: int
    column: str
    level: str

    @property
    def label(self) -> str:
        """Display label containing the column name and the unmodified level."""
        return f"{self.column}_{self.level}"

    @property
    def name(self) -> str:
        """Column name sanitized for any file format. The slot suffix prevents name collisions."""
        return re.sub(_UNSAFE_IN_NAME, "_", f"{self.label}_{self.slot}")


def melt_levels(
    df: DataFrame, columns: Sequence[str], id_exprs: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to string values with ``melt``, dropping nulls."""
    return melt(df, [category_text(df, name) for name in columns], id_exprs).where(
        "value IS NOT NULL"
    )


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one (``column_name``, ``level_text``) row per level."""
    levels = restore_column_names(melt_levels(df, columns).distinct(), columns)
    return levels.withColumnRenamed("value", "level_text")


def build_vocabulary(
    df: DataFrame,
    columns: Sequence[str],
    count_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a table of all levels with their ``slot`` and ``indicator_name``.

    Each entry in ``count_conditions`` adds a column counting the level's rows that match a SQL
    condition.
    """
    count_conditions = count_conditions or {"row_count": "true"}
    flag_exprs = [
        f"{condition} AS {quote(name)}" for name, condition in count_conditions.items()
    ]
    counts_df = aggregate(
        melt_levels(df, columns, flag_exprs),
        ["column_no", "value"],
        {name: f"count_if({quote(name)})" for name in count_conditions},
    )
    name_expr = "concat_ws('_', column_name, value, string(place - 1))"
    return restore_column_names(
        add_row_numbers(counts_df, ["column_no", "value"]), columns
    ).selectExpr(
        "column_name",
        "value AS level_text",
        "int(place - 1) AS slot",
        *map(quote, count_conditions),
        f"regexp_replace({name_expr}, {literal(_UNSAFE_IN_NAME)}, '_') AS indicator_name",
    )


def hot_slots(df: DataFrame, columns: Sequence[str], levels: DataFrame) -> DataFrame:
    """Replace ``columns`` with a sparse encoding: ``slot_count`` and ascending ``hot_slots``.

    ``levels`` is the output of ``build_vocabulary`` for the same columns. Each column's lookup is
    sized separately, so only columns with too many levels to broadcast require a shuffle.
    """
    vocabulary_df = checkpointed(levels.select("column_name", "level_text", "slot"))

    def build_lookup(name: str) -> Lookup:
        return Lookup.of(
            vocabulary_df.where(f"column_name = {literal(name)}"), "level_text"
        )

    lookups = run_concurrently(
        df.sparkSession, [partial(build_lookup, name) for name in columns]
    )
    slot_exprs, temp_cols = [], []
    for name, lookup in zip(columns, lookups):
        if lookup.is_tiny:
            slot_exprs.append(lookup.expression(category_text(df, name), "slot"))
        else:
            temp_cols.append(f"_slot_{len(temp_cols)}")
            df = lookup.attach(df, category_text(df, name), {temp_cols[-1]: "slot"})
    sparse_exprs = {
        "slot_count": literal(sum(lookup.row_count for lookup in lookups)),
        "hot_slots": f"sort_array(array_compact({array_of(slot_exprs + temp_cols)}))",
    }
    return with_columns(df, sparse_exprs).drop(*columns, *temp_cols)


class OneHotModel(StoredModel):
    """Replaces each categorical column with one boolean column per level (wide format)."""

    def __init__(self, levels: Mapping[str, Sequence[str]]) -> None:
        super().__init__()
        self.levels = {column: sorted(values) for column, values in levels.items()}
        pairs = [
            (column, level)
            for column, values in self.levels.items()
            for level in values
        ]
        self.indicators = [Indicator(slot, *pair) for slot, pair in enumerate(pairs)]

    @classmethod
    def from_table(
        cls,
        levels: DataFrame,
        columns: Sequence[str],
        max_levels: int = MAX_WIDE_LEVELS,
    ) -> OneHotModel:
        """Build a model from ``column_name`` and ``level_text`` rows, such as a vocabulary."""
        rows = levels.select("column_name", "level_text").take(max_levels + 1)
        if len(rows) > max_levels:
            raise ValueError(
                f"{list(columns)} have more than {max_levels} levels. "
                "Drop free-text columns, raise max_levels or use hot_slots."
            )
        return cls(
            {
                name: [level for column, level in rows if column == name]
                for name in columns
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.levels)
        passthrough_cols = [
            quote(name) for name in dataset.columns if name not in self.levels
        ]
        indicator_exprs = [
            f"{category_text(dataset, ind.column)} <=> {literal(ind.level)} AS {quote(ind.name)}"
            for ind in self.indicators
        ]
        return dataset.selectExpr(*passthrough_cols, *indicator_exprs)

    def write_state(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/levels.json", self.levels)

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> OneHotModel:
        return cls(read_json(spark, f"{folder}/levels.json"))

    def list_indicators(self, wide_df: DataFrame) -> DataFrame:
        """Collapse the indicator columns into ``indicators``, a sorted array of active labels."""
        indicators = sorted(self.indicators, key=lambda ind: ind.label)
        labels = array_of(
            f"IF({quote(ind.name)}, {literal(ind.label)}, NULL)" for ind in indicators
        )
        indicator_cols = {ind.name for ind in indicators}
        return wide_df.selectExpr(
            *(quote(name) for name in wide_df.columns if name not in indicator_cols),
            f"CAST(array_compact({labels}) AS ARRAY<STRING>) AS indicators",
        )


class OneHotEncoder(Estimator):
    """Learns the levels of categorical columns for wide-format one-hot encoding."""

    def __init__(
        self, columns: Sequence[str], max_levels: int = MAX_WIDE_LEVELS
    ) -> None:
        super().__init__()
        self.columns = columns
        self.max_levels = max_levels

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        if not self.columns:
            return OneHotModel({})
        levels = distinct_levels(dataset, self.columns)
        return OneHotModel.from_table(levels, self.columns, self.max_levels)


def one_hot(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_WIDE_LEVELS
) -> DataFrame:
    """One-hot encode ``columns`` in wide format using the levels found in ``df``.

    Raises ``ValueError`` if there are more than ``max_levels`` levels.
    """
    return OneHotEncoder(columns, max_levels).fit(df).transform(df)


def unknown_levels(
    messages_df: DataFrame,
    columns: Sequence[str],
    known_df: DataFrame,
    message_key: str,
    key: str,
) -> DataFrame:
    """Report the levels in ``messages_df`` that do not appear in ``known_df``.

    For each unknown level, ``messages`` counts distinct message keys and ``keys`` counts distinct
    non-null row keys. Known levels are filtered out before the distinct counts.
    """
    key_exprs = [f"{quote(message_key)} AS message_key", f"{quote(key)} AS row_key"]
    values_df = restore_column_names(
        melt_levels(messages_df, columns, key_exprs), columns
    )
    values_df = values_df.withColumnRenamed("value", "level_text")
    lookup_key = "concat(hex(column_name), ':', level_text)"
    lookup = Lookup.of(
        known_df.selectExpr(f"{lookup_key} AS level").distinct(), "level"
    )
    return aggregate(
        lookup.attach(values_df, lookup_key, {"is_known": "true"}).where(
            "is_known IS NULL"
        ),
        ["column_name", "level_text"],
        {"messages": "count(DISTINCT message_key)", "keys": "count(DISTINCT row_key)"},
    )
