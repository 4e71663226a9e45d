"""Impute missing values with constants, or with global or per-group means and modes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from lintel.functions.sql import Scalar, literal, quote
from lintel.functions.values import bounded_mean
from lintel.operators.columns import (
    aggregate,
    as_numbers,
    melt,
    restore_column_names,
    number,
    null_if_non_finite,
    require_columns,
    with_columns,
)
from lintel.operators.lookups import Lookup
from lintel.operators.profile import group_modes
from lintel.operators.rows import ORIGIN, TEST, TRAIN
from lintel.runtime import run_concurrently, local_table, write_table
from lintel.sources.files import read_json, write_json
from lintel.stages import StoredModel

GIVEN, UNFILLED = "given", "unfilled"


def source_column(name: str) -> str:
    """Return the name of the trace column that records the source of each value in ``name``."""
    return f"{name}_filled_by"


@dataclass(frozen=True)
class FillRule:
    """A rule that imputes ``columns`` with a 'constant' ``value``, or their 'mean' or 'mode'.

    If ``by`` is set, the statistic is computed per non-null value of that column.
    Means are never rounded, so mean imputation converts integer columns to doubles.
    """

    method: str
    columns: Sequence[str]
    by: str | None = None
    value: Scalar = None

    def __post_init__(self) -> None:
        if self.method not in ("constant", "mean", "mode"):
            raise ValueError(f"Unknown fill method {self.method!r}")
        if (self.method == "constant") != (self.value is not None):
            raise ValueError(
                "A constant fill needs a value, and no other fill takes one"
            )
        if self.method == "constant" and self.by:
            raise ValueError("A constant fill takes no grouping column")
        if isinstance(self.columns, str) or not self.columns or self.by in self.columns:
            raise ValueError(
                "A fill needs a list of columns that excludes its grouping column"
            )

    @property
    def inputs(self) -> list[str]:
        """The columns that the rule reads."""
        return [*self.columns, self.by] if self.by else list(self.columns)

    @property
    def source(self) -> str:
        """The rule's name in reports: its grouping column, 'constant' or 'overall_<method>'."""
        return self.by or (
            "constant" if self.method == "constant" else f"overall_{self.method}"
        )

    def learn(self, df: DataFrame) -> FittedFill:
        """Compute the rule's fill values from ``df``."""
        if self.method == "constant":
            return FittedFill(self, dict.fromkeys(self.columns, self.value))
        group_keys = [self.by] if self.by else []
        if self.method == "mean":
            input_df = df.where(f"{quote(self.by)} IS NOT NULL") if self.by else df
            stats_df = aggregate(
                input_df,
                group_keys,
                {c: bounded_mean(number(df, c)) for c in self.columns},
            )
        else:
            mode_template = "max(mode_value) FILTER (WHERE column_name = {})"
            mode_exprs = {
                name: mode_template.format(literal(name)) for name in self.columns
            }
            stats_df = aggregate(
                group_modes(df, self.by, self.columns), group_keys, mode_exprs
            )
        return FittedFill(
            self, Lookup.of(stats_df, self.by) if self.by else stats_df.first().asDict()
        )


@dataclass(frozen=True)
class FittedFill:
    """A rule and its fill values: one per column, or a lookup with one row per group."""

    rule: FillRule
    values: Mapping[str, Scalar] | Lookup

    def apply(self, df: DataFrame, trace: bool) -> DataFrame:
        """Impute missing values where a fill value exists, leaving other values unchanged."""
        rule = self.rule
        values = self.values
        temp_columns = {}
        if not isinstance(values, Lookup):
            fill_exprs = [literal(values[name]) for name in rule.columns]
        elif values.is_tiny:
            fill_exprs = [
                values.expression(quote(rule.by), name) for name in rule.columns
            ]
        else:
            temp_columns = {
                f"_fill_{i}": quote(name) for i, name in enumerate(rule.columns)
            }
            df = values.attach(df, quote(rule.by), temp_columns)
            fill_exprs = list(temp_columns)

        updates = {}
        for name, fill in zip(rule.columns, fill_exprs):
            value = (
                number(df, name)
                if rule.method == "mean"
                else null_if_non_finite(df, name)
            )
            updates[name] = f"coalesce({value}, {fill})"
            if trace:
                source = source_column(name)
                is_imputed = f"{value} IS NULL AND {fill} IS NOT NULL"
                updates[source] = (
                    f"IF({is_imputed}, {literal(rule.source)}, {quote(source)})"
                )
        imputed_df = with_columns(df, updates)
        return imputed_df.drop(*temp_columns) if temp_columns else imputed_df


class ImputerModel(StoredModel):
    """Applies fitted fill values, in order, to a batch or streaming DataFrame."""

    def __init__(self, fills: Iterable[FittedFill]) -> None:
        super().__init__()
        self.fills = list(fills)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._apply(dataset, trace=False)

    def trace(self, df: DataFrame) -> DataFrame:
        """Impute ``df`` and add ``<column>_filled_by``: 'given', a rule's source or 'unfilled'."""
        names = [name for fill in self.fills for name in fill.rule.columns]
        status_exprs = {
            source_column(name): _fill_status_expr(df, name) for name in names
        }
        return self._apply(with_columns(df, status_exprs), trace=True)

    def _apply(self, df: DataFrame, trace: bool) -> DataFrame:
        require_columns(df, [name for fill in self.fills for name in fill.rule.inputs])
        for fill in self.fills:
            df = fill.apply(df, trace)
        return df

    def write_state(self, spark: SparkSession, folder: str) -> None:
        """Write the rules and scalar fill values as JSON, and each group lookup as a table."""
        steps, write_tasks = [], []
        for i, fill in enumerate(self.fills):
            steps.append({"rule": asdict(fill.rule)})
            if isinstance(fill.values, Lookup):
                write_tasks.append(
                    partial(write_table, fill.values.table, f"{folder}/groups-{i}")
                )
            else:
                steps[-1]["values"] = dict(fill.values)
        run_concurrently(spark, write_tasks)
        write_json(spark, f"{folder}/fills.json", steps)

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> ImputerModel:
        def load_step(index: int, step: Mapping) -> FittedFill:
            rule = FillRule(**step["rule"])
            if rule.by is None:
                return FittedFill(rule, step["values"])
            lookup_df = spark.read.parquet(f"{folder}/groups-{index}")
            return FittedFill(rule, Lookup.of(lookup_df, rule.by))

        steps = enumerate(read_json(spark, f"{folder}/fills.json"))
        return cls(
            run_concurrently(spark, [partial(load_step, i, step) for i, step in steps])
        )


class Imputer(Estimator):
    """Fits a sequence of fill rules, each on the output of the preceding rules."""

    def __init__(self, rules: Sequence[FillRule]) -> None:
        super().__init__()
        self.rules = rules

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        require_columns(dataset, [name for rule in self.rules for name in rule.inputs])
        fills: list[FittedFill] = []
        for rules in _batch_independent_rules(self.rules):
            imputed_df = ImputerModel(fills).transform(dataset)
            fills += run_concurrently(
                dataset.sparkSession, [partial(r.learn, imputed_df) for r in rules]
            )
        return ImputerModel(fills)

    def learn_for(self, df: DataFrame, columns: Iterable[str]) -> dict[int, FittedFill]:
        """Fit only the rules that ``columns`` depend on; return them in order, keyed by index."""
        indices, required_columns = [], set(columns)
        for index, rule in reversed(list(enumerate(self.rules))):
            if required_columns.intersection(rule.columns):
                indices.insert(0, index)
                required_columns.update(rule.inputs)
        return dict(
            zip(indices, Imputer([self.rules[i] for i in indices]).fit(df).fills)
        )


def _batch_independent_rules(rules: Sequence[FillRule]) -> Iterator[list[FillRule]]:
    """Batch consecutive rules for concurrent fitting; none reads an earlier member's output."""
    batch: list[FillRule] = []
    for rule in rules:
        if any(set(rule.inputs) & set(earlier.columns) for earlier in batch):
            yield batch
            batch = []
        batch.append(rule)
    yield batch


def _fill_status_expr(df: DataFrame, name: str) -> str:
    return f"IF({null_if_non_finite(df, name)} IS NULL, '{UNFILLED}', '{GIVEN}')"


def impute_missing(df: DataFrame, *rules: FillRule) -> DataFrame:
    """Fit ``rules`` on ``df`` and return the imputed DataFrame."""
    return Imputer(rules).fit(df).transform(df)


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: Scalar = "NA"
) -> DataFrame:
    """Impute missing values with a constant."""
    return impute_missing(df, FillRule("constant", columns, value=value))


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with each column's overall mean."""
    return impute_missing(df, FillRule("mean", columns))


def fill_group_mean(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the mean of the row's group."""
    return impute_missing(df, FillRule("mean", columns, by))


def fill_group_mode(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the mode of the row's group."""
    return impute_missing(df, FillRule("mode", columns, by))


def fill_mode_fallback(
    df: DataFrame, column: str, group_keys: Sequence[str]
) -> DataFrame:
    """Impute with the group mode, trying each key in turn; ``filled_by`` records the one used."""
    traced_df = (
        Imputer([FillRule("mode", [column], by) for by in group_keys]).fit(df).trace(df)
    )
    return traced_df.withColumnRenamed(source_column(column), "filled_by")


def fill_report(
    combined_df: DataFrame, model: ImputerModel, columns: Sequence[str]
) -> DataFrame:
    """Count values missing before, imputed ``by_<source>`` and still missing per origin and column."""
    traced_df = model.trace(combined_df)
    status_exprs = [
        (
            quote(source_column(c))
            if source_column(c) in traced_df.columns
            else _fill_status_expr(traced_df, c)
        )
        for c in columns
    ]
    placeholder_df = local_table(
        combined_df.sparkSession,
        [(origin, i, None) for origin in (TRAIN, TEST) for i in range(len(columns))],
        f"{ORIGIN} string, column_no int, value string",
    )
    missing_df = (
        melt(traced_df, status_exprs, [ORIGIN])
        .where(f"value != '{GIVEN}'")
        .unionByName(placeholder_df)
    )
    sources = [fill.rule.source for fill in model.fills]
    count_exprs = {
        "missing_before": "count(value)",
        **{
            f"by_{source}": f"count_if(value = {literal(source)})" for source in sources
        },
        "missing_after": f"count_if(value = '{UNFILLED}')",
    }
    return restore_column_names(
        aggregate(missing_df, [ORIGIN, "column_no"], count_exprs), columns
    )


def leakage_audit(
    combined_df: DataFrame, by: str, columns: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Measure how much including the unlabelled rows shifts the group means used for imputation.

    ``moved`` is true if only the pooled mean exists, or if its relative difference from the
    training mean exceeds ``tolerance``.
    """
    keyed_df = combined_df.where(f"{quote(by)} IS NOT NULL")
    passthrough = [quote(by), f"{ORIGIN} = '{TRAIN}' AS _labelled"]
    means_df = aggregate(
        melt(keyed_df, as_numbers(keyed_df, columns), passthrough),
        [by, "column_no"],
        {
            "train_mean": "avg(value) FILTER (WHERE _labelled)",
            "pooled_mean": "avg(value)",
            "train_gaps": "count_if(value IS NULL AND _labelled)",
            "test_gaps": "count_if(value IS NULL AND NOT _labelled)",
        },
    )
    exceeds_tolerance = (
        f"abs(pooled_mean - train_mean) > {literal(tolerance)} * abs(train_mean)"
    )
    moved_expr = f"coalesce({exceeds_tolerance}, pooled_mean IS NOT NULL) AS moved"
    return restore_column_names(means_df, columns).selectExpr("*", moved_expr)
