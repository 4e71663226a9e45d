"""Declarative configuration for preprocessing a labelled table into model features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from lintel.functions.sql import quote
from lintel.functions.values import is_positive
from lintel.operators.columns import (
    OTHER,
    TEXT,
    SchemaError,
    columns_of_kind,
    get_type_kind,
    require_columns,
)
from lintel.operators.encode import flag_name
from lintel.operators.impute import FillRule
from lintel.operators.one_hot import MAX_LEARNED_LEVELS, MAX_WIDE_LEVELS
from lintel.operators.outliers import log_target, within_bounds
from lintel.operators.rows import ORIGIN


@dataclass(frozen=True)
class Recipe:
    """Preprocessing steps for a table's columns, applied in the order of the fields below.

    Every numeric, string or boolean column is a feature, except the key, label and ``carried``
    columns. Columns of other types pass through unchanged.

    Attributes:
        key: The column that identifies a row.
        label: The positive quantity to predict.
        target: The column name for the label's natural logarithm, which models are trained on.
        carried: Non-feature columns that are passed through if present.
        dropped: Features to drop, grouped by reason.
        near_constant_percent: A feature is dropped if its most frequent value occurs in more
            than this percentage of rows.
        codes: Numeric columns that hold categorical codes. Exempt from the near-constant check.
        discrete: Numeric columns that hold counts or ratings. Used only in reports.
        upper_bounds: Labelled rows with a raw value above its bound are excluded from training.
        fills: Imputation rules for missing values, applied in order.
        scales: Each ordinal column's levels, in ascending order from rank 0.
        totals: Derived features that sum other columns.
        flags: Columns, including totals, that get a presence flag.
        max_levels: The maximum total number of levels across nominal features. Preparation fails
            above this limit, since it usually means that free text was treated as categorical.
        max_wide_levels: The maximum number of levels to expand into one-hot columns.
            Training and scoring never use that wide format.
        learn_from: Whether pruning, imputation and levels are fitted on the labelled table only
            ('train') or on 'all' rows, which leaks unlabelled data into the features.
    """

    key: str
    label: str
    target: str = "log_label"
    carried: Sequence[str] = ()
    dropped: Mapping[str, Sequence[str]] = field(default_factory=dict)
    near_constant_percent: float = 96
    codes: Sequence[str] = ()
    discrete: Sequence[str] = ()
    upper_bounds: Mapping[str, float] = field(default_factory=dict)
    fills: Sequence[FillRule] = ()
    scales: Mapping[str, Sequence[str]] = field(default_factory=dict)
    totals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    flags: Sequence[str] = ()
    max_levels: int = MAX_LEARNED_LEVELS
    max_wide_levels: int = MAX_WIDE_LEVELS
    learn_from: str = "train"

    def __post_init__(self) -> None:
        if self.learn_from not in ("train", "all"):
            raise ValueError(f"learn_from is 'train' or 'all', not {self.learn_from!r}")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Recipe:
        """Build a recipe from ``to_dict`` output or a parsed, hand-written JSON config."""
        return cls(
            **{
                **config,
                "fills": [FillRule(**rule) for rule in config.get("fills", ())],
            }
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the recipe as a JSON-serializable dict."""
        return asdict(self)

    def learning_from(self, learn_from: str) -> Recipe:
        """Return a copy of the recipe with the given ``learn_from``."""
        return replace(self, learn_from=learn_from)

    @property
    def drop_reasons(self) -> dict[str, str]:
        """A mapping from each dropped feature to its drop reason."""
        return {
            name: reason for reason, names in self.dropped.items() for name in names
        }

    @property
    def derived(self) -> list[str]:
        """The names of the derived features: totals and presence flags."""
        return [*self.totals, *map(flag_name, self.flags)]

    @property
    def step_inputs(self) -> set[str]:
        """The raw input columns for imputation, encoding, totals and flags."""
        imputer_inputs = {name for rule in self.fills for name in rule.inputs}
        summed_cols = {name for names in self.totals.values() for name in names}
        return (
            imputer_inputs
            | summed_cols
            | {*self.codes, *self.scales}
            | (set(self.flags) - set(self.totals))
        )

    @property
    def quantities(self) -> set[str]:
        """The raw columns that must be numeric because the recipe uses them in calculations."""
        mean_imputed_cols = {
            name
            for rule in self.fills
            if rule.method == "mean"
            for name in rule.columns
        }
        summed_cols = {name for names in self.totals.values() for name in names}
        return {
            self.label,
            *self.upper_bounds,
            *self.flags,
            *mean_imputed_cols,
            *summed_cols,
        } - set(self.totals)

    def features(self, df: DataFrame) -> list[str]:
        """Return the raw feature columns of ``df``, before pruning."""
        excluded_cols = (self.key, self.label, ORIGIN, *self.carried)
        return [
            f.name
            for f in df.schema
            if f.name not in excluded_cols and get_type_kind(f.dataType) != OTHER
        ]

    def nominal(self, df: DataFrame) -> list[str]:
        """Return the nominal features: code and string columns that are not ordinal or dropped."""
        nominal_cols = {*self.codes, *columns_of_kind(df, TEXT)} - {
            *self.scales,
            *self.drop_reasons,
        }
        return [name for name in self.features(df) if name in nominal_cols]

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` if a labelled table lacks required columns or has conflicting ones."""
        required_cols = [
            self.key,
            self.label,
            *self.drop_reasons,
            *self.upper_bounds,
            *self.step_inputs,
        ]
        require_columns(df, required_cols, "The table for this recipe")
        conflicting_cols = sorted({self.target, *self.derived} & set(df.columns))
        if conflicting_cols:
            raise SchemaError(
                f"The recipe would overwrite the columns {', '.join(conflicting_cols)}"
            )

    def is_trainable(self, df: DataFrame) -> str:
        """Build a SQL predicate for raw rows with a valid label and no value above its upper bound."""
        return f"({is_positive(quote(self.label))} AND {within_bounds(df, self.upper_bounds)})"

    def training_rows(self, labelled_df: DataFrame) -> DataFrame:
        """Filter to the trainable raw rows and add the target column."""
        return log_target(
            labelled_df.where(self.is_trainable(labelled_df)), self.label, self.target
        )
