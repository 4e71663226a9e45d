"""Fit a recipe's preprocessing steps once and apply them to any batch or stream."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from lintel.functions.sql import quote
from lintel.operators.columns import (
    NUMBER,
    SchemaError,
    columns_of_kind,
    get_type_kind,
    require_columns,
    with_columns,
)
from lintel.operators.encode import (
    add_presence_flags,
    add_sums,
    as_category,
    encode_ordinal,
)
from lintel.operators.impute import Imputer, ImputerModel, FittedFill
from lintel.operators.one_hot import OneHotEncoder, OneHotModel
from lintel.operators.outliers import rejected_labels
from lintel.operators.quantiles import Quartiles, quartiles
from lintel.operators.rows import ORIGIN, TEST, TRAIN, stack_tables
from lintel.operators.scale import RobustScalerModel
from lintel.operators.selection import near_constant_columns
from lintel.plans.recipe import Recipe
from lintel.runtime import run_concurrently
from lintel.sources.files import read_json, write_json
from lintel.sources.versions import VersionedFolder, write_tables
from lintel.stages import StoredModel

STATE = "preparation"

log = logging.getLogger(__name__)


def _derive_features(df: DataFrame, recipe: Recipe, imputer: ImputerModel) -> DataFrame:
    """Apply the steps that precede scaling: imputation, encoding and feature derivation."""
    encoded_df = encode_ordinal(
        as_category(imputer.transform(df), recipe.codes), recipe.scales
    )
    return add_presence_flags(add_sums(encoded_df, recipe.totals), recipe.flags)


class PreparationModel(StoredModel):
    """A recipe with its fitted state. Each output row depends on a single input row.

    ``transform`` produces one boolean column per level. ``encode`` keeps nominal features as
    strings, an equivalent but much narrower representation that the boosters consume directly.
    Both pass non-feature columns through.
    """

    def __init__(
        self,
        recipe: Recipe,
        kinds: Mapping[str, str],
        near_constant: Sequence[str],
        imputer: ImputerModel,
        scaler: RobustScalerModel,
        encoder: OneHotModel,
    ) -> None:
        super().__init__()
        self.recipe = recipe
        self.kinds = dict(kinds)
        self.near_constant = list(near_constant)
        self.imputer = imputer
        self.scaler = scaler
        self.encoder = encoder
        self.pruned = [*recipe.drop_reasons, *near_constant]
        self.features = [
            name for name in [*kinds, *recipe.derived] if name not in self.pruned
        ]
        self.inputs = recipe.step_inputs | (set(kinds) - set(self.pruned))

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` if a required column is missing or its type kind changed since fitting."""
        require_columns(df, self.inputs, "The input")
        type_errors = [
            f"{name} must be of kind {kind}"
            for name, kind in self.kinds.items()
            if name in self.inputs and get_type_kind(df.schema[name].dataType) != kind
        ]
        if type_errors:
            raise SchemaError("; ".join(type_errors))

    def encode(self, df: DataFrame) -> DataFrame:
        """Impute, derive and scale features, keeping nominal features as strings."""
        self.check(df)
        return self.scaler.transform(
            _derive_features(df, self.recipe, self.imputer).drop(*self.pruned)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if len(self.encoder.indicators) > self.recipe.max_wide_levels:
            raise ValueError(
                "Too many levels for a column each; raise max_wide_levels or use encode"
            )
        return self.encoder.transform(self.encode(dataset))

    def write_state(self, spark: SparkSession, state_dir: str) -> None:
        for stage in (self.imputer, self.scaler, self.encoder):
            stage.write_state(spark, state_dir)
        state = {
            "recipe": self.recipe.to_dict(),
            "kinds": self.kinds,
            "near_constant": self.near_constant,
        }
        write_json(spark, f"{state_dir}/preparation.json", state)

    @classmethod
    def read_state(cls, spark: SparkSession, state_dir: str) -> PreparationModel:
        state = read_json(spark, f"{state_dir}/preparation.json")
        return cls(
            Recipe.from_dict(state["recipe"]),
            state["kinds"],
            state["near_constant"],
            ImputerModel.read_state(spark, state_dir),
            RobustScalerModel.read_state(spark, state_dir),
            OneHotModel.read_state(spark, state_dir),
        )


class Preparation(Estimator):
    """Estimator that fits a recipe on stacked tables or on a single labelled table.

    Outliers and rows with invalid labels are included when fitting pruning, imputation and
    categorical levels. Only the scaler is restricted to the trainable rows.
    """

    def __init__(self, recipe: Recipe) -> None:
        super().__init__()
        self.recipe = recipe

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        recipe = self.recipe
        recipe.check(dataset)
        labelled_df = (
            dataset.where(f"{ORIGIN} = '{TRAIN}'")
            if ORIGIN in dataset.columns
            else dataset
        )
        source_df = dataset if recipe.learn_from == "all" else labelled_df
        (numeric_fills, feature_quartiles), (nominal_fills, near_constant, encoder) = (
            run_concurrently(
                dataset.sparkSession,
                [
                    partial(self._learn_numbers, source_df, labelled_df),
                    partial(self._learn_categories, source_df),
                ],
            )
        )
        log.info("Near-constant features: %s", ", ".join(near_constant) or "none")
        fills = numeric_fills | nominal_fills
        return PreparationModel(
            recipe,
            {
                name: get_type_kind(dataset.schema[name].dataType)
                for name in recipe.features(dataset)
            },
            near_constant,
            ImputerModel(fills[idx] for idx in sorted(fills)),
            RobustScalerModel(
                {
                    name: stats
                    for name, stats in feature_quartiles.items()
                    if name not in near_constant
                }
            ),
            encoder,
        )

    def _learn_numbers(
        self, source_df: DataFrame, labelled_df: DataFrame
    ) -> tuple[dict[int, FittedFill], dict[str, Quartiles]]:
        """Fit fill values for non-nominal columns and compute quartiles for numeric features."""
        recipe = self.recipe
        non_nominal_cols = set(source_df.columns) - set(recipe.nominal(source_df))
        fills = Imputer(recipe.fills).learn_for(source_df, non_nominal_cols)
        trainable_df = labelled_df.where(recipe.is_trainable(labelled_df))
        features_df = _derive_features(
            trainable_df, recipe, ImputerModel(fills.values())
        )
        feature_cols = [
            name
            for name in recipe.features(features_df)
            if name not in recipe.drop_reasons
        ]
        return fills, quartiles(
            features_df, columns_of_kind(features_df, NUMBER, feature_cols)
        )

    def _learn_categories(
        self, source_df: DataFrame
    ) -> tuple[dict[int, FittedFill], list[str], OneHotModel]:
        """Fit nominal fill values, find near-constant features and fit the encoder without them."""
        recipe = self.recipe
        nominal_cols = self.recipe.nominal(source_df)
        fills, near_constant = run_concurrently(
            source_df.sparkSession,
            [
                partial(Imputer(recipe.fills).learn_for, source_df, nominal_cols),
                partial(find_near_constant, source_df, recipe),
            ],
        )
        encoder = OneHotEncoder(
            [name for name in nominal_cols if name not in near_constant],
            recipe.max_levels,
        )
        return (
            fills,
            near_constant,
            encoder.fit(ImputerModel(fills.values()).transform(source_df)),
        )


def find_near_constant(df: DataFrame, recipe: Recipe) -> list[str]:
    """Return near-constant features, excluding the recipe's dropped and categorical code columns."""
    excluded_cols = {*recipe.drop_reasons, *recipe.codes}
    candidate_cols = [name for name in recipe.features(df) if name not in excluded_cols]
    return near_constant_columns(df, candidate_cols, recipe.near_constant_percent)


def validate_and_stack(
    recipe: Recipe, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Validate both tables against the recipe and each other, then union them."""
    recipe.check(train_df)
    require_columns(
        test_df, [recipe.key, *recipe.features(train_df)], "The unlabelled table"
    )
    return stack_tables(train_df, test_df.drop(recipe.label))


def rows_to_prepare(stacked_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Select the trainable and unlabelled rows and replace the label with the target."""
    filtered_df = stacked_df.where(
        f"{ORIGIN} = '{TEST}' OR {recipe.is_trainable(stacked_df)}"
    )
    return with_columns(
        filtered_df, {recipe.target: f"ln({quote(recipe.label)})"}
    ).drop(recipe.label)


def load_preparation(spark: SparkSession, output_dir: str) -> PreparationModel:
    """Load the preparation model from the output of ``prepare_features`` or a training job."""
    return PreparationModel.read_state(
        spark, f"{VersionedFolder(spark, output_dir).current()}/{STATE}"
    )


class PreparationResult(NamedTuple):
    """The fitted preparation model and the saved train and test feature tables."""

    model: PreparationModel
    train: DataFrame
    test: DataFrame


def prepare_features(
    train_df: DataFrame, test_df: DataFrame, recipe: Recipe, output_dir: str
) -> PreparationResult:
    """Build feature tables from raw labelled and unlabelled tables.

    Publishes ``train`` and ``test`` with the same features, ``rejected_labels`` and the fitted
    state. The tables are built from the reloaded state, just as future data will be.
    """
    spark = train_df.sparkSession
    stacked_df = validate_and_stack(recipe, train_df, test_df)
    with VersionedFolder(spark, output_dir).new_version() as version_dir:
        Preparation(recipe).fit(stacked_df).write_state(spark, f"{version_dir}/{STATE}")
        model = PreparationModel.read_state(spark, f"{version_dir}/{STATE}")
        features_df = model.transform(rows_to_prepare(stacked_df, recipe))
        tables = write_tables(
            version_dir,
            {
                TRAIN: features_df.where(f"{ORIGIN} = '{TRAIN}'").drop(ORIGIN),
                TEST: features_df.where(f"{ORIGIN} = '{TEST}'").drop(
                    ORIGIN, recipe.target
                ),
                "rejected_labels": rejected_labels(train_df, recipe.key, recipe.label),
            },
        )
    return PreparationResult(model, tables[TRAIN], tables[TEST])
