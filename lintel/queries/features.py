"""Feature encoding, derivation and scaling, as individual steps and as a full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel import housing
from lintel.housing import KEY, LABEL, NOMINAL, NUMERIC, RECIPE, TARGET
from lintel.operators import encode, impute, outliers, scale
from lintel.operators.columns import select_columns
from lintel.operators.one_hot import (
    MAX_WIDE_LEVELS,
    OneHotModel,
    hot_slots,
    build_vocabulary,
)
from lintel.operators.rows import ORIGIN, TEST, TRAIN, stack_tables
from lintel.plans import exploration, preparation
from lintel.plans.recipe import Recipe
from lintel.queries.tables import (
    stacked_homes,
    train_test_homes,
    home_feed,
    labelled_homes,
    prepared_records,
)
from lintel.runtime import scratch_path
from lintel.sources.versions import VersionedFolder


def _publish(name: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return VersionedFolder(spark, scratch_path(spark, name)).publish({name: df})[name]


def as_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each home's dwelling class to a string.

    The class is a categorical code. A numeric type would wrongly imply order and distance.
    """
    homes = stacked_homes(spark, data_dir).select(ORIGIN, KEY, *RECIPE.codes)
    return encode.as_category(homes, RECIPE.codes)


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ordinal grades as ranks, using 0 for missing grades and null for unrecognized ones.

    Unlike one-hot indicators, ranks let a single tree split separate higher grades from lower ones.
    """
    ordinal_df = select_columns(
        stacked_homes(spark, data_dir), [ORIGIN, KEY, *housing.ORDINAL]
    )
    imputed_df = impute.fill_constant(ordinal_df, housing.ORDINAL, housing.ABSENT)
    return encode.encode_ordinal(imputed_df, RECIPE.scales)


def add_totals_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive five totals and six presence flags for each home from unimputed values.

    Trees split on one feature at a time, so they would need many splits to approximate a sum.
    """
    totals_df = encode.add_sums(stacked_homes(spark, data_dir), RECIPE.totals)
    derived_df = encode.add_presence_flags(totals_df, RECIPE.flags)
    return select_columns(derived_df, [ORIGIN, KEY, *RECIPE.derived])


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the nominal levels with their indices, indicator names and row counts.

    Reusing this vocabulary gives later tables the same encoded schema. A model cannot learn
    anything about a level that has no labelled rows.
    """
    count_filters = {
        f"{origin}_rows": f"{ORIGIN} = '{origin}'" for origin in (TRAIN, TEST)
    }
    return _publish(
        "vocabulary",
        build_vocabulary(stacked_homes(spark, data_dir), NOMINAL, count_filters),
    )


def one_hot(
    spark: SparkSession, data_dir: str, max_levels: int = MAX_WIDE_LEVELS
) -> DataFrame:
    """Write the wide one-hot table and return each home's active indices as a list.

    Train and test share one vocabulary, so an index refers to the same level in both.
    """
    homes = select_columns(stacked_homes(spark, data_dir), [ORIGIN, KEY, *NOMINAL])
    vocabulary = build_vocabulary(homes, NOMINAL)
    _publish(
        "one_hot",
        OneHotModel.from_table(vocabulary, NOMINAL, max_levels).transform(homes),
    )
    return hot_slots(homes, NOMINAL, vocabulary)


def unknown_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values that the encoders cannot represent, with the number of affected homes.

    Scoring silently treats these values as missing. High counts mean the model needs retraining or
    the source data needs fixing.
    """
    homes = stacked_homes(spark, data_dir)
    feed = home_feed(spark, data_dir)
    return exploration.audit_levels(homes, feed, RECIPE).withColumnRenamed(
        "keys", "homes"
    )


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform valid prices and quarantine invalid ones with a rejection reason.

    On a log scale, the same relative error has equal weight for cheap and expensive homes.
    """
    prices = labelled_homes(spark, data_dir).select(KEY, LABEL)
    _publish("rejected_labels", outliers.rejected_labels(prices, KEY, LABEL))
    return outliers.log_target(prices, LABEL, TARGET)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler, returning each numeric feature's exact training quartiles.

    Later tables are scaled with these statistics instead of their own, so values stay comparable.
    """
    scaler = scale.RobustScaler(NUMERIC).fit(
        RECIPE.training_rows(labelled_homes(spark, data_dir))
    )
    with VersionedFolder(spark, scratch_path(spark, "scaler")).new_version() as folder:
        scaler.write_state(spark, folder)
    return scaler.summary(spark)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the unimputed numeric features by the training rows' median and IQR.

    Unlike mean and standard deviation, these are robust to outliers such as very large lots.
    Unlabelled homes are scaled but are not used to fit the scaler.
    """
    train, test = train_test_homes(spark, data_dir)
    fit_df = RECIPE.training_rows(train)
    homes = select_columns(stack_tables(fit_df, test), [ORIGIN, KEY, *NUMERIC])
    return scale.robust_scale(homes, NUMERIC, fit_on=fit_df)


def _build_prepared_records(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> DataFrame:
    output_path = scratch_path(spark, "features")
    model, train, test = preparation.prepare_features(
        *train_test_homes(spark, data_dir), recipe, output_path
    )
    return prepared_records(stack_tables(train, test), model, [ORIGIN, KEY, TARGET])


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-ready features, fitting pruning, imputation and encoding on train and test.

    This runs the full recipe, and every model is trained on its output. The job writes one boolean
    column per level; the returned DataFrame lists the active indicators instead, so its schema does
    not depend on the data.
    """
    return _build_prepared_records(spark, data_dir, RECIPE)


def prepare_features_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-ready features, fitting only on the labelled homes to avoid leakage.

    Unlabelled homes are transformed exactly like new homes that arrive after deployment.
    """
    return _build_prepared_records(spark, data_dir, RECIPE.learning_from("train"))
