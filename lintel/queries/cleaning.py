"""Feature pruning, outlier removal and missing value imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lintel import housing
from lintel.housing import DWELLING_CLASS, FEATURES, KEY, LABEL, NEIGHBORHOOD, RECIPE
from lintel.operators import columns, impute, outliers, selection
from lintel.operators.rows import ORIGIN, stack_tables
from lintel.plans import cleaning
from lintel.queries.tables import (
    stacked_homes,
    train_test_homes,
    home_records,
    labelled_homes,
)
from lintel.runtime import scratch_path


def _select_home_columns(
    spark: SparkSession, data_dir: str, cols: Sequence[str]
) -> DataFrame:
    return columns.select_columns(stacked_homes(spark, data_dir), [ORIGIN, KEY, *cols])


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the origin and numeric columns for all homes."""
    homes = columns.clean_missing(_select_home_columns(spark, data_dir, FEATURES))
    return columns.select_by_type(homes, [columns.NUMBER], keep=[ORIGIN])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the features that the recipe lists as collinear, sparse or weak."""
    homes = columns.clean_missing(_select_home_columns(spark, data_dir, FEATURES))
    return columns.drop_columns(homes, RECIPE.drop_reasons)


def drop_near_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop features where a single value accounts for over 96 percent of the rows."""
    homes = columns.clean_missing(_select_home_columns(spark, data_dir, FEATURES))
    candidate_cols = [name for name in FEATURES if name not in RECIPE.codes]
    return selection.drop_near_constant(
        homes, candidate_cols, RECIPE.near_constant_percent
    )


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pruned table and report whether each feature was kept or why it was dropped.

    The recipe's drop lists take precedence. Remaining features are also dropped if a single value
    accounts for over 96 percent of the rows.
    """
    output_path = scratch_path(spark, "pruned")
    return cleaning.prune_columns(
        _select_home_columns(spark, data_dir, FEATURES), RECIPE, output_path
    ).report


def drop_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are over 90 percent missing and write the table without them.

    Imputing such a feature would make most of its values synthetic.
    """
    homes = _select_home_columns(spark, data_dir, FEATURES)
    return cleaning.drop_sparse_columns(
        homes, RECIPE, scratch_path(spark, "dense")
    ).report


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out labelled homes with extreme lot, basement or living areas.

    These sales are unrepresentative and would distort a model. Missing values are not outliers.
    """
    filtered_df = outliers.drop_outliers(
        labelled_homes(spark, data_dir), RECIPE.upper_bounds
    )
    return home_records(columns.clean_missing(filtered_df), [KEY], [LABEL])


def suggest_drop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that are sparse, near-constant, weak or collinear in the data.

    Compare the result with the recipe's manually maintained drop lists to check they still apply.
    """
    train, test = train_test_homes(spark, data_dir)
    combined_df = stack_tables(train, test)
    return selection.suggest_drop_list(
        combined_df, train, FEATURES, LABEL, RECIPE.codes
    )


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the ordinal and garage columns with a constant category meaning "not present".

    A missing value in these columns usually means that the home has no basement, garage or fence.
    """
    cols = housing.FILLED_AS_ABSENT
    return impute.fill_constant(
        _select_home_columns(spark, data_dir, cols), cols, housing.ABSENT
    )


def fill_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute seven string columns with the neighborhood mode.

    Nearby homes tend to have similar zoning and construction. A value stays null if the
    neighborhood is unknown or has no non-null values for that column.
    """
    cols = housing.FILLED_BY_LOCAL_MODE
    homes = _select_home_columns(spark, data_dir, [NEIGHBORHOOD, *cols])
    return impute.fill_group_mode(homes, NEIGHBORHOOD, cols)


def fill_mode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute zoning by neighborhood mode, then dwelling class mode, and record which was used.

    The fallback covers homes in neighborhoods that have no zoning values.
    """
    group_cols = [NEIGHBORHOOD, DWELLING_CLASS]
    homes = _select_home_columns(spark, data_dir, ["ms_zoning", *group_cols])
    return impute.fill_mode_fallback(homes, "ms_zoning", group_cols).drop(*group_cols)


def fill_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute lot frontage and garage area with the neighborhood mean.

    Both vary widely by neighborhood, so a value stays null if its neighborhood has no mean.
    """
    cols = housing.FILLED_BY_LOCAL_MEAN
    homes = _select_home_columns(spark, data_dir, [NEIGHBORHOOD, *cols])
    return impute.fill_group_mean(homes, NEIGHBORHOOD, cols)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric basement and veneer columns with their global means.

    Fill values are not rounded, so each column's mean is preserved.
    """
    cols = housing.FILLED_BY_MEAN
    return impute.fill_mean(_select_home_columns(spark, data_dir, cols), cols)


def impute_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputed homes and fill values, and report how many values each strategy imputed.

    Any remaining missing values must be handled by the model.
    """
    homes = _select_home_columns(spark, data_dir, FEATURES)
    report = cleaning.impute_tables(homes, RECIPE, scratch_path(spark, "filled")).report
    return report.withColumnRenamed(f"by_{DWELLING_CLASS}", "by_class")


def fill_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the unlabelled homes shift the neighborhood means used for imputation.

    A shift indicates leakage: validation scores benefit from data that a deployed model would not
    have had. ``prepare_features_train_only`` avoids this.
    """
    homes = stacked_homes(spark, data_dir)
    return impute.leakage_audit(homes, NEIGHBORHOOD, housing.FILLED_BY_LOCAL_MEAN)
