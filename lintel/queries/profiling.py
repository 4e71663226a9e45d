"""Profiling queries for the housing data: shapes, nulls, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel import housing
from lintel.housing import FEATURES, KEY, LABEL, NEIGHBORHOOD, NUMERIC, RECIPE
from lintel.operators import (
    correlation,
    distributions,
    inflation,
    profile,
    quantiles,
    sketches,
)
from lintel.operators.rows import ORIGIN, stack_tables
from lintel.plans import cleaning, exploration
from lintel.queries.tables import stacked_homes, train_test_homes, labelled_homes
from lintel.runtime import scratch_path

CORRELATION_COLUMNS = [*housing.NUMBER_COLUMNS, LABEL]
MEAN_FILLED = [*housing.FILLED_BY_LOCAL_MEAN, *housing.FILLED_BY_MEAN]


def explore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's null count, summary statistics and correlation with price.

    Also writes all other exploration reports. Run this first on new data, and use the reports to
    choose a recipe's drop lists and outlier bounds.
    """
    output_dir = scratch_path(spark, "exploration")
    return exploration.explore_tables(
        *train_test_homes(spark, data_dir), RECIPE, output_dir
    ).selectExpr(
        "column_name",
        "missing_rows",
        "distinct_values",
        "top_percent",
        "min_value",
        "mean_value",
        "max_value",
        "label_r AS price_r",
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for both inputs and for their union after feature pruning."""
    train_df, test_df = train_test_homes(spark, data_dir)
    pruned_df = cleaning.prune(stack_tables(train_df, test_df), RECIPE).rows
    return exploration.input_shapes(train_df, test_df, KEY).union(
        profile.table_shape(pruned_df, "pruned", [ORIGIN, KEY, LABEL])
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's position, data type, role and non-null count.

    The role determines preprocessing: categorical columns are encoded and numeric ones are scaled.
    """
    return profile.column_info(
        stacked_homes(spark, data_dir), FEATURES, RECIPE.discrete, RECIPE.codes
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features with the most nulls.

    For each one, decide whether to drop it, impute it or treat null as "the home has none".
    """
    return profile.null_counts(stacked_homes(spark, data_dir), FEATURES)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value of each feature.

    Misspellings tend to appear among a feature's least frequent values.
    """
    return profile.value_counts(stacked_homes(spark, data_dir), FEATURES)


def dominant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each feature's most frequent value and flag near-constant features.

    Near-constant features let trees overfit to a few rows. Nulls count toward the row total but
    are never treated as the most frequent value.
    """
    homes_df = stacked_homes(spark, data_dir)
    return profile.dominant_share(homes_df, FEATURES, RECIPE.near_constant_percent)


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each numeric feature."""
    return profile.column_means(stacked_homes(spark, data_dir), NUMERIC)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare neighborhood and global means to show where per-group imputation matters."""
    return profile.group_means(
        stacked_homes(spark, data_dir), NEIGHBORHOOD, MEAN_FILLED
    )


def group_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-neighborhood mode of each mode-imputed column.

    These values replace nulls in that neighborhood. The counts show how dominant each mode is.
    """
    homes_df = stacked_homes(spark, data_dir)
    return profile.group_modes(homes_df, NEIGHBORHOOD, housing.FILLED_BY_LOCAL_MODE)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the columns that have outlier bounds.

    The distance between a whisker and the recipe's bound shows how lenient that bound is.
    """
    return distributions.box_stats(
        stacked_homes(spark, data_dir), list(RECIPE.upper_bounds)
    )


def target_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of the price before and after a log transform.

    A few expensive homes dominate the squared error on skewed prices, so models are trained on
    the log price.
    """
    skew_df = distributions.target_skew(labelled_homes(spark, data_dir), LABEL)
    return skew_df.withColumnRenamed("form", "price_form")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each continuous feature."""
    return distributions.histograms(stacked_homes(spark, data_dir), housing.CONTINUOUS)


def price_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each numeric feature against price.

    Like a scatter plot, it reveals nonlinear relationships that a correlation misses, and it can
    be plotted at any data volume.
    """
    grid_df = distributions.scatter_grid(
        labelled_homes(spark, data_dir), NUMERIC, LABEL
    )
    return grid_df.withColumnsRenamed(
        {"label_bin": "price_bin", "mean_label": "mean_price"}
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the labelled homes.

    Each pair uses the rows where both values are non-null, so nulls in one column do not affect
    other pairs.
    """
    return correlation.correlation_matrix(
        labelled_homes(spark, data_dir), CORRELATION_COLUMNS
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their signed correlation with price."""
    return correlation.target_correlations(
        labelled_homes(spark, data_dir), CORRELATION_COLUMNS, LABEL
    )


def lowest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns ranked lowest by correlation with price.

    The ranking uses signed values, so it can include useful, negatively correlated columns as well
    as candidates for dropping.
    """
    return correlation.lowest_correlations(
        labelled_homes(spark, data_dir), CORRELATION_COLUMNS, LABEL
    )


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated feature pairs in which one feature is redundant."""
    return correlation.collinear_pairs(
        labelled_homes(spark, data_dir), housing.NUMBER_COLUMNS
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each numeric feature.

    This detects multicollinearity that pairwise correlations can miss, such as a total and its
    components.
    """
    return inflation.variance_inflation(labelled_homes(spark, data_dir), NUMERIC)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric feature, usually in a single scan.

    Trades a 0.1% rank error for fewer scans, which suits initial profiling of very large tables.
    """
    return sketches.approx_quartiles(stacked_homes(spark, data_dir), NUMERIC)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to 200 approximate quantile bins per numeric feature from the training rows.

    Boosted trees split only at bin boundaries, so the bins set each feature's resolution.
    """
    return quantiles.feature_bins(
        RECIPE.training_rows(labelled_homes(spark, data_dir)), NUMERIC
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality, which indicates its width after one-hot encoding."""
    return sketches.approx_distinct_values(stacked_homes(spark, data_dir), FEATURES)


def approx_dominant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for near-constant features in a single scan.

    Only the features marked 'unsure' still need an exact count.
    """
    homes_df = stacked_homes(spark, data_dir)
    return sketches.approx_dominant_share(
        homes_df, FEATURES, RECIPE.near_constant_percent
    )
