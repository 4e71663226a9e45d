"""Exploratory data analysis of new tables, used to choose drop lists and outlier bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lintel.functions.sql import is_in, literal
from lintel.operators.columns import NUMBER, columns_of_kind
from lintel.operators.correlation import correlation_matrix
from lintel.operators.distributions import box_stats
from lintel.operators.encode import as_category
from lintel.operators.feeds import MESSAGE_ID
from lintel.operators.one_hot import distinct_levels, unknown_levels
from lintel.operators.profile import (
    column_profile,
    column_roles,
    rank_missing,
    table_shape,
)
from lintel.operators.rows import TEST, TRAIN
from lintel.plans.preparation import validate_and_stack
from lintel.plans.recipe import Recipe
from lintel.runtime import local_table, write_table
from lintel.sources.versions import VersionedFolder, write_tables


def input_shapes(train_df: DataFrame, test_df: DataFrame, key: str) -> DataFrame:
    """Return the row and non-key column counts of the labelled and unlabelled tables."""
    return table_shape(train_df, TRAIN, [key]).union(table_shape(test_df, TEST, [key]))


def explore_tables(
    train_df: DataFrame, test_df: DataFrame, recipe: Recipe, output_dir: str
) -> DataFrame:
    """Publish profiling reports for both tables and return the profile with each feature's ``label_r``.

    The reports are ``profile``, ``shapes``, ``columns``, ``correlations``, ``missing_ranking`` and,
    if the recipe defines any upper bounds, ``box_stats``.
    """
    stacked_df = validate_and_stack(recipe, train_df, test_df)
    features = recipe.features(stacked_df)
    numeric_cols = [
        *columns_of_kind(train_df, NUMBER, recipe.features(train_df)),
        recipe.label,
    ]
    reports = {
        "profile": column_profile(as_category(stacked_df, recipe.codes), features),
        "shapes": input_shapes(train_df, test_df, recipe.key),
        "columns": column_roles(stacked_df, features, recipe.discrete, recipe.codes),
        "correlations": correlation_matrix(train_df, numeric_cols),
    }
    if recipe.upper_bounds:
        reports["box_stats"] = box_stats(stacked_df, list(recipe.upper_bounds))
    with VersionedFolder(
        train_df.sparkSession, output_dir
    ).new_version() as version_dir:
        saved_reports = write_tables(version_dir, reports)
        write_table(
            rank_missing(saved_reports["profile"]), f"{version_dir}/missing_ranking"
        )
    label_corr_df = saved_reports["correlations"].where(
        f"col_b = {literal(recipe.label)}"
    )
    return saved_reports["profile"].join(
        label_corr_df.selectExpr("col_a AS column_name", "r AS label_r"),
        "column_name",
        "left",
    )


def audit_levels(
    stacked_df: DataFrame, messages_df: DataFrame, recipe: Recipe
) -> DataFrame:
    """Report values in incoming messages that encoders fitted on ``stacked_df`` cannot represent.

    ``problem`` is 'new_level' for an unseen nominal level, or 'off_scale' for an ordinal value
    outside its scale. The recipe's constant fill values always count as known levels.
    """
    declared_levels = [
        (name, level) for name, scale in recipe.scales.items() for level in scale
    ]
    declared_levels += [
        (name, str(rule.value))
        for rule in recipe.fills
        if rule.method == "constant"
        for name in rule.columns
    ]
    nominal_cols = recipe.nominal(stacked_df)
    observed_df = distinct_levels(stacked_df, nominal_cols)
    known_df = observed_df.union(
        local_table(stacked_df.sparkSession, declared_levels, observed_df.schema)
    )
    unknown_df = unknown_levels(
        messages_df, [*nominal_cols, *recipe.scales], known_df, MESSAGE_ID, recipe.key
    )
    problem_expr = f"IF({is_in('column_name', recipe.scales)}, 'off_scale', 'new_level') AS problem"
    return unknown_df.selectExpr(
        "column_name", "level_text", problem_expr, "messages", "keys"
    )
