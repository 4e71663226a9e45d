"""Jobs that run one cleaning step on stacked tables and publish the result with a report."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lintel.operators.columns import clean_missing, drop_columns, require_columns
from lintel.operators.impute import Imputer, fill_report
from lintel.operators.selection import sparse_report
from lintel.plans.preparation import find_near_constant
from lintel.plans.recipe import Recipe
from lintel.runtime import local_table
from lintel.sources.versions import VersionedFolder, write_tables

KEPT, NEAR_CONSTANT = "kept", "near_constant"


class CleaningResult(NamedTuple):
    """A cleaned table and the report of the changes made to it."""

    rows: DataFrame
    report: DataFrame


def _publish(
    cleaned_df: DataFrame, report_df: DataFrame, output_dir: str
) -> CleaningResult:
    store = VersionedFolder(cleaned_df.sparkSession, output_dir)
    return CleaningResult(
        **store.publish(CleaningResult(cleaned_df, report_df)._asdict())
    )


def pruning_report(
    stacked_df: DataFrame, recipe: Recipe, near_constant: Sequence[str]
) -> DataFrame:
    """Report each feature's ``decision``: the recipe's drop reason, 'near_constant' or 'kept'."""
    reasons = dict.fromkeys(near_constant, NEAR_CONSTANT) | recipe.drop_reasons
    decisions = [
        (name, reasons.get(name, KEPT)) for name in recipe.features(stacked_df)
    ]
    return local_table(
        stacked_df.sparkSession, decisions, "column_name string, decision string"
    )


def prune(stacked_df: DataFrame, recipe: Recipe) -> CleaningResult:
    """Drop near-constant features and those on the recipe's drop list."""
    require_columns(stacked_df, recipe.drop_reasons)
    near_constant = find_near_constant(stacked_df, recipe)
    pruned_df = drop_columns(stacked_df, [*recipe.drop_reasons, *near_constant])
    return CleaningResult(pruned_df, pruning_report(stacked_df, recipe, near_constant))


def prune_columns(
    stacked_df: DataFrame, recipe: Recipe, output_dir: str
) -> CleaningResult:
    """Publish the pruned table and the pruning decision for each feature."""
    return _publish(*prune(stacked_df, recipe), output_dir)


def drop_sparse_columns(
    stacked_df: DataFrame,
    recipe: Recipe,
    output_dir: str,
    max_missing_percent: float = 90,
) -> CleaningResult:
    """Drop features missing in more than ``max_missing_percent`` of rows and publish the result."""
    report_df = sparse_report(
        stacked_df, recipe.features(stacked_df), max_missing_percent
    )
    report_rows = report_df.collect()
    pruned_df = drop_columns(
        stacked_df, [row.column_name for row in report_rows if row.dropped]
    )
    return _publish(
        pruned_df,
        local_table(stacked_df.sparkSession, report_rows, report_df.schema),
        output_dir,
    )


def impute_tables(
    stacked_df: DataFrame, recipe: Recipe, output_dir: str
) -> CleaningResult:
    """Publish the imputed table, the fitted ``fills`` and a report of what each method imputed."""
    spark = stacked_df.sparkSession
    model = Imputer(recipe.fills).fit(stacked_df)
    report_df = fill_report(stacked_df, model, recipe.features(stacked_df))
    result = CleaningResult(clean_missing(model.transform(stacked_df)), report_df)
    with VersionedFolder(spark, output_dir).new_version() as version_dir:
        model.write_state(spark, f"{version_dir}/fills")
        return CleaningResult(**write_tables(version_dir, result._asdict()))
