"""Queries for data splitting and for training, tuning, evaluating and scoring price models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lintel.boosting import stumps
from lintel.boosting.search import SearchBudget
from lintel.boosting.settings import (
    DEPTHWISE_FAMILY,
    FAMILIES,
    LEAFWISE_FAMILY,
    SYMMETRIC_FAMILY,
    ModelFamily,
)
from lintel.functions.sql import array_of, literal, quote
from lintel.housing import (
    HEADER_MAPPING,
    KEY,
    LABELLED_SCHEMA,
    NEIGHBORHOOD,
    NUMERIC,
    RECIPE,
    TARGET,
)
from lintel.operators import baselines, split
from lintel.operators.feeds import CHANGE_KIND
from lintel.operators.metrics import PREDICTION
from lintel.operators.rows import ORIGIN, TEST, TRAIN
from lintel.operators.split import FINAL_FOLD, FIT, SEARCH_FOLD, SUBSET
from lintel.plans import scoring, stacking, training
from lintel.plans.experiment import Experiment
from lintel.plans.preparation import load_preparation, validate_and_stack
from lintel.plans.scoring import PREDICTIONS
from lintel.plans.training import METRICS
from lintel.queries.tables import (
    train_test_homes,
    csv_folders,
    labelled_homes,
    write_as_text_files,
    merged_homes,
    unlabelled_homes,
    warehouse_paths,
)
from lintel.runtime import materialized, scratch_path, disable_broadcast
from lintel.sources.exports import Source

# By default, jobs search 100 candidates of up to 3,000 trees, which takes hours. Queries are
# interactive, so they default to a smaller search budget and report it in their output.
QUICK_BUDGET = SearchBudget(candidates=4, tree_limit=10)

PREDICTED_PRICE = f"{scoring.PREDICTED_LABEL} AS predicted_price"
_METRIC_COLUMNS = [
    "fit_rows",
    "holdout_rows",
    "test_rows",
    "holdout_variance",
    "cv_r2",
    "mae",
    "rmse",
    "r2",
    "candidates",
    "tree_limit",
]


def _create_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment(*train_test_homes(spark, data_dir), RECIPE)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return RECIPE.training_rows(labelled_homes(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows deterministically into 'fit' (80%) and 'holdout' (20%) subsets.

    The split is based on a hash of the id, so any job can reproduce it without storing it.
    """
    return split.holdout_split(_training_rows(spark, data_dir), KEY).select(
        KEY, SUBSET, TARGET
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a final evaluation fold to each training row and a search fold to each fit row.

    Search folds cover only the fit rows, so the holdout cannot leak into hyperparameter tuning.
    """
    folds_df = split.assign_folds(_training_rows(spark, data_dir), KEY)
    return folds_df.select(KEY, FINAL_FOLD, SEARCH_FOLD)


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank baselines that predict the global, per-neighborhood and per-quality-rating mean.

    They use the same holdout and folds as the boosted models, to show the gain from boosting.
    """
    train_df = _training_rows(spark, data_dir)
    return baselines.baseline_leaderboard(
        train_df, KEY, TARGET, [NEIGHBORHOOD, "overall_qual"]
    )


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 boosted decision stumps, each an exact split on one raw numeric feature.

    They are less accurate than a full model, but easy to interpret.
    """
    return stumps.fit_boosted_stumps(_training_rows(spark, data_dir), NUMERIC, TARGET)


def _fit_predict(spark: SparkSession, data_dir: str, family: ModelFamily) -> DataFrame:
    with _create_experiment(spark, data_dir) as experiment:
        model = experiment.fit(family.settings)
    scoring.save_model(spark, model, scratch_path(spark, "model"))
    predictions_df = model.booster.transform(experiment.rows)
    return materialized(
        predictions_df.select(KEY, SUBSET, TARGET, PREDICTION), PREDICTIONS
    )


def fit_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main model (100 leaf-wise trees with row subsampling) and return its predictions.

    Each tree grows to 31 leaves by taking the highest-gain split first, which gives the best
    accuracy per leaf.
    """
    return _fit_predict(spark, data_dir, LEAFWISE_FAMILY)


def fit_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 depth-wise trees with L1 and L2 regularization and return the predictions."""
    return _fit_predict(spark, data_dir, DEPTHWISE_FAMILY)


def fit_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 symmetric (oblivious) trees and return the predictions.

    All nodes at a given depth share one split, which limits overfitting and speeds up inference.
    """
    return _fit_predict(spark, data_dir, SYMMETRIC_FAMILY)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the main model and return per-fold metrics and the mean R-squared.

    The five folds give every training row one out-of-fold prediction, which is more informative
    than a single holdout.
    """
    with _create_experiment(spark, data_dir) as experiment:
        fold_metrics_df = experiment.cross_validate(LEAFWISE_FAMILY.settings)
    stat_exprs = [
        "fit_rows",
        "row_count AS fold_rows",
        "label_variance AS fold_variance",
    ]
    return fold_metrics_df.selectExpr("fold", *stat_exprs, "mae", "rmse", "r2", "cv_r2")


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss after each boosting iteration of the main model, without subsampling.

    Training is stopped halfway and then resumed. The best number of trees is the point at which
    the holdout loss stops decreasing.
    """
    settings = replace(LEAFWISE_FAMILY.settings, row_share=1.0, feature_share=1.0)
    checkpoint_dir = scratch_path(spark, "trees")
    with _create_experiment(spark, data_dir) as experiment:
        experiment.fit_resumably(
            settings.limited_to(settings.trees // 2), checkpoint_dir
        )
        return experiment.loss_curve(experiment.fit_resumably(settings, checkpoint_dir))


def errors_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's holdout error metrics by neighborhood.

    A good overall score can hide systematic over- or underprediction in one neighborhood.
    """
    with _create_experiment(spark, data_dir) as experiment:
        metrics_df = experiment.errors_by(
            experiment.fit(LEAFWISE_FAMILY.settings), NEIGHBORHOOD
        )
    price_exprs = ["label_mean AS mean_log_price", "label_variance AS log_variance"]
    return metrics_df.selectExpr(
        NEIGHBORHOOD, "row_count AS holdout_rows", *price_exprs, "bias", "mae", "rmse"
    )


def export_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tree nodes of all three model families as a table for scoring in other tools.

    Thresholds apply to preprocessed features. ``fit_rows`` is the sample count behind each leaf.
    """
    settings = [family.settings for family in FAMILIES.values()]
    with _create_experiment(spark, data_dir) as experiment:
        nodes_df = training.export_model_trees(
            experiment, settings, scratch_path(spark, "nodes")
        )
    return nodes_df.drop("source_column", "level")


def _run_random_search(
    spark: SparkSession, data_dir: str, family: ModelFamily, budget: SearchBudget
) -> DataFrame:
    with _create_experiment(spark, data_dir) as experiment:
        return training.random_search(
            experiment, scratch_path(spark, "search"), family, budget
        )


def random_search_leafwise(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_BUDGET
) -> DataFrame:
    """Run a random search for the leaf-wise model and rank candidates by five-fold RMSE."""
    return _run_random_search(spark, data_dir, LEAFWISE_FAMILY, budget)


def random_search_depthwise(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_BUDGET
) -> DataFrame:
    """Run a random search for the depth-wise model and rank candidates by five-fold RMSE."""
    return _run_random_search(spark, data_dir, DEPTHWISE_FAMILY, budget)


def random_search_symmetric(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_BUDGET
) -> DataFrame:
    """Run a random search for the symmetric-tree model and rank candidates by five-fold RMSE."""
    return _run_random_search(spark, data_dir, SYMMETRIC_FAMILY, budget)


def resume_search(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_BUDGET
) -> DataFrame:
    """Stop a search halfway, resume it from its checkpoint and return the fold scores.

    A full search takes hours, so it must be resumable. ``run_no`` identifies the run that
    completed each fit.
    """
    checkpoint_dir = scratch_path(spark, "search")
    with _create_experiment(spark, data_dir) as experiment:
        experiment.search(LEAFWISE_FAMILY, budget, checkpoint_dir).run(
            stop_after=budget.candidates // 2
        )
        resumed_search = experiment.search(LEAFWISE_FAMILY, budget, checkpoint_dir)
        resumed_search.run()
        return resumed_search.fold_scores()


def refit_best(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_BUDGET
) -> DataFrame:
    """Refit with the best hyperparameters from a saved search and return the predictions.

    Each model in the search was trained on four folds. The refitted model uses all fit rows.
    """
    search_dir = scratch_path(spark, "search")
    with _create_experiment(spark, data_dir) as experiment:
        training.random_search(experiment, search_dir, budget=budget)
        tables = training.refit_best(
            experiment, search_dir, scratch_path(spark, "model")
        )
    return tables[PREDICTIONS].select(SUBSET, KEY, "candidate", TARGET, PREDICTION)


def compare_models(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_BUDGET
) -> DataFrame:
    """Tune all three model families on the same split and rank them by holdout R-squared.

    Rows, folds and search budget are identical, so differences reflect the tree growth policy.
    """
    with _create_experiment(spark, data_dir) as experiment:
        tables = training.compare_models(
            experiment, scratch_path(spark, "models"), budget=budget
        )
    return tables[METRICS].select("model", "place", *_METRIC_COLUMNS)


def train_from_files(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_BUDGET
) -> DataFrame:
    """Tune a model on the raw CSV files and return its metrics.

    Runs loading, preprocessing, hyperparameter search, refitting and prediction end to end. Also
    writes the model, the predictions and all rejected data.
    """
    paths = [*csv_folders(spark, data_dir), scratch_path(spark, "model")]
    tables = training.train_from_files(spark, *paths, RECIPE, LABELLED_SCHEMA, budget)
    return tables[METRICS].select("model", *_METRIC_COLUMNS)


def train_and_export(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_BUDGET
) -> DataFrame:
    """Tune a model on the raw warehouse tables, export it and return its predictions.

    The export includes the preprocessing state, so it can score raw rows. The previous export is
    replaced only after the new one is complete.
    """
    paths = [*warehouse_paths(data_dir), scratch_path(spark, "model")]
    tables = training.train_and_export(spark, *paths, RECIPE, LABELLED_SCHEMA, budget)
    return tables[PREDICTIONS].select(SUBSET, KEY, TARGET, PREDICTION)


def export_main_model(spark: SparkSession, data_dir: str) -> tuple[str, Experiment]:
    """Train and save the main model, and return its export directory and experiment."""
    model_dir = scratch_path(spark, "model")
    with _create_experiment(spark, data_dir) as experiment:
        scoring.save_model(spark, experiment.fit(LEAFWISE_FAMILY.settings), model_dir)
    return model_dir, experiment


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw holdout and unlabelled homes with a saved and reloaded model.

    The model is loaded solely from the export directory, as it would be in a separate application.
    """
    model_dir, experiment = export_main_model(spark, data_dir)
    unseen_df = experiment.all_rows.where(f"{SUBSET} != '{FIT}'")
    scored_df = scoring.score_with_saved_model(
        model_dir, unseen_df, scratch_path(spark, "scored")
    )
    return scored_df.selectExpr(SUBSET, KEY, TARGET, PREDICTION, PREDICTED_PRICE)


def retrain_on_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in new sales and corrections, retrain from scratch and return the predictions.

    Imputation values, category levels and scaling parameters are also refitted and exported with
    the trees.
    """
    merged_df = merged_homes(spark, data_dir)
    model_dir = scratch_path(spark, "model")
    with Experiment(merged_df, unlabelled_homes(spark, data_dir), RECIPE) as experiment:
        tables = training.retrain(experiment, LEAFWISE_FAMILY.settings, model_dir)
    return tables[PREDICTIONS].select(KEY, CHANGE_KIND, SUBSET, TARGET, PREDICTION)


def train_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main model directly on a source's CSV and JSON exports and return its predictions.

    Columns not listed in the recipe also become features. ``present_numbers`` and ``indicators``
    summarize each home's features after applying the exported preprocessing state.
    """
    train_dir, test_dir = write_as_text_files(
        spark, data_dir, "export_train", "export_test"
    )
    sources = Source(train_dir, "csv", {"multiLine": "true"}), Source(test_dir, "json")
    model_dir = scratch_path(spark, "model")
    tables = training.train_from_sources(
        spark, *sources, model_dir, RECIPE, LABELLED_SCHEMA, HEADER_MAPPING
    )

    preprocessor = load_preparation(spark, model_dir)
    nominal_levels = preprocessor.encoder.levels
    numeric_expr = array_of(
        quote(name) for name in preprocessor.features if name not in nominal_levels
    )
    indicators_expr = array_of(
        f"concat({literal(f'{name}_')}, {quote(name)})" for name in nominal_levels
    )
    features_df = preprocessor.encode(
        validate_and_stack(RECIPE, tables[TRAIN], tables[TEST])
    ).selectExpr(
        KEY,
        f"{ORIGIN} = '{TEST}' AS is_test",
        f"size(array_compact({numeric_expr})) AS present_numbers",
        f"sort_array(CAST(array_compact({indicators_expr}) AS ARRAY<STRING>)) AS indicators",
    )
    predictions_df = tables[PREDICTIONS].selectExpr(
        "*", f"{SUBSET} = '{TEST}' AS is_test"
    )
    joined_df = predictions_df.join(disable_broadcast(features_df), [KEY, "is_test"])
    return joined_df.select(
        SUBSET, KEY, TARGET, "present_numbers", "indicators", PREDICTION
    )


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's predictions from the three model families and their best weighted sum.

    The families make errors on different homes, so the ensemble usually outperforms each one.
    """
    with _create_experiment(spark, data_dir) as experiment:
        tables = stacking.stack_models(experiment, scratch_path(spark, "stack"))
    weights = dict(tables[stacking.WEIGHTS].collect())
    base_model_exprs = [
        *map(stacking.estimate_of, FAMILIES),
        *(f"{literal(weights[name])} AS {name}_weight" for name in FAMILIES),
    ]
    columns = [
        SUBSET,
        KEY,
        SEARCH_FOLD,
        TARGET,
        *base_model_exprs,
        PREDICTION,
        PREDICTED_PRICE,
    ]
    return tables[PREDICTIONS].selectExpr(*columns)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw features by the increase in the main model's holdout error without each one.

    A feature with near-zero importance need not be collected, unless its low score is due to
    correlation with another feature.
    """
    with _create_experiment(spark, data_dir) as experiment:
        model = experiment.fit(LEAFWISE_FAMILY.settings)
    return experiment.feature_importance(model).withColumnRenamed(
        "row_count", "holdout_rows"
    )
