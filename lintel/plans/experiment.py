"""Prepare, split and bin raw tables once for reuse across training, tuning and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from lintel.boosting.binned import NO_FOLD, BinnedTable
from lintel.boosting.blocks import Rows
from lintel.boosting.journal import train_with_checkpoints
from lintel.boosting.model import BoosterModel
from lintel.boosting.node_table import build_node_table
from lintel.boosting.search import SearchBudget, RandomSearch
from lintel.boosting.settings import BoosterSettings, ModelFamily
from lintel.boosting.training import FitSpec, compute_staged_errors, train
from lintel.boosting.trees import Ensemble
from lintel.boosting.validation import build_fold_specs, compute_fold_metrics
from lintel.functions.sql import literal, quote
from lintel.operators.columns import with_columns
from lintel.operators.metrics import regression_metrics
from lintel.operators.rows import TEST
from lintel.operators.split import FINAL_FOLD, FIT, HOLDOUT, SEARCH_FOLD, SUBSET, Split
from lintel.plans.importance import permutation_importance
from lintel.plans.preparation import Preparation, validate_and_stack
from lintel.plans.recipe import Recipe
from lintel.plans.scoring import ScoringModel
from lintel.runtime import run_concurrently, local_table, materialized
from lintel.session import wide_rows

# Each concurrent training run collects its own histograms on the driver.
_MAX_CONCURRENT_FITS = 3


class Evaluation(NamedTuple):
    """A model's holdout metrics and the mean cross-validated R-squared of its settings."""

    fit_rows: int
    holdout_rows: int
    holdout_variance: float
    cv_r2: float
    mae: float
    rmse: float
    r2: float


class Experiment:
    """Shared setup for all training jobs. Use it as a context manager to release its cache.

    Holdout rows affect neither bins nor trees, except in the cross-validation over all rows.

    Attributes:
        preparation: The fitted preparation model.
        labelled: The raw trainable rows with the target and ``subset``, but without the label.
        unlabelled: The raw unlabelled rows, with ``subset`` set to 'test'.
        rows: ``labelled`` as encoded features, with both fold columns, materialized for reuse.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        unlabelled_df: DataFrame,
        recipe: Recipe,
        split: Split = Split(),
        max_bins: int = 200,
    ) -> None:
        self.spark = labelled_df.sparkSession
        self.recipe = recipe
        self.split = split
        stacked_df = validate_and_stack(recipe, labelled_df, unlabelled_df)
        trainable_df = recipe.training_rows(labelled_df).drop(recipe.label)
        with wide_rows(self.spark):
            self.preparation, split_exprs = run_concurrently(
                self.spark,
                [
                    partial(Preparation(recipe).fit, stacked_df),
                    partial(split.columns, trainable_df, recipe.key),
                ],
            )
            split_df = with_columns(trainable_df, split_exprs)
            self.labelled = split_df.drop(SEARCH_FOLD, FINAL_FOLD)
            self.unlabelled = with_columns(
                unlabelled_df.drop(recipe.label), {SUBSET: literal(TEST)}
            )
            self.rows = materialized(self.preparation.encode(split_df), "encoded")
            self._fit_rows = Rows(SEARCH_FOLD, list(range(split.folds)))
            self._binned = BinnedTable(
                self.rows,
                recipe.key,
                recipe.target,
                self.preparation.features,
                max_bins,
                folds=[SEARCH_FOLD, FINAL_FOLD],
                learn_where=f"{SUBSET} = '{FIT}'",
                levels=self.preparation.encoder.levels,
            )

    def __enter__(self) -> Experiment:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._binned.__exit__(*exc_info)

    @property
    def all_rows(self) -> DataFrame:
        """The union of ``labelled`` and ``unlabelled``, as input for a ``ScoringModel``."""
        return self.labelled.unionByName(self.unlabelled, allowMissingColumns=True)

    @property
    def fingerprint(self) -> str:
        """A hash of all the data that is visible to training."""
        return self._binned.fingerprint

    def fit(self, settings: BoosterSettings) -> ScoringModel:
        """Train one model on the fit subset."""
        return self.fit_all([settings])[0]

    def fit_all(self, settings: Sequence[BoosterSettings]) -> list[ScoringModel]:
        """Train several models on the fit subset, sharing passes over the data."""
        ensembles = train(self._binned, [FitSpec(s, self._fit_rows) for s in settings])
        return [
            ScoringModel(self.preparation, booster)
            for booster in map(BoosterModel, ensembles, settings)
        ]

    def fit_with_folds(
        self, settings: Sequence[BoosterSettings]
    ) -> list[Sequence[Ensemble]]:
        """For each of ``settings``, train a model per held-out search fold, then one on all fit rows.

        Each group runs its own passes over the data, so trees that need few passes skip the extra
        ones, and the executors stay busy while another group's splits are being selected.
        """
        num_folds = self.split.folds
        spec_groups = (
            [*build_fold_specs(s, SEARCH_FOLD, num_folds), FitSpec(s, self._fit_rows)]
            for s in settings
        )
        training_jobs = [partial(train, self._binned, specs) for specs in spec_groups]
        return run_concurrently(self.spark, training_jobs, _MAX_CONCURRENT_FITS)

    def fit_resumably(
        self, settings: BoosterSettings, checkpoint_dir: str
    ) -> ScoringModel:
        """Train like ``fit``, saving completed trees to ``checkpoint_dir`` and resuming from them."""
        ensemble = train_with_checkpoints(
            self._binned, FitSpec(settings, self._fit_rows), checkpoint_dir
        )
        return ScoringModel(self.preparation, BoosterModel(ensemble, settings))

    def fit_and_evaluate(
        self, settings: BoosterSettings
    ) -> tuple[ScoringModel, Evaluation]:
        """Train on the fit subset and cross-validate the settings, sharing passes over the data."""
        specs = [
            FitSpec(settings, self._fit_rows),
            *build_fold_specs(settings, FINAL_FOLD, self.split.folds),
        ]
        final_ensemble, *fold_ensembles = train(self._binned, specs)
        model = ScoringModel(self.preparation, BoosterModel(final_ensemble, settings))
        fold_metrics_df = compute_fold_metrics(
            self.rows, self.recipe.target, FINAL_FOLD, fold_ensembles
        )
        holdout_metrics_df = self.holdout_metrics(model)
        holdout, fold_metrics = run_concurrently(
            self.spark, [holdout_metrics_df.first, fold_metrics_df.collect]
        )
        return model, Evaluation(
            fit_rows=sum(fold.row_count for fold in fold_metrics) - holdout.row_count,
            holdout_rows=holdout.row_count,
            holdout_variance=holdout.label_variance,
            cv_r2=fmean(fold.r2 for fold in fold_metrics),
            mae=holdout.mae,
            rmse=holdout.rmse,
            r2=holdout.r2,
        )

    def search(
        self, family: ModelFamily, budget: SearchBudget, checkpoint_dir: str
    ) -> RandomSearch:
        """Create a random search over the search folds that saves progress to ``checkpoint_dir``."""
        return RandomSearch(
            self._binned, family, budget, checkpoint_dir, SEARCH_FOLD, self.split.folds
        )

    def cross_validate(self, settings: BoosterSettings) -> DataFrame:
        """Return each final fold's metrics and ``fit_rows``, with the mean R-squared as ``cv_r2``."""
        ensembles = train(
            self._binned, build_fold_specs(settings, FINAL_FOLD, self.split.folds)
        )
        metrics_df = compute_fold_metrics(
            self.rows, self.recipe.target, FINAL_FOLD, ensembles
        )
        fold_metrics = metrics_df.collect()
        return local_table(self.spark, fold_metrics, metrics_df.schema).selectExpr(
            "*",
            f"{sum(fold.row_count for fold in fold_metrics)} - row_count AS fit_rows",
            f"{literal(fmean(fold.r2 for fold in fold_metrics))} AS cv_r2",
        )

    def predictions(self, model: ScoringModel) -> DataFrame:
        """Score ``labelled`` with a model from this experiment, reusing the encoded rows."""
        return model.score_encoded(self.rows.drop(SEARCH_FOLD, FINAL_FOLD))

    def all_predictions(self, model: ScoringModel) -> DataFrame:
        """Return the union of ``predictions`` and the scored ``unlabelled`` rows."""
        empty_df = self.all_rows.limit(0)
        unlabelled_df = empty_df.unionByName(self.unlabelled, allowMissingColumns=True)
        scored_df = model.transform(unlabelled_df)
        return scored_df.unionByName(self.predictions(model), allowMissingColumns=True)

    def holdout_metrics(self, model: ScoringModel) -> DataFrame:
        """Compute holdout ``regression_metrics`` for a model from this experiment."""
        scored_df = model.booster.transform(self.rows.where(f"{SUBSET} = '{HOLDOUT}'"))
        return regression_metrics(scored_df, self.recipe.target)

    def errors_by(self, model: ScoringModel, column: str) -> DataFrame:
        """Compute holdout ``regression_metrics`` grouped by a column's raw value, including null."""
        holdout_df = self.labelled.where(f"{SUBSET} = '{HOLDOUT}'")
        scored_df = model.transform(with_columns(holdout_df, {"_group": quote(column)}))
        metrics_df = regression_metrics(scored_df, self.recipe.target, by=["_group"])
        return materialized(metrics_df, "errors").withColumnRenamed("_group", column)

    def feature_importance(self, model: ScoringModel) -> DataFrame:
        """Compute holdout ``permutation_importance`` for all raw features, using the split's seed."""
        holdout_df = self.labelled.where(f"{SUBSET} = '{HOLDOUT}'")
        return permutation_importance(
            model, holdout_df, list(self.preparation.kinds), self.split.seed
        )

    def loss_curve(self, model: ScoringModel) -> DataFrame:
        """Return the fit and holdout RMSE per boosting round, starting from zero trees."""
        ensemble = model.booster.ensemble
        subsets = [self._fit_rows, Rows(SEARCH_FOLD, [NO_FOLD])]
        fit, holdout = compute_staged_errors(self._binned, ensemble, subsets)
        round_stats = zip(
            [0, *(tree.leaves for tree in ensemble.trees)], fit.rmse, holdout.rmse
        )
        return local_table(
            self.spark,
            [
                (idx, fit.rows, holdout.rows, fit.rmse[0], *stats)
                for idx, stats in enumerate(round_stats)
            ],
            "round_no int, fit_rows bigint, holdout_rows bigint, start_rmse double, leaves int, "
            "fit_rmse double, holdout_rmse double",
        )

    def node_table(self, model: ScoringModel) -> DataFrame:
        """Return a model's trees as a table, with the number of fit rows that reach each node."""
        return build_node_table(self._binned, model.booster.ensemble, self._fit_rows)
