"""K-fold cross-validation. All fold models are trained in the same passes over the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lintel.boosting.blocks import Rows
from lintel.boosting.model import predict
from lintel.boosting.settings import BoosterSettings
from lintel.boosting.training import FitSpec
from lintel.boosting.trees import Ensemble
from lintel.functions.sql import quote
from lintel.operators.metrics import regression_metrics


def build_fold_specs(
    settings: BoosterSettings, fold_col: str, num_folds: int
) -> list[FitSpec]:
    """Build one ``FitSpec`` per fold of ``fold_col``, each training on all the other folds."""
    train_splits = (
        [i for i in range(num_folds) if i != fold] for fold in range(num_folds)
    )
    return [
        FitSpec(settings, Rows(fold_col, train_folds)) for train_folds in train_splits
    ]


def compute_fold_metrics(
    df: DataFrame, label: str, fold_col: str, models: Sequence[Ensemble]
) -> DataFrame:
    """Compute ``regression_metrics`` per ``fold`` from out-of-fold predictions."""
    scored_df = predict(
        df.where(f"{quote(fold_col)} IS NOT NULL"), models, quote(fold_col)
    )
    return regression_metrics(scored_df, label, by=[fold_col]).withColumnRenamed(
        fold_col, "fold"
    )
