"""Gradient-boosted tree estimators and models as ``pyspark.ml`` stages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.boosting.binned import BinnedTable, feature_value_exprs
from lintel.boosting.settings import (
    DEPTHWISE_FAMILY,
    LEAFWISE_FAMILY,
    SYMMETRIC_FAMILY,
    BoosterSettings,
)
from lintel.boosting.training import FitSpec, train
from lintel.boosting.trees import Ensemble
from lintel.operators.columns import require_columns
from lintel.operators.metrics import PREDICTION
from lintel.runtime import ship_package
from lintel.sources.files import read_json, write_json
from lintel.stages import StoredModel


def predict_batch(
    ensembles: Sequence[Ensemble], ensemble_ids: pa.Array, columns: Sequence[pa.Array]
) -> pa.Array:
    """Score each row with the ensemble indexed by ``ensemble_ids``; unknown indices yield null."""
    ids = ensemble_ids.to_numpy(zero_copy_only=False)
    predictions = np.full(len(ensemble_ids), np.nan)
    for idx, ensemble in enumerate(ensembles):
        mask = ids == idx
        if mask.any():
            arrow_mask = pa.array(mask)
            values = (
                columns
                if mask.all()
                else [column.filter(arrow_mask) for column in columns]
            )
            predictions[mask] = ensemble.predict(values, mask.sum())
    return pa.array(predictions, from_pandas=True)


def predict(
    df: DataFrame, ensembles: Sequence[Ensemble], index_expr: str = "0"
) -> DataFrame:
    """Add a ``prediction`` column using the ensemble selected by the SQL ``index_expr``.

    All ensembles must use the same feature columns. Trees are evaluated on Arrow batches because
    thousands of nested CASE branches would be too large for the JVM to compile.
    """
    features = ensembles[0].features
    require_columns(df, [feature.name for feature in features])
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def boosted_trees(ensemble_ids: pa.Array, *columns: pa.Array) -> pa.Array:
        return predict_batch(ensembles, ensemble_ids, columns)

    udf_args = map(F.expr, (index_expr, *feature_value_exprs(features)))
    return df.withColumn(PREDICTION, boosted_trees(*udf_args))


class BoosterModel(StoredModel):
    """Adds a finite ``prediction`` to a batch or streaming DataFrame with the model's features."""

    def __init__(self, ensemble: Ensemble, settings: BoosterSettings) -> None:
        super().__init__()
        self.ensemble, self.settings = ensemble, settings

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, [self.ensemble])

    def write_state(self, spark: SparkSession, path: str) -> None:
        """Write the trees and their training settings as JSON."""
        write_json(spark, f"{path}/settings.json", asdict(self.settings))
        write_json(spark, f"{path}/trees.json", self.ensemble._asdict())

    @classmethod
    def read_state(cls, spark: SparkSession, path: str) -> BoosterModel:
        ensemble = Ensemble.from_dict(read_json(spark, f"{path}/trees.json"))
        return cls(
            ensemble, BoosterSettings(**read_json(spark, f"{path}/settings.json"))
        )


class Booster(Estimator):
    """Fits gradient-boosted regression trees that predict ``label`` from ``features``.

    Features may be numeric, boolean or string and may have missing values. ``key`` determines
    which rows are sampled and is not used as a feature.
    """

    def __init__(
        self, key: str, label: str, features: Sequence[str], settings: BoosterSettings
    ) -> None:
        super().__init__()
        self.key = key
        self.label = label
        self.features = features
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> BoosterModel:
        settings = self.settings
        with BinnedTable(
            dataset, self.key, self.label, self.features, settings.max_bins
        ) as table:
            return BoosterModel(train(table, [FitSpec(settings)])[0], settings)


def fit_leafwise(
    df: DataFrame, key: str, label: str, features: Sequence[str], **settings: Any
) -> BoosterModel:
    """Fit leaf-wise (best-first) trees; ``settings`` override the family's base settings."""
    return Booster(
        key, label, features, replace(LEAFWISE_FAMILY.settings, **settings)
    ).fit(df)


def fit_depthwise(
    df: DataFrame, key: str, label: str, features: Sequence[str], **settings: Any
) -> BoosterModel:
    """Fit depth-wise (level-by-level) trees; ``settings`` override the family's base settings."""
    return Booster(
        key, label, features, replace(DEPTHWISE_FAMILY.settings, **settings)
    ).fit(df)


def fit_symmetric(
    df: DataFrame, key: str, label: str, features: Sequence[str], **settings: Any
) -> BoosterModel:
    """Fit trees with one split per level; ``settings`` override the family's base settings."""
    return Booster(
        key, label, features, replace(SYMMETRIC_FAMILY.settings, **settings)
    ).fit(df)
