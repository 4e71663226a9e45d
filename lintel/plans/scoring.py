"""Score raw rows with a booster and its fitted preparation model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.boosting.model import BoosterModel, predict
from lintel.boosting.node_table import ensemble_from_nodes
from lintel.functions.sql import literal
from lintel.operators.columns import require_columns, with_columns
from lintel.operators.metrics import PREDICTION
from lintel.plans.preparation import STATE, PreparationModel, load_preparation
from lintel.sources.versions import VersionedFolder
from lintel.stages import StoredModel

PREDICTED_LABEL = "predicted_label"
PREDICTIONS = "predictions"
NODES = "nodes"
_BOOSTER = "booster"


class ScoringModel(StoredModel):
    """Model that replaces raw features with ``prediction`` (log scale) and ``predicted_label``."""

    def __init__(self, preparation: PreparationModel, booster: BoosterModel) -> None:
        super().__init__()
        self.preparation = preparation
        self.booster = booster

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score_encoded(self.preparation.encode(dataset))

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Score rows that have already been encoded by this model's ``preparation``."""
        scored_df = self.booster.transform(encoded_df)
        return with_columns(
            scored_df.drop(*self.preparation.features),
            {PREDICTED_LABEL: f"exp({PREDICTION})"},
        )

    def write_state(self, spark: SparkSession, state_dir: str) -> None:
        self.preparation.write_state(spark, f"{state_dir}/{STATE}")
        self.booster.write_state(spark, f"{state_dir}/{_BOOSTER}")

    @classmethod
    def read_state(cls, spark: SparkSession, state_dir: str) -> ScoringModel:
        return cls(
            PreparationModel.read_state(spark, f"{state_dir}/{STATE}"),
            BoosterModel.read_state(spark, f"{state_dir}/{_BOOSTER}"),
        )


def save_model(spark: SparkSession, model: ScoringModel, output_dir: str) -> None:
    """Export a model to ``output_dir``, replacing the previous version only once fully written."""
    with VersionedFolder(spark, output_dir).new_version() as version_dir:
        model.write_state(spark, version_dir)


def load_model(spark: SparkSession, output_dir: str) -> ScoringModel:
    """Load the latest model exported to ``output_dir`` by ``save_model`` or a training job."""
    return ScoringModel.read_state(spark, VersionedFolder(spark, output_dir).current())


def publish_predictions(
    model: StoredModel, df: DataFrame, output_dir: str
) -> DataFrame:
    """Publish and return ``predictions`` for raw rows, with their key and non-feature columns.

    ``model`` is any model with a ``preparation``. Input missing a required column is rejected.
    """
    require_columns(df, [model.preparation.recipe.key], "The input")
    store = VersionedFolder(df.sparkSession, output_dir)
    return store.publish({PREDICTIONS: model.transform(df)})[PREDICTIONS]


def score_with_saved_model(
    model_folder: str, df: DataFrame, output_dir: str
) -> DataFrame:
    """Run ``publish_predictions`` with an exported model, without fitting anything on ``df``."""
    return publish_predictions(
        load_model(df.sparkSession, model_folder), df, output_dir
    )


def score_from_nodes(nodes_dir: str, model_name: str, df: DataFrame) -> DataFrame:
    """Score raw rows using an exported node table, replacing their features with ``prediction``.

    ``model_name`` is one of the model families that ``export_model_trees`` wrote to ``nodes_dir``.
    """
    nodes_df = VersionedFolder(df.sparkSession, nodes_dir).read(NODES)
    ensemble = ensemble_from_nodes(nodes_df.where(f"model = {literal(model_name)}"))
    preparation = load_preparation(df.sparkSession, nodes_dir)
    return predict(preparation.encode(df), [ensemble]).drop(*preparation.features)
