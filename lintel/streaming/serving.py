"""Apply saved preprocessing state and models to streaming records, without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lintel.plans.preparation import load_preparation
from lintel.plans.scoring import load_model
from lintel.streaming.messages import EVENT_TIME, first_deliveries
from lintel.streaming.sinks import StreamOptions, append_rows


def prepare_stream(
    records: DataFrame,
    state_folder: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Deduplicate messages and append their preprocessed features to the output table."""
    preparation = load_preparation(records.sparkSession, state_folder)
    features_df = preparation.transform(
        first_deliveries(records, options).drop(EVENT_TIME)
    )
    return append_rows(features_df, output, options)


def score_stream(
    records: DataFrame,
    model_folder: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Deduplicate messages and append the saved model's predictions to the output table."""
    model = load_model(records.sparkSession, model_folder)
    predictions_df = model.transform(
        first_deliveries(records, options).drop(EVENT_TIME)
    )
    return append_rows(predictions_df, output, options)
