"""Queries that replay the stored feeds through streaming jobs and return the final results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lintel import housing
from lintel.housing import KEY, NEIGHBORHOOD, RECIPE, TARGET
from lintel.operators.feeds import CHANGE_KIND, MESSAGE_ID, latest_records
from lintel.operators.metrics import PREDICTION
from lintel.plans.preparation import STATE, Preparation, validate_and_stack
from lintel.plans.scoring import score_with_saved_model
from lintel.queries.modelling import PREDICTED_PRICE, export_main_model
from lintel.queries.tables import (
    train_test_homes,
    home_feed,
    home_records,
    prepared_records,
    price_feed,
    read,
    unlabelled_homes,
)
from lintel.runtime import run_concurrently, scratch_path
from lintel.sources.versions import VersionedFolder
from lintel.streaming import ingest, monitoring, serving, upsert
from lintel.streaming.fill_statistics import FillStatistics, track_fill_statistics
from lintel.streaming.labels import LABEL_MESSAGE_ID, attach_label_stream
from lintel.streaming.messages import read_feed
from lintel.streaming.replay import replay, stage_feed, stage_files
from lintel.streaming.salts import Salts
from lintel.streaming.sinks import (
    StreamOptions,
    read_appended_rows,
    read_current_report,
)


def _replay_feeds(job: Callable[..., StreamingQuery], *feeds: DataFrame) -> str:
    """Replay stored feeds through a streaming job and return its output directory."""
    spark = feeds[0].sparkSession
    output_dir = scratch_path(spark, "stream")
    staged_feeds = run_concurrently(
        spark, [partial(stage_feed, feed) for feed in feeds]
    )

    def start_query(options: StreamOptions) -> StreamingQuery:
        streams = [
            read_feed(spark, staged.landing, feed.schema)
            for staged, feed in zip(staged_feeds, feeds)
        ]
        return job(*streams, output=output_dir, options=options)

    replay(spark, staged_feeds, start_query)
    return output_dir


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled CSV files as a stream and return the per-file audit counts.

    Each line is counted in exactly one category, so files with many malformed lines stand out.
    Valid lines are appended as typed rows and invalid lines are quarantined.
    """
    staged_files = stage_files(read(spark, data_dir, "csv_train"))
    output_dir = scratch_path(spark, "stream")
    start_query = partial(
        ingest.ingest_csv,
        spark,
        staged_files.landing,
        housing.LABELLED_SCHEMA,
        output_dir,
    )
    replay(spark, [staged_files], start_query)
    return ingest.read_ingest_audit(spark, output_dir)


def stream_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each home message into model features using saved preprocessing state.

    Nothing is fitted on the stream, so a home gets the same features in streaming and batch jobs.
    """
    preprocessor = Preparation(RECIPE).fit(
        validate_and_stack(RECIPE, *train_test_homes(spark, data_dir))
    )
    state_dir = scratch_path(spark, "preparation")
    with VersionedFolder(spark, state_dir).new_version() as version_dir:
        preprocessor.write_state(spark, f"{version_dir}/{STATE}")
    output_dir = _replay_feeds(
        partial(serving.prepare_stream, state_folder=state_dir),
        home_feed(spark, data_dir),
    )
    return prepared_records(
        read_appended_rows(spark, output_dir), preprocessor, [MESSAGE_ID, KEY]
    )


def stream_score_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each home message with a saved model.

    Updated records are rescored, but duplicate deliveries are not.
    """
    model_dir, _ = export_main_model(spark, data_dir)
    output_dir = _replay_feeds(
        partial(serving.score_stream, model_folder=model_dir),
        home_feed(spark, data_dir),
    )
    return read_appended_rows(spark, output_dir).selectExpr(
        MESSAGE_ID, KEY, PREDICTION, PREDICTED_PRICE
    )


def stream_upsert_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each home's latest message into the unlabelled homes and return the result.

    Messages are ordered by event time (``sent_at``), so late data never overwrites a newer record.
    """
    job = partial(
        upsert.upsert_stream, initial=unlabelled_homes(spark, data_dir), key=KEY
    )
    homes_df = upsert.read_upserted_rows(
        spark, _replay_feeds(job, home_feed(spark, data_dir)), KEY
    )
    return home_records(
        homes_df, [KEY, CHANGE_KIND, f"{MESSAGE_ID} AS last_message_id"]
    )


def stream_fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-neighborhood imputation values from each home's latest message.

    An updated home counts once, with its latest values. Compare the results with a model's saved
    imputation values to detect drift.
    """
    statistics = FillStatistics.of(RECIPE.fills, NEIGHBORHOOD)
    job = partial(track_fill_statistics, key=KEY, statistics=statistics)
    report_df = read_current_report(
        spark, _replay_feeds(job, home_feed(spark, data_dir))
    )
    return report_df.withColumnRenamed("row_count", "homes")


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, late messages, outliers and null values in the home feed per day.

    A spike in any of these signals an upstream problem before it shows in the predictions.
    """
    job = partial(monitoring.track_daily_quality, recipe=RECIPE)
    report_df = read_current_report(
        spark, _replay_feeds(job, home_feed(spark, data_dir))
    )
    return report_df.withColumnRenamed("without_key", "without_id")


def stream_attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each home message to all prices sent for that home within the next 30 days.

    Each match is a new labelled row: the features known at the time and the subsequent sale price.
    """
    feeds = home_feed(spark, data_dir), price_feed(spark, data_dir)
    home_salts, price_salts = run_concurrently(
        spark, [partial(Salts.measure, feed, KEY) for feed in feeds]
    )
    job = partial(
        attach_label_stream,
        recipe=RECIPE,
        record_salts=home_salts,
        label_salts=price_salts,
    )
    return read_appended_rows(spark, _replay_feeds(job, *feeds)).selectExpr(
        f"{MESSAGE_ID} AS home_message_id",
        f"{LABEL_MESSAGE_ID} AS price_message_id",
        KEY,
        TARGET,
        "wait_seconds",
    )


def stream_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a saved model's weekly error metrics as actual prices arrive for the feed's homes.

    Rising errors indicate a need to retrain. A late price updates the week in which it was sent.
    """
    model_dir, _ = export_main_model(spark, data_dir)
    homes_df = latest_records(home_feed(spark, data_dir), KEY)
    predictions_df = score_with_saved_model(
        model_dir, homes_df, scratch_path(spark, "scored")
    )
    prices_df = price_feed(spark, data_dir)
    salts = Salts.measure(prices_df, KEY)
    job = partial(
        monitoring.track_errors, predictions=predictions_df, recipe=RECIPE, salts=salts
    )
    return read_current_report(spark, _replay_feeds(job, prices_df)).selectExpr(
        "week_start",
        "row_count AS prices",
        "label_mean AS mean_log_price",
        "label_variance AS log_variance",
        "mae",
        "rmse",
    )
