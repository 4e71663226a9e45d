"""Tests that jobs over wide rows apply codegen settings in an untuned Spark session."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from lintel.boosting.settings import BoosterSettings
from lintel.operators.cells import CellScanner
from lintel.plans.experiment import Experiment
from lintel.plans.recipe import Recipe
from lintel.session import WIDE_ROW_SETTINGS, wide_rows
from lintel.sources.versions import VersionedFolder
from lintel.streaming.sinks import StreamOptions, append_rows, read_appended_rows
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    for name in WIDE_ROW_SETTINGS:
        session.conf.unset(name)
    return session


def get_wide_row_settings(session):
    return {
        name: value
        for name in WIDE_ROW_SETTINGS
        if (value := session.conf.get(name, None))
    }


@pytest.fixture
def settings_during(plain, monkeypatch):
    """Yield a helper that patches a function to record the wide-row settings on each call."""

    def spy_on(target, name):
        def wrapper(*args, **kwargs):
            captured.append(get_wide_row_settings(plain))
            return original(*args, **kwargs)

        captured, original = [], getattr(target, name)
        monkeypatch.setattr(target, name, wrapper)
        return captured

    yield spy_on
    assert not get_wide_row_settings(plain)


def test_publish_uses_codegen_settings(plain, settings_during, output):
    captured = settings_during(DataFrameWriter, "parquet")
    VersionedFolder(plain, output).publish({"a": plain.range(3), "b": plain.range(2)})
    assert captured == [WIDE_ROW_SETTINGS] * 2


def test_user_overrides_are_preserved_when_job_fails(plain):
    session = plain.newSession()
    overrides = {"spark.sql.codegen.maxFields": "77"}
    session.conf.set("spark.sql.codegen.maxFields", "77")
    with pytest.raises(KeyError), wide_rows(session):
        assert get_wide_row_settings(session) == WIDE_ROW_SETTINGS | overrides
        raise KeyError
    assert get_wide_row_settings(session) == overrides


def test_streaming_queries_use_codegen_settings(
    plain, settings_during, tmp_path, output
):
    plain.range(3).write.parquet(f"{tmp_path}/feed")
    captured = settings_during(DataStreamWriter, "start")
    stream = plain.readStream.schema("id bigint").parquet(f"{tmp_path}/feed")
    append_rows(stream, output, StreamOptions()).awaitTermination()
    assert (
        captured == [WIDE_ROW_SETTINGS]
        and read_appended_rows(plain, output).count() == 3
    )


def build_small_experiment(session):
    sales_df = session.range(0, 50, 1, 2).selectExpr(
        "id", "id % 2 AS size", "1D + id % 2 AS price"
    )
    return Experiment(sales_df, sales_df.limit(0), Recipe("id", "price"))


def test_training_preprocessing_uses_codegen_settings(plain, settings_during):
    captured = settings_during(CellScanner, "_collect")
    with build_small_experiment(plain):
        assert captured and all(settings == WIDE_ROW_SETTINGS for settings in captured)


def test_errors_by_group_are_materialized_once_with_codegen_settings(
    plain, settings_during
):
    with build_small_experiment(plain) as experiment:
        model = experiment.fit(BoosterSettings(trees=1, max_leaves=2))
    captured = settings_during(DataFrameWriter, "parquet")
    errors_df = experiment.errors_by(model, "size")
    assert captured == [WIDE_ROW_SETTINGS] and "Python" not in get_physical_plan(
        errors_df
    )
    assert sum(group.row_count for group in errors_df.collect()) == 10
