"""Test the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from lintel.housing import KEY, LABEL, NUMERIC, RECIPE
from lintel.operators import cells, feeds, lookups
from lintel.operators.columns import as_numbers, melt
from lintel.plans.preparation import Preparation
from lintel.queries import cleaning, features, loading, modelling, profiling
from lintel.queries.tables import (
    stacked_homes,
    home_feed,
    labelled_homes,
    price_feed,
    unlabelled_homes,
)
from tests.support import get_physical_plan


def named(query):
    return query.__name__


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return set(re.findall(r"(\w+)#", ",".join(scans)))


def test_key_lookup_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(id,609)" in get_physical_plan(loading.lookup_row(spark, small_dir))


def test_outlier_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(cleaning.drop_outliers(spark, small_dir))
    assert "LessThanOrEqual(lot_frontage,200.0)" in plan


def test_unused_columns_are_pruned(spark, small_dir):
    audit_df = cleaning.fill_leakage_audit(spark, small_dir)
    assert get_scanned_columns(audit_df) == {
        "neighborhood",
        "lot_frontage",
        "garage_area",
    }
    assert get_scanned_columns(features.log_target(spark, small_dir)) == {
        "id",
        "sale_price",
    }


@pytest.mark.parametrize(
    "query",
    [cleaning.fill_group_mode, features.robust_scale, modelling.assign_folds],
    ids=named,
)
def test_fitted_transforms_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, small_dir))


def test_preparation_transform_runs_in_jvm_without_shuffle(spark, small_dir):
    model = Preparation(RECIPE).fit(stacked_homes(spark, small_dir))
    plan = get_physical_plan(model.transform(unlabelled_homes(spark, small_dir)))
    assert not re.search("Exchange|Python|Arrow|Window", plan)


@pytest.mark.parametrize(
    "query",
    [profiling.null_counts, profiling.group_modes, profiling.approx_distinct_values],
    ids=named,
)
def test_column_profiling_scans_each_table_once(spark, small_dir, query):
    assert get_physical_plan(query(spark, small_dir)).count("FileScan") == 2


def test_approx_quartiles_scans_each_table_once(spark, data_dir, monkeypatch):
    plans, original_aggregate = [], cells.aggregate

    def aggregate_spy(*args):
        aggregated_df = original_aggregate(*args)
        plans.append(get_physical_plan(aggregated_df))
        return aggregated_df

    monkeypatch.setattr(cells, "aggregate", aggregate_spy)
    profiling.approx_quartiles(spark, data_dir)
    assert [plan.count("FileScan") for plan in plans] == [2]


def test_melt_adds_no_filter_on_derived_columns(spark, small_dir):
    homes_df = unlabelled_homes(spark, small_dir)
    assert "Filter " not in get_physical_plan(
        melt(homes_df, as_numbers(homes_df, NUMERIC))
    )


def test_skewed_key_is_partially_aggregated_before_shuffle(spark, small_dir):
    plan = get_physical_plan(loading.attach_label(spark, small_dir))
    assert "partial_max_by" in plan and "Window" not in plan


def test_preview_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(loading.preview_rows(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_query_leaves_session_config_unchanged(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    profiling.null_counts(session, small_dir)
    assert session.conf.getAll == original_conf


def test_merge_labels_does_not_broadcast_inputs(spark, small_dir):
    inputs = (
        read(spark, small_dir) for read in (labelled_homes, home_feed, price_feed)
    )
    for result_df in feeds.merge_labels(*inputs, KEY, LABEL):
        assert "Broadcast" not in get_physical_plan(result_df)


def test_large_salted_lookup_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 2)
    lookup = lookups.Lookup.of(spark.range(3), "id")
    assert "Broadcast" not in get_physical_plan(
        lookup.attach(spark.range(9), "id", {"found": "true"})
    )
