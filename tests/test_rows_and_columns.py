import random
from datetime import date

import pytest

from lintel.operators import columns, lookups, rows
from lintel.operators.ranking import add_row_numbers
from lintel.runtime import session_settings
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)


def test_stack_tables_unions_by_name_and_keeps_overlapping_keys(table):
    train_df = table("id int, zone string, price double", [(1, "a", 9.0)])
    stacked_df = rows.stack_tables(train_df, table("zone string, id int", [("b", 1)]))
    assert_rows_equal(stacked_df, [("train", 1, "a", 9.0), ("test", 1, "b", None)])
    with pytest.raises(columns.SchemaError):
        rows.stack_tables(stacked_df, stacked_df)


def test_selects_columns_by_type(table):
    df = table(
        "n int, x double, t string, b boolean, d date", [(1, 1.0, "a", True, date.min)]
    )
    assert columns.select_by_type(df, ["number"]).columns == ["n", "x"]
    assert columns.select_by_type(df, ["text"], keep=["n"]).columns == ["n", "t"]
    assert columns.select_by_type(df, exclude=["text"]).columns == ["n", "x", "b", "d"]
    with pytest.raises(ValueError):
        columns.select_by_type(df, ["object"])


def test_drop_columns_rejects_unknown_column(spark):
    with pytest.raises(columns.SchemaError, match="idd"):
        columns.drop_columns(spark.range(1), ["idd"])


def test_melt_numbers_rejects_string_columns(table):
    with pytest.raises(columns.SchemaError, match="coerce_numeric"):
        columns.melt_numbers(table("t string", [["1"]]), ["t"])


def test_clean_missing_converts_non_finite_values_to_null(table):
    df = table("x double, y float, t string", [(NAN, -INF, "NaN"), (1.5, 2.0, "")])
    cleaned_df = columns.clean_missing(df)
    assert cleaned_df.dtypes == df.dtypes
    assert_rows_equal(cleaned_df, [(None, None, "NaN"), (1.5, 2.0, "")])


def test_row_numbers_are_consecutive_across_partitions(spark, table):
    rng = random.Random(2)
    data = [(rng.choice("aaaabc"), value) for value in rng.sample(range(10**6), 3000)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = collect_sorted_rows(
            add_row_numbers(table("g string, v int", data), ["v"], within=["g"])
        )
    groups = [sorted(row for row in data if row[0] == group) for group in "abc"]
    assert_rows_equal(
        numbered_rows,
        [(row_num, *row) for group in groups for row_num, row in enumerate(group, 1)],
    )


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_large_lookup_is_salted_instead_of_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(lookups, limit, 3)
    lookup = lookups.Lookup.of(
        spark.range(10).selectExpr("id AS k", "string(id) AS v"), "k"
    )
    skewed_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 7, id) AS g"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = lookup.attach(skewed_df, "g", {"found": "v"})
        assert "Broadcast" not in get_physical_plan(joined_df)
        joined_rows = collect_sorted_rows(
            joined_df.selectExpr("*", "spark_partition_id()")
        )
    assert len(joined_rows) == 6000
    assert all(
        value == (str(key) if key < 10 else None) for key, value, _ in joined_rows
    )
    assert len({partition_id for key, _, partition_id in joined_rows if key == 7}) > 3


def test_lookup_with_large_rows_is_not_collected_to_driver(spark):
    long_text_df = spark.range(3).selectExpr(
        "id AS k", "repeat('x', int(id) * 5000) AS v"
    )
    lookup = lookups.Lookup.of(long_text_df, "k")
    assert not lookup.rows and lookup.row_count == 3 and lookup.size > 15_000
    joined_df = lookup.attach(spark.range(4), "id", {"length": "length(v)"})
    assert_rows_equal(joined_df, [(0, 0), (1, 5000), (2, 10_000), (3, None)])
