import json
import math
import re
from datetime import date

import pytest
from pyspark.ml import Pipeline, PipelineModel

from lintel import housing
from lintel.boosting.model import Booster
from lintel.boosting.settings import BoosterSettings
from lintel.operators import encode, lookups, one_hot, scale
from lintel.operators.columns import SchemaError
from lintel.operators.impute import FillRule, Imputer
from lintel.operators.selection import NearConstantPruner
from lintel.plans.preparation import Preparation, load_preparation, prepare_features
from lintel.plans.recipe import Recipe
from lintel.sources.versions import VersionedFolder
from tests.support import INF, NAN, assert_rows_equal, collect_sorted_rows


def test_ordinal_encoding_maps_unknown_levels_to_null(table):
    df = table("no int, grade string", enumerate(["Ex", "NA", "zz", "ex", None]))
    encoded_df = encode.encode_ordinal(
        df, {"grade": housing.ORDINAL_SCALES["exter_qual"]}
    )
    assert_rows_equal(encoded_df, list(enumerate([5, 0, None, None, None])))


def test_sums_propagate_missing_values_and_flags_are_never_null(table):
    df = table(
        "a bigint, b double",
        [(2**63 - 1, 1.0), (0, 0.0), (1, -2.0), (1, NAN), (None, INF)],
    )
    derived_df = encode.add_presence_flags(
        encode.add_sums(df, {"sum": ["a", "b"]}), ["sum"]
    )
    expected = [(2.0**63, 1), (0.0, 0), (-1.0, 0), (None, 0), (None, 0)]
    assert_rows_equal(derived_df.select("sum", "sum_bin"), expected)


def test_as_category_formats_integers_and_doubles_consistently(table):
    df = table("a int, b double", [(20, 20.0), (None, NAN), (1, 1.5)])
    assert_rows_equal(
        encode.as_category(df, df.columns), [("20", "20"), (None, None), ("1", "1.5")]
    )


def test_similar_levels_get_sanitized_unique_column_names(table):
    df = table("t string", zip(["a", "A", "1.5 x", "1.5-x", ""]))
    model = one_hot.OneHotEncoder(["t"]).fit(df)
    wide_df = model.transform(df)
    assert len({name.lower() for name in wide_df.columns}) == 5
    assert all(re.fullmatch("t_[A-Za-z0-9_]+", name) for name in wide_df.columns)
    assert [sum(row) for row in wide_df.collect()] == [1] * 5
    assert (
        collect_sorted_rows(model.transform(table("t string", [[None], ["new"]])))
        == [(False,) * 5] * 2
    )
    vocabulary_df = one_hot.build_vocabulary(df, ["t"])
    assert collect_sorted_rows(vocabulary_df, "slot", "indicator_name") == list(
        enumerate(wide_df.columns)
    )


def test_sparse_one_hot_supports_more_levels_than_wide_encoding(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 5)
    df = spark.range(12).selectExpr("id", "id AS code", "IF(id = 0, 'x', NULL) AS t")
    with pytest.raises(ValueError, match="hot_slots"):
        one_hot.OneHotEncoder(["code"], max_levels=5).fit(df)
    sparse_df = one_hot.hot_slots(
        df, ["code", "t"], one_hot.build_vocabulary(df, ["code", "t"])
    )
    sorted_codes = sorted(range(12), key=str)
    assert_rows_equal(
        sparse_df,
        [(i, 13, [sorted_codes.index(i), *[12] * (i == 0)]) for i in range(12)],
    )


def test_robust_scaling_centres_and_preserves_rare_values(table, output):
    rows = [(1, 0, None), (2, 0, None), (3, 0, None), (10, 0, None), (None, 9, NAN)]
    df = table("x int, rare int, none double", rows)
    expected = [(x, 0.0, None) for x in (-0.5, -1 / 6, 1 / 6, 2.5)] + [
        (None, 9.0, None)
    ]
    assert_rows_equal(scale.robust_scale(df, df.columns), expected)
    scale.RobustScaler(df.columns).fit(df).save(output)
    reloaded = scale.RobustScalerModel.load(output)
    assert_rows_equal(
        reloaded.transform(table(df.schema, [(100, 1, 5.0)])), [(32.5, 1.0, None)]
    )


def test_approximate_quartiles_are_observed_values(spark):
    model = scale.RobustScaler(["id"], exact=False).fit(spark.range(101))
    assert model.boxes == {"id": (101, 25.0, 50.0, 75.0)}


def test_stages_support_ml_pipeline_fit_save_and_load(table, output):
    df = table("same int, x int, t string", [(1, 0, "a"), (1, None, "b"), (1, 4, "a")])
    stages = [
        NearConstantPruner(["same", "x"]),
        Imputer([FillRule("mean", ["x"])]),
        scale.RobustScaler(["x"]),
        one_hot.OneHotEncoder(["t"]),
    ]
    expected = [(-1.0, True, False), (0.0, False, True), (1.0, True, False)]
    model = Pipeline(stages=stages).fit(df)
    assert_rows_equal(model.transform(df), expected)
    model.save(output)
    assert_rows_equal(PipelineModel.load(output).transform(df), expected)


BOAT_SCHEMA = (
    "no bigint, `hull.length` double, cabins int, state string, port string, built date"
)
BOAT_RECIPE = Recipe(
    key="no",
    label="price",
    upper_bounds={"hull.length": 50},
    fills=[FillRule("mean", ["hull.length"], by="port")],
    scales={"state": ["wreck", "used", "new"]},
    totals={"size": ["hull.length", "cabins"]},
    flags=["cabins"],
)
BUILD_DATE = date(2000, 1, 1)


@pytest.fixture
def boats(table):
    rows = [
        (1, 10.0, 0, "wreck", "Ayr", BUILD_DATE, 1.0),
        (2, 20.0, 1, "used", "Ayr", BUILD_DATE, math.e),
        (3, 30.0, 2, "new", "Bex", BUILD_DATE, 1.0),
        (4, 90.0, 2, "new", "Ayr", BUILD_DATE, 1.0),
        (5, 10.0, 2, "new", "Cos", BUILD_DATE, 0.0),
    ]
    return table(f"{BOAT_SCHEMA}, price double", rows)


def test_prepares_features_with_custom_recipe(spark, table, boats, output):
    test_df = table(
        BOAT_SCHEMA,
        [(1, None, 1, "odd", "Ayr", BUILD_DATE), (2, 999.0, 0, "new", "Dol", None)],
    )
    model, train_df, prepared_df = prepare_features(boats, test_df, BOAT_RECIPE, output)
    assert collect_sorted_rows(train_df, "no", "log_label") == [
        (1, 0.0),
        (2, 1.0),
        (3, 0.0),
    ]
    assert prepared_df.columns == [
        "no",
        "hull.length",
        "cabins",
        "state",
        "built",
        "size",
        "cabins_bin",
        "port_Ayr_0",
        "port_Bex_1",
        "port_Cos_2",
    ]
    assert train_df.drop("log_label").columns == prepared_df.columns
    assert_rows_equal(
        prepared_df,
        [
            (1, 2.0, 0.0, None, BUILD_DATE, 20 / 11, 0.0, True, False, False),
            (2, 97.9, -1.0, 1.0, None, 978 / 11, -2.0, False, False, False),
        ],
    )
    assert_rows_equal(load_preparation(spark, output).transform(test_df), prepared_df)
    assert collect_sorted_rows(
        VersionedFolder(spark, output).read("rejected_labels"), "no"
    ) == [(5,)]

    train_only_model = Preparation(BOAT_RECIPE).fit(boats)
    assert (train_only_model.scaler.boxes, train_only_model.encoder.levels) == (
        model.scaler.boxes,
        model.encoder.levels,
    )
    with pytest.raises(SchemaError, match="port"):
        model.transform(test_df.drop("port"))
    with pytest.raises(SchemaError, match="cabins must be of kind number"):
        model.transform(test_df.withColumn("cabins", test_df.cabins.cast("string")))


def test_saved_pipeline_scores_raw_rows(boats, output):
    settings = BoosterSettings(trees=2, learning_rate=1, max_leaves=5)
    booster = Booster("no", "price", ["hull.length", "cabins", "port_Cos_2"], settings)
    Pipeline(stages=[Preparation(BOAT_RECIPE), booster]).fit(boats).save(output)
    scored_df = PipelineModel.load(output).transform(boats.drop("price"))
    assert_rows_equal(scored_df.select("no", "prediction"), boats.select("no", "price"))


def test_recipe_is_validated_against_train_and_test_schemas(boats, output):
    with pytest.raises(SchemaError, match="cabins"):
        prepare_features(boats.drop("cabins"), boats, BOAT_RECIPE, output)
    with pytest.raises(SchemaError, match="unlabelled table lacks the columns state"):
        prepare_features(boats, boats.drop("state"), BOAT_RECIPE, output)
    with pytest.raises(SchemaError, match="overwrite the columns size"):
        prepare_features(boats.selectExpr("*", "1 AS size"), boats, BOAT_RECIPE, output)


def test_numeric_and_categorical_fill_rules_can_depend_on_each_other(table):
    rows = [
        (1, "a", 1, 10.0),
        (2, "b", 2, 20.0),
        (3, None, 2, 40.0),
        (4, "b", None, None),
    ]
    df = table("id int, zone string, rooms int, area double", rows).selectExpr(
        "*", "1D AS price"
    )
    rules = [
        FillRule("mode", ["rooms"]),
        FillRule("mode", ["zone"], by="rooms"),
        FillRule("mean", ["area"], by="zone"),
    ]
    model = Preparation(Recipe("id", "price", fills=rules)).fit(df)
    assert_rows_equal(model.imputer.transform(df), Imputer(rules).fit(df).transform(df))
    assert model.scaler.boxes["area"] == (4, 17.5, 25.0, 32.5)


def test_recipe_round_trips_through_json():
    assert (
        Recipe.from_dict(json.loads(json.dumps(housing.RECIPE.to_dict())))
        == housing.RECIPE
    )
