import pytest

from lintel.operators import impute, lookups, outliers, selection
from lintel.operators.columns import SchemaError
from lintel.operators.impute import FillRule, Imputer, ImputerModel
from lintel.operators.rows import stack_tables
from lintel.plans import cleaning
from lintel.plans.recipe import Recipe
from lintel.queries import cleaning as cleaning_queries, profiling_sql, tables_sql
from lintel.sources.versions import VersionedFolder
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)


def test_near_constant_requires_share_of_all_rows_strictly_above_threshold(spark):
    df = spark.range(100).selectExpr(
        "IF(id < 97, 'a', string(id)) AS above",
        "IF(id < 96, 0, id) AS exactly",
        "IF(id < 97, NULL, 1) AS mostly_missing",
        "IF(id < 97, double('nan'), 1D) AS mostly_nan",
        "IF(id < 50, 0D, -0D) AS zeros",
        "int(NULL) AS empty",
    )
    assert selection.near_constant_columns(df, df.columns) == ["above", "zeros"]


def test_bucket_collisions_do_not_make_column_near_constant(spark, monkeypatch):
    monkeypatch.setattr(selection, "_BUCKETS", 1)
    assert selection.near_constant_columns(spark.range(100), ["id"]) == []


def test_drops_only_near_constant_housing_features(spark, awkward_dir):
    shares = run_sql(profiling_sql.DOMINANT_SHARES, awkward_dir).to_pylist()
    dropped = ", ".join(row["column_name"] for row in shares if row["near_constant"])
    expected_sql = f"SELECT * EXCLUDE (sale_price, {dropped}) FROM {tables_sql.HOMES}"
    homes_df = cleaning_queries.drop_near_constant(spark, awkward_dir)
    assert_matches_sql(homes_df, expected_sql, awkward_dir)


def test_drop_sparse_requires_null_share_strictly_above_threshold(spark):
    df = spark.range(100).selectExpr(
        "IF(id < 91, NULL, 1) AS above", "IF(id < 90, NULL, 1) AS at"
    )
    assert selection.drop_sparse(df, df.columns).columns == ["at"]


def test_only_finite_values_above_bound_are_outliers(table):
    df = table("id int, x double", enumerate([200.0, 201.0, None, NAN, INF, -INF]))
    assert collect_sorted_rows(outliers.drop_outliers(df, {"x": 200}), "id") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_log_transform_rejects_invalid_labels(table):
    df = table("id int, y double", enumerate([1.0, None, NAN, -INF, 0.0]))
    assert_rows_equal(outliers.log_target(df, "y", "log_y"), [(0, 1.0, 0.0)])
    reasons = ["missing_label", "missing_label", "infinite_label", "non_positive_label"]
    rejected_df = outliers.rejected_labels(df, "id", "y")
    assert collect_sorted_rows(rejected_df, "id", "reason") == list(
        enumerate(reasons, start=1)
    )


def test_fill_mean_does_not_round_or_fill_all_null_columns(table):
    df = table("n int, none int", [(1, None), (2, None), (None, None)])
    assert_rows_equal(
        impute.fill_mean(df, df.columns), [(1.0, None), (2.0, None), (1.5, None)]
    )


@pytest.fixture(
    params=[None, "INLINE_ROWS", "COLLECTED_ROWS", "BROADCAST_ROWS"],
    ids=["inlined", "collected", "stored", "salted"],
)
def any_lookup_size(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(lookups, request.param, 0)


@pytest.mark.usefixtures("any_lookup_size")
class TestGroupFills:
    def test_null_keys_and_all_null_groups_are_unchanged(self, table):
        rows = [("g", 1.0), ("g", NAN), ("h", None), (None, 7.0), (None, None)]
        filled_df = impute.fill_group_mean(
            table("g string, x double", rows), "g", ["x"]
        )
        assert_rows_equal(filled_df, [("g", 1.0), ("g", 1.0), *rows[2:]])

    def test_mode_breaks_ties_by_smallest_value(self, table):
        df = table("g int, x int", [(1, 10), (1, 9), (1, None), (1, None), (1, None)])
        assert collect_sorted_rows(impute.fill_group_mode(df, "g", ["x"]), "x") == [
            (9,)
        ] * 4 + [(10,)]

    def test_fallback_mode_includes_previously_imputed_values(self, table):
        rows = [
            ("n", 1, "b"),
            ("n", 2, None),
            ("n", 2, None),
            ("m", 2, "a"),
            ("k", 2, None),
        ]
        df = table("first string, second int, x string", [*rows, ("k", 3, None)])
        filled_df = impute.fill_mode_fallback(df, "x", ["first", "second"])
        expected = [
            ("b", "given"),
            ("b", "first"),
            ("b", "first"),
            ("a", "given"),
            ("b", "second"),
        ]
        assert_rows_equal(
            filled_df.select("x", "filled_by"), [*expected, (None, "unfilled")]
        )

    def test_saved_imputer_fills_new_rows(self, table, output):
        schema = "g string, x double, t string"
        rules = [
            FillRule("mean", ["x"], "g"),
            FillRule("mode", ["t"]),
            FillRule("constant", ["x"], value=-1.0),
        ]
        train_df = table(schema, [("it's", 1.0, "${x}"), ("it's", 2.0, None)])
        Imputer(rules).fit(train_df).save(output)
        test_df = table(schema, [("it's", None, None), ("unseen", None, "kept")])
        filled_df = ImputerModel.load(output).transform(test_df)
        assert_rows_equal(filled_df, [("it's", 1.5, "${x}"), ("unseen", -1.0, "kept")])


@pytest.mark.parametrize(
    "rule",
    [
        {"method": "median", "columns": ["x"]},
        {"method": "constant", "columns": ["x"]},
        {"method": "constant", "columns": ["x"], "value": 1, "by": "g"},
        {"method": "mean", "columns": ["x"], "value": 1},
        {"method": "mean", "columns": "x"},
        {"method": "mode", "columns": ["x"], "by": "x"},
    ],
)
def test_rejects_invalid_fill_rules(rule):
    with pytest.raises(ValueError):
        FillRule(**rule)


@pytest.fixture
def stacked(table):
    schema = "id int, same int, listed int, rare string, x double"
    train_df = table(
        f"{schema}, y double", [(1, 0, 1, None, 1.0, 5.0), (2, 0, 2, None, NAN, 5.0)]
    )
    return stack_tables(train_df, table(schema, [(1, 0, 3, None, 3.0)]))


def test_cleaning_jobs_publish_their_tables(spark, stacked, output):
    recipe = Recipe(
        "id", "y", dropped={"weak": ["listed"]}, fills=[FillRule("mean", ["x"])]
    )
    store = VersionedFolder(spark, output)
    cleaning.prune_columns(stacked, recipe, output)
    assert store.read("rows").columns == ["origin", "id", "rare", "x", "y"]
    cleaning.drop_sparse_columns(stacked, recipe, output)
    assert_rows_equal(store.read("rows"), stacked.drop("rare"))
    cleaning.impute_tables(stacked, recipe, output)
    assert collect_sorted_rows(store.read("rows"), "x") == [(1.0,), (2.0,), (3.0,)]
    assert ImputerModel.load(f"{store.current()}/fills").fills[0].values == {"x": 2.0}


def test_pruning_missing_column_raises_schema_error(stacked):
    with pytest.raises(SchemaError, match="absent"):
        cleaning.prune(stacked, Recipe("id", "y", dropped={"weak": ["absent"]}))
