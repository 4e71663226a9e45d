import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lintel import housing
from lintel.operators import cells, correlation, distributions
from lintel.operators.quantiles import equal_weight_bins, quartiles
from lintel.queries import profiling, tables_sql
from lintel.runtime import session_settings
from tests.support import INF, NAN, assert_rows_equal, collect_sorted_rows, run_sql

NUM_ROWS = 20_001


@pytest.fixture(scope="module")
def hard_columns():
    rng = np.random.default_rng(3)
    return {
        "normal": rng.normal(size=NUM_ROWS),
        "huddled": 1e9 + rng.random(NUM_ROWS) * 1e-4,
        "neighbours": 1 + rng.integers(0, 150, NUM_ROWS) * np.finfo(float).eps,
        "vast": rng.choice([-1, 1], NUM_ROWS) * 10 ** rng.uniform(-300, 300, NUM_ROWS),
        "hot": np.where(rng.random(NUM_ROWS) < 0.4, 5.0, rng.normal(5, 1e-3, NUM_ROWS)),
        "outlier": np.append(rng.random(NUM_ROWS - 1), 1e308),
        "zeros": rng.choice([0.0, -0.0, 5e-324, NAN, INF, -INF], NUM_ROWS),
    }


@pytest.fixture(scope="module")
def hard_table(spark, hard_columns):
    return spark.createDataFrame(pa.table(hard_columns))


def test_quartiles_are_exact_on_edge_case_distributions(hard_table, hard_columns):
    for name, actual in quartiles(hard_table, hard_table.columns).items():
        values = hard_columns[name][np.isfinite(hard_columns[name])]
        assert actual.rows == len(values)
        assert actual[1:] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-15, abs=0
        )


def test_cells_over_per_scan_limit_are_split_in_later_scans(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_PARTS", 4)
    df = spark.range(8).selectExpr(*(f"id + {i}e6 AS c{i}" for i in (1, 2, 3)))
    actual = quartiles(df, df.columns)
    assert actual == {
        f"c{i}": (8, i * 1e6 + 1.75, i * 1e6 + 3.5, i * 1e6 + 5.25) for i in (1, 2, 3)
    }


def test_quartiles_interpolate_and_allow_empty_columns(table):
    df = table("x int, none double", [(1, None), (2, NAN), (3, None), (10, None)])
    assert quartiles(df, df.columns) == {
        "x": (4, 1.75, 2.5, 4.75),
        "none": (0, None, None, None),
    }
    assert_rows_equal(
        distributions.box_stats(df, df.columns),
        [
            ("x", 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1),
            ("none", 0, None, None, None, None, None, 0),
        ],
    )


def assert_valid_bins(bins, values, max_bins):
    values = np.sort(values[np.isfinite(values)])
    lower_bounds, upper_bounds, counts = map(np.array, zip(*bins))
    assert len(bins) <= max_bins and (upper_bounds[:-1] < lower_bounds[1:]).all()
    assert (values[counts.cumsum() - 1] == upper_bounds).all() and counts.sum() == len(
        values
    )
    assert (values[counts.cumsum() - counts] == lower_bounds).all()
    counts_below_upper_bound = values.searchsorted(upper_bounds) - values.searchsorted(
        lower_bounds
    )
    is_low_cardinality = len(np.unique(values)) <= max_bins
    assert counts_below_upper_bound.max() <= (
        0 if is_low_cardinality else 1.5 * len(values) / max_bins
    )


def test_bins_are_balanced_and_do_not_depend_on_partitioning(hard_table, hard_columns):
    bins_by_column = equal_weight_bins(hard_table, hard_table.columns, 200)
    repartitioned_bins = equal_weight_bins(
        hard_table.repartition(5), hard_table.columns, 200
    )
    for name, bins in bins_by_column.items():
        assert_valid_bins(list(bins.itertuples(index=False)), hard_columns[name], 200)
        assert bins.equals(repartitioned_bins[name])


def test_approx_feature_bins_are_valid_on_training_data(spark, data_dir):
    train_pdf = run_sql(f"FROM {tables_sql.TRAINING}", data_dir).to_pandas()
    all_bins = collect_sorted_rows(profiling.approx_feature_bins(spark, data_dir))
    for name in housing.NUMERIC:
        column_bins = [row[1:] for row in all_bins if row[0] == name]
        assert [row[0] for row in column_bins] == list(range(len(column_bins)))
        assert {row[-1] for row in column_bins} == {train_pdf[name].count()}
        assert_valid_bins(
            [row[1:4] for row in column_bins], train_pdf[name].to_numpy(float), 200
        )


def test_correlations_handle_large_offsets_nulls_and_zero_variance(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 50, 3000).astype(float)
    pdf = pd.DataFrame({"x": x, "y": x + rng.integers(0, 50, 3000), "constant": 0.1})
    pdf["flat_where_sparse"] = np.where(x < 10, 0.3, x)
    pdf["sparse"] = np.where(x < 10, pdf.y, NAN)
    pdf["wild"] = np.where(x < 10, pdf.y, 1e12)
    pdf["single"], pdf["empty"] = np.where(pdf.index == 5, 1.0, NAN), NAN
    expected = pdf.corr()
    pdf["x"] += 1e9
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(5)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        matrix = correlation.correlation_matrix(df, df.columns).collect()
    target_corrs = correlation.target_correlations(df, df.columns, "sparse").collect()
    assert len(matrix) == 64
    for a, b, pair_count, r in matrix + [
        (name, "sparse", n, r) for name, _, n, r in target_corrs
    ]:
        assert pair_count == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == (
            None
            if np.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-8)
        )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_statistics_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    homes = run_sql(f"FROM {tables_sql.HOMES}", data_dir).to_pandas()

    for name, row_count, min_value, *estimates, max_value in profiling.approx_quartiles(
        spark, data_dir
    ).collect():
        values = homes[name].dropna()
        assert row_count == len(values)
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for quantile, estimate in (
            zip((0.25, 0.5, 0.75), estimates) if row_count else ()
        ):
            assert (values < estimate).sum() <= (quantile + 0.001) * row_count + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row_count - 1

    for name, row_count, estimate in profiling.approx_distinct_values(
        spark, data_dir
    ).collect():
        assert row_count == homes[name].count() and (estimate == 0) == (row_count == 0)
        assert estimate == pytest.approx(homes[name].nunique(), rel=0.05, abs=2)

    for name, row_count, percent, decision in profiling.approx_dominant_share(
        spark, data_dir
    ).collect():
        exact_percent = 100 * max(homes[name].value_counts(), default=0) / len(homes)
        assert row_count == len(homes) and percent == pytest.approx(
            exact_percent, abs=0.5
        )
        assert decision in ("unsure", "drop" if exact_percent > 96 else "keep")
