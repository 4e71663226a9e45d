import hashlib

import numpy as np
import pytest

from lintel.operators import metrics
from lintel.operators.baselines import baseline_leaderboard
from lintel.operators.split import Split, assign_folds, holdout_split
from tests.support import assert_rows_equal, collect_sorted_rows


def position(key):
    return hashlib.md5(f"2020:{key}".encode()).hexdigest()[:8]


def compute_expected_splits(keys):
    def map_keys_to_folds(ordered_keys):
        fold_indices = np.array_split(np.arange(len(ordered_keys)), 5)
        return {
            ordered_keys[i]: fold
            for fold, indices in enumerate(fold_indices)
            for i in indices
        }

    shuffled_keys = sorted(keys, key=lambda key: (position(key), key))
    search_folds = map_keys_to_folds(shuffled_keys[-(-len(keys) // 5) :])
    final_folds = map_keys_to_folds(sorted(keys))
    return [
        (
            k,
            "fit" if k in search_folds else "holdout",
            final_folds[k],
            search_folds.get(k),
        )
        for k in keys
    ]


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [5],
        [-1, 0, 1],
        range(13),
        range(-(10**6), 10**6, 97),
        range(2**62, 2**62 + 23),
    ],
    ids=["none", "one", "three", "thirteen", "many", "beyond-doubles"],
)
def test_split_assignments_match_global_sort(table, keys):
    df = table("id bigint", zip(keys)).repartition(3)
    assert_rows_equal(assign_folds(df, "id"), compute_expected_splits(keys))


def test_holdout_split_breaks_hash_ties_by_key(table):
    key_by_hash = {}
    colliding_key = next(
        key for key in range(10**6) if key_by_hash.setdefault(position(key), key) != key
    )
    higher_hash_keys = [
        key
        for key_hash, key in key_by_hash.items()
        if key_hash > position(colliding_key)
    ][:3]
    smaller_key = key_by_hash[position(colliding_key)]
    split_df = holdout_split(
        table("id int", zip([colliding_key, smaller_key, *higher_hash_keys])), "id"
    )
    assert collect_sorted_rows(split_df.where("subset = 'holdout'"), "id") == [
        (smaller_key,)
    ]


def test_holdout_size_avoids_floating_point_error():
    assert [Split().holdout_rows(row_count) for row_count in (13, 15, 35)] == [3, 3, 7]
    assert Split(holdout_share=0.07).holdout_rows(100) == 7


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], (2 / 3, (4 / 3) ** 0.5, -1.0)),
        ([(0.1, 0.1)] * 3, (0.0, 0.0, 1.0)),
        ([(1.0, 1.0), (1.0, 2.0)], (0.5, 0.5**0.5, 0.0)),
        ([], (None, None, None)),
    ],
)
def test_regression_metrics(table, pairs, expected):
    metrics_df = metrics.regression_metrics(
        table("y double, prediction double", pairs), "y"
    )
    assert_rows_equal(metrics_df.select("mae", "rmse", "r2"), [expected])


def test_pooled_metrics_match_direct_computation(spark):
    df = spark.range(500).selectExpr(
        "id % 2 AS g",
        "id div 77 AS part",
        "1e4D + sin(id) AS y",
        "1e4D + cos(id) AS prediction",
    )
    pooled_df = metrics.pool_metrics(
        metrics.regression_metrics(df, "y", by=["g", "part"]), ["g"]
    )
    assert_rows_equal(pooled_df, metrics.regression_metrics(df, "y", by=["g"]))


def test_leaderboard_ranks_by_r2_then_model_name(table):
    scores_df = table(
        "model string, r2 double", [("c", -0.9), ("b", -0.1), ("a", -0.1), ("d", None)]
    )
    ranked_rows = collect_sorted_rows(
        metrics.leaderboard(scores_df, 4), "place", "model"
    )
    assert ranked_rows == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_mean_baselines_are_exact_on_constant_label(spark):
    df = spark.range(50).selectExpr("id", "id % 3 AS g", "0.1D AS y")
    scores_df = baseline_leaderboard(df, "id", "y", ["g"])
    assert_rows_equal(
        scores_df,
        [("g", 1, 10, 1.0, 0.0, 0.0, 1.0), ("overall", 2, 10, 1.0, 0.0, 0.0, 1.0)],
    )
