import pickle
import threading
from dataclasses import fields, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD

from lintel import housing, runtime
from lintel.boosting import binned, growth, memory, stumps, training
from lintel.boosting.binned import BinnedTable
from lintel.boosting.blocks import RESIDUAL_BITS, Rows, add_piece
from lintel.boosting.bundles import FeatureBundles
from lintel.boosting.journal import CheckpointMismatchError, train_with_checkpoints
from lintel.boosting.model import (
    Booster,
    BoosterModel,
    fit_depthwise,
    fit_symmetric,
    predict,
)
from lintel.boosting.node_table import ensemble_from_nodes, build_node_table
from lintel.boosting.search import (
    SearchBudget,
    RandomSearch,
    get_best_trial,
    sample_settings,
)
from lintel.boosting.settings import FAMILIES, GROWTHS, BoosterSettings, ModelFamily
from lintel.boosting.stumps import fit_boosted_stumps
from lintel.boosting.training import FitSpec, boost, compute_staged_errors, train
from lintel.boosting.validation import build_fold_specs, compute_fold_metrics
from lintel.operators.cells import CellScanner
from lintel.plans.experiment import Experiment
from lintel.plans.recipe import Recipe
from lintel.queries import modelling, tables_sql
from lintel.runtime import write_table
from lintel.sources.files import write_bytes
from tests.brute_force import compute_boosted_predictions, compute_stump_rules
from tests.support import INF, NAN, assert_rows_equal, collect_sorted_rows, run_sql

FEATURES = ["wide", "gappy", "flag", "zone", "empty"]
SMALL_SETTINGS = BoosterSettings(
    trees=3, learning_rate=0.5, max_leaves=6, min_leaf_rows=3
)
SAMPLED_SETTINGS = replace(
    SMALL_SETTINGS, trees=5, row_share=0.7, resample_every=2, feature_share=0.6
)


@pytest.fixture(scope="module")
def frame():
    rng, num_rows = np.random.default_rng(5), 400
    data = pd.DataFrame(
        {
            "id": range(num_rows),
            "fold": rng.integers(0, 3, num_rows),
            "wide": rng.integers(0, 120, num_rows) / 7,
            "gappy": np.where(
                rng.random(num_rows) < 0.3, NAN, rng.integers(0, 9, num_rows)
            ),
            "flag": rng.random(num_rows) < 0.5,
            "zone": rng.choice(["a", "A", "", "far away", None], num_rows),
            "empty": NAN,
        }
    )
    signal = (
        np.sin(data.wide) + data.gappy.fillna(-2) / 4 + data.flag * (data.zone == "A")
    )
    return data.assign(y=signal + rng.standard_t(3, num_rows) / 4)


@pytest.fixture(scope="module")
def df(spark, frame):
    return spark.createDataFrame(pa.Table.from_pandas(frame))


def bin_rows(df):
    return BinnedTable(df, "id", "y", FEATURES, folds=["fold"])


@pytest.fixture(scope="module")
def rows(df):
    with bin_rows(df) as table:
        yield table


@pytest.fixture(scope="module")
def sampled_model(rows):
    return train(rows, [FitSpec(SAMPLED_SETTINGS)])[0]


def predictions(df, ensemble):
    return np.array(
        [
            value
            for _, value in collect_sorted_rows(
                predict(df, [ensemble]), "id", "prediction"
            )
        ]
    )


def test_stump_matches_hand_computed_predictions(table):
    df = table(
        "id int, x int, y int",
        [(x, x, y) for x, y in enumerate([10, 12, 20, 26, None])],
    )
    cases = {(0, 0): [11, 23], (0, 2): [14, 20], (2, 0): [12, 22]}
    variants = [
        BoosterSettings(growth, trees=1, learning_rate=1, max_depth=1, l1=l1, l2=l2)
        for growth in GROWTHS
        for l1, l2 in cases
    ]
    with BinnedTable(df, "id", "y", ["x"]) as binned_rows:
        for stump, model in zip(
            variants, train(binned_rows, list(map(FitSpec, variants)))
        ):
            assert predictions(df, model)[1:3].tolist() == cases[stump.l1, stump.l2]


def test_trees_match_exhaustive_search(frame, df, rows):
    common = {
        "trees": 4,
        "learning_rate": 0.7,
        "min_leaf_rows": 4,
        "l1": 0.05,
        "l2": 0.5,
    }
    variants = [
        BoosterSettings("leafwise", max_leaves=20, **common),
        BoosterSettings("leafwise", max_leaves=7, max_depth=3, **common),
        BoosterSettings("depthwise", max_depth=5, **common),
        BoosterSettings("depthwise", max_depth=4, max_leaves=6, **common),
        BoosterSettings("symmetric", max_depth=6, **common),
    ]
    for settings, model in zip(variants, train(rows, list(map(FitSpec, variants)))):
        expected = compute_boosted_predictions(
            frame[FEATURES], frame.y.to_numpy(), settings
        )
        assert predictions(df, model) == pytest.approx(expected, abs=1e-8), settings


def test_lookahead_reduces_passes_without_changing_model(rows, monkeypatch):
    passes, original_total = [], rows.total
    monkeypatch.setattr(
        rows, "total", lambda results: passes.append(1) or original_total(results)
    )
    spec = FitSpec(
        BoosterSettings(trees=3, learning_rate=1, max_leaves=25, min_leaf_rows=2)
    )
    lookahead_models = train(rows, [spec])
    lookahead_passes = len(passes)
    monkeypatch.setattr(growth, "_GUESSES", 0)
    assert train(rows, [spec]) == lookahead_models
    assert lookahead_passes < len(passes) - lookahead_passes


def test_every_setting_takes_effect(df, rows):
    base = replace(SAMPLED_SETTINGS, max_depth=4)
    overrides = {
        "growth": "depthwise",
        "trees": 4,
        "learning_rate": 0.4,
        "max_depth": 2,
        "max_leaves": 4,
        "min_leaf_rows": 40,
        "l1": 1.0,
        "l2": 1.0,
        "row_share": 0.5,
        "resample_every": 1,
        "feature_share": 0.3,
        "seed": 1,
    }
    assert {*overrides, "split_noise", "max_bins"} == {
        field.name for field in fields(base)
    }
    variants = [
        base,
        *(replace(base, **{name: value}) for name, value in overrides.items()),
    ]
    variants += [
        BoosterSettings("symmetric", 5, max_depth=3, split_noise=n) for n in (0, 5)
    ]
    models = train(rows, list(map(FitSpec, variants)))
    assert len({repr(model.trees) for model in models}) == len(variants)

    coarse_settings = replace(SMALL_SETTINGS, max_bins=4)
    assert (
        len(
            Booster("id", "y", FEATURES, coarse_settings)
            .fit(df)
            .ensemble.features[0]
            .edges
        )
        == 3
    )
    with pytest.raises(ValueError, match="max_bins"):
        train(rows, [FitSpec(coarse_settings)])


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"growth": "random", "max_depth": 3},
        {"growth": "symmetric", "max_depth": 3, "max_leaves": 4},
        {"max_depth": 3, "split_noise": 1},
        {"max_depth": 3, "learning_rate": 0},
        {"max_depth": 3, "l2": -1},
        {"max_leaves": 1},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        BoosterSettings(**settings)


def test_rejects_oversized_trees_and_empty_training_sets(rows):
    with pytest.raises(ValueError, match="memory"):
        train(rows, [FitSpec(BoosterSettings("depthwise", max_depth=30))])
    with pytest.raises(ValueError, match="no labelled rows"):
        train(rows, [FitSpec(SMALL_SETTINGS, Rows("fold", [7]))])


def test_trees_are_independent_of_partitioning(df, rows, sampled_model, monkeypatch):
    monkeypatch.setattr(runtime, "LARGE_TASK_ROWS", 1)
    monkeypatch.setattr(binned, "_FAN_IN", 3)
    monkeypatch.setattr(training, "JOB_BYTES", 1)
    with bin_rows(df.orderBy("wide").repartition(8)) as repartitioned:
        assert repartitioned.fingerprint == rows.fingerprint
        [model] = train(repartitioned, [FitSpec(SAMPLED_SETTINGS.limited_to(2))])
    assert model == sampled_model._replace(trees=sampled_model.trees[:2])


def test_aggregates_twelve_partitions_without_shuffle(df, frame, monkeypatch):
    monkeypatch.setattr(runtime, "LARGE_TASK_ROWS", 1)
    with bin_rows(df.repartition(12)) as repartitioned:
        counts = repartitioned.blocks.map(lambda block: len(block.labels))
        monkeypatch.setattr(
            RDD, "partitionBy", lambda *_: pytest.fail("Results were shuffled")
        )
        assert counts.getNumPartitions() == 12 and repartitioned.total(counts) == len(
            frame
        )


def test_large_histograms_are_aggregated_on_executors(rows, sampled_model, monkeypatch):
    monkeypatch.setattr(training, "GATHERED_BYTES", 1)
    monkeypatch.setattr(
        rows, "total", lambda _: pytest.fail("Every task's sums were gathered")
    )
    [model] = train(rows, [FitSpec(SAMPLED_SETTINGS.limited_to(2))])
    assert model == sampled_model._replace(trees=sampled_model.trees[:2])


def test_training_recovers_from_cache_eviction(spark, df, sampled_model, monkeypatch):
    monkeypatch.setattr(training, "CHECKPOINT_EVERY", 2)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    existing_rdd_ids = set(get_cached_rdds())
    with bin_rows(df) as binned_rows:
        for (model,) in boost(binned_rows, [FitSpec(SAMPLED_SETTINGS)]):
            for rdd_id in set(get_cached_rdds()) - existing_rdd_ids:
                get_cached_rdds()[rdd_id].unpersist(True)
    assert model == sampled_model


def test_row_order_is_checkpointed_before_training(df):
    with bin_rows(df) as binned_rows:
        assert binned_rows.blocks.isCheckpointed()


def test_per_tree_cache_excludes_features(frame, rows, monkeypatch):
    sizes, original_cache = [], training.cached_singly

    def measure_and_cache(rdd):
        sizes.append(rdd.map(lambda progress: len(pickle.dumps(progress))).sum())
        return original_cache(rdd)

    monkeypatch.setattr(training, "cached_singly", measure_and_cache)
    train(rows, [FitSpec(SMALL_SETTINGS.limited_to(1))])
    assert len(sizes) == 2 and max(sizes) < 9 * len(frame) + 400 * rows.blocks.count()


def test_concurrent_fits_share_one_memory_budget(spark, rows):
    def reserve_full_budget():
        with memory.reserved(spark, 2**20):
            events.append("second")

    events = []
    thread = threading.Thread(target=reserve_full_budget)
    with runtime.session_settings(spark, {memory.MEMORY_CONFIG_KEY: "1"}):
        with memory.reserved(spark, 1):
            thread.start()
            thread.join(0.5)
            events.append("first")
        thread.join()
        assert training.max_concurrent_fits(
            rows, [FitSpec(SMALL_SETTINGS)]
        ) == 2**20 // (6 * rows.candidates.histogram_bytes)
    assert events == ["first", "second"]


def test_trains_and_scores_with_high_cardinality_feature(spark):
    street_expr = "IF(id < 2000, 'dear', string(id)) AS street"
    sales_df = spark.range(14_000).selectExpr(
        "id", street_expr, "IF(id < 2000, 9D, 1D) AS price"
    )
    with Experiment(sales_df, sales_df.limit(0), Recipe("id", "price")) as experiment:
        model = experiment.fit(BoosterSettings(trees=1, learning_rate=1, max_leaves=2))
    assert len(model.preparation.encoder.indicators) == 12_001
    assert_rows_equal(
        model.transform(sales_df.where("id IN (0, 5000)")).select("predicted_label"),
        [(1,), (9,)],
    )
    with pytest.raises(ValueError, match="max_wide_levels"):
        model.preparation.transform(sales_df)


def test_training_leaves_nothing_cached(spark, df):
    existing_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit_symmetric(df, "id", "y", FEATURES, trees=2, max_depth=2)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= existing_rdd_ids


def test_held_out_labels_do_not_leak_into_fold_model(df, rows):
    specs = build_fold_specs(SAMPLED_SETTINGS.limited_to(2), "fold", 3)
    with bin_rows(
        df.withColumn("y", df.y + 1000 * (df.fold == 0).cast("int"))
    ) as perturbed_rows:
        baseline_models = train(rows, specs)
        perturbed_models = train(perturbed_rows, specs)
    assert [a == b for a, b in zip(baseline_models, perturbed_models)] == [
        True,
        False,
        False,
    ]


def test_edge_case_predictions_are_finite_and_unchanged_after_reload(table, df, output):
    model = fit_depthwise(df, "id", "y", FEATURES, trees=2)
    schema = "wide double, gappy double, flag boolean, zone string, empty double"
    edge_case_df = table(
        schema,
        [[None] * 5, (INF, NAN, None, "new", 1e308), (-1e308, 4.5, True, "", 0.0)],
    )
    scored = collect_sorted_rows(model.transform(edge_case_df), "zone", "prediction")
    assert (
        np.isfinite([value for _, value in scored]).all()
        and scored[0][1] == scored[2][1]
    )
    model.save(output)
    assert (
        collect_sorted_rows(
            BoosterModel.load(output).transform(edge_case_df), "zone", "prediction"
        )
        == scored
    )


def test_constant_label_is_predicted_exactly(spark):
    constant_df = spark.range(50).selectExpr("id", "id AS x", "0.1D AS y")
    with BinnedTable(constant_df, "id", "y", ["x"]) as binned_rows:
        [model] = train(binned_rows, [FitSpec(SMALL_SETTINGS)])
        restored_model = ensemble_from_nodes(build_node_table(binned_rows, model))
    assert [tree.leaves for tree in model.trees] == [1, 1, 1]
    assert (
        set(predictions(constant_df, model))
        == set(predictions(constant_df, restored_model))
        == {0.1}
    )


def test_node_table_reproduces_predictions_and_counts(
    frame, df, rows, sampled_model, output
):
    nodes_df = write_table(build_node_table(rows, sampled_model), output)
    nodes = nodes_df.collect()
    child_lookup = {
        (node.tree_no, node.parent_no, node.is_left): node for node in nodes
    }
    visited_nodes, traversal_predictions = [], []
    for row in frame.to_dict("records"):
        traversal_predictions.append(nodes[0].base_value)
        for tree_no in range(1, SAMPLED_SETTINGS.trees + 1):
            visited_nodes.append(node := child_lookup[tree_no, None, None])
            while node.feature is not None:
                value = row.get(node.feature, node.feature == f"zone_{row['zone']}")
                goes_left = (
                    node.null_left if np.isnan(value) else value <= node.threshold
                )
                visited_nodes.append(
                    node := child_lookup[tree_no, node.node_no, goes_left]
                )
            traversal_predictions[-1] += node.leaf_value
    assert [visited_nodes.count(node) for node in nodes] == [
        node.fit_rows for node in nodes
    ]
    assert nodes[0].base_value == pytest.approx(frame.y.mean(), abs=1e-11)
    assert traversal_predictions == predictions(df, sampled_model).tolist()
    assert (
        traversal_predictions == predictions(df, ensemble_from_nodes(nodes_df)).tolist()
    )


def test_staged_errors_decrease_to_final_model_rmse(frame, df, rows):
    [model] = train(rows, [FitSpec(SMALL_SETTINGS)])
    [(count, curve)] = compute_staged_errors(rows, model, [Rows()])
    assert count == len(frame) and curve == sorted(curve, reverse=True)
    assert curve[0] == pytest.approx(frame.y.std(ddof=0))
    assert curve[-1] == pytest.approx(
        np.sqrt(np.mean((predictions(df, model) - frame.y) ** 2))
    )


def test_resumed_training_matches_uninterrupted_training(rows, sampled_model, output):
    train_with_checkpoints(
        rows, FitSpec(SAMPLED_SETTINGS.limited_to(3)), output, save_every=2
    )
    assert (
        train_with_checkpoints(rows, FitSpec(SAMPLED_SETTINGS), output) == sampled_model
    )
    assert (
        train_with_checkpoints(rows, FitSpec(SAMPLED_SETTINGS), output) == sampled_model
    )
    with pytest.raises(CheckpointMismatchError, match="settings"):
        train_with_checkpoints(rows, FitSpec(replace(SAMPLED_SETTINGS, seed=9)), output)


@pytest.mark.parametrize("family", FAMILIES.values(), ids=FAMILIES)
@pytest.mark.parametrize("stratified", [False, True])
def test_candidates_are_distinct_and_reproducible(family, stratified):
    def sample_candidates(num_candidates, seed=0):
        return sample_settings(family.space, num_candidates, seed, stratified)

    candidates = sample_candidates(100)
    assert len({tuple(candidate.values()) for candidate in candidates}) == 100
    assert sample_candidates(4) == candidates[:4] != sample_candidates(4, seed=1)
    for name, values in family.space.items() if stratified else ():
        counts = [
            [candidate[name] for candidate in candidates].count(value)
            for value in values
        ]
        assert max(counts) - min(counts) <= 3


def test_candidate_sampling_is_uniform():
    samples = (
        sample_settings(FAMILIES["leafwise"].space, 4, seed) for seed in range(2000)
    )
    covers_all_rates = [
        len({candidate["learning_rate"] for candidate in sample}) == 4
        for sample in samples
    ]
    assert np.mean(covers_all_rates) == pytest.approx(4 * 3 * 2 / 4**4, abs=0.02)


def test_search_shares_passes_and_respects_candidate_tree_counts(
    rows, tmp_path, monkeypatch
):
    passes, original_total = [], rows.total
    monkeypatch.setattr(
        rows, "total", lambda results: passes.append(1) or original_total(results)
    )
    stump = BoosterSettings("depthwise", learning_rate=0.5, max_depth=1)
    family = ModelFamily(stump, stump, {"trees": [1, 3], "l2": [0.0, 1.0]})
    search = RandomSearch(rows, family, SearchBudget(4), str(tmp_path), "fold", 3)
    search.run()
    # One pass per tree of the largest ensemble, plus one scoring pass per distinct tree count.
    assert len(passes) == 3 + 2
    assert [
        trees for _, trees in collect_sorted_rows(search.trials(), "place", "trees")
    ] == [3, 3, 1, 1]


def test_sample_size_can_equal_but_not_exceed_grid_size():
    grid = {"a": [1, 2], "b": [1, 2]}
    assert len(sample_settings(grid, 4)) == 4
    with pytest.raises(ValueError):
        sample_settings(grid, 5)


def test_interrupted_search_resumes_from_checkpoint(spark, df, rows, tmp_path):
    family = ModelFamily(
        SMALL_SETTINGS,
        SAMPLED_SETTINGS,
        {"learning_rate": [0.01, 0.2, 0.6], "max_depth": [2]},
    )

    def make_search(folder, table=rows, tree_limit=2):
        return RandomSearch(
            table,
            family,
            SearchBudget(3, tree_limit),
            f"{tmp_path}/{folder}",
            "fold",
            3,
        )

    assert make_search("unbroken").run() == 3
    assert make_search("stopped").run(stop_after=1) == 1
    # Simulate a result file truncated by an interrupted write.
    write_bytes(spark, f"{tmp_path}/stopped/v000002-0/entry.json", b'{"fold_rm')
    assert [make_search("stopped").run(), make_search("stopped").run()] == [2, 0]
    scores_df = make_search("stopped").fold_scores()
    expected_df = make_search("unbroken").fold_scores()
    assert collect_sorted_rows(scores_df.drop("run_no")) == collect_sorted_rows(
        expected_df.drop("run_no")
    )
    assert set(collect_sorted_rows(scores_df, "candidate", "run_no")) == {
        (1, 1),
        (2, 2),
        (3, 2),
    }

    trials = make_search("stopped").trials()
    best_candidate, best_settings = get_best_trial(trials, family, keep_base=True)
    assert best_settings == replace(
        SAMPLED_SETTINGS, learning_rate=0.6, max_depth=2, trees=2
    )
    assert get_best_trial(trials, family)[1] == replace(
        SMALL_SETTINGS, learning_rate=0.6, max_depth=2, trees=2
    )
    metrics_df = compute_fold_metrics(
        df, "y", "fold", train(rows, build_fold_specs(best_settings, "fold", 3))
    )
    best_scores_df = scores_df.where(f"candidate = {best_candidate}").select(
        "fold", "fold_rows", "rmse"
    )
    assert_rows_equal(best_scores_df, metrics_df.select("fold", "row_count", "rmse"))

    with pytest.raises(CheckpointMismatchError, match="settings"):
        make_search("stopped", tree_limit=3).run()
    with bin_rows(df.where("id > 0")) as subset, pytest.raises(
        CheckpointMismatchError, match="data"
    ):
        make_search("stopped", subset).run()


def test_stumps_find_exact_thresholds_in_dense_cells(spark):
    rng = np.random.default_rng(6)
    data = pd.DataFrame({"b_huddled": 1e6 + rng.random(30_000), "empty": NAN})
    data["c_gappy"] = np.where(rng.random(30_000) < 0.2, -INF, rng.normal(size=30_000))
    data["a_twin"] = data.b_huddled
    labels = rng.normal(np.sin(data.b_huddled * 9) + (data.c_gappy > 1))
    df = spark.createDataFrame(pa.Table.from_pandas(data.assign(y=labels)))
    assert_rows_equal(
        fit_boosted_stumps(df, list(data), "y", stumps=4),
        compute_stump_rules(data, labels, 4, 20),
    )


def test_stumps_on_noise_are_exact_with_bounded_collect_size(spark, monkeypatch):
    def collect_and_count(*args):
        cells = original_collect(*args)
        collected_counts[-1] += sum(map(len, cells.values()))
        return cells

    collected_counts = []
    original_collect = CellScanner._collect
    monkeypatch.setattr(CellScanner, "_collect", collect_and_count)
    monkeypatch.setattr(stumps, "_CELL_BUDGET", 100)
    monkeypatch.setattr(stumps, "_COLLECTED_ROWS", 1000)
    for num_rows in (10_000, 40_000):
        collected_counts.append(0)
        rng = np.random.default_rng(num_rows)
        data = pd.DataFrame({"x": 1 + rng.random(num_rows)})
        labels = rng.normal(size=num_rows)
        df = spark.createDataFrame(pa.Table.from_pandas(data.assign(y=labels)))
        with runtime.session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            assert_rows_equal(
                fit_boosted_stumps(df, ["x"], "y", stumps=1),
                compute_stump_rules(data, labels, 1, 20),
            )
    assert collected_counts[0] == collected_counts[1] < 200


def test_stumps_stop_early_without_gain(spark):
    constant_df = spark.range(100).selectExpr("id", "0.1D AS y")
    assert fit_boosted_stumps(constant_df, ["id"], "y").isEmpty()
    assert fit_boosted_stumps(
        spark.range(39).selectExpr("id", "id AS y"), ["id"], "y"
    ).isEmpty()
    assert fit_boosted_stumps(constant_df.where("id < 0"), ["id"], "y").isEmpty()


def test_housing_stumps_match_exhaustive_search(spark, awkward_dir):
    homes = run_sql(f"FROM {tables_sql.TRAINING}", awkward_dir).to_pandas()
    expected = compute_stump_rules(
        homes[housing.NUMERIC], homes.log_price.to_numpy(), 20, 20
    )
    assert_rows_equal(modelling.boosted_stumps(spark, awkward_dir), expected)


@pytest.mark.parametrize("rows", [1, 1024])
@pytest.mark.parametrize("signs", [[1], [-1], [1, -1, 0]])
def test_add_piece_is_exact_for_max_residuals(rows, signs):
    residuals = np.resize(signs, rows) * 2**RESIDUAL_BITS
    bin_indices = np.column_stack([np.zeros(rows, int), 1 + np.arange(rows) % 2])
    counts, totals = np.ones((2, 3), np.int64)
    add_piece(counts, totals, bin_indices, residuals)
    residuals_by_bin = [residuals, residuals[::2], residuals[1::2]]
    assert counts.tolist() == [
        1 + len(bin_residuals) for bin_residuals in residuals_by_bin
    ]
    assert totals.tolist() == [
        1 + sum(bin_residuals.tolist()) for bin_residuals in residuals_by_bin
    ]


@pytest.mark.parametrize(
    "sizes, width",
    [([201, 3, 5, 17, 2, 1], 3), ([256, 255, 1], 2), ([700, 2, 2], 2), ([1], 1)],
)
def test_feature_bundling_preserves_codes_and_histograms(sizes, width):
    codes = np.random.default_rng(1).integers(0, sizes, (5000, len(sizes)))
    bundles = FeatureBundles(sizes)
    packed = bundles.pack(codes.astype(np.min_scalar_type(max(sizes) - 1)))
    assert packed.shape == (len(codes), width)
    assert np.array_equal(
        list(map(bundles.columns(packed), range(len(sizes)))), codes.T
    )
    counts = np.bincount(
        (packed + bundles.starts[:-1]).ravel(), minlength=bundles.starts[-1]
    )
    expected = [
        np.bincount(column, minlength=size) for column, size in zip(codes.T, sizes)
    ]
    assert np.array_equal(bundles.by_feature(counts[None])[0], np.concatenate(expected))


def test_bundled_rows_use_less_than_one_byte_per_feature(frame, rows):
    assert rows.bundled.map(lambda packed: packed.nbytes).sum() == 2 * len(frame)
