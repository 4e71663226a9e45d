"""Tests for the reads and computation in training passes that determine runtime at scale."""

import gc
import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lintel.boosting import blocks, training
from lintel.boosting.binned import BinnedTable
from lintel.boosting.blocks import Block, Rows, SparseHistogram
from lintel.boosting.model import predict_batch
from lintel.boosting.settings import BoosterSettings
from lintel.boosting.training import FitSpec, train
from lintel.boosting.trees import Branch, Ensemble, Tree, make_column_accessor
from lintel.plans import importance
from lintel.plans.experiment import Experiment
from lintel.plans.recipe import Recipe
from lintel.runtime import LARGE_TASK_ROWS, repartition_for_cores
from tests.support import get_physical_plan, collect_sorted_rows

SAMPLED_SETTINGS = BoosterSettings(
    trees=4, max_leaves=4, row_share=0.7, resample_every=3
)


@pytest.fixture(scope="module")
def folded(spark):
    """Yield a table large enough for separate blocks per fold. ``twin`` duplicates ``fold``."""
    columns = [
        "id % 7 AS a",
        "id % 11 AS b",
        "sin(id % 77) AS y",
        "int(id % 4 = 0) AS fold",
    ]
    df = (
        spark.range(0, 47_000, 1, 1)
        .selectExpr("id", *columns)
        .selectExpr("*", "fold AS twin")
    )
    with BinnedTable(df, "id", "y", ["a", "b"], folds=["fold", "twin"]) as table:
        yield table


@pytest.fixture(scope="module")
def experiment(spark):
    sales_df = spark.range(0, 200, 1, 2).selectExpr(
        "id", "id % 9 AS size", "1D + id % 9 AS price"
    )
    with Experiment(
        sales_df, sales_df.where("id < 20"), Recipe("id", "price")
    ) as prepared:
        yield prepared


@pytest.fixture
def block():
    rng, num_rows = np.random.default_rng(3), 3000
    codes = np.asfortranarray(rng.integers(0, 9, (num_rows, 3), np.uint8))
    folds = {"fold": np.zeros(num_rows, np.int16)}
    return Block(
        codes, rng.normal(size=num_rows), np.arange(num_rows, dtype=np.uint64), folds
    )


def test_training_passes_skip_unused_folds(folded):
    assert folded.bundled_for([Rows("fold", [1])]).map(len).sum() == 47_000 // 4
    assert folded.bundled_for([Rows("twin", [1])]).map(len).sum() == 47_000
    pruned, full_scan = (
        train(folded, [FitSpec(SAMPLED_SETTINGS, Rows(c, [1]))])
        for c in ("fold", "twin")
    )
    assert pruned == full_scan


def test_model_stores_no_residuals_for_blocks_of_other_folds(block):
    row_sets = [Rows("fold", [1]), Rows("fold", [0], share=1e-12)]
    state = blocks.begin([Ensemble([], 0.0, [])] * 2, row_sets, block)
    assert (
        list(map(len, state.residuals))
        == list(map(len, state.taking_part))
        == [0, 3000]
    )


def test_stacked_model_families_are_trained_separately(experiment, monkeypatch):
    train_calls = []
    monkeypatch.setattr(
        "lintel.plans.experiment.train", lambda _, f: train_calls.append(f) or f
    )
    families = [SAMPLED_SETTINGS, BoosterSettings("symmetric", max_depth=2)]
    trained = experiment.fit_with_folds(families)
    assert [[fit.settings for fit in fits] for fits in trained] == [
        [s] * 6 for s in families
    ]
    assert list(map(len, train_calls)) == [6, 6]


def test_permuted_rows_are_repartitioned_and_not_broadcast(experiment, monkeypatch):
    def record_plan(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return original_materialized(df, purpose)

    plans = {}
    original_materialized = importance.materialized
    monkeypatch.setattr(importance, "materialized", record_plan)
    [size_row] = experiment.feature_importance(
        experiment.fit(SAMPLED_SETTINGS.limited_to(1))
    ).collect()
    assert size_row.importance > 0 and size_row.row_count == 40
    assert "SortMergeJoin [place" in plans["successors"]
    assert "REPARTITION_BY_NUM" in plans["successors"]


def test_large_table_is_coalesced_to_a_multiple_of_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    num_rows = 2 * cores * LARGE_TASK_ROWS + 1
    df = repartition_for_cores(
        spark.range(0, num_rows, 1, 20 * cores + 1), num_rows, 1000
    )
    assert (
        df.rdd.getNumPartitions() == 2 * cores
        and "Exchange" not in get_physical_plan(df)
    )


def test_task_histograms_are_compacted_infrequently_and_stay_bounded():
    total = partial = SparseHistogram.of(np.array([1, 2, 3]), np.array([-4, 0, 6]))
    part_counts = []
    for _ in range(39):
        total += partial
        part_counts.append(len(total.parts))
    assert part_counts.count(1) == 2 and max(part_counts) == 16
    assert len(total.compacted().parts) == 1
    assert total.compacted().dense().tolist() == [[40, 80, 120], [-160, 0, 240]]


@pytest.mark.parametrize("growth", ["leafwise", "depthwise", "symmetric"])
def test_histograms_are_freed_immediately_after_each_tree(folded, growth, monkeypatch):
    def track_buffers(cache, requests):
        histograms = original_histograms(cache, requests)
        buffer_refs.extend(weakref.ref(histogram.base) for histogram in histograms)
        return histograms

    buffer_refs = []
    original_histograms = training._ResidualCache.histograms
    monkeypatch.setattr(training._ResidualCache, "histograms", track_buffers)
    steps = training.boost(
        folded, [FitSpec(BoosterSettings(growth, trees=3, max_depth=2))]
    )
    gc.disable()
    try:
        live_counts = [sum(ref() is not None for ref in buffer_refs) for _ in steps]
    finally:
        gc.enable()
    assert len(buffer_refs) >= 6 and live_counts == [0, 0, 0]


def test_single_model_batch_is_scored_without_copying(monkeypatch):
    columns, inputs = [pa.array([1.0, 2.0, 3.0])], []
    monkeypatch.setattr(
        Ensemble, "predict", lambda self, cols, _: inputs.append(cols) or self.base
    )
    models = [Ensemble([], 5.0, []), Ensemble([], 7.0, [])]
    assert predict_batch(models, pa.array([1, 1, 1]), columns).to_pylist() == [7, 7, 7]
    assert len(inputs) == 1 and inputs[0] is columns
    assert predict_batch(models, pa.array([1, None, 0]), columns).to_pylist() == [
        7,
        None,
        5,
    ]


def build_symmetric_tree(depth):
    levels = ((node, (node + 1).bit_length()) for node in range(2**depth - 1))
    branches = [
        Branch(level % 3, level % 7 + 1, 7, 2 * node + 1) for node, level in levels
    ]
    return Tree(branches + [None] * 2**depth, np.arange(2 ** (depth + 1) - 1) / 3 + 1)


@pytest.mark.parametrize("depth", [0, 1, 4, 9])
def test_tree_predicts_without_partitioning_rows_by_leaf(block, depth, monkeypatch):
    tree = build_symmetric_tree(depth)
    expected = np.zeros(3000)
    for leaf, mask in tree.sort_rows(
        make_column_accessor(block.codes), np.ones(3000, bool)
    ):
        expected[mask] = tree.values[leaf]
    monkeypatch.setattr(Tree, "sort_rows", lambda *_: pytest.fail("Rows were sorted"))
    assert np.array_equal(tree.predict(block.codes), expected)


def test_symmetric_tree_reads_split_column_once_per_level(block):
    def get_column(feature):
        reads.append(feature)
        return block.codes[:, feature]

    reads = []
    leaves = dict(build_symmetric_tree(3).sort_rows(get_column, np.ones(3000, bool)))
    assert (
        len(leaves) == 8
        and (sum(leaves.values()) == 1).all()
        and sorted(reads) == [0, 1, 2]
    )


@pytest.mark.parametrize("share, reads", [(1.0, 0), (0.7, 1)])
def test_full_blocks_are_reread_only_for_resampling(folded, share, reads, monkeypatch):
    calls, original_zip = [], folded.blocks.zip
    monkeypatch.setattr(
        folded.blocks, "zip", lambda other: calls.append(1) or original_zip(other)
    )
    train(folded, [FitSpec(replace(SAMPLED_SETTINGS, row_share=share, max_leaves=2))])
    assert len(calls) == reads


def test_prediction_reuses_preprocessed_labelled_rows(experiment):
    model = experiment.fit(SAMPLED_SETTINGS.limited_to(1))
    actual = experiment.all_predictions(model)
    expected = model.transform(experiment.all_rows)
    assert set(actual.inputFiles()) == set(experiment.rows.inputFiles())
    assert actual.dtypes == expected.dtypes and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("size", [9, 200])
def test_histogram_indices_use_narrow_integer_types(block, size, monkeypatch):
    def record_width(counts, totals, indices, residuals):
        widths.add(indices.itemsize)
        original_add_piece(counts, totals, indices, residuals)

    widths = set()
    original_add_piece = blocks.add_piece
    sizes = (size,) * 3
    monkeypatch.setattr(blocks, "add_piece", record_width)
    state = blocks.BlockTrainingState([np.full(3000, -2.0)], [np.ones(3000, bool)])
    request = blocks.HistogramRequest(
        0, 1.0, 8.0, build_symmetric_tree(0), [blocks.NodeFilter(0)]
    )
    [sums] = blocks.sum_histograms(
        [request], sizes, [(blocks.bundled_codes(sizes, block), state)]
    )
    counts = np.concatenate(
        [np.bincount(column, minlength=size) for column in block.codes.T]
    )
    assert np.array_equal(sums.dense(), [counts, -2 * counts]) and max(widths) <= 2


def test_candidates_share_label_statistics_per_fold(folded):
    fits = [
        FitSpec(SAMPLED_SETTINGS.limited_to(n), Rows("fold", [fold]))
        for n in (1, 2)
        for fold in (0, 1)
    ]
    scales = training._compute_label_scales(folded, fits)
    assert scales[0] is scales[2] and scales[1] is scales[3]
    assert scales[1].mean == pytest.approx(np.sin(np.arange(0, 47_000, 4) % 77).mean())


def test_fold_is_scored_on_its_own_blocks_without_copying(block, monkeypatch):
    inputs, model = [], Ensemble([], 0.0, [])
    monkeypatch.setattr(
        Ensemble, "predict_codes", lambda _, codes: inputs.append(codes) or 0.0
    )
    sums = blocks.squared_errors(
        [(model, Rows("fold", [fold])) for fold in (0, 1)], block
    )
    assert sums.tolist() == [[3000, block.labels @ block.labels], [0, 0]]
    assert len(inputs) == 1 and inputs[0] is block.codes
