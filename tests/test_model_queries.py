"""Test model queries with production settings: output rows, metric consistency, holdout accuracy."""

import numpy as np
import pytest

from lintel import housing
from lintel.boosting.settings import FAMILIES
from lintel.boosting.training import train
from lintel.plans.experiment import Experiment
from lintel.queries import loading_sql, modelling, modelling_sql, streams, tables_sql
from lintel.queries.tables import train_test_homes
from tests.support import get_physical_plan, run_sql

# Minimum holdout R2 for full and quick models on the smallest dataset.
FULL_R2, QUICK_R2 = 0.6, 0.3


@pytest.fixture(scope="module", autouse=True)
def train_each_model_once():
    """Cache trained models, since training is deterministic and many queries repeat a fit."""
    model_cache = {}

    def cached_train(table, fits):
        keys = [repr((table.fingerprint, table.features, fit)) for fit in fits]
        if uncached := {
            key: fit for key, fit in zip(keys, fits) if key not in model_cache
        }:
            model_cache.update(zip(uncached, train(table, list(uncached.values()))))
        return [model_cache[key] for key in keys]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("lintel.plans.experiment.train", cached_train)
        yield


@pytest.fixture(scope="module")
def result(spark, small_dir):
    return lambda query: query(spark, small_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def sql(small_dir):
    return lambda statement: run_sql(statement, small_dir).to_pandas()


@pytest.fixture(scope="module")
def parts(sql):
    return sql(modelling_sql.HOLDOUT_SUBSETS).merge(sql(modelling_sql.FOLDS))


@pytest.fixture(scope="module")
def holdout(parts):
    return parts[parts.subset == "holdout"]


def compute_r2(pdf):
    return 1 - np.mean((pdf.prediction - pdf.log_price) ** 2) / pdf.log_price.var(
        ddof=0
    )


def get_sorted_keys(pdf):
    return sorted(zip(pdf.subset, pdf.id))


def assert_prediction_quality(predictions, expected_keys, min_r2):
    assert get_sorted_keys(predictions) == sorted(expected_keys)
    assert np.isfinite(predictions.prediction).all()
    assert (predictions.log_price.isna() == (predictions.subset == "test")).all()
    assert compute_r2(predictions[predictions.subset == "holdout"]) > min_r2


@pytest.mark.parametrize("family", ["leafwise", "depthwise", "symmetric"])
def test_full_models_exceed_r2_threshold(result, parts, family):
    assert_prediction_quality(
        result(getattr(modelling, f"fit_{family}")), get_sorted_keys(parts), FULL_R2
    )


def test_all_model_families_reach_high_r2_on_larger_dataset(spark, data_dir):
    with Experiment(*train_test_homes(spark, data_dir), housing.RECIPE) as experiment:
        models = experiment.fit_all([family.settings for family in FAMILIES.values()])
    assert all(experiment.holdout_metrics(model).first().r2 > 0.8 for model in models)


def test_cross_validation(result, parts):
    folds = result(modelling.cross_validate).sort_values("fold")
    prices_by_fold = parts.groupby("final_fold").log_price
    assert folds.fold_rows.tolist() == prices_by_fold.size().tolist()
    assert (folds.fit_rows + folds.fold_rows == len(parts)).all()
    assert np.allclose(folds.fold_variance, prices_by_fold.var(ddof=0))
    assert np.allclose(folds.r2, 1 - folds.rmse**2 / folds.fold_variance)
    assert np.allclose(folds.cv_r2, folds.r2.mean()) and folds.r2.mean() > FULL_R2


def test_boosting_loss_curve(result, parts, holdout):
    curve = result(modelling.boosting_loss_curve).sort_values("round_no")
    assert curve.round_no.tolist() == list(range(101))
    assert curve.leaves[0] == 0 and curve.leaves[1:].between(1, 31).all()
    assert curve.fit_rmse.is_monotonic_decreasing
    assert np.allclose(
        curve.start_rmse, parts[parts.subset == "fit"].log_price.std(ddof=0)
    )
    assert (curve.holdout_rows == len(holdout)).all()
    assert 1 - curve.holdout_rmse[100] ** 2 / holdout.log_price.var(ddof=0) > FULL_R2


def test_errors_by_neighborhood(result, sql, holdout):
    errors = result(modelling.errors_by_neighborhood).sort_values("neighborhood")
    homes = holdout.merge(sql("SELECT id, neighborhood FROM homes_train"))
    prices_by_neighborhood = homes.groupby("neighborhood", dropna=False).log_price
    assert errors.holdout_rows.tolist() == prices_by_neighborhood.size().tolist()
    assert np.allclose(errors.log_variance, prices_by_neighborhood.var(ddof=0))
    assert errors.mae.between(errors.bias.abs() - 1e-12, errors.rmse + 1e-12).all()
    pooled_mse = np.average(errors.rmse**2, weights=errors.holdout_rows)
    assert 1 - pooled_mse / holdout.log_price.var(ddof=0) > FULL_R2


def test_export_model_trees(result, parts):
    nodes = result(modelling.export_model_trees)
    fit_rows = parts[parts.subset == "fit"]
    leaves = nodes[nodes.feature.isna()].groupby(["model", "tree_no"])
    assert (leaves.fit_rows.sum() == len(fit_rows)).all() and len(leaves) == 300
    assert leaves.size()["leafwise"].max() <= 31
    assert nodes[nodes.model != "leafwise"].node_depth.max() == 6
    assert np.allclose(nodes.base_value, fit_rows.log_price.mean(), rtol=1e-12)
    levels = nodes[nodes.model == "symmetric"].groupby(["tree_no", "node_depth"])
    assert levels[["feature", "threshold"]].nunique().max(axis=None) == 1


@pytest.mark.parametrize("family", ["leafwise", "depthwise", "symmetric"])
def test_random_search_ranks_candidates_by_rmse(result, parts, family):
    trials = result(getattr(modelling, f"random_search_{family}")).sort_values("place")
    assert sorted(trials.candidate) == trials.place.tolist() == [1, 2, 3, 4]
    assert (trials.search_rows == (parts.subset == "fit").sum()).all()
    assert np.allclose(trials.mean_rmse, np.stack(trials.fold_rmse).sum(axis=1) / 5)
    assert trials.mean_rmse.is_monotonic_increasing
    assert trials.mean_rmse.min() < 0.8 * parts.log_price.std()


def test_resumed_search_scores_each_candidate_once_per_fold(result, parts):
    scores = result(modelling.resume_search)
    assert len(scores.drop_duplicates(["candidate", "fold"])) == len(scores) == 20
    assert set(scores.run_no) == {1, 2}
    assert (scores.fold_rows == scores.fold.map(parts.search_fold.value_counts())).all()


def test_refit_best_candidate(result, sql, parts):
    predictions = result(modelling.refit_best)
    unlabelled = sql("SELECT 'test' AS subset, id FROM homes_test")
    assert_prediction_quality(
        predictions, get_sorted_keys(parts) + get_sorted_keys(unlabelled), QUICK_R2
    )
    assert predictions.candidate.nunique() == 1


def assert_metrics_consistent(metrics):
    assert np.allclose(metrics.r2, 1 - metrics.rmse**2 / metrics.holdout_variance)
    assert (metrics.mae <= metrics.rmse).all()
    assert (
        metrics.holdout_rows == np.ceil((metrics.fit_rows + metrics.holdout_rows) / 5)
    ).all()
    assert metrics[["r2", "cv_r2"]].min(axis=None) > QUICK_R2


def test_compare_models_ranks_by_r2(result, holdout):
    metrics = result(modelling.compare_models).sort_values("place")
    assert_metrics_consistent(metrics)
    assert sorted(metrics.model) == ["depthwise", "leafwise", "symmetric"]
    assert metrics.r2.is_monotonic_decreasing
    assert np.allclose(metrics.holdout_variance, holdout.log_price.var(ddof=0))


def select_usable_rows(sql, source_query):
    return sql(
        f"FROM ({source_query}) WHERE origin = 'test' OR {tables_sql.IS_TRAINABLE}"
    )


def test_training_from_files(result, sql):
    metrics = result(modelling.train_from_files)
    homes = select_usable_rows(sql, loading_sql.CSV_HOMES)
    assert_metrics_consistent(metrics)
    row_counts = {
        "train": metrics.fit_rows[0] + metrics.holdout_rows[0],
        "test": metrics.test_rows[0],
    }
    assert row_counts == homes.origin.value_counts().to_dict()


def test_training_from_warehouse(result, sql):
    predictions = result(modelling.train_and_export)
    homes = select_usable_rows(sql, loading_sql.WAREHOUSE_HOMES)
    origins = np.where(predictions.subset == "test", "test", "train")
    assert sorted(zip(origins, predictions.id)) == sorted(zip(homes.origin, homes.id))
    assert compute_r2(predictions[predictions.subset == "holdout"]) > QUICK_R2


def test_training_from_sources(result):
    predictions = result(modelling.train_from_sources)
    assert_prediction_quality(predictions, set(get_sorted_keys(predictions)), QUICK_R2)
    assert any(
        name.startswith("Roof Cover_")
        for names in predictions.indicators
        for name in names
    )
    assert all(list(names) == sorted(names) for names in predictions.indicators)
    assert predictions.present_numbers.between(40, 60).all()


def test_prepared_exports_join_predictions_without_broadcast(spark, small_dir):
    assert "Broadcast" not in get_physical_plan(
        modelling.train_from_sources(spark, small_dir)
    )


def test_stacked_ensemble_uses_optimal_weights(result, sql, parts):
    predictions = result(modelling.stack_models)
    assert_prediction_quality(
        predictions,
        get_sorted_keys(parts)
        + get_sorted_keys(sql("SELECT 'test' AS subset, id FROM homes_test")),
        FULL_R2,
    )
    base_predictions, [weights] = (
        predictions.filter(like="_estimate"),
        predictions.filter(like="_weight").drop_duplicates().values,
    )
    assert np.allclose(base_predictions @ weights, predictions.prediction)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)

    fit_rows = predictions[predictions.subset == "fit"]
    assert (
        len(fit_rows.merge(parts, on=["id", "search_fold"]))
        == len(fit_rows)
        == predictions.search_fold.count()
    )
    errors = (
        base_predictions.loc[fit_rows.index].sub(fit_rows.log_price, axis=0).to_numpy()
    )
    # At the optimum, shifting weight towards any single base model does not reduce the error.
    gradient = errors.T @ errors @ weights
    assert gradient.min() >= weights @ gradient * (1 - 1e-9)


def test_feature_importance(result, holdout):
    ranking = (
        result(modelling.feature_importance)
        .sort_values("place")
        .set_index("column_name")
    )
    assert sorted(ranking.index) == sorted(housing.FEATURES)
    assert (
        ranking.holdout_rows == len(holdout)
    ).all() and ranking.importance.is_monotonic_decreasing
    assert {"overall_qual", "gr_liv_area"} <= set(ranking.index[:5])
    assert (ranking.importance[list(housing.RECIPE.drop_reasons)] == 0).all()


def test_saved_model_scores_edge_case_data(spark, awkward_dir):
    predictions = (
        modelling.score_with_saved_model(spark, awkward_dir).toArrow().to_pandas()
    )
    unseen_keys_sql = f"""SELECT subset, id FROM ({modelling_sql.HOLDOUT_SUBSETS}) WHERE subset = 'holdout'
        UNION ALL SELECT 'test', id FROM homes_test"""
    assert_prediction_quality(
        predictions,
        get_sorted_keys(run_sql(unseen_keys_sql, awkward_dir).to_pandas()),
        QUICK_R2,
    )
    assert np.allclose(predictions.predicted_price, np.exp(predictions.prediction))


def test_retraining_on_new_labels(result, sql):
    predictions = result(modelling.retrain_on_new_labels).sort_values("id")
    merged = sql(
        f"FROM ({loading_sql.MERGED_HOMES}) WHERE {tables_sql.IS_TRAINABLE} ORDER BY id"
    )
    assert list(zip(predictions.id, predictions.change_kind)) == list(
        zip(merged.id, merged.change_kind)
    )
    assert np.allclose(predictions.log_price, np.log(merged.sale_price))
    assert compute_r2(predictions[predictions.subset == "holdout"]) > QUICK_R2


def test_streaming_scores_and_errors_match_batch_evaluation(result, sql):
    scores = result(streams.stream_score_homes)
    assert sorted(scores.message_id) == sorted(set(sql("FROM home_feed").message_id))
    latest_scores = sql(
        f"SELECT message_id FROM {tables_sql.latest_per_id('home_feed')}"
    ).merge(scores)
    labelled_scores = sql(
        f"""SELECT id, date_trunc('week', sent_at)::DATE AS week_start, ln(sale_price) AS log_price
        FROM {tables_sql.USABLE_PRICES}"""
    ).merge(latest_scores)
    assert compute_r2(labelled_scores) > QUICK_R2

    by_week = labelled_scores.assign(
        miss=abs(labelled_scores.prediction - labelled_scores.log_price)
    ).groupby("week_start")
    report = result(streams.stream_error_metrics).sort_values("week_start")
    assert dict(zip(report.week_start, report.prices)) == by_week.size().to_dict()
    assert np.allclose(report.mean_log_price, by_week.log_price.mean())
    assert np.allclose(report.log_variance, by_week.log_price.var(ddof=0))
    assert np.allclose(report.mae, by_week.miss.mean())
    assert np.allclose(
        report.rmse, by_week.miss.agg(lambda errors: np.sqrt(np.mean(errors**2)))
    )
