import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lintel.llm.decision_list import DecisionList, fit_decision_list
from lintel.llm.queries import quality_rules, quality_scores
from lintel.llm.queries_sql import TEXT_COUNTS_SQL
from lintel.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble, fit_lasso_logistic
from lintel.llm.rules import Condition, Rule, collect_labelled_sample
from lintel.llm.text_statistics import add_text_statistics
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOL_SHARE_RULE = Rule((Condition("symbol_share", True, 0.1),))


def compute_expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    chars = "".join(words)
    n_symbols = sum(char in "#*$%&|<>" for char in chars)
    return (
        len(words),
        len(chars),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


@pytest.fixture
def measured(table):
    """Return synthetic statistics, labels with 3% noise, and ground truth from two rejection rules."""
    rng = random.Random(0)
    rows = [
        (doc_id, 100, 0, rng.random(), rng.random(), rng.random())
        for doc_id in range(3000)
    ]
    ground_truth = {
        doc_id: not (a > 0.6 and b > 0.5 or a < 0.1) for doc_id, _, _, a, b, _ in rows
    }
    labels = [
        (doc_id, int(ground_truth[doc_id] != (rng.random() < 0.03)))
        for doc_id in range(2000)
    ]
    schema = "doc_id long, n_words long, n_repeat_words long, a double, b double, noise double"
    return table(schema, rows), table(LABELS_SCHEMA, labels), ground_truth


def test_counts_and_predictions_for_edge_case_rows(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y z q x y z",
        "a b\na b\r\na b\n \n \n",
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 25)} {generate_text(3, 50)} {generate_text(2, 25)}",
        generate_text(4, 150_000),
        "<#*$%&|> " * 60,
        " $$$ ".join(generate_text(5, 60).split()),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "'stale' AS n_words", "0 AS kept", "'old' AS score"
    )
    predictions_df = DecisionList((SYMBOL_SHARE_RULE,)).transform(
        add_text_statistics(docs)
    )
    predictions_df = RuleEnsemble(0.0, ((SYMBOL_SHARE_RULE, -1000.0),)).transform(
        predictions_df
    )
    expected = []
    for doc_id, text in rows:
        n_words, n_chars, n_symbols, _, n_repeat_words = counts = (
            compute_expected_counts(text)
        )
        base_failed = n_words < 50 or 2 * n_repeat_words > n_words
        too_many_symbols = n_symbols > 0.1 * n_chars
        expected.append(
            (
                doc_id,
                *counts,
                base_failed,
                not (base_failed or too_many_symbols),
                0.0 if too_many_symbols else 0.5,
            )
        )
    assert_rows_equal(
        predictions_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "score"),
        expected,
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(predictions_df))


def test_decision_list_recovers_ground_truth_rules(measured):
    statistics, labels, ground_truth = measured
    model = fit_decision_list(statistics, labels, ["a", "b", "noise"])
    assert [{c.feature for c in rule.conditions} for rule in model.rules] == [
        {"a", "b"},
        {"a"},
    ]
    predictions = collect_sorted_rows(
        model.transform(statistics.where("doc_id >= 2000")), "doc_id", "kept"
    )
    assert (
        np.mean([kept == ground_truth[doc_id] for doc_id, kept in predictions]) > 0.98
    )


def test_rule_ensemble_is_sparse_accurate_and_deterministic(measured):
    statistics, labels, ground_truth = measured
    model = fit_rule_ensemble(statistics, labels, ["a", "b", "noise"])
    assert model == fit_rule_ensemble(
        statistics.repartition(3), labels, ["a", "b", "noise"]
    )
    assert 2 <= len(model.weighted_rules) <= 60
    scores = collect_sorted_rows(
        model.transform(statistics.where("doc_id >= 2000")), "doc_id", "score"
    )
    assert (
        np.mean([(score > 0.5) == ground_truth[doc_id] for doc_id, score in scores])
        > 0.98
    )


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    design_matrix = rng.random((2000, 12)) < 0.4
    labels = rng.random(2000) < 1 / (
        1 + np.exp(2.0 * design_matrix[:, 1] - 3.0 * design_matrix[:, 0])
    )
    intercept, *weights = fit_lasso_logistic(design_matrix, labels, 0.01)
    residuals = labels - 1 / (1 + np.exp(-intercept - design_matrix @ weights))
    gradient = design_matrix.T @ residuals / 2000
    assert (
        np.flatnonzero(weights).tolist() == [0, 1] and np.abs(gradient[2:]).max() < 0.01
    )
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, 0.01, -0.01], abs=1e-5
    )


def test_labelled_sample_is_bounded_and_skips_invalid_labels(table):
    statistics = table(
        "doc_id long, a double",
        [(None, 0.0), (9, None), *((n, n / 1) for n in range(6))],
    )
    labels = table(
        LABELS_SCHEMA,
        [(None, 1), (9, 1), (0, None), (1, 7), (2, 0), (2, 1), (3, 1), (3, 1), (4, 1)],
    )
    sample = collect_labelled_sample(statistics, labels, ["a"], 10, "doc_id", "quality")
    assert sorted(zip(sample.values["a"], sample.good)) == [
        (2, False),
        (3, True),
        (4, True),
    ]
    assert (
        len(
            collect_labelled_sample(
                statistics, labels, ["a"], 2, "doc_id", "quality"
            ).good
        )
        == 2
    )


def test_empty_input_produces_models_without_rules(table):
    statistics = add_text_statistics(table(DOCS_SCHEMA, []))
    labels = table(LABELS_SCHEMA, [])
    assert fit_rule_ensemble(statistics, labels) == RuleEnsemble(0.0)
    assert fit_decision_list(statistics, labels) == DecisionList()
    assert (
        RuleEnsemble(0.0).transform(DecisionList().transform(statistics)).collect()
        == []
    )


def test_quality_scores_held_out_accuracy(spark, data_dir):
    ground_truth = dict(
        collect_sorted_rows(run_sql("SELECT doc_id, quality FROM labels", data_dir))
    )
    results = quality_scores(spark, data_dir).collect()
    for row in results:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    is_correct = [
        row.predicted == ground_truth[row.doc_id]
        for row in results
        if row.held_out and row.doc_id in ground_truth
    ]
    assert np.mean(is_correct) > 0.93


def test_quality_rules_match_sql_counts_and_agree_with_labels(spark, data_dir):
    predictions_df = quality_rules(spark, data_dir)
    assert_matches_sql(predictions_df.drop("kept", "reason"), TEXT_COUNTS_SQL, data_dir)
    ground_truth = dict(
        collect_sorted_rows(run_sql("SELECT doc_id, quality FROM labels", data_dir))
    )
    predictions = collect_sorted_rows(
        predictions_df.where("NOT base_failed"), "doc_id", "kept"
    )
    assert (
        np.mean(
            [
                kept == ground_truth[doc_id]
                for doc_id, kept in predictions
                if doc_id in ground_truth
            ]
        )
        > 0.95
    )
