import math
import zlib

import numpy as np
import pytest

from lintel.llm.language import (
    Landmarks,
    NgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from lintel.llm.queries import language_id
from lintel.llm.scripts import compute_script_shares
from lintel.runtime import local_table
from tests.llm.corpus import generate_text
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ROWS = [
    (i, generate_text(i, 5 + i, lang), lang)
    for i, lang in enumerate(["xx", "yy", "zz"] * 30)
]
SETTINGS = {"landmarks": 24, "rows_per_language": 20}


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "xx"),
        (100, "12 34", "digits"),
        (101, generate_text(1, 9), None),
        *ROWS[:1],
    ]
    return fit_language_model(
        local_table(spark, ROWS + edge_case_rows, LABELLED_SCHEMA), **SETTINGS
    )


def test_kernel_matches_ngram_cosine_similarity():
    def extract_ngrams(text):
        padded = f"  {text.lower()}  "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 2)
        }

    hasher = NgramHasher(3, 22)
    texts = ["Banana", "bandana", "Ödön"]
    ngram_sets = [extract_ngrams(text) for text in texts]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
        for a in ngram_sets
    ]
    landmarks = Landmarks(hasher, hasher.packed(texts))
    features = landmarks.kernel(texts) @ landmarks.whitening()
    assert np.allclose(landmarks.kernel(texts), expected)
    assert np.allclose(features @ features.T, expected)


def test_identify_languages_handles_edge_cases(table, model):
    rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ?! ́ 😀", "und"),
        *[(None, generate_text("new", 6, "zz").upper(), "zz")] * 2,
        (4, "1234 " * 200_000 + generate_text("end", 30, "yy"), "yy"),
    ]
    docs_df = table(LABELLED_SCHEMA, rows).selectExpr(
        "*", "'stale' AS score", "'mine' AS record"
    )
    predictions_df = identify_languages(docs_df, model)
    assert model.languages == [
        "xx",
        "yy",
        "zz",
    ] and "Exchange" not in get_physical_plan(predictions_df)
    results = predictions_df.collect()
    assert [(row.lang_pred, row.record) for row in results] == [
        (row[2], "mine") for row in rows
    ]
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1 for row in results
    )
    assert_rows_equal(
        filter_by_language(docs_df, model, languages=["zz"]).select("lang"),
        [("zz",)] * 2,
    )


def test_predicts_dominant_language_for_mixed_text(model):
    texts = [
        f"{generate_text(1, 600)} {generate_text(2, 80, 'yy')}",
        f"{generate_text(3, 80)} {generate_text(4, 600, 'zz')}",
    ]
    assert model.predict(texts) == [
        ("xx", pytest.approx(0.85, abs=0.1)),
        ("zz", pytest.approx(0.85, abs=0.1)),
    ]


def test_batch_predictions_match_single_row_predictions(model):
    texts = [
        generate_text(seed, 3, lang) for seed in range(5) for lang in model.languages
    ]
    assert model.predict(texts) == [model.predict([text])[0] for text in texts]


def test_ties_are_broken_alphabetically(table):
    tied_model = fit_language_model(
        table(LABELLED_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    )
    assert tied_model.predict(["same"]) == [("a", 0.5)]


def test_model_without_training_data_predicts_undetermined(table):
    empty_model = fit_language_model(table(LABELLED_SCHEMA, []))
    docs_df = table(LABELLED_SCHEMA, [(1, "word", None), (2, "42", None)])
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs_df, empty_model), "doc_id") == [
        (1,)
    ]
    assert identify_languages(table(LABELLED_SCHEMA, []), empty_model).collect() == []


def test_held_out_accuracy(spark, data_dir):
    labels = dict(
        collect_sorted_rows(run_sql("SELECT doc_id, lang FROM documents", data_dir))
    )
    results = language_id(spark, data_dir).collect()
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        len(results) == len(labels)
        and {row.doc_id for row in results if row.held_out} == held_out_ids
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        > 0.98
    )


def test_unseen_scripts_lower_the_score(table):
    latin_model = fit_language_model(
        table(LABELLED_SCHEMA, [row for row in ROWS if row[2] == "xx"])
    )
    rows = [(1, "kami sune", None), (2, "kamito να", None), (3, "漢字 дани", None)]
    docs_df = table(LABELLED_SCHEMA, rows)
    assert latin_model.scripts == ["LATIN"]
    scores_df = identify_languages(docs_df, latin_model).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows_equal(scores_df, [(1, "xx", 1.0), (2, "xx", 0.75), (3, "xx", 0.0)])
    assert_rows_equal(filter_by_language(docs_df, latin_model), rows[:2])


def test_unicode_letter_variants_map_to_base_script():
    assert compute_script_shares("Ärger ﬁn 𝔘 ｗ º 12 😀") == {"LATIN": 1.0}
    assert compute_script_shares("ab да") == {"LATIN": 0.5, "CYRILLIC": 0.5}
    assert compute_script_shares("") == compute_script_shares("12 😀") == {}


def test_duplicate_rows_do_not_change_the_model(table):
    settings = SETTINGS | {"rows_per_language": 1000}
    baseline_model = fit_language_model(table(LABELLED_SCHEMA, ROWS), **settings)
    model_with_duplicates = fit_language_model(
        table(LABELLED_SCHEMA, ROWS + ROWS[:1] * 500), **settings
    )
    assert np.array_equal(baseline_model.slots, model_with_duplicates.slots)
    assert np.allclose(baseline_model.weights, model_with_duplicates.weights)
