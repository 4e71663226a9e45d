import pytest

import corpus_pipeline
from lintel.llm.prefix_table import SentencePieceCodec
from lintel.llm.queries import load_tokenizer_model
from lintel.runtime import write_table
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "lang_pred",
    "identity",
    "place",
    "removed_words",
    "cut",
    "units",
    "token_ids",
]
ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


@pytest.fixture
def folder(table, tmp_path):
    table("item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, table, folder):
    languages = enumerate(["xx", "yy"] * 12, start=100)
    cases = {
        f"clean {i}": (i, generate_text(i, 150, lang), lang) for i, lang in languages
    } | {
        "null": (1, None, "xx"),
        "empty": (2, "", None),
        "digits": (3, "12 34", "xx"),
        "original": (4, generate_text(4, 3000), "xx"),
        "copy": (5, generate_text(4, 3000), "xx"),
        "near copy": (6, generate_text(4, 3001), None),
        "first host": (
            7,
            f"{generate_text(7, 200)} {PASSAGE} {generate_text(8, 100)}",
            "xx",
        ),
        "second host": (
            8,
            f"{generate_text(9, 100)} {PASSAGE} {generate_text(10, 200)}",
            "xx",
        ),
        "passage alone": (9, PASSAGE, "xx"),
        "leak": (10, f"{generate_text(11, 200)} {ITEM}", "xx"),
        "long": (11, generate_text(12, 60_000, "yy"), "yy"),
        None: (None, generate_text(13, 80), None),
    }
    rows = [
        (*case, name, case[1] and len(case[1]) or None) for name, case in cases.items()
    ]
    docs_df = table(DOCUMENTS_SCHEMA, rows + rows[:1]).selectExpr(
        "*", *(f"'mine' AS {c}" for c in CONFLICTING_COLUMNS)
    )
    dropped_by_stage = [
        {"null", "empty", "digits"},
        {"copy", "near copy"},
        {"passage alone"},
        {"leak"},
    ]
    remaining = set(cases)
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        input_dtypes, remaining = docs_df.dtypes, remaining - dropped
        docs_df = write_table(stage(spark, docs_df, folder), f"{folder}/{name}")
        assert docs_df.dtypes == input_dtypes
        assert set(collect_sorted_rows(docs_df, "source", *CONFLICTING_COLUMNS)) == {
            (source, *["mine"] * len(CONFLICTING_COLUMNS)) for source in remaining
        }

    expected_texts = {cases[name][0]: cases[name][1] for name in remaining} | {
        8: f"{generate_text(9, 100)} {generate_text(10, 200)}"
    }
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )
    codec = SentencePieceCodec(load_tokenizer_model())
    expected_token_ids = {
        doc_id: codec.encode(text).tolist() for doc_id, text in expected_texts.items()
    }
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, folder)
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, token_ids, len(token_ids), True)
            for doc_id, token_ids in expected_token_ids.items()
        ],
    )


def test_pipeline_handles_empty_input(spark, table, folder):
    table(DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
