"""Tests for the query plan properties that bound the corpus operators' memory usage."""

import gc
import weakref

import pytest

from lintel.llm import frames, language, simhash, tokens
from lintel.llm.queries import load_tokenizer_model
from lintel.runtime import write_table
from tests.llm.corpus import DOCS_SCHEMA, replace_random_words, generate_text
from tests.support import get_physical_plan


@pytest.fixture
def docs(table, output):
    texts = [
        replace_random_words(generate_text(seed % 3, 250), seed, 1)
        for seed in range(20)
    ]
    return write_table(table(DOCS_SCHEMA, list(enumerate(texts))), output)


@pytest.fixture
def stored_plans(monkeypatch):
    plans = []

    def capture_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(frames, "write_table", capture_plan_and_write)
    return plans


def test_drop_near_duplicates_does_not_broadcast(docs, stored_plans):
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert stored_plans and "Broadcast" not in "".join(
        [*stored_plans, get_physical_plan(deduplicated_df)]
    )


def test_posting_lists_are_repartitioned_and_not_broadcast(
    docs, stored_plans, monkeypatch
):
    monkeypatch.setattr(simhash, "_MIN_TASK_PRINTS", 5)
    groups_df = simhash.find_near_duplicate_groups(docs)
    plans = "".join([*stored_plans, get_physical_plan(groups_df)])
    assert "Broadcast" not in plans and "5), REPARTITION_BY_NUM" in plans


def test_fit_language_model_uses_one_python_worker_per_task(docs, monkeypatch):
    plans, original_collect = [], type(docs).collect
    monkeypatch.setattr(
        type(docs),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    language.fit_language_model(docs.selectExpr("*", "string(doc_id % 2) AS lang"))
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1


def test_cached_codec_is_garbage_collected_with_broadcast_model():
    class FakeBroadcast:
        value = load_tokenizer_model()

    broadcast_model = FakeBroadcast()
    codec_ref = weakref.ref(tokens._get_codec(broadcast_model))
    assert tokens._get_codec(broadcast_model) is codec_ref()
    del broadcast_model
    gc.collect()
    assert codec_ref() is None
