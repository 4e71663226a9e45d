import re

import pytest

from lintel.llm.contamination import (
    ContainmentSettings,
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from lintel.llm.queries import benchmark_matches
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    shingles,
    words,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

ITEMS_SCHEMA = "item_id long, text string"


def find_expected_matches(docs, items):
    def build_shingle_sets(rows):
        tokenized = (
            (key, re.findall(r"[^\W_]+", (text or "").casefold())) for key, text in rows
        )
        return [(key, set(shingles(tokens, 5))) for key, tokens in tokenized]

    item_sets = [
        (item_id, item_shingles)
        for item_id, item_shingles in build_shingle_sets(set(items))
        if item_shingles
    ]
    containment_scores = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in build_shingle_sets(docs)
        for item_id, item_shingles in item_sets
    )
    return [match for match in containment_scores if match[2] >= 0.8]


@pytest.mark.parametrize(
    "containment", [ContainmentSettings(), ContainmentSettings(index_bytes=4000)]
)
def test_contamination_matches_brute_force(table, containment):
    texts = [generate_text(f"item{size}", size) for size in (5, 14, 40, 100, 300)]
    items = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[2]),
        (7, None),
        (8, " ?"),
        (9, "One."),
    ]
    item_words = words("item100", 100)
    docs = [
        *(
            (i, f"{generate_text(i, 300)} {text} {generate_text(-i, 30)}")
            for i, text in enumerate(texts)
        ),
        (10, f"{generate_text(10, 50_000)} «{texts[1].upper().replace(' ', ', ')}»"),
        (11, " ".join([*item_words[50:], generate_text(11, 2000), *item_words[:50]])),
        *[(12, replace_random_words(texts[3], 1, 2))] * 2,
        (13, replace_random_words(texts[3], 1, 12)),
        (None, texts[0]),
        (14, "one more"),
        *enumerate(EDGE_CASE_TEXTS, start=20),
    ]
    expected = find_expected_matches(docs, items)
    contaminated_ids = {match[0] for match in expected}
    assert contaminated_ids == {0, 1, 2, 3, 4, 10, 11, 12, None, 23, 24}

    corpus_df = table(DOCS_SCHEMA, docs).selectExpr("*", "'mine' AS item_id")
    benchmark_df = table(ITEMS_SCHEMA, items)
    matches_df = find_contamination(corpus_df, benchmark_df, containment)
    assert "Exchange" not in get_physical_plan(matches_df)
    assert_rows_equal(matches_df, expected)
    clean_rows = [(*row, "mine") for row in docs if row[0] not in contaminated_ids]
    assert_rows_equal(
        drop_contaminated(corpus_df, benchmark_df, containment), clean_rows
    )


def test_finds_items_at_exact_threshold_in_long_documents():
    sizes = [5 * (1 + i % 20) for i in range(300)]
    index = BenchmarkIndex(
        range(300),
        [generate_text(i, size + 4) for i, size in enumerate(sizes)],
        ContainmentSettings(),
    )
    filler = generate_text("filler", 1500)
    docs = [
        f"{filler} {generate_text(i, size * 4 // 5 + 4)} stop {filler}"
        for i, size in enumerate(sizes)
    ]
    assert index.search(docs) == [[(i, 0.8)] for i in range(300)]


def test_empty_tables(table):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contamination(table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, rows)).collect()
        == []
    )
    assert_rows_equal(
        drop_contaminated(table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, [])), rows
    )


def test_benchmark_query_matches_brute_force(spark, small_dir):
    queries = ("SELECT doc_id, text FROM documents", "FROM benchmark")
    expected = find_expected_matches(
        *(collect_sorted_rows(run_sql(query, small_dir)) for query in queries)
    )
    assert expected
    assert_rows_equal(benchmark_matches(spark, small_dir), expected)
