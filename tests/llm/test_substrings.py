import re
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from lintel.llm.passages import Passages, DedupSettings, jaccard_matrix
from lintel.llm.substrings import remove_repeats
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    replace_random_words,
    plain_words,
    generate_text,
    shingles,
)


@cache
def shingle_set(paragraph):
    return set(shingles(paragraph, 5))


def alike(left, right):
    left = shingle_set(left)
    right = shingle_set(right)
    return len(left & right) / len(left | right) >= 0.8


def find_removed_word_indices(rows):
    """Return the word indices to remove from each row, comparing all windows and paragraph pairs."""
    windows, paragraphs = [], []
    for row_idx, (doc_id, text) in enumerate(rows):
        if doc_id is not None:
            ngrams = enumerate(shingles(plain_words(text), 50))
            windows += [
                (row_idx, doc_id, offset, words)
                for offset, words in ngrams
                if len(words) == 50
            ]
            offset = 0
            for line in map(plain_words, (text or "").split("\n")):
                paragraphs += [(row_idx, doc_id, offset, tuple(line))] * (
                    len(line) >= 50
                )
                offset += len(line)
    roots = find_connected_components({paragraph[3] for paragraph in paragraphs}, alike)
    removed_indices = [set() for _ in rows]
    for passages, get_cluster in ((windows, tuple), (paragraphs, roots.get)):
        doc_ids_by_cluster = defaultdict(set)
        for _, doc_id, _, words in passages:
            doc_ids_by_cluster[get_cluster(words)].add(doc_id)
        for row_idx, doc_id, offset, words in passages:
            if doc_id > min(doc_ids_by_cluster[get_cluster(words)]):
                removed_indices[row_idx].update(range(offset, offset + len(words)))
    return removed_indices


def check(table, rows, settings):
    schema = f"{DOCS_SCHEMA}, units int, doc string, removed_words string"
    docs = table(
        schema, [(*row, row_idx, "mine", "stale") for row_idx, row in enumerate(rows)]
    )
    results = sorted(
        remove_repeats(docs, settings).collect(), key=lambda row: row.units
    )
    for (doc_id, text), expected_removed, result in zip(
        rows, find_removed_word_indices(rows), results, strict=True
    ):
        word_matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        spans = result.removed_spans
        actual_removed = {
            i
            for i, word in enumerate(word_matches)
            if any(start <= word.start() < end for start, end in spans)
        }
        assert (result.doc_id, result.doc, result.removed_words, actual_removed) == (
            doc_id,
            "mine",
            len(expected_removed),
            expected_removed,
        )
        remaining_words = [
            word
            for i, word in enumerate(plain_words(text))
            if i not in expected_removed
        ]
        assert (
            plain_words(result.text) == remaining_words
            if expected_removed
            else result.text == text
        )
    return results


def test_removes_duplicate_passages_from_all_but_first_document(table):
    paragraph = generate_text("a", 90)
    short_text = generate_text("d", 49)
    passage = f"{generate_text('b', 30)}\n{generate_text('c', 21)}"
    near_duplicate_words = paragraph.split(" ")
    near_duplicate_words[45] = "changed"
    long_text = generate_text("long", 20_000)
    rows = [
        (1, f"Title\n{paragraph}\nThe end"),
        (2, f"😀 Other title\n{' '.join(near_duplicate_words).upper()}\nGoodbye"),
        (4, f"{generate_text(1, 70)} {passage} {generate_text(2, 70)}"),
        (3, f"{generate_text(3, 70)} {passage} {generate_text(4, 70)}"),
        (5, f"before\n{short_text}\nafter"),
        (6, f"ahead\n{short_text}\nbehind"),
        (7, f"{generate_text(5, 60)}\n{generate_text(5, 60)}"),
        *[(8, long_text)] * 2,
        *[(9, long_text)] * 2,
        (10, replace_random_words(long_text, 1)),
        (None, paragraph),
        *enumerate(EDGE_CASE_TEXTS * 2, start=20),
    ]
    results = check(table, rows, DedupSettings())
    assert results[1].text == "😀 Other title\nGoodbye"
    assert results[2].text == f"{generate_text(1, 70)}\n{generate_text(2, 70)}"
    assert [row.removed_words for row in results[3:11]] == [0] * 6 + [20_000] * 2


def test_skewed_buckets_match_all_pairs_connected_components(table):
    near_duplicates = [
        replace_random_words(generate_text("hot", 70), seed) for seed in range(40)
    ]
    shared_prefix_texts = [
        f"{generate_text('shared', 48)} {generate_text(seed, 2 + seed % 20)}"
        for seed in range(40)
    ]
    results = check(
        table,
        list(enumerate(near_duplicates + shared_prefix_texts)),
        DedupSettings(block_size=4),
    )
    assert 0 < sum(row.removed_words > 0 for row in results[40:]) < 39


def test_empty_input(table):
    assert remove_repeats(table(DOCS_SCHEMA, [])).collect() == []


def test_lsh_banding_meets_target_recall_at_threshold():
    # Each pair has 48 shared shingles and 12 more in the longer text (Jaccard similarity 0.8).
    texts = [
        generate_text(seed, n_words) for seed in range(1000) for n_words in (52, 64)
    ]
    passages = Passages(texts, DedupSettings())
    band_keys = passages.band_keys(passages.paragraphs)
    assert DedupSettings().banding() == (14, 4)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).mean() >= 0.995
    assert not (band_keys[2:] == band_keys[:-2]).any()
    with pytest.raises(ValueError):
        DedupSettings(max_hashes=2)


def test_jaccard_matrix_is_exact_for_large_sets():
    sets = [set(range(10_000)), set(range(2_000, 10_000)), {-1}]
    flattened = np.array([value for members in sets for value in members])
    expected = [[len(a & b) / len(a | b) for b in sets] for a in sets]
    assert (
        jaccard_matrix(flattened, np.array([len(members) for members in sets])).tolist()
        == expected
    )
