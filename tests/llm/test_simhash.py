import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lintel.llm.simhash import SimHash, drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    replace_random_words,
    plain_words,
    generate_text,
    shingles,
)
from tests.support import assert_rows_equal


def fingerprint(text):
    hashes = [
        xxh64_intdigest(" ".join(s).encode(), 42)
        for s in shingles(plain_words(text), 4)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    members = [
        (doc_id, roots[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (member_id for member_id, root in members if root == roots[fp]),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(
    "simhash",
    [SimHash(), SimHash(list_bytes=1, block_size=8), SimHash().sized_for(10**10)],
)
def test_groups_match_all_pairs_comparison(table, simhash):
    near_duplicates = [
        replace_random_words(generate_text(seed % 3, 250), seed, 1 + seed % 2)
        for seed in range(90)
    ]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *EDGE_CASE_TEXTS,
                generate_text(7, 30_000),
                near_duplicates[5],
            ],
            start=-4,
        )
    )
    rows += [rows[0], (None, near_duplicates[1]), (None, generate_text(8, 40))]
    docs = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS node", "2 AS fingerprint", "3 AS root", "4 AS tag"
    )
    expected = compute_expected_groups(rows)
    assert (
        10 < len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    )
    assert_rows_equal(find_near_duplicate_groups(docs, simhash), expected)


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_near_duplicates_share_posting_list_regardless_of_which_bytes_differ(
    table, distance
):
    base = random.Random(distance).getrandbits(63)
    simhash = SimHash(max_distance=distance)
    flip_masks = [
        sum(1 << 8 * byte for byte in byte_indices)
        for byte_indices in combinations(range(8), distance)
    ]
    pairs = table("a long, b long", [(base, base ^ mask) for mask in flip_masks])
    postings_overlap = F.arrays_overlap(
        simhash.postings(F.col("a")), simhash.postings(F.col("b"))
    )
    assert all(row[0] for row in pairs.select(postings_overlap).collect())


def test_candidate_pairs_are_filtered_by_hamming_distance():
    posting_lists = pa.array(
        [[0, 0b11111], [0, 0x0101010101], [0, 0x01010101], [-1, 2**63 - 1]]
    )
    left, right = map(np.concatenate, zip(*SimHash().close_pairs(posting_lists)))
    assert list(zip(left, right)) == [(0, 0x01010101), (-1, 2**63 - 1)]
    with pytest.raises(ValueError):
        SimHash(max_distance=8)


def test_drop_near_duplicates_keeps_one_row_per_group(table):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, first, "a"),
        (3, first.upper(), "c"),
        (3, first.upper(), "b"),
        (None, first, "a"),
        (7, second, None),
        (7, second, None),
        (None, third, "a"),
        (9, None, "a"),
        (8, "", "a"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(f"{DOCS_SCHEMA}, Identity string", rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "Identity"]
    assert_rows_equal(deduplicated_df, [rows[2], rows[4], rows[6], rows[8]])


def test_empty_input(table):
    assert find_near_duplicate_groups(table(DOCS_SCHEMA, [])).collect() == []


def test_posting_key_length_scales_with_corpus_size():
    corpus_sizes = (0, 10**9, 10**10, 10**15)
    assert [SimHash().sized_for(n_rows).list_bytes for n_rows in corpus_sizes] == [
        3,
        3,
        4,
        4,
    ]
    assert SimHash(max_distance=2).sized_for(10**13).list_bytes == 5
