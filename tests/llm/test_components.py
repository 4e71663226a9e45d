import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lintel.llm.batches import CHUNK_BYTES, pieces, rebatch_by_key
from lintel.llm.buckets import find_bucket_components
from lintel.llm.components import EDGE_SCHEMA, connected_components
from lintel.llm.frames import lookup
from lintel.llm.words import TokenizedTexts, split_at_spaces
from lintel.runtime import session_settings
from tests.llm.corpus import find_connected_components, plain_words, shingles
from tests.support import get_physical_plan

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_finds_path_and_star_components_across_partitions(spark, table):
    path = random.Random(1).sample(range(-500, 500), 40)
    edges = {*zip(path, path[1:]), *((2000, leaf) for leaf in range(1900, 2000))}
    edges_df = table(EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges] * 2)
    with session_settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "3"}):
        actual = connected_components(edges_df).collect()
    roots = find_connected_components(
        {n for edge in edges for n in edge}, lambda *p: {p, p[::-1]} & edges
    )
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_skewed_bucket_preserves_edges_and_bounds_group_size(spark):
    def build_edges(groups_df):
        max_group_sizes.append(groups_df.agg(F.max(F.size("members"))).first()[0])
        nodes_df = groups_df.select("members", F.explode("members").alias("node"))
        linked_df = nodes_df.where("node % 4 > 0 AND array_contains(members, node - 1)")
        return linked_df.selectExpr("node", "node - 1 AS root")

    max_group_sizes = []
    entries_df = spark.range(200).selectExpr("0L AS bucket", "id AS node")
    actual = dict(
        find_bucket_components(entries_df, build_edges, block_size=20).collect()
    )
    assert actual == {node: node - node % 4 for node in range(200) if node % 4}
    assert max(max_group_sizes) < 70


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    skewed_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS x"
    )
    with session_settings(spark, skew_join_settings):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


@given(st.lists(st.text("aAb é😀\0\n\t", max_size=30), max_size=5), st.integers(1, 6))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, counts = TokenizedTexts.of(texts, split_at_spaces()).shingles(width)
    expected = [shingles(plain_words(text), width) for text in texts]
    assert counts.tolist() == [len(doc_shingles) for doc_shingles in expected]
    pairs = set(
        zip(
            hashes.tolist(),
            (shingle for doc_shingles in expected for shingle in doc_shingles),
        )
    )
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


def test_chunks_cover_all_rows_within_size_limits():
    sizes = np.array([0] * 300 + [10 * CHUNK_BYTES] + [CHUNK_BYTES // 3] * 10)
    chunks = [sizes[chunk_slice] for chunk_slice in pieces(sizes)]
    assert np.array_equal(np.concatenate(chunks), sizes)
    assert all(len(chunk) <= 128 and chunk[1:].sum() <= CHUNK_BYTES for chunk in chunks)


def test_rebatch_by_key_never_splits_a_group():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4]
    batches = pa.table({"key": keys}).to_batches(2)
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 1)]
    assert groups == [[1] * 5, [2], [3, 3], [4, 4]]
