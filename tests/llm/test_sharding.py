import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lintel.llm.queries import shard_placement
from lintel.llm.sharding import Shard, Topology, assign_shards, write_shards
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

SIXTEEN_SHARD_TOPOLOGY = Topology.regular(16)
NUM_KEYS = 32_000


def get_shard_assignments(spark, *topologies):
    return collect_sorted_rows(
        spark.range(NUM_KEYS).select(
            *(topology.shard_of(F.col("id")) for topology in topologies)
        )
    )


def get_shard_reassignments(spark, old_topology, new_topology):
    return [
        (old, new)
        for old, new in get_shard_assignments(spark, old_topology, new_topology)
        if old != new
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = Topology(
        [
            Shard("a", "r", 0, 1),
            Shard("b", "r", 5, 4),
            Shard("a", "s", 2, 3),
            Shard("c", "r", 3, 0),
        ]
    )
    shares = {
        shard: n / NUM_KEYS
        for (shard,), n in Counter(get_shard_assignments(spark, topology)).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 5: 4 / 8, 2: 3 / 8}, abs=0.01)


def test_adding_region_moves_proportional_share_only_to_new_shard(spark):
    reassignments = get_shard_reassignments(
        spark, SIXTEEN_SHARD_TOPOLOGY, Topology.regular(17)
    )
    assert {new for _, new in reassignments} == {16} and len(
        reassignments
    ) == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    first, second, *others = SIXTEEN_SHARD_TOPOLOGY.shards
    reweighted_topology = Topology(
        [first._replace(weight=1.5), second._replace(weight=0.5), *others]
    )
    reassignments = get_shard_reassignments(
        spark, SIXTEEN_SHARD_TOPOLOGY, reweighted_topology
    )
    assert reassignments and all(
        max(move) < 4 and (move[1] == 0 or move[0] == 1) for move in reassignments
    )


def test_adding_shard_with_pinned_weights_rebalances_only_its_rack(spark):
    pinned_weights = {("region-0",): 8, ("region-0", "rack-1"): 4}
    expanded_topology = Topology(
        [*SIXTEEN_SHARD_TOPOLOGY.shards, Shard("region-0", "rack-1", 16)],
        pinned_weights,
    )
    assert set(
        get_shard_reassignments(spark, SIXTEEN_SHARD_TOPOLOGY, expanded_topology)
    ) == {(old, 16) for old in range(4, 8)}


def test_edge_case_rows_are_all_sharded_and_written(spark, table, output):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        *[(None, "a")] * 3,
        *[(3, "one")] * 3,
    ]
    docs = table(DOCS_SCHEMA, rows).selectExpr("*", "'stale' AS slot", "'mine' AS cell")
    sharded_df = assign_shards(docs, Topology.regular(3))
    assert not re.search("SinglePartition|Python|Arrow", get_physical_plan(sharded_df))
    write_shards(sharded_df, output, rows_per_file=4)
    written_df = spark.read.parquet(output)
    assert_rows_equal(
        written_df.select("doc_id", "text", "cell"), [(*row, "mine") for row in rows]
    )
    assert_rows_equal(
        written_df.select(*sharded_df.columns),
        assign_shards(docs.repartition(3), Topology.regular(3)),
    )
    assert_contiguous_slots(written_df.collect())
    assert assign_shards(table(DOCS_SCHEMA, []), SIXTEEN_SHARD_TOPOLOGY).collect() == []


@pytest.mark.parametrize(
    "shards", [[], [Shard("a", "r", 0, -1)], [Shard("a", "r", 0), Shard("b", "r", 0)]]
)
def test_rejects_invalid_topologies(shards):
    with pytest.raises(ValueError):
        Topology(shards)


def test_shard_placement_assigns_every_document(spark, data_dir):
    texts = dict(
        collect_sorted_rows(
            run_sql("SELECT doc_id, encode(text) FROM documents", data_dir)
        )
    )
    rows = shard_placement(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
