"""Sharding by weighted rendezvous hashing over regions, racks and shards, after Weil et al. (2006).

At each level, every child of the current node gets an exponentially distributed score, derived from
the hash of the row's key and the child's name and divided by its weight. The lowest score is
selected. Each child therefore receives rows in proportion to its weight, and its score is
independent of its siblings. When the topology changes, a row only moves into a subtree whose weight
increased or out of one whose weight decreased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.sql import array_of, literal, record
from lintel.llm.frames import column, unique_column_name, uniform

TOPOLOGY_DEPTH = 3
# Approximate number of hash buckets (cells) used for row numbering. Their offsets are broadcast.
NUM_CELLS = 2**14


class Shard(NamedTuple):
    """A leaf node of the topology."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """A tree of shards. A region's or rack's weight defaults to the sum of its shard weights.

    ``pinned`` overrides weights by path, such as ``("eu",)`` or ``("eu", "rack-1")``. Adding a shard
    moves rows only to that shard if the weights of its existing ancestors are unchanged, that is,
    if it is in a new region or they are pinned. Otherwise rows also move to other shards in its
    rack and region.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) != len(self.shards):
            raise ValueError("Every shard needs its own number")
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )
        if not all(0 < weight < math.inf for weight in self.pinned.values()):
            raise ValueError("Pinned weights must be finite and positive")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> Topology:
        """Build a topology of equal-weight shards numbered from 0, filling racks and regions in order."""
        racks = [number // shards_per_rack for number in range(num_shards)]
        names = (
            (f"region-{rack // racks_per_region}", f"rack-{rack}") for rack in racks
        )
        return cls(
            [Shard(region, rack, number) for number, (region, rack) in enumerate(names)]
        )

    def weights(self, level: int) -> dict[tuple, float]:
        """Return node weights at ``level`` keyed by path, omitting nodes that cannot receive rows."""
        sums: dict[tuple, float] = defaultdict(float)
        for shard in sorted(self.shards):
            sums[shard[:level]] += shard.weight
        return {
            path: float(self.pinned.get(path, total))
            for path, total in sums.items()
            if total
        }

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Only the children of nodes on its path are scored."""
        # Hash the key as a string so that its shard is stable if the column is widened or retyped.
        key = key.cast("string")

        def score_child(child: Column) -> Column:
            score = -F.log(uniform(key, child["name"])) / child["weight"]
            return F.struct(score.alias("wait"), child["node"].alias("node"))

        node = F.lit(0)
        for level in range(1, TOPOLOGY_DEPTH + 1):
            children: dict[tuple, list[str]] = defaultdict(list)
            for idx, (path, weight) in enumerate(self.weights(level).items()):
                name = "/".join(map(str, path))
                node_id = path[-1] if level == TOPOLOGY_DEPTH else idx
                fields = {"name": name, "weight": weight, "node": node_id}
                children[path[:-1]].append(
                    record({k: literal(v) for k, v in fields.items()})
                )
            children_by_parent = F.expr(array_of(map(array_of, children.values())))
            node = F.array_min(F.transform(children_by_parent[node], score_child))[
                "node"
            ]
        return node


def assign_shards(
    df: DataFrame, topology: Topology, key: str = "doc_id", order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns, replacing any existing ones.

    The shard depends only on the key and the topology; null is treated like any other key. Slots
    are consecutive from 0, ordered by a hash of the key and the ``order_by`` columns. If the key is
    skewed, include a unique column in ``order_by`` to spread its rows across tasks. Rows that tie
    on all of these columns get adjacent slots. Text and other columns pass through unchanged, and
    empty input produces empty output.

    To avoid processing a whole shard in one task, rows are ranked within small buckets, and a first
    pass over the key and ``order_by`` columns computes each bucket's offset. ``df`` is evaluated
    twice, so it must be deterministic.
    """
    bucket_col = unique_column_name(df, "cell")
    offset_col = unique_column_name(df, "offset")
    shard_col = unique_column_name(df, "new_shard")
    slot_col = unique_column_name(df, "new_slot")
    sort_cols = [column(name) for name in (key, *order_by)]
    buckets_per_shard = math.ceil(NUM_CELLS / len(topology.shards))
    bucketed = df.withColumns(
        {
            shard_col: topology.shard_of(column(key)),
            bucket_col: F.floor(uniform(*sort_cols) * buckets_per_shard),
        }
    )
    offset = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(bucket_col)
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(shard_col, bucket_col)
        .count()
        .select(shard_col, bucket_col, offset.alias(offset_col))
    )
    rank = F.row_number().over(
        Window.partitionBy(shard_col, bucket_col).orderBy(
            uniform(*sort_cols), *sort_cols
        )
    )
    ranked = bucketed.withColumn(slot_col, rank).join(
        F.broadcast(offsets), [shard_col, bucket_col]
    )
    output_cols = {
        "shard": F.col(shard_col),
        "slot": F.col(offset_col) + F.col(slot_col) - 1,
    }
    return ranked.withColumns(output_cols).drop(
        shard_col, slot_col, bucket_col, offset_col
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` as a new Parquet dataset partitioned by shard.

    Multiple tasks can write each shard. Each file holds whole ranges of ``rows_per_file``
    consecutive slots, sorted by slot.
    """
    repartitioned = df.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
