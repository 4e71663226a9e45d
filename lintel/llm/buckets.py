"""Connected components of verified matches within candidate buckets of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.components import connected_components
from lintel.llm.frames import lookup, stored
from lintel.runtime import disable_broadcast

Step = Callable[[DataFrame], DataFrame]


def _assign_block(num_blocks: Column) -> Column:
    """Hash nodes into blocks, salted by bucket so that each bucket is split differently."""
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def _build_candidate_groups(
    oversized_df: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Build groups that cover every pair of nodes in a bucket that is not yet connected.

    Nodes in a bucket's largest component need no comparison with each other, so only the blocks
    of the remaining nodes are paired with all blocks.
    """
    membership_df = oversized_df.join(disable_broadcast(roots), "node", "left")
    membership_df = membership_df.select(
        "bucket", "node", F.coalesce("root", "node").alias("root")
    )
    membership_df = stored(membership_df, "crowded")
    largest_component = F.max(F.struct("count", "root"))
    block_counts = (
        membership_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            largest_component["root"].alias("main"),
            F.ceil(largest_component["count"] / block_size).alias("main_blocks"),
            F.ceil((F.sum("count") - largest_component["count"]) / block_size).alias(
                "stray_blocks"
            ),
        )
        .where("stray_blocks > 0")
    )
    other_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    in_main = F.col("root") == F.col("main")
    blocks = lookup(membership_df, block_counts, "bucket").groupBy(
        "bucket",
        F.when(in_main, other_blocks + _assign_block(main_blocks))
        .otherwise(_assign_block(other_blocks))
        .alias("block"),
        F.when(in_main, other_blocks)
        .otherwise(other_blocks + main_blocks)
        .alias("partners"),
    )
    return (
        blocks.agg(F.collect_list("node").alias("nodes"))
        .withColumn("partner", F.expr("explode(sequence(0, partners - 1))"))
        .groupBy("bucket", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(F.sort_array(F.flatten(F.collect_list("nodes"))).alias("members"))
    )


def find_bucket_components(
    entries: DataFrame, verify: Step, block_size: int, find_isolated: Step | None = None
) -> DataFrame:
    """Return (node, root) components of all pairs that share a bucket and pass ``verify``.

    ``entries`` holds distinct (bucket, node) rows. ``verify`` takes groups as sorted ``members``
    arrays of up to about twice ``block_size`` nodes, and returns edges that span the matching
    pairs in each. Candidate pairs are never materialized as rows.

    Oversized buckets are first compared only within blocks, at a cost linear in their size. This
    connects a cluster of duplicates, since each of its buckets is split differently. Nodes that
    remain disconnected are then compared across blocks so that no match is missed. Before that
    pass, ``find_isolated`` can identify nodes to skip: given a DataFrame of nodes, it returns
    those that provably have no match in it.
    """

    def find_edges(groups: DataFrame) -> DataFrame:
        return verify(groups.select("members").where(F.size("members") > 1).distinct())

    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    collisions_df = stored(lookup(entries, bucket_sizes, "bucket"), "collisions")
    blocks = collisions_df.groupBy(
        "bucket", _assign_block(F.ceil(F.col("size") / block_size))
    )
    members = F.sort_array(F.collect_list("node")).alias("members")
    roots = connected_components(find_edges(blocks.agg(members)))

    oversized_df = collisions_df.where(F.col("size") > block_size)
    if oversized_df.isEmpty():
        return roots
    if find_isolated is not None:
        isolated_df = find_isolated(oversized_df.select("node").distinct())
        oversized_df = oversized_df.join(
            disable_broadcast(isolated_df), "node", "left_anti"
        )
    cross_block_edges = find_edges(
        _build_candidate_groups(oversized_df, roots, block_size)
    )
    return connected_components(roots.union(cross_block_edges))
