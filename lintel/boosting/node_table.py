"""Convert ensembles to and from a flat node table for inspection and scoring in any SQL engine."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from lintel.boosting.binned import BinnedTable
from lintel.boosting.blocks import Rows, leaf_counts
from lintel.boosting.trees import Branch, Ensemble, Feature, Tree
from lintel.runtime import local_table

NODE_SCHEMA = (
    "tree_no int, node_no int, parent_no int, is_left boolean, node_depth int, feature string, "
    "source_column string, level string, threshold double, null_left boolean, leaf_value double, "
    "fit_rows bigint, base_value double"
)

# Threshold for splits that only isolate missing values: every finite value goes left.
_MAX_THRESHOLD = sys.float_info.max


def _decode_branch(
    feature: Feature, branch: Branch
) -> tuple[str, str, str | None, float, bool]:
    """Decode a branch's bin codes into (feature, source_column, level, threshold, null_left)."""
    if feature.levels is not None:
        level = feature.levels[branch.low]
        return f"{feature.name}_{level}", feature.name, level, 0.5, True
    threshold = [*feature.edges, _MAX_THRESHOLD][branch.low - 1]
    return feature.name, feature.name, None, threshold, branch.high < feature.gap_code


def _iter_node_rows(
    ensemble: Ensemble, tree: Tree, leaf_sizes: np.ndarray
) -> Iterator[tuple]:
    row_counts = leaf_sizes.tolist()
    for idx, branch in reversed(list(enumerate(tree.branches))):
        if branch:
            row_counts[idx] = row_counts[branch.left] + row_counts[branch.left + 1]
    positions = {0: (None, None, 0)}
    for idx, branch in enumerate(tree.branches):
        if branch:
            depth = positions[idx][-1] + 1
            positions.update(
                {branch.left: (idx, True, depth), branch.left + 1: (idx, False, depth)}
            )
            node_fields = (
                *_decode_branch(ensemble.features[branch.feature], branch),
                None,
            )
        else:
            node_fields = (None, None, None, None, None, tree.values[idx])
        yield idx, *positions[idx], *node_fields, row_counts[idx], ensemble.base


def build_node_table(
    table: BinnedTable, ensemble: Ensemble, row_filter: Rows = Rows()
) -> DataFrame:
    """Return one row per node; ``fit_rows`` counts the rows matching ``row_filter`` that reach it.

    A row goes left if its ``feature`` is at most ``threshold``, or is null and ``null_left`` is
    true. A one-hot indicator is 1 where ``source_column`` equals ``level`` and 0 otherwise. The
    prediction is ``base_value`` plus the ``leaf_value`` reached in each tree.
    """
    counts = table.total(
        table.blocks.map(partial(leaf_counts, ensemble.trees, row_filter))
    )
    nodes = [
        (tree_no, *node)
        for tree_no, (tree, leaf_sizes) in enumerate(
            zip(ensemble.trees, counts), start=1
        )
        for node in _iter_node_rows(ensemble, tree, leaf_sizes)
    ]
    return local_table(table.spark, nodes, NODE_SCHEMA)


def ensemble_from_nodes(nodes_df: DataFrame) -> Ensemble:
    """Rebuild an ensemble from the output of one ``build_node_table`` call.

    The result requires only the columns that its trees split on.
    """
    rows = sorted(nodes_df.collect(), key=lambda row: (row.tree_no, row.node_no))
    if not rows:
        raise ValueError("The node table holds no tree")
    internal_nodes = [row for row in rows if row.feature is not None]
    features = {}
    for name in sorted({row.source_column for row in internal_nodes}):
        feature_nodes = [row for row in internal_nodes if row.source_column == name]
        if feature_nodes[0].level is None:
            features[name] = Feature(
                name, edges=sorted({row.threshold for row in feature_nodes})
            )
        else:
            features[name] = Feature(
                name, levels=sorted({row.level for row in feature_nodes})
            )
    left_child = {
        (row.tree_no, row.parent_no): row.node_no for row in rows if row.is_left
    }

    trees = {row.tree_no: Tree([], []) for row in rows}
    for row in rows:
        branch = None
        if row.feature is not None:
            feature = features[row.source_column]
            if feature.levels is None:
                low = feature.edges.index(row.threshold) + 1
                high = feature.gap_code - row.null_left
            else:
                low = high = feature.levels.index(row.level)
            left = left_child[row.tree_no, row.node_no]
            branch = Branch(list(features).index(feature.name), low, high, left)
        trees[row.tree_no].branches.append(branch)
        trees[row.tree_no].values.append(row.leaf_value or 0.0)
    return Ensemble(list(features.values()), rows[0].base_value, list(trees.values()))
