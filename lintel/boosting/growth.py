"""Grow a single tree from histograms, minimizing the number of passes over the data."""

from __future__ import annotations

import heapq
import weakref
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np

from lintel.boosting.blocks import NodeFilter
from lintel.boosting.settings import DEPTHWISE, LEAFWISE, SYMMETRIC, BoosterSettings
from lintel.boosting.splits import SplitCandidates, Objective, ResidualStats
from lintel.boosting.trees import Branch, Tree

# Leaf-wise growth prefetches histograms when a split's smaller side has at most _LOPSIDED of the
# rows. It tries the best splits of up to _GUESSES other features. All but the first must have at
# most _CHEAP of the rows on their smaller side.
_LOPSIDED, _GUESSES, _CHEAP = 0.25, 6, 0.05


@dataclass(eq=False)
class _Node:
    """A tree node. The parent reference is weak, so the tree is freed along with its grower.

    Reference cycles would keep the histograms of finished trees alive until a full garbage
    collection, which Python triggers by object count rather than memory usage.
    """

    parent_ref: weakref.ref[_Node] | None = None
    is_right: bool = False
    depth: int = 0
    value: float = 0.0
    totals: ResidualStats | None = None
    histogram: np.ndarray | None = None
    gains: np.ndarray | None = None
    gain: float = 0.0
    split: int | None = None
    children: Sequence[_Node] = ()
    foreseen: dict[tuple[int, bool], np.ndarray] = field(default_factory=dict)

    @property
    def parent(self) -> _Node | None:
        return self.parent_ref() if self.parent_ref else None

    def ancestors(self) -> Iterator[_Node]:
        node = self
        while node := node.parent:
            yield node


class _SpeculativeNode(NamedTuple):
    """One side of a candidate split that a node or one of its descendants may use later."""

    node: _Node
    split: int
    right: bool


class TreeGrower(ABC):
    """Grows one tree incrementally. Alternate ``request`` and ``receive`` until ``is_finished``.

    Only the smaller sibling's histogram is computed; the other is derived by subtracting it from
    the parent's histogram.
    """

    def __init__(
        self,
        candidates: SplitCandidates,
        settings: BoosterSettings,
        unit: float,
        tree_idx: int,
    ) -> None:
        self._candidates = candidates
        self._settings = settings
        self._objective = Objective(settings, unit)
        self._random = np.random.default_rng([settings.seed, tree_idx])
        self._draw_features()
        self._root = _Node()
        self._inner: list[_Node] = []
        self._wanted = [self._root]
        self._guesses: list[_SpeculativeNode] = []

    @property
    def is_finished(self) -> bool:
        """Whether the tree needs no more histograms."""
        return not self._wanted

    def request(self) -> tuple[Tree, list[NodeFilter]]:
        """Return the minimal tree routing rows to pending nodes, and one filter per histogram."""
        tree, node_ids = self._assemble(
            {a for node in self._wanted for a in node.ancestors()}
        )
        splits = self._candidates.splits
        filters = [NodeFilter(node_ids[node]) for node in self._wanted]
        filters += [
            NodeFilter(node_ids[node], splits[i], right)
            for node, i, right in self._guesses
        ]
        return Tree(tree.branches, ()), filters

    def receive(self, histograms: Sequence[np.ndarray]) -> None:
        """Consume the histograms for the last request and grow the tree as far as they allow."""
        resolved = dict(zip(self._wanted, histograms))
        for speculative, histogram in zip(
            self._guesses, histograms[len(resolved) :], strict=True
        ):
            speculative.node.foreseen[speculative.split, speculative.right] = histogram
        while resolved:
            self._wanted = [
                min(parent.children, key=lambda child: child.totals.rows)
                for parent in self._grow(self._absorb(resolved))
                if parent.histogram is not None
                and any(map(self._may_split, parent.children))
            ]
            resolved = {
                node: cached for node in self._wanted for cached in self._foreseen(node)
            }
        self._guesses = [
            speculative
            for node in self._wanted
            for speculative in self._look_ahead(node)
        ]

    def tree(self) -> Tree:
        """Return the finished tree."""
        return self._assemble(set(self._inner))[0]

    @abstractmethod
    def _grow(self, ready_nodes: list[_Node]) -> list[_Node]:
        """Update ``_inner`` from new histograms; return the nodes whose children may split next."""

    def _look_ahead(self, pending: _Node) -> list[_SpeculativeNode]:
        """Return the speculative nodes to prefetch for a pending node's sibling."""
        return []

    def _draw_features(self) -> None:
        self._splits = self._candidates.draw(self._settings.feature_share, self._random)
        self._bounds = self._candidates.bounds(self._splits)

    def _absorb(self, histograms: Mapping[_Node, np.ndarray]) -> list[_Node]:
        """Assign histograms to nodes and their siblings, and return those eligible to split."""
        if self._root in histograms:
            root = self._root
            root.histogram, root.totals = histograms[root], self._candidates.totals(
                histograms[root]
            )
            root.value = self._objective.leaf_value(root.totals)
            return [root] if self._may_split(root) else []
        ready_nodes = []
        for node, histogram in histograms.items():
            for child in filter(self._may_split, node.parent.children):
                child.histogram = (
                    histogram if child is node else node.parent.histogram - histogram
                )
                ready_nodes.append(child)
            node.parent.histogram = node.parent.gains = None
        return ready_nodes

    def _foreseen(self, node: _Node) -> Iterator[np.ndarray]:
        """Yield prefetched histograms that cover exactly this node's rows.

        Each candidate covers a superset of the node's rows, so equal row counts imply a match.
        """
        for ancestor in node.ancestors():
            cached = ancestor.foreseen.get((node.parent.split, node.is_right))
            if (
                cached is not None
                and self._candidates.totals(cached).rows == node.totals.rows
            ):
                yield cached

    def _may_split(self, node: _Node) -> bool:
        has_enough_rows = node.totals.rows >= 2 * self._settings.min_leaf_rows
        return has_enough_rows and node.depth != self._settings.max_depth

    def _divide(self, node: _Node, split: int) -> None:
        """Split a node. If either child is below ``min_leaf_rows``, both inherit its value."""
        node.split, ref = split, weakref.ref(node)
        node.children = [
            _Node(ref, right, node.depth + 1, node.value) for right in (False, True)
        ]
        if node.histogram is None:
            return
        child_stats = self._candidates.sides(node.histogram, node.totals, split)
        has_enough_rows = (
            min(stats.rows for stats in child_stats) >= self._settings.min_leaf_rows
        )
        for child, totals in zip(node.children, child_stats):
            child.totals = totals
            if has_enough_rows:
                child.value = self._objective.leaf_value(totals)

    def _assemble(
        self, internal_nodes: Collection[_Node]
    ) -> tuple[Tree, dict[_Node, int]]:
        nodes, branches = [self._root], []
        for node in nodes:
            if node in internal_nodes:
                branches.append(
                    Branch(*self._candidates.splits[node.split], left=len(nodes))
                )
                nodes.extend(node.children)
            else:
                branches.append(None)
        return Tree(branches, [node.value for node in nodes]), dict(zip(nodes, count()))


class _PerNodeSplitGrower(TreeGrower):
    """Applies each node's best split in ``_priority`` order, up to the leaf budget.

    Splitting leaves one at a time would need one Spark job per leaf. Instead, histograms for all
    nodes currently within the budget are computed together. New histograms can only push nodes out
    of the budget, so the final tree is identical to one grown sequentially.
    """

    @abstractmethod
    def _priority(self, node: _Node) -> tuple[float, ...]:
        """Return the node's sort key. Nodes with lower keys are split first."""

    def _grow(self, ready_nodes: list[_Node]) -> list[_Node]:
        for node in ready_nodes:
            node.gains = self._objective.gains(
                node.histogram, node.totals, self._bounds
            )
            node.gain = node.gains.max(initial=0.0)
            if node.gain > 0:
                self._divide(node, int(self._splits[node.gains.argmax()]))
        budget = self._settings.leaf_limit - 1
        self._inner = self._first_splits(budget)
        return self._inner[: budget - 1]

    def _first_splits(self, budget: int) -> list[_Node]:
        """Return the first ``budget`` nodes in split order, among those with a known split."""
        tiebreaker = count()
        selected, heap, new_nodes = [], [], [self._root]
        while len(selected) < budget:
            for node in new_nodes:
                if node.children:
                    heapq.heappush(heap, (self._priority(node), next(tiebreaker), node))
            if not heap:
                break
            selected.append(heapq.heappop(heap)[-1])
            new_nodes = selected[-1].children
        return selected


class DepthwiseGrower(_PerNodeSplitGrower):
    """Splits level by level."""

    def _priority(self, node: _Node) -> tuple[float, ...]:
        return node.depth, -node.gain


class LeafwiseGrower(_PerNodeSplitGrower):
    """Always splits the leaf with the highest gain.

    Later trees tend to split small groups off a large node repeatedly, costing one pass per split.
    The next splits are usually the previous split's next-best candidates, so their histograms are
    prefetched speculatively. An unused prefetch is cheap and never changes the tree.
    """

    def _priority(self, node: _Node) -> tuple[float, ...]:
        return (-node.gain,)

    def _look_ahead(self, pending: _Node) -> list[_SpeculativeNode]:
        parent, speculative_nodes = pending.parent, []
        sibling = parent.children[not pending.is_right]
        num_rows = parent.totals.rows
        if (
            pending.totals.rows > _LOPSIDED * num_rows
            or sibling.depth + 1 == self._settings.max_depth
        ):
            return []
        for split in self._candidates.leaders(self._splits, parent.gains, 1 + _GUESSES)[
            1:
        ]:
            left, right = self._candidates.sides(parent.histogram, parent.totals, split)
            if not speculative_nodes or min(left.rows, right.rows) <= _CHEAP * num_rows:
                speculative_nodes.append(
                    _SpeculativeNode(sibling, split, right.rows < left.rows)
                )
        return speculative_nodes


class SymmetricGrower(TreeGrower):
    """Applies one split to all nodes in a level, chosen by total gain plus random noise."""

    def _grow(self, ready_nodes: list[_Node]) -> list[_Node]:
        gains = np.zeros(len(self._splits))
        for node in ready_nodes:
            gains += self._objective.gains(node.histogram, node.totals, self._bounds)
        splits = self._splits[gains > 0]
        gains = gains[gains > 0]
        if not len(splits):
            return []
        noise_scale = self._settings.split_noise * np.median(
            np.abs(gains - np.median(gains))
        )
        best_split = int(
            splits[(gains + self._random.normal(0, noise_scale, len(gains))).argmax()]
        )

        descendants = [child for node in self._inner for child in node.children]
        leaves = [node for node in (self._root, *descendants) if not node.children]
        for node in leaves:
            self._divide(node, best_split)
        self._inner += leaves
        self._draw_features()
        return leaves


GROWERS = {
    LEAFWISE: LeafwiseGrower,
    DEPTHWISE: DepthwiseGrower,
    SYMMETRIC: SymmetricGrower,
}
