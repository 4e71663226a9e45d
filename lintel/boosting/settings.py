"""Booster hyperparameters and the three model families with their search spaces."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

LEAFWISE, DEPTHWISE, SYMMETRIC = GROWTHS = ("leafwise", "depthwise", "symmetric")


@dataclass(frozen=True)
class BoosterSettings:
    """Hyperparameters for gradient boosting with squared-error loss.

    Settings that are out of range or unsupported by the growth policy raise ``ValueError``.

    Attributes:
        growth: Tree growth policy. 'leafwise' always splits the leaf with the highest gain,
            'depthwise' splits level by level, and 'symmetric' uses the same split for all nodes
            in a level.
        trees: Number of trees.
        learning_rate: Shrinkage factor applied to each leaf's mean residual.
        max_depth: Maximum number of splits from the root to a leaf.
        max_leaves: Maximum number of leaves per tree. Not supported for symmetric trees.
        min_leaf_rows: Minimum number of rows required to fit a leaf value.
        l1: L1 regularization, subtracted from the magnitude of a leaf's residual sum.
        l2: L2 regularization, added to a leaf's row count.
        max_bins: Maximum number of bins per numeric feature.
        row_share: Probability that each row is sampled for a tree.
        resample_every: Number of consecutive trees that use the same row sample.
        feature_share: Fraction of features sampled per tree, or per level for symmetric trees.
            Each category of a string column counts as a separate feature.
        split_noise: For symmetric trees, the standard deviation of the noise added to a level's
            gains, in units of their median absolute deviation.
        seed: Random seed for all sampling and noise.
    """

    growth: str = LEAFWISE
    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    l1: float = 0.0
    l2: float = 0.0
    max_bins: int = 200
    row_share: float = 1.0
    resample_every: int = 1
    feature_share: float = 1.0
    split_noise: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        is_symmetric = self.growth == SYMMETRIC
        rules = {
            f"growth is one of {GROWTHS}": self.growth in GROWTHS,
            "trees need max_depth or max_leaves": self.max_depth or self.max_leaves,
            "max_depth is at least 1": self.max_depth is None or self.max_depth >= 1,
            "max_leaves is at least 2": self.max_leaves is None or self.max_leaves >= 2,
            "symmetric trees take no max_leaves": not (
                is_symmetric and self.max_leaves
            ),
            "only symmetric trees take split_noise": is_symmetric
            or not self.split_noise,
            "max_bins is at least 2": self.max_bins >= 2,
        }
        for name in ("learning_rate", "row_share", "feature_share"):
            rules[f"{name} is above 0 and at most 1"] = 0 < getattr(self, name) <= 1
        for name in ("trees", "min_leaf_rows", "resample_every"):
            rules[f"{name} is at least 1"] = getattr(self, name) >= 1
        for name in ("l1", "l2", "split_noise", "seed"):
            rules[f"{name} is not negative"] = getattr(self, name) >= 0
        violations = [rule for rule, is_valid in rules.items() if not is_valid]
        if violations:
            raise ValueError(f"Invalid booster settings: {'; '.join(violations)}")

    @property
    def leaf_limit(self) -> int:
        """Maximum number of leaves per tree allowed by ``max_leaves`` and ``max_depth``."""
        return min(
            filter(None, (self.max_leaves, self.max_depth and 2**self.max_depth))
        )

    def limited_to(self, tree_limit: int | None) -> BoosterSettings:
        """Return these settings with ``trees`` capped at ``tree_limit``, if given."""
        return (
            self
            if tree_limit is None
            else replace(self, trees=min(self.trees, tree_limit))
        )


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its defaults (``plain``), base ``settings`` and search ``space``."""

    plain: BoosterSettings
    settings: BoosterSettings
    space: Mapping[str, Sequence[float]]

    @property
    def name(self) -> str:
        """Family name used in reports."""
        return self.settings.growth


# Hyperparameters and search grids for the home-price models.
LEAFWISE_FAMILY = ModelFamily(
    plain=BoosterSettings(LEAFWISE, max_leaves=31, min_leaf_rows=20),
    settings=BoosterSettings(
        LEAFWISE,
        max_leaves=31,
        min_leaf_rows=20,
        l1=0.0001,
        row_share=0.75,
        resample_every=5,
        feature_share=0.8,
        seed=7,
    ),
    space={
        "max_depth": [2, 5, 8, 10],
        "learning_rate": [0.001, 0.01, 0.1, 0.2],
        "trees": [100, 300, 500, 1000, 1500],
        "l1": [0.0001, 0.001, 0.01],
        "l2": [0.0, 0.0001, 0.001, 0.01],
        "feature_share": [0.4, 0.6, 0.8],
        "min_leaf_rows": [5, 10, 20, 25],
    },
)
DEPTHWISE_FAMILY = ModelFamily(
    plain=BoosterSettings(DEPTHWISE, learning_rate=0.3, max_depth=6),
    settings=BoosterSettings(
        DEPTHWISE, learning_rate=0.3, max_depth=6, l1=0.001, l2=0.001
    ),
    space={
        "max_depth": [3, 6, 9],
        "learning_rate": [0.01, 0.1, 0.15, 0.3, 0.5],
        "trees": [100, 500, 1000, 2000, 3000],
        "l1": [0.001, 0.01, 0.1],
        "l2": [0.001, 0.01, 0.1],
        "min_leaf_rows": [1, 5, 10, 20],
    },
)
SYMMETRIC_FAMILY = ModelFamily(
    plain=BoosterSettings(SYMMETRIC, max_depth=6),
    settings=BoosterSettings(
        SYMMETRIC,
        max_depth=6,
        min_leaf_rows=2,
        l2=0.1,
        split_noise=1.0,
        feature_share=0.9,
    ),
    space={
        "max_depth": [3, 6, 9],
        "learning_rate": [0.0001, 0.001, 0.01, 0.1],
        "trees": [100, 300, 500, 1000, 1300, 1600],
        "l2": [0.001, 0.01, 0.1],
        "split_noise": [0.25, 0.5, 1.0],
        "feature_share": [0.5, 0.7, 0.9],
        "min_leaf_rows": [2, 5, 10, 15, 20],
    },
)
FAMILIES = {
    family.name: family
    for family in (LEAFWISE_FAMILY, DEPTHWISE_FAMILY, SYMMETRIC_FAMILY)
}
