"""Threshold rules over features, and sampling of the labelled data used to train them."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.frames import column, lookup, stored, uniform

SAMPLE_ROWS = 20_000


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a Spark column or NumPy array of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    @classmethod
    def of(cls, conditions: Iterable[Condition]) -> Rule:
        """Build a simplified rule, keeping only the tightest lower and upper bound per feature."""
        loosest_first = sorted(
            conditions, key=lambda c: c.threshold if c.above else -c.threshold
        )
        return cls(
            tuple(sorted({(c.feature, c.above): c for c in loosest_first}.values()))
        )

    def applies(self, get_feature: Callable = column):
        """Test whether rows meet all conditions. ``get_feature`` maps a name to a column or array."""
        return reduce(
            operator.and_, (c.holds(get_feature(c.feature)) for c in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


class LabelledExamples(NamedTuple):
    """Training examples: feature arrays keyed by name, and a boolean array marking label 1."""

    values: dict[str, np.ndarray]
    good: np.ndarray

    def where(self, mask: np.ndarray) -> LabelledExamples:
        """Filter the examples with a boolean mask."""
        return LabelledExamples(
            {name: v[mask] for name, v in self.values.items()}, self.good[mask]
        )

    def covered(self, rule: Rule) -> np.ndarray:
        """Return a boolean mask of the rows that match a rule."""
        return rule.applies(self.values.get)


def between(low: float, high: float) -> float:
    """Return a threshold in ``[low, high)``, using the midpoint if floating-point precision allows."""
    midpoint = low / 2 + high / 2
    return float(midpoint if low <= midpoint < high else low)


def collect_labelled_sample(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str],
    max_rows: int,
    key: str,
    label: str,
) -> LabelledExamples:
    """Collect at most ``max_rows`` labelled rows, sampled and ordered by key hash.

    Rows with a null key, a null or NaN feature, or a label other than 0 or 1 are excluded. A key
    with conflicting labels resolves to 0.
    """
    key_labels = labels.select(
        column(key).alias("key"), column(label).cast("double").alias("label")
    )
    key_labels = (
        key_labels.where("label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    values = F.array(*(column(name).cast("double") for name in features))
    vectors = statistics.select(column(key).alias("key"), values.alias("values"))
    valid_vectors = vectors.where(
        F.forall("values", lambda v: v.isNotNull() & ~F.isnan(v))
    )
    joined = lookup(valid_vectors, key_labels, "key").withColumn(
        "draw", uniform(F.col("key"))
    )
    joined = stored(joined.drop("key"), "labelled")
    # Downsample first so that only about 2 * max_rows rows reach the final sort and limit.
    downsampled = joined.where(F.col("draw") < 2 * max_rows / max(joined.count(), 1))
    sample = downsampled.orderBy("draw", "values").limit(max_rows).collect()
    matrix = np.array([row["values"] for row in sample]).reshape(
        len(sample), len(features)
    )
    return LabelledExamples(
        dict(zip(features, matrix.T)), np.array([row["label"] for row in sample], bool)
    )
