"""Quality classifier based on a sparse rule ensemble (RuleFit, Friedman and Popescu 2008).

Every root-to-node path in a shallow tree is a candidate rule, and L1-regularized logistic regression
selects a small subset. The model is a single Spark expression, so scoring needs no Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.rules import (
    SAMPLE_ROWS,
    Condition,
    LabelledExamples,
    Rule,
    between,
    collect_labelled_sample,
)
from lintel.llm.text_statistics import FEATURES

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 3
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 25, 20, 1e-4


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as an intercept plus the weights of all matching rules."""

    intercept: float
    weighted_rules: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over the feature columns."""
        terms = [
            F.when(rule.applies(), w).otherwise(0.0) for rule, w in self.weighted_rules
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def transform(self, statistics: DataFrame) -> DataFrame:
        """Add a ``score`` column, replacing any existing column of that name.

        Scores depend only on the features, so duplicate rows get the same score. Null and empty
        texts are scored on their all-zero features. A rule on a null feature does not match.
        Empty input produces empty output.
        """
        return statistics.withColumn("score", self.score())

    def __str__(self) -> str:
        lines = (f"{weight:+.3f} if {rule}" for rule, weight in self.weighted_rules)
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced tree so that the expression stays shallow with many terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _find_best_split(
    examples: LabelledExamples, residuals: np.ndarray
) -> tuple[str, float] | None:
    """Find the feature and threshold that most reduce the squared error of the residuals."""
    n_rows = len(residuals)
    n_left = np.arange(1, n_rows)
    best_split, best_gain = None, 1e-9
    for feature, values in (
        examples.values.items() if n_rows >= 2 * _MIN_LEAF_ROWS else ()
    ):
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(n_left, n_rows - n_left) >= _MIN_LEAF_ROWS
        )
        gains = is_valid * left_sums**2 * n_rows / (n_left * (n_rows - n_left))
        if gains[idx := gains.argmax()] > best_gain:
            best_split = (feature, between(values[idx], values[idx + 1]))
            best_gain = gains[idx]
    return best_split


def _iter_tree_paths(
    examples: LabelledExamples,
    residuals: np.ndarray,
    depth: int,
    path: tuple[Condition, ...] = (),
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree, yielding each node's rule and its mean residual minus its parent's."""
    split = _find_best_split(examples, residuals) if len(path) < depth else None
    for above in (False, True) if split else ():
        child_path = (*path, Condition(split[0], above, split[1]))
        mask = examples.covered(Rule(child_path))
        yield Rule.of(child_path), residuals[mask].mean() - residuals.mean()
        yield from _iter_tree_paths(
            examples.where(mask), residuals[mask], depth, child_path
        )


def generate_candidate_rules(
    examples: LabelledExamples, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Extract rules from boosted trees, shortest first. Each tree samples half the rows and features."""
    rng = np.random.default_rng(seed)
    features = list(examples.values)
    residuals = examples.good - examples.good.mean()
    rules = set()
    for _ in range(trees):
        row_mask = rng.random(len(residuals)) < 0.5
        feature_subset = rng.permutation(features)[
            : math.ceil(len(features) / 2)
        ].tolist()
        sample = examples._replace(
            values={name: examples.values[name] for name in feature_subset}
        ).where(row_mask)
        for rule, step in _iter_tree_paths(sample, residuals[row_mask], depth):
            residuals = residuals - _LEARNING_RATE * step * examples.covered(rule)
            rules.add(rule)
    return sorted(rules, key=lambda rule: (len(rule.conditions), rule))


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an intercept and weights minimizing mean log-loss plus ``penalty`` times the weights' L1 norm.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani 2010).
    """
    # Centering decouples the columns from the intercept, which speeds up convergence.
    means = design.mean(axis=0)
    design = np.column_stack([np.ones(len(labels)), design - means])
    weights = np.zeros(len(means) + 1)
    penalties = [0.0, *[penalty] * len(means)]
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        scaled = (
            design
            * np.sqrt(np.maximum(probs * (1 - probs), 1e-3) / len(labels))[:, None]
        )
        hessian = scaled.T @ scaled
        neg_gradient = design.T @ (labels - probs) / len(labels)
        prev_weights = weights.copy()
        for _ in range(_SWEEPS):
            for j in np.flatnonzero(
                (weights != 0) | (np.abs(neg_gradient) > penalties)
            ):
                rho = neg_gradient[j] + hessian[j, j] * weights[j]
                soft_thresholded = math.copysign(max(abs(rho) - penalties[j], 0), rho)
                delta = soft_thresholded / hessian[j, j] - weights[j]
                weights[j] += delta
                neg_gradient -= delta * hessian[j]
        if np.abs(design @ (weights - prev_weights)).mean() < _TOLERANCE:
            break
    return np.r_[weights[0] - means @ weights[1:], weights[1:]]


def fit_rule_ensemble(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    sample_rows: int = SAMPLE_ROWS,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
    key: str = "doc_id",
    label: str = "quality",
) -> RuleEnsemble:
    """Fit a binary classifier on at most ``sample_rows`` rows from ``collect_labelled_sample``.

    If the sample lacks either class or no split is found, returns an intercept-only model that
    predicts the smoothed proportion of label 1. For empty input, that is 0.5.
    """
    examples = collect_labelled_sample(
        statistics, labels, features, sample_rows, key, label
    )
    n_negative, n_positive = np.bincount(examples.good, minlength=2)
    rules = (
        generate_candidate_rules(examples, trees, depth, seed)
        if n_positive and n_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)))
    design = np.column_stack([examples.covered(rule) for rule in rules])
    intercept, *weights = (
        fit_lasso_logistic(design, examples.good, penalty).round(6).tolist()
    )
    selected = sorted(
        ((r, w) for r, w in zip(rules, weights) if w), key=lambda pair: -abs(pair[1])
    )
    return RuleEnsemble(intercept, tuple(selected))
