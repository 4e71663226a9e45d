"""Quality rules as a decision list, learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the labelled rows, one threshold at a time, and pruned on the
remaining third. The rows it covers are removed, and the next rule is learned from the rest
(Fürnkranz and Widmer 1994; Cohen 1995). The list compiles to one ordered ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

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


@dataclass(frozen=True)
class BaseRules:
    """Fixed quality rules, evaluated before any learned rules."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def reason(self) -> Column:
        """Return the rejection reason for the first base rule a row fails, or null if it passes."""
        word_count = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * word_count
        )
        return F.when(word_count < self.min_words, "too few words").when(
            is_repetitive, "too repetitive"
        )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first match rejects a row; rows with no match are kept."""

    rules: tuple[Rule, ...] = ()
    base: BaseRules = BaseRules()

    def reason(self) -> Column:
        """Return the description of the first rule that matches a row, or null if none does."""
        case_expr = self.base.reason()
        for rule in self.rules:
            case_expr = case_expr.when(rule.applies(), str(rule))
        return case_expr

    def transform(self, statistics: DataFrame) -> DataFrame:
        """Add or replace the ``base_failed``, ``kept`` and ``reason`` columns.

        Results depend only on the statistics, so duplicate rows get the same result. Null and empty
        texts fail the minimum word count. A rule on a null statistic does not match. Empty input
        produces empty output.
        """
        base_failed = self.base.reason().isNotNull()
        reason = self.reason()
        output_cols = {
            "base_failed": base_failed,
            "kept": reason.isNull(),
            "reason": reason,
        }
        return statistics.withColumns(output_cols)


def _net_rejection_gain(examples: LabelledExamples, rule: Rule) -> int:
    """Return the number of bad rows a rule rejects minus the number of good rows it rejects."""
    return int(np.where(examples.good, -1, 1)[examples.covered(rule)].sum())


def _find_best_condition(examples: LabelledExamples) -> Condition | None:
    """Return the condition with the highest FOIL gain for bad rows, taking the first on ties."""
    num_rows = len(examples.good)
    num_bad = np.count_nonzero(~examples.good)
    best_condition, best_gain = None, 1e-9
    for feature, values in examples.values.items() if 0 < num_bad < num_rows else ():
        unique_values, value_indices = np.unique(values, return_inverse=True)
        rows_below = np.cumsum(np.bincount(value_indices))[:-1]
        bad_below = np.cumsum(np.bincount(value_indices, ~examples.good))[:-1]
        counts_by_side = {
            False: (bad_below, rows_below),
            True: (num_bad - bad_below, num_rows - rows_below),
        }
        for above, (bad_covered, rows_covered) in counts_by_side.items():
            gains = bad_covered * np.log2(
                np.maximum(bad_covered, 1) / rows_covered * num_rows / num_bad
            )
            if gains.max(initial=0) > best_gain:
                split_idx = int(gains.argmax())
                threshold = between(
                    unique_values[split_idx], unique_values[split_idx + 1]
                )
                best_condition = Condition(feature, above, threshold)
                best_gain = gains[split_idx]
    return best_condition


def _grow(examples: LabelledExamples, max_conditions: int) -> list[Rule]:
    """Greedily grow a rule that covers bad rows and return all its prefixes, shortest first."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and (
        condition := _find_best_condition(examples)
    ):
        conditions.append(condition)
        examples = examples.where(condition.holds(examples.values[condition.feature]))
    return [Rule.of(conditions[: i + 1]) for i in range(len(conditions))]


def fit_decision_list(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    base_rules: BaseRules = BaseRules(),
    sample_rows: int = SAMPLE_ROWS,
    max_conditions: int = 4,
    min_net_gain: int = 2,
    key: str = "doc_id",
    label: str = "quality",
) -> DecisionList:
    """Fit rejection rules for label 0 on at most ``sample_rows`` rows that pass ``base_rules``.

    Rows are sampled with ``collect_labelled_sample``. Each rule is pruned to the shortest prefix
    with the fewest errors on the pruning set. Training stops when that prefix no longer rejects at
    least ``min_net_gain`` more bad rows than good rows in the pruning set. Without labels, the
    result contains only the base rules.
    """
    passing_df = statistics.where(base_rules.reason().isNull())
    examples = collect_labelled_sample(
        passing_df, labels, features, sample_rows, key, label
    )
    rules = []
    while True:
        # The sample is already in random order, so taking every third row gives a random split.
        prune_mask = np.arange(len(examples.good)) % 3 == 2
        grow_set = examples.where(~prune_mask)
        net_gain = partial(_net_rejection_gain, examples.where(prune_mask))
        rule = max(_grow(grow_set, max_conditions), key=net_gain, default=None)
        if rule is None or net_gain(rule) < max(min_net_gain, 1):
            return DecisionList(tuple(rules), base_rules)
        rules.append(rule)
        examples = examples.where(~examples.covered(rule))
