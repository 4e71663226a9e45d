"""Save and load fitted models as JSON so that all batches of a corpus are scored consistently."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from lintel.llm.decision_list import BaseRules, DecisionList
from lintel.llm.language import LanguageModel, NgramHasher
from lintel.llm.rule_ensemble import RuleEnsemble
from lintel.llm.rules import Condition, Rule
from lintel.sources.files import read_json, write_json

Model = LanguageModel | RuleEnsemble | DecisionList


def _serialize_rule(rule: Rule) -> list[dict[str, Any]]:
    return [condition._asdict() for condition in rule.conditions]


def _deserialize_rule(conditions: list[dict[str, Any]]) -> Rule:
    return Rule(tuple(Condition(**condition) for condition in conditions))


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new JSON file on any file system supported by Spark."""
    match model:
        case LanguageModel():
            arrays = {"slots": model.slots.tolist(), "weights": model.weights.tolist()}
            payload = {"kind": "languages"} | asdict(model) | arrays
        case RuleEnsemble():
            rules = [
                {"if": _serialize_rule(r), "add": weight}
                for r, weight in model.weighted_rules
            ]
            payload = {
                "kind": "rule ensemble",
                "intercept": model.intercept,
                "rules": rules,
            }
        case DecisionList():
            rules = [_serialize_rule(rule) for rule in model.rules]
            payload = {
                "kind": "decision list",
                "base": asdict(model.base),
                "reject_if": rules,
            }
        case _:
            raise TypeError(f"A {type(model).__name__} is no corpus model")
    write_json(spark, path, payload)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. Its predictions match the original's exactly."""
    match read_json(spark, path):
        case {"kind": "languages", "spectrum": hasher_params, **fields}:
            fields["slots"] = np.array(fields["slots"], int)
            fields["weights"] = np.array(fields["weights"], float)
            return LanguageModel(spectrum=NgramHasher(**hasher_params), **fields)
        case {"kind": "rule ensemble", "intercept": intercept, "rules": rules}:
            return RuleEnsemble(
                intercept, tuple((_deserialize_rule(r["if"]), r["add"]) for r in rules)
            )
        case {"kind": "decision list", "base": base_params, "reject_if": rules}:
            return DecisionList(
                tuple(map(_deserialize_rule, rules)), BaseRules(**base_params)
            )
    raise ValueError(f"{path} holds no corpus model")
