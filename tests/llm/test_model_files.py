import pytest

from lintel.llm.decision_list import BaseRules, DecisionList
from lintel.llm.language import fit_language_model
from lintel.llm.model_files import load_model, save_model
from lintel.llm.rule_ensemble import RuleEnsemble
from lintel.llm.rules import Condition, Rule
from lintel.sources.files import write_json
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

RULE = Rule(
    (Condition("digit_share", True, 0.1 + 0.2), Condition("n_words", False, 99.5))
)


@pytest.mark.parametrize(
    "model",
    [
        RuleEnsemble(0.0),
        RuleEnsemble(1 / 3, ((RULE, -2.5),)),
        DecisionList(),
        DecisionList((RULE,), BaseRules(min_words=7)),
    ],
)
def test_rule_models_round_trip_exactly(spark, output, model):
    save_model(spark, model, output)
    assert load_model(spark, output) == model


@pytest.mark.parametrize("languages", [[], ["xx", "yy", "zz"]])
def test_language_model_round_trip_preserves_predictions(
    spark, table, output, languages
):
    rows = [
        (i, generate_text(i, 30, lang), lang) for i, lang in enumerate(languages * 4)
    ]
    model = fit_language_model(table("doc_id long, text string, lang string", rows))
    save_model(spark, model, output)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        f"{generate_text(50, 90)} {generate_text(51, 90, 'zz')}",
    ]
    assert load_model(spark, output).predict(texts) == model.predict(texts)


def test_load_model_rejects_non_model_files(spark, output):
    write_json(spark, output, {"kind": "shopping list"})
    with pytest.raises(ValueError, match="no corpus model"):
        load_model(spark, output)
