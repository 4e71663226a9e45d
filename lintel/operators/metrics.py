"""Regression metrics and model ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.sql import quote
from lintel.operators.columns import aggregate
from lintel.operators.ranking import top_rows

PREDICTION = "prediction"


def mae(label: str, prediction: str = PREDICTION) -> str:
    """Return the SQL aggregate expression for mean absolute error."""
    return f"avg(abs({quote(prediction)} - {quote(label)}))"


def _mse(label: str, prediction: str) -> str:
    return f"avg(pow({quote(prediction)} - {quote(label)}, 2))"


def rmse(label: str, prediction: str = PREDICTION) -> str:
    """Return the SQL aggregate expression for root mean squared error."""
    return f"sqrt({_mse(label, prediction)})"


def _variance(label: str) -> str:
    label_col = quote(label)
    return f"IF(min({label_col}) = max({label_col}), 0D, var_pop({label_col}))"


def r2(label: str, prediction: str = PREDICTION) -> str:
    """Return the SQL aggregate expression for R-squared.

    A constant label scores 1 if predicted exactly and 0 otherwise.
    """
    mse = _mse(label, prediction)
    variance = _variance(label)
    return f"IF({variance} = 0, double({mse} = 0), 1 - try_divide({mse}, {variance}))"


def regression_metrics(
    df: DataFrame, label: str, prediction: str = PREDICTION, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all regression metrics in a single aggregation, overall or per group.

    ``bias`` is the mean of prediction minus label.
    """
    return aggregate(
        df,
        by,
        {
            "row_count": "count(*)",
            "label_mean": f"avg({quote(label)})",
            "label_variance": _variance(label),
            "bias": f"avg({quote(prediction)} - {quote(label)})",
            "mae": mae(label, prediction),
            "rmse": rmse(label, prediction),
            "r2": r2(label, prediction),
        },
    )


def pool_metrics(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial ``regression_metrics`` results into overall metrics for each group.

    Expects only a few partial results per group.
    """

    def weighted_mean(expr: str) -> str:
        return f"(sum(row_count * ({expr})) / sum(row_count))"

    window = f"OVER (PARTITION BY {', '.join(map(quote, by))})"
    centred_df = parts.selectExpr(
        "*", f"label_mean - max_by(label_mean, row_count) {window} AS gap"
    )
    variance = f"({weighted_mean('label_variance + gap * gap')} - pow({weighted_mean('gap')}, 2))"
    mse = weighted_mean("rmse * rmse")
    return aggregate(
        centred_df,
        by,
        {
            "row_count": "sum(row_count)",
            "label_mean": weighted_mean("label_mean"),
            "label_variance": variance,
            "bias": weighted_mean("bias"),
            "mae": weighted_mean("mae"),
            "rmse": f"sqrt({mse})",
            "r2": f"IF({variance} = 0, double({mse} = 0), 1 - try_divide({mse}, {variance}))",
        },
    )


def leaderboard(
    results_df: DataFrame, num_models: int, decimals: int | None = None
) -> DataFrame:
    """Rank the top ``num_models`` models by ``r2`` descending, breaking ties by ``model``.

    If ``decimals`` is set, scores are rounded to that many decimal places before comparison.
    """
    score = F.col("r2") if decimals is None else F.round("r2", decimals)
    ranked_df = top_rows(results_df, [score.desc_nulls_last(), "model"], num_models)
    return ranked_df.select(
        "model", "place", *(name for name in results_df.columns if name != "model")
    )
