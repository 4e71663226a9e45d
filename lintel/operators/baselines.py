"""Mean-prediction baselines for benchmarking boosted models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lintel.functions.sql import array_of, literal, quote, record
from lintel.functions.values import bounded_mean
from lintel.operators.columns import aggregate, select_columns
from lintel.operators.lookups import Lookup
from lintel.operators.metrics import PREDICTION, leaderboard, regression_metrics
from lintel.operators.split import FINAL_FOLD, FIT, HOLDOUT, SUBSET, Split, assign_folds
from lintel.runtime import checkpointed, run_concurrently

OVERALL = "overall"


def baseline_leaderboard(
    df: DataFrame,
    key: str,
    label: str,
    group_cols: Sequence[str],
    split: Split = Split(),
) -> DataFrame:
    """Score and rank the overall mean and each column's group means as predictors of ``label``.

    Each baseline is evaluated like any other model: on the holdout set after training on the fit
    subset, and by mean cross-validated R-squared over the final folds. Null and unseen groups fall
    back to the overall mean.
    """
    split_df = assign_folds(df, key, split)
    base_df = checkpointed(
        select_columns(split_df, [label, SUBSET, FINAL_FOLD, *group_cols])
    )

    # Trials 0 to folds - 1 each exclude one final fold; the last trial excludes the holdout set.
    train_filters = [
        *(f"{FINAL_FOLD} != {fold}" for fold in range(split.folds)),
        f"{SUBSET} = '{FIT}'",
    ]
    mean_aggs = {
        "means": array_of(
            bounded_mean(f"IF({cond}, {quote(label)}, NULL)") for cond in train_filters
        )
    }
    overall, *lookups = run_concurrently(
        df.sparkSession,
        [
            aggregate(base_df, [], mean_aggs).first,
            *(
                partial(Lookup.of, aggregate(base_df, [col], mean_aggs), col)
                for col in group_cols
            ),
        ],
    )

    fallback = f"double({array_of(map(literal, overall.means))}[trial])"
    predictions = {OVERALL: fallback}
    for i, (col, lookup) in enumerate(zip(group_cols, lookups)):
        base_df = lookup.attach(base_df, quote(col), {f"_means_{i}": "means"})
        predictions[col] = f"coalesce(_means_{i}[trial], {fallback})"
    trials = f"IF({SUBSET} = '{HOLDOUT}', array({FINAL_FOLD}, {split.folds}), array({FINAL_FOLD}))"
    models = [
        record({"model": literal(name), PREDICTION: p})
        for name, p in predictions.items()
    ]
    scored = base_df.selectExpr("*", f"explode({trials}) AS trial").selectExpr(
        "trial", quote(label), f"inline({array_of(models)})"
    )

    holdout_filter = f"FILTER (WHERE trial = {split.folds})"
    results = aggregate(
        regression_metrics(scored, label, by=["model", "trial"]),
        ["model"],
        {
            "holdout_rows": f"max(row_count) {holdout_filter}",
            "cv_r2": f"avg(r2) FILTER (WHERE trial < {split.folds})",
            **{
                metric: f"max({metric}) {holdout_filter}"
                for metric in ("mae", "rmse", "r2")
            },
        },
    )
    return leaderboard(results, len(predictions), decimals=9)
