"""Permutation importance: the increase in a model's error when a raw feature is permuted."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lintel.functions.sql import array_of, quote, struct_of
from lintel.functions.values import shuffle_sort_key
from lintel.operators.columns import aggregate, clean_missing, select_columns
from lintel.operators.metrics import PREDICTION
from lintel.operators.ranking import add_row_numbers
from lintel.plans.scoring import ScoringModel
from lintel.runtime import local_table, materialized, disable_broadcast
from lintel.session import wide_rows

_UNSHUFFLED = -1


def _with_next_row_features(
    rows: DataFrame, key: str, features: Sequence[str], seed: int
) -> DataFrame:
    """Add the next row's features as ``_next``, using a circular shift in a seeded random order."""
    sort_key_df = rows.selectExpr(
        "*", f"{shuffle_sort_key(quote(key), seed)} AS _order"
    )
    packed_df = sort_key_df.selectExpr(
        "_order", f"{quote(key)} AS _key", f"{struct_of(rows.columns)} AS _row"
    )
    numbered_df = add_row_numbers(packed_df, ["_order", "_key"]).select("place", "_row")
    shift_expr = f"IF(place = 1, {numbered_df.count()}, place - 1) AS place"
    joined_df = numbered_df.join(
        disable_broadcast(numbered_df.selectExpr(shift_expr, "_row AS _next")), "place"
    )
    changed_indices = array_of(
        f"IF(_row.{quote(name)} <=> _next.{quote(name)}, NULL, {idx})"
        for idx, name in enumerate(features)
    )
    changed_expr = f"array_compact({changed_indices}) AS _changed"
    pairs_df = joined_df.selectExpr("_row.*", "_next", changed_expr)
    # Each row explodes into dozens of predictions, so even a small table needs one file per core.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return materialized(pairs_df.repartition(num_partitions, quote(key)), "successors")


def permutation_importance(
    model: ScoringModel, rows: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Rank ``features`` by the RMSE increase when each one is replaced with the next row's value.

    ``rows`` are raw rows with unique keys and the target, and should be held out from training.
    All features are evaluated in one pass. A row is rescored only for model inputs whose value
    changes in that row, so unused or unchanged features have an importance of exactly 0.
    """
    preparation = model.preparation
    recipe = model.preparation.recipe
    key = quote(recipe.key)
    target = quote(recipe.target)
    input_df = select_columns(rows, [recipe.key, recipe.target, *preparation.kinds])
    with wide_rows(rows.sparkSession):
        pairs_df = _with_next_row_features(
            clean_missing(input_df), recipe.key, features, seed
        )

    input_indices = {
        name: idx for idx, name in enumerate(features) if name in preparation.inputs
    }
    changed_inputs = f"array_intersect(_changed, {array_of(map(str, [_UNSHUFFLED, *input_indices.values()]))})"
    variants_df = pairs_df.selectExpr(
        "*", f"explode(array_append({changed_inputs}, {_UNSHUFFLED})) AS _feature"
    )
    feature_exprs = (
        (
            f"IF(_feature = {input_indices[name]}, _next.{quote(name)}, {quote(name)}) AS {quote(name)}"
            if name in input_indices
            else quote(name)
        )
        for name in preparation.kinds
    )
    scored_df = model.transform(
        variants_df.selectExpr(key, target, "_feature", *feature_exprs)
    )
    errors_df = scored_df.selectExpr(
        key, "_feature", f"pow({PREDICTION} - {target}, 2) AS _error"
    )
    errors_df = materialized(errors_df, "errors")
    baseline_df = errors_df.where(f"_feature = {_UNSHUFFLED}").selectExpr(
        key, "_error AS _plain"
    )
    row_count, base_sse = baseline_df.selectExpr("count(*)", "sum(_plain)").first()
    if not row_count:
        raise ValueError("Importance needs at least one labelled row")

    sse_deltas_df = aggregate(
        errors_df.join(disable_broadcast(baseline_df), recipe.key),
        ["_feature"],
        {"added": "sum(_error - _plain)"},
    )
    sse_deltas = dict(sse_deltas_df.collect())
    changed_counts = dict(
        pairs_df.selectExpr("explode(_changed) AS no").groupBy("no").count().collect()
    )
    base_rmse = math.sqrt(base_sse / row_count)
    report_rows = []
    for idx, name in enumerate(features):
        rmse = math.sqrt(max(base_sse + sse_deltas.get(idx, 0.0), 0.0) / row_count)
        importance = round(rmse - base_rmse, 9)
        report_rows.append(
            (name, row_count, changed_counts.get(idx, 0), base_rmse, rmse, importance)
        )
    ranked_rows = sorted(report_rows, key=lambda row: (-row[-1], row[0]))
    return local_table(
        rows.sparkSession,
        [(*row, rank) for rank, row in enumerate(ranked_rows, start=1)],
        "column_name string, row_count bigint, changed_rows bigint, base_rmse double, "
        "shuffled_rmse double, importance double, place int",
    )
