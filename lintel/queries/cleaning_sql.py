"""DuckDB reference SQL for the cleaning queries."""

from __future__ import annotations

from lintel import housing
from lintel.housing import (
    FILLED_AS_ABSENT,
    FILLED_BY_LOCAL_MEAN,
    FILLED_BY_LOCAL_MODE,
    FILLED_BY_MEAN,
)
from lintel.queries.profiling_sql import CORRELATIONS, SUMMARIES, levels
from lintel.queries.tables_sql import (
    HOMES,
    IS_OUTLIER,
    LABELLED,
    RECORD,
    format_each,
    texts,
)


def _group_modes_sql(table: str, by: str, cols: list[str]) -> str:
    mode_template = "first(level_text ORDER BY n DESC, level_text) FILTER (column_name = '{c}') AS {c}"
    return f"""(SELECT {by}, {format_each(mode_template, cols)} FROM (
        SELECT {by}, column_name, level_text, count(*) AS n
        FROM {levels(f"{table} WHERE teaches", cols, by)}
        WHERE level_text IS NOT NULL GROUP BY ALL)
    GROUP BY {by})"""


def _fill_sql(table: str, cols: list[str], join_clause: str) -> str:
    fill_exprs = format_each("coalesce(t.{c}, f.{c}) AS {c}", cols)
    return f"MATERIALIZED (SELECT t.* REPLACE ({fill_exprs}) FROM {table} t LEFT JOIN {join_clause})"


def fill_step_ctes(homes_sql: str) -> str:
    """Build CTEs ``step0`` to ``step4``: ``homes_sql`` followed by each imputation step in order.

    Fill values are computed from the rows where ``teaches`` is true.
    """
    neighborhood_modes = _group_modes_sql("step1", "neighborhood", FILLED_BY_LOCAL_MODE)
    neighborhood_means = f"""(SELECT neighborhood, {format_each("avg({c}) AS {c}", FILLED_BY_LOCAL_MEAN)}
        FROM step1 WHERE teaches GROUP BY neighborhood)"""
    neighborhood_stats = f"(SELECT * FROM {neighborhood_means} LEFT JOIN {neighborhood_modes} USING (neighborhood))"
    class_modes = _group_modes_sql("step2", "ms_sub_class", ["ms_zoning"])
    global_means = f"(SELECT {format_each('avg({c}) AS {c}', FILLED_BY_MEAN)} FROM step3 WHERE teaches)"
    neighborhood_fill_cols = [*FILLED_BY_LOCAL_MODE, *FILLED_BY_LOCAL_MEAN]
    return f"""step0 AS MATERIALIZED {homes_sql},
    step1 AS (SELECT * REPLACE ({format_each("coalesce({c}, 'NA') AS {c}", FILLED_AS_ABSENT)}) FROM step0),
    step2 AS {_fill_sql("step1", neighborhood_fill_cols, f"{neighborhood_stats} f USING (neighborhood)")},
    step3 AS {_fill_sql("step2", ["ms_zoning"], f"{class_modes} f USING (ms_sub_class)")},
    step4 AS {_fill_sql("step3", FILLED_BY_MEAN, f"{global_means} f ON true")}"""


def _missing_counts_sql(step: int) -> str:
    return f"""(SELECT origin, column_name, count(*) - count(level_text) AS gaps{step}
        FROM {levels(f"step{step}", housing.FEATURES, "origin")} GROUP BY ALL)"""


_FILL_CTES = "WITH " + fill_step_ctes(f"(SELECT *, true AS teaches FROM {HOMES})")
_DROP_REASON_CASES = " ".join(
    f"WHEN column_name IN ({texts(cols)}) THEN '{reason}'"
    for reason, cols in housing.DROPPED.items()
)
_RETAINED_FEATURES = [
    name for name in housing.FEATURES if name not in housing.RECIPE.drop_reasons
]

NUMBER_COLUMNS = f"SELECT origin, id, {', '.join(housing.NUMBER_COLUMNS)} FROM {HOMES}"
RETAINED_COLUMNS = f"SELECT origin, id, {', '.join(_RETAINED_FEATURES)} FROM {HOMES}"
HOMES_WITHIN_BOUNDS = (
    f"SELECT id, {RECORD}, sale_price FROM {LABELLED} WHERE NOT ({IS_OUTLIER})"
)

PRUNING_DECISIONS = f"""
SELECT column_name, CASE {_DROP_REASON_CASES}
    WHEN near_constant AND column_name <> 'ms_sub_class' THEN 'near_constant'
    ELSE 'kept' END AS decision
FROM {SUMMARIES}"""

SPARSE_FEATURES = f"""
SELECT column_name, missing_rows, missing_rows / total_rows AS missing_share,
    10 * missing_rows > 9 * total_rows AS dropped
FROM {SUMMARIES}"""

DROP_SUGGESTIONS = f"""
WITH strengths AS MATERIALIZED (
    SELECT col_a, col_b, coalesce(abs(round(r, 9)), 0) AS strength FROM ({CORRELATIONS})
    WHERE col_a IN ({texts(housing.NUMERIC)})),
relevance AS (SELECT col_a AS name, strength FROM strengths WHERE col_b = 'sale_price'),
outranked AS (
    SELECT col_a FROM strengths s
    JOIN relevance own ON own.name = col_a JOIN relevance rival ON rival.name = col_b
    WHERE s.strength > 0.8
        AND (rival.strength > own.strength OR rival.strength = own.strength AND col_b < col_a)),
flags AS (
    SELECT column_name, 10 * missing_rows > 9 * total_rows AS sparse,
        near_constant AND column_name <> 'ms_sub_class' AS near_constant,
        column_name IN (SELECT name FROM relevance WHERE strength < 0.05) AS weak,
        column_name IN (SELECT col_a FROM outranked) AS collinear
    FROM {SUMMARIES})
SELECT *, sparse OR near_constant OR weak OR collinear AS suggested FROM flags"""

CONSTANT_FILLS = (
    f"{_FILL_CTES} SELECT origin, id, {', '.join(FILLED_AS_ABSENT)} FROM step1"
)
OVERALL_MEAN_FILLS = (
    f"{_FILL_CTES} SELECT origin, id, {', '.join(FILLED_BY_MEAN)} FROM step4"
)

LOCAL_MODE_FILLS = f"""{_FILL_CTES}
SELECT origin, id, neighborhood, {", ".join(FILLED_BY_LOCAL_MODE)} FROM step2"""

LOCAL_MEAN_FILLS = f"""{_FILL_CTES}
SELECT origin, id, neighborhood, {", ".join(FILLED_BY_LOCAL_MEAN)} FROM step2"""

ZONING_FILLS = f"""{_FILL_CTES}
SELECT origin, id, step3.ms_zoning, CASE
    WHEN step0.ms_zoning IS NOT NULL THEN 'given'
    WHEN step2.ms_zoning IS NOT NULL THEN 'neighborhood'
    WHEN step3.ms_zoning IS NOT NULL THEN 'ms_sub_class' ELSE 'unfilled' END AS filled_by
FROM step0 JOIN step2 USING (origin, id) JOIN step3 USING (origin, id)"""

FILL_REPORT = f"""{_FILL_CTES}
SELECT origin, column_name, gaps0 AS missing_before, gaps0 - gaps1 AS by_constant,
    gaps1 - gaps2 AS by_neighborhood, gaps2 - gaps3 AS by_class, gaps3 - gaps4 AS by_overall_mean,
    gaps4 AS missing_after
FROM {" NATURAL JOIN ".join(map(_missing_counts_sql, range(5)))}"""

LEAKAGE_AUDIT = f"""
SELECT neighborhood, column_name, avg(x) FILTER (origin = 'train') AS train_mean,
    avg(x) AS pooled_mean, count(*) FILTER (x IS NULL AND origin = 'train') AS train_gaps,
    count(*) FILTER (x IS NULL AND origin = 'test') AS test_gaps,
    CASE WHEN train_mean IS NULL THEN pooled_mean IS NOT NULL
        ELSE abs(pooled_mean - train_mean) > 0.01 * abs(train_mean) END AS moved
FROM {HOMES} UNPIVOT INCLUDE NULLS (x FOR column_name IN (lot_frontage, garage_area))
WHERE neighborhood IS NOT NULL GROUP BY neighborhood, column_name"""
