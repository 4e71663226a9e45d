"""DuckDB reference SQL for the feature queries."""

from __future__ import annotations

from collections.abc import Sequence

from lintel import housing
from lintel.housing import NOMINAL, NUMERIC
from lintel.queries.cleaning_sql import fill_step_ctes
from lintel.queries.profiling_sql import (
    QUARTILES,
    levels,
    unpivot_numbers,
    column_summaries_sql,
)
from lintel.queries.tables import PREPARED_NUMBERS
from lintel.queries.tables_sql import (
    HOME_MESSAGES,
    HOMES,
    IS_TRAINABLE,
    LABELLED,
    TRAINING,
    format_each,
    texts,
)

_RANKS = ", ".join(
    f"list_position([{texts(scale)}], coalesce({name}, 'NA')) - 1 AS {name}"
    for name, scale in housing.ORDINAL_SCALES.items()
)
_TOTALS = ", ".join(
    f"{format_each('{c}::DOUBLE', terms, ' + ')} AS {name}"
    for name, terms in housing.SUM_FEATURES.items()
)
_FLAGS = format_each(
    "coalesce({c} > 0, false)::INT AS {c}_bin", housing.INDICATOR_COLUMNS
)


def _scaling_sql(
    table: str, cols: Sequence[str], wrapper_template: str = "{x}"
) -> tuple[str, str]:
    """Build scaling expressions for ``t`` and a join to the training quartiles of ``table``."""
    divisor = "coalesce(nullif(q.{c}[3] - q.{c}[1], 0), 1)"
    scale_template = (
        wrapper_template.replace("{x}", "(t.{c} - q.{c}[2]) / " + divisor) + " AS {c}"
    )
    quartiles = format_each(
        "quantile_cont({c}::DOUBLE, [0.25, 0.5, 0.75]) AS {c}", cols
    )
    return (
        format_each(scale_template, cols),
        f"JOIN (SELECT {quartiles} FROM {table} WHERE trainable) q ON true",
    )


def prepared_features_sql(homes_sql: str, leading_cols: str, row_filter: str) -> str:
    """Build SQL that prepares features for the rows of ``homes_sql`` matching ``row_filter``.

    Pruning, imputation and encoding are fitted on the rows where ``teaches`` is true.
    """
    null_if_pruned = "CASE WHEN NOT list_contains(pruned, '{c}') THEN {x} END"
    scale_exprs, quartiles_join = _scaling_sql(
        "derived", PREPARED_NUMBERS, null_if_pruned
    )
    indicator_template = """CASE WHEN NOT list_contains(pruned, '{c}') AND list_contains(known.{c}, t.{c})
        THEN '{c}_' || t.{c} END"""
    return f"""
    WITH {fill_step_ctes(f"(SELECT *, {IS_TRAINABLE} AS trainable FROM {homes_sql})")},
    derived AS MATERIALIZED (SELECT * REPLACE ({_RANKS}), {_TOTALS}, {_FLAGS} FROM step4),
    known AS (SELECT {format_each("list(DISTINCT {c}) AS {c}", NOMINAL)} FROM step4 WHERE teaches),
    pruning AS (SELECT coalesce(list(column_name), []) AS pruned
        FROM {column_summaries_sql("step0 WHERE teaches")}
        WHERE near_constant AND column_name <> 'ms_sub_class')
    SELECT {leading_cols}, {scale_exprs},
        list_sort(list_filter([{format_each(indicator_template, NOMINAL)}], lambda x: x IS NOT NULL)) AS indicators
    FROM derived t {quartiles_join} JOIN known ON true JOIN pruning ON true WHERE {row_filter}"""


def _prepared_tables_sql(fit_filter: str) -> str:
    return prepared_features_sql(
        f"(SELECT *, {fit_filter} AS teaches FROM {HOMES})",
        "origin, id, CASE WHEN trainable THEN ln(sale_price) END AS log_price",
        "trainable OR origin = 'test'",
    )


_SCALED, _QUARTILES = _scaling_sql("homes", NUMERIC)
_GRADES = ", ".join(
    f"('{name}', '{grade}')"
    for name, scale in housing.ORDINAL_SCALES.items()
    for grade in scale
)

DWELLING_CLASSES = (
    f"SELECT origin, id, ms_sub_class::VARCHAR AS ms_sub_class FROM {HOMES}"
)
GRADE_RANKS = f"SELECT origin, id, {_RANKS} FROM {HOMES}"
TOTALS_AND_FLAGS = f"SELECT origin, id, {_TOTALS}, {_FLAGS} FROM {HOMES}"
PREPARED_FEATURES = _prepared_tables_sql("true")
FEATURES_WITHOUT_LEAKAGE = _prepared_tables_sql("origin = 'train'")

VOCABULARY = f"""
SELECT *, regexp_replace(concat_ws('_', column_name, level_text, slot), '[^A-Za-z0-9_]+', '_', 'g')
    AS indicator_name
FROM (SELECT column_name, level_text, (row_number() OVER (
            ORDER BY list_position([{texts(NOMINAL)}], column_name), level_text) - 1)::INT AS slot,
        count(*) FILTER (origin = 'train') AS train_rows,
        count(*) FILTER (origin = 'test') AS test_rows
    FROM {levels(HOMES, NOMINAL, "origin")} WHERE level_text IS NOT NULL
    GROUP BY column_name, level_text)"""

SPARSE_ONE_HOT = f"""
WITH vocabulary AS MATERIALIZED ({VOCABULARY})
SELECT origin, id, (SELECT count(*)::INT FROM vocabulary) AS slot_count,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM {levels(HOMES, NOMINAL, "origin, id")} LEFT JOIN vocabulary USING (column_name, level_text)
GROUP BY origin, id"""

UNKNOWN_LEVELS = f"""
WITH known AS (SELECT column_name, level_text FROM {levels(HOMES, NOMINAL)}
    UNION VALUES ('garage_type', 'NA'), ('garage_finish', 'NA'), {_GRADES})
SELECT column_name, level_text,
    CASE WHEN column_name IN ({texts(NOMINAL)}) THEN 'new_level' ELSE 'off_scale' END AS problem,
    count(*) AS messages, count(DISTINCT id) AS homes
FROM {levels(HOME_MESSAGES, [*NOMINAL, *housing.ORDINAL])}
ANTI JOIN known USING (column_name, level_text)
WHERE level_text IS NOT NULL GROUP BY column_name, level_text"""

LOG_PRICES = f"""
SELECT id, sale_price, ln(sale_price) AS log_price FROM {LABELLED} WHERE sale_price > 0"""

TRAINING_QUARTILES = f"""
SELECT column_name, {QUARTILES}, CASE WHEN q3 = q1 THEN 1 ELSE q3 - q1 END AS divisor
FROM {unpivot_numbers(TRAINING, NUMERIC)} GROUP BY column_name"""

SCALED_NUMBERS = f"""
WITH homes AS (SELECT *, {IS_TRAINABLE} AS trainable FROM {HOMES})
SELECT origin, id, {_SCALED} FROM homes t {_QUARTILES} WHERE trainable OR origin = 'test'"""
