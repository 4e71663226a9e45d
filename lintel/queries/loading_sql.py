"""DuckDB reference SQL for the loading queries."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lintel import housing
from lintel.queries.loading import TEXT_NUMBERS
from lintel.queries.tables_sql import (
    DOUBLE_COLUMNS,
    FEATURES,
    HOME_MESSAGES,
    HOMES,
    LABELLED,
    RECORD,
    TEXT_COLUMNS,
    UNLABELLED,
    USABLE_PRICES,
    as_double,
    as_integer,
    as_text,
    nullify_non_finite,
    format_each,
    latest_per_id,
    split_lines,
    texts,
)


def _typed_field(position: int, field: StructField) -> str:
    raw_expr = f"fields[{position}]"
    if field.dataType == StringType():
        return f"{as_text(raw_expr)} AS {field.name}"
    if field.dataType == DoubleType():
        return f"{as_double(raw_expr)} AS {field.name}"
    return f"{as_integer(raw_expr, field.dataType.simpleString())} AS {field.name}"


def _typed_lines(origin: str, schema: StructType) -> str:
    select_exprs = ", ".join(
        _typed_field(position, field) for position, field in enumerate(schema, start=1)
    )
    lines_sql = split_lines(f"csv_{origin}")
    return f"SELECT '{origin}' AS origin, {select_exprs} FROM {lines_sql} WHERE len(fields) = {len(schema)}"


def _deduplicate_by_id(source_sql: str) -> str:
    return f"""
    SELECT origin, id, {RECORD}, sale_price
    FROM (SELECT DISTINCT * FROM ({source_sql}) WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY origin, id) = 1"""


def _unpivot_fields(origin: str, schema: StructType) -> str:
    return f"""
    SELECT '{origin}' AS origin, unnest([{texts(schema.names)}]) AS column_name,
        unnest(range(1, {len(schema) + 1}))::INT AS column_no, unnest(fields) AS field
    FROM {split_lines(f"csv_{origin}")} WHERE len(fields) = {len(schema)} AND fields[1] <> 'id'"""


_WAREHOUSE = """(SELECT 'train' AS origin, * FROM warehouse_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM warehouse_test)"""
_STORED_DOUBLES = [
    name for name in [*DOUBLE_COLUMNS, housing.LABEL] if name not in TEXT_NUMBERS
]
_COERCED = format_each(as_double("{c}") + " AS {c}", TEXT_NUMBERS)
_KINDS = ["missing", "integer", "decimal", "text"]
_IS_UNPARSEABLE = (
    f"({as_text('w.{c}')} IS NOT NULL AND {as_double('w.{c}')} IS NULL)::INT"
)

CSV_HOMES = _deduplicate_by_id(
    _typed_lines("train", housing.LABELLED_SCHEMA)
    + " UNION ALL BY NAME "
    + _typed_lines("test", housing.UNLABELLED_SCHEMA)
)

CSV_FIELD_TYPES = f"""
WITH fields AS ({_unpivot_fields("train", housing.LABELLED_SCHEMA)}
    UNION ALL {_unpivot_fields("test", housing.UNLABELLED_SCHEMA)}),
kinds AS (SELECT *, CASE WHEN {as_text("field")} IS NULL THEN 'missing'
    WHEN {as_integer("field")} IS NOT NULL THEN 'integer'
    WHEN {as_double("field")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind FROM fields)
SELECT origin, column_name, column_no,
    {format_each("count(*) FILTER (kind = '{c}') AS {c}_fields", _KINDS)},
    CASE WHEN text_fields > 0 THEN 'string'
        WHEN integer_fields > 0 AND decimal_fields = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM kinds GROUP BY origin, column_name, column_no"""

WAREHOUSE_HOMES = _deduplicate_by_id(
    f"""SELECT * REPLACE ({_COERCED}, {format_each(as_text("{c}") + " AS {c}", TEXT_COLUMNS)})
    FROM {nullify_non_finite(_WAREHOUSE, _STORED_DOUBLES)}"""
)

KEY_VIOLATIONS = f"""
WITH versions AS (SELECT *, count(*) AS copies FROM {_WAREHOUSE} GROUP BY ALL),
ids AS (SELECT origin, id, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
        coalesce(id IN (SELECT id FROM warehouse_train INTERSECT SELECT id FROM warehouse_test),
            false) AS in_both
    FROM versions GROUP BY origin, id)
SELECT * FROM ids WHERE id IS NULL OR row_count > 1 OR in_both"""

COERCED_NUMBERS = f"""
SELECT origin, id, {_COERCED}, {format_each(_IS_UNPARSEABLE, TEXT_NUMBERS, " + ")} AS junk_values
FROM {_WAREHOUSE} w"""

LABELLED_HOMES = f"SELECT id, {RECORD}, sale_price FROM {LABELLED}"
LABELS = f"SELECT id, sale_price FROM {LABELLED}"
STACKED_HOMES = f"SELECT origin, id, {RECORD} FROM {HOMES}"
HOMES_IN_FEED = (
    f"SELECT id, {RECORD} FROM {UNLABELLED} WHERE id IN (SELECT id FROM home_feed)"
)
HOME_BY_ID = f"{LABELLED_HOMES} WHERE id = 609"

HOMES_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY id))::INT AS place, * FROM ({LABELLED_HOMES})
ORDER BY id LIMIT 5"""

NEWLY_LABELLED_HOMES = f"""
SELECT id, {RECORD}, sale_price
FROM {latest_per_id(HOME_MESSAGES)} JOIN {latest_per_id(USABLE_PRICES)} USING (id)"""

MERGED_HOMES = f"""
WITH prices AS (SELECT id, sale_price AS new_price FROM {latest_per_id(USABLE_PRICES)})
SELECT id, change_kind, {RECORD}, sale_price FROM (
    SELECT id, CASE WHEN new_price IS NULL THEN 'unchanged' ELSE 'updated' END AS change_kind,
        {FEATURES}, coalesce(new_price, sale_price) AS sale_price
    FROM {LABELLED} LEFT JOIN prices USING (id)
    UNION ALL
    SELECT id, 'inserted', {FEATURES}, new_price
    FROM {latest_per_id(HOME_MESSAGES)} JOIN prices USING (id)
    WHERE id NOT IN (SELECT id FROM homes_train))"""
