"""Shared DuckDB SQL fragments for the ``*_sql`` modules. Tables are exposed as same-named views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DoubleType

from lintel import housing
from lintel.functions.values import MISSING_TOKENS


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{c}`` in ``template`` and join the results."""
    return separator.join(template.replace("{c}", name) for name in names)


def texts(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return format_each("'{c}'", values)


def nullify_non_finite(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that replaces NaN and infinite values in ``columns`` with null."""
    replacements = format_each("CASE WHEN isfinite({c}) THEN {c} END AS {c}", columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def as_double(expr: str) -> str:
    """Build SQL that parses a string as a finite double, or returns null if it is invalid."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) AND isfinite({value}) THEN {value} END"


def as_integer(expr: str, type_name: str = "BIGINT") -> str:
    """Build SQL that parses a string as an integer, or returns null if it is invalid."""
    value = f"TRY_CAST({expr} AS {type_name})"
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN {value} END"


def as_text(expr: str) -> str:
    """Build SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN ({texts(MISSING_TOKENS)}) THEN {expr} END"


def split_lines(table: str) -> str:
    """Build a subquery that parses CSV lines into ``fields`` (null for malformed quoting)."""
    field = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""(SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{field}),)*')
        THEN list_transform(regexp_extract_all(line_text || ',', '({field}),', 1), lambda f:
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields FROM {table})"""


def latest_per_id(feed: str) -> str:
    """Build a subquery that selects the latest message for each non-null id."""
    return f"""(SELECT * FROM {feed} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1)"""


DOUBLE_COLUMNS = [
    name for name, dtype in housing.FEATURE_TYPES.items() if dtype == DoubleType()
]
TEXT_COLUMNS = [name for name in housing.FEATURES if name not in housing.NUMBER_COLUMNS]
FEATURES = ", ".join(housing.FEATURES)
_GRADES = f"[{', '.join(housing.ORDINAL)}] AS grades"
RECORD = ", ".join(
    dict.fromkeys(_GRADES if c in housing.ORDINAL else c for c in housing.FEATURES)
)

LABELLED = nullify_non_finite("homes_train", [*DOUBLE_COLUMNS, housing.LABEL])
UNLABELLED = nullify_non_finite("homes_test", DOUBLE_COLUMNS)
HOMES = f"""(SELECT 'train' AS origin, * FROM {LABELLED}
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM {UNLABELLED})"""
HOME_MESSAGES = (
    f"(SELECT DISTINCT * FROM {nullify_non_finite('home_feed', DOUBLE_COLUMNS)})"
)
USABLE_PRICES = (
    "(SELECT DISTINCT * FROM price_feed WHERE isfinite(sale_price) AND sale_price > 0)"
)

IS_OUTLIER = " OR ".join(
    f"coalesce({c} > {bound}, false)" for c, bound in housing.UPPER_BOUNDS.items()
)
IS_TRAINABLE = f"coalesce(sale_price > 0 AND NOT ({IS_OUTLIER}), false)"
TRAINING = (
    f"(SELECT *, ln(sale_price) AS log_price FROM {LABELLED} WHERE {IS_TRAINABLE})"
)
