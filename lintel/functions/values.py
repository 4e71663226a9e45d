"""SQL expressions for handling missing values and parsing strings as numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from lintel.functions.sql import is_in, literal

# Missing-value tokens commonly found in CSV exports and spreadsheets.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts also accept '1d', 'inf' or tabs, so numbers are validated with these patterns.
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def is_positive(expr: str) -> str:
    """Check that ``expr`` is finite and positive, so that its logarithm is defined."""
    return f"({expr} > 0 AND {expr} < double('inf'))"


def bounded_mean(expr: str) -> str:
    """Compute the mean, clamped to [min, max] so that it is exact when all values are equal."""
    return f"least(greatest(avg({expr}), min({expr})), max({expr}))"


def nullify_missing_tokens(expr: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace strings that exactly match a missing-value token with null."""
    return f"CASE WHEN NOT {is_in(expr, tokens)} THEN {expr} END"


def parse_double(expr: str) -> str:
    """Parse decimal or scientific notation as a double; null if invalid or non-finite."""
    parsed = finite_or_null(f"try_cast({expr} AS DOUBLE)")
    return f"CASE WHEN {expr} RLIKE {literal(_DECIMAL)} THEN {parsed} END"


def parse_integer(expr: str, type_name: str = "bigint") -> str:
    """Parse a string as an integer; null if invalid or out of range for the type."""
    return f"CASE WHEN {expr} RLIKE {literal(_INTEGER)} THEN try_cast({expr} AS {type_name}) END"


def parse_as(
    expr: str, data_type: DataType, tokens: Sequence[str] = MISSING_TOKENS
) -> str:
    """Parse a string as ``data_type``. Missing-value tokens and invalid values become null."""
    if isinstance(data_type, StringType):
        return nullify_missing_tokens(expr, tokens)
    if isinstance(data_type, IntegralType):
        parsed = parse_integer(expr, data_type.simpleString())
    else:
        cast_input = (
            parse_double(expr) if isinstance(data_type, FractionalType) else expr
        )
        parsed = f"try_cast({cast_input} AS {data_type.simpleString()})"
    extra_tokens = [token for token in tokens if token not in MISSING_TOKENS]
    return (
        f"CASE WHEN NOT {is_in(expr, extra_tokens)} THEN {parsed} END"
        if extra_tokens
        else parsed
    )


def shuffle_sort_key(key: str, seed: int) -> str:
    """Build a seeded pseudorandom sort key from 32 bits of MD5, reproducible in any engine."""
    digest = f"md5(concat('{int(seed)}:', CAST({key} AS STRING)))"
    return f"CAST(conv(substr({digest}, 1, 8), 16, 10) AS BIGINT)"
