"""Helpers for safely embedding identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

Scalar = str | bool | int | float | None

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:#<>/()+-]*")


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format ``value`` as a SQL literal.

    Strings with special characters are hex-encoded, so values derived from data are not affected
    by the parser's escape rules or by ``${...}`` variable substitution.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"({value})" if value < 0 else str(value)
    if isinstance(value, float):
        expr = f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
        return f"({expr})" if expr.startswith("-") else expr
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def map_values(value: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """Look up ``value`` in a small literal map. Evaluates to null if the key is absent."""
    key_array, value_array = (
        array_of(map(literal, part)) for part in (mapping, mapping.values())
    )
    return f"try_element_at(map_from_arrays({key_array}, {value_array}), {value})"


def array_of(values: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(values)})"


def struct_of(names: Iterable[str]) -> str:
    """Build a struct from the named columns."""
    return f"struct({', '.join(map(quote, names))})"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"struct({', '.join(f'{value} AS {quote(name)}' for name, value in fields.items())})"
