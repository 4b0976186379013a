"""Render Python values as Spark SQL literals."""

import re
from collections.abc import Iterable
from datetime import datetime

from tidegate.clock import epoch_micros

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,:;/#()\[\]{}+-]*", re.ASCII)


def text(value: str | None) -> str:
    """Return a string literal that is safe for any content, such as an analyst's free text.

    Strings with special characters are hex-encoded to bypass Spark's escape handling and its
    ``${...}`` variable substitution.
    """
    if value is None:
        return "CAST(NULL AS string)"
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode(errors='replace').hex()}' AS string)"


def literal(value: str | bool | int | float | None) -> str:
    """Return the SQL literal for a scalar value. Floats keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return text(value)
    return f"double('{value}')" if isinstance(value, float) else str(value)


def string_list_literal(values: Iterable[str]) -> str:
    """Return a parenthesized list of string literals for an ``IN`` clause."""
    return f"({', '.join(map(text, values))})"


def timestamp_literal(dt: datetime) -> str:
    """Return a timestamp literal that is independent of the session time zone."""
    return f"timestamp_micros({epoch_micros(dt)})"


def record(**fields: object) -> str:
    """Build a named struct from the given SQL expressions."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return f"`{name.replace('`', '``')}`"


def struct_of(names: Iterable[str]) -> str:
    """Build a struct from the named columns."""
    return f"struct({', '.join(map(quoted, names))})"
