"""Strict parsing of numbers stored as strings.

A plain cast is too permissive for monetary values: it also accepts ``NaN``, ``1d`` and ``0x1p3``.
"""

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({number}) < double('Infinity')"


def parse_double(value: str) -> str:
    """Parse a finite double, or return null. Allows a sign, fraction, exponent and outer spaces."""
    number = f"try_cast({value} AS double)"
    return f"CASE WHEN {value} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite(number)} THEN {number} END"


def parse_bigint(value: str) -> str:
    """Parse digits with an optional sign as a bigint, or return null."""
    return f"CASE WHEN {value} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({value} AS bigint) END"


def signed_log(number: str) -> str:
    """Apply ``sign(x) * ln(1 + |x|)`` to compress heavy tails; 0 for null or non-finite values."""
    value = f"CAST({number} AS double)"
    return f"IF({is_finite(value)}, signum({value}) * log1p(abs({value})), 0D)"
