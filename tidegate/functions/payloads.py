"""Parse untrusted JSON, base64 and URL-encoded form data without raising errors.

JSON is stored as variants, which preserve distinctions that a typed schema would lose: ``0`` vs.
``"0"``, a missing key (SQL null) vs. a JSON null, and an object vs. an array containing it.
"""

from tidegate.functions.literals import text, string_list_literal
from tidegate.functions.numbers import parse_bigint

# String representations of the falsy JSON values, other than null and the empty string.
_FALSY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")
_WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

_LONG_INTEGER_PATTERN = r"(?<![\w.+-])-?[1-9]\d{38,}+(?=\s*[,}\]])"
_NEXT_LONG_INTEGER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_INTEGER_PATTERN})[^"])*+)({_LONG_INTEGER_PATTERN})'


def quote_long_integers(json: str) -> str:
    """Quote integers of more than 38 digits in a JSON string, since a variant would round them."""
    quoted = f"regexp_replace({json}, r'{_NEXT_LONG_INTEGER_PATTERN}', '$1\"$2\"')"
    return f"IF({json} RLIKE '[0-9]{{39}}', {quoted}, {json})"


def object_schema(*names: str) -> str:
    """Return a struct schema that reads the named fields of a JSON object as variants."""
    return f"struct<{', '.join(f'{name}: variant' for name in names)}>"


def extract_fields(value: str, *names: str) -> str:
    """Extract the named fields of a JSON object as a struct of variants; null for non-objects."""
    return f"try_cast({value} AS {object_schema(*names)})"


def as_text(value: str) -> str:
    """Cast a JSON value to a string. Strings are unchanged and JSON null becomes SQL null."""
    return f"try_cast({value} AS string)"


def is_string(value: str) -> str:
    """Check whether the value is a JSON string."""
    return f"(schema_of_variant({value}) = 'STRING')"


def is_truthy(value: str) -> str:
    """Check whether a value is present and is not null, false, 0, ``""``, ``[]`` or ``{}``.

    The string ``"0"`` is truthy. The result is never null.
    """
    return f"coalesce({_is_truthy(as_text(value), value)}, false)"


def _is_truthy(value_str: str, value: str) -> str:
    looks_falsy = f"{value_str} IN {string_list_literal(_FALSY_VALUES)}"
    return f"{value_str} <> '' AND (NOT {looks_falsy} OR {is_string(value)})"


def first_truthy(*values: str) -> str:
    """Return the first truthy JSON value, or null if there is none."""
    branches = " ".join(f"WHEN {is_truthy(value)} THEN {value}" for value in values)
    return f"CASE {branches} END"


def extract_string_fields(value: str, *names: str) -> str:
    """Like ``extract_fields``, but with string fields, which are much cheaper than variants."""
    return (
        f"try_cast({value} AS struct<{', '.join(f'{name}: string' for name in names)}>)"
    )


def first_truthy_field(value: str, string_fields: str, *names: str) -> str:
    """Return an object's first truthy field as a string.

    ``string_fields`` is the result of ``extract_string_fields`` for the same object.
    """
    branches = []
    for name in names:
        condition = _is_truthy(
            f"{string_fields}.{name}", f"variant_get({value}, '$.{name}')"
        )
        branches.append(f"WHEN {condition} THEN {string_fields}.{name}")
    return f"CASE {' '.join(branches)} END"


def as_integer(value: str) -> str:
    """Convert a JSON integer or digit string to a bigint without precision loss, or return null."""
    integer = parse_bigint(as_text(value))
    return f"CASE WHEN schema_of_variant({value}) IN ('BIGINT', 'STRING') THEN {integer} END"


def decode_base64(value: str, *, repair: bool = False) -> str:
    """Decode base64 to a UTF-8 string, or return null. ``repair`` drops invalid UTF-8 instead."""
    is_padded = rf"(length({value}) - regexp_count({value}, r'\s')) % 4 = 0"
    # A failed decode incurs the cost of an exception, so skip JSON, the usual non-base64 input.
    candidate = (
        f"CASE WHEN NOT startswith({value}, '{{') AND {is_padded} THEN {value} END"
    )
    decoded = f"CAST(try_to_binary({candidate}, 'base64') AS string)"
    validated = f"try_validate_utf8({decoded})"
    if repair:
        repaired = f"replace(make_valid_utf8({decoded}), '\N{REPLACEMENT CHARACTER}')"
        return f"coalesce({validated}, {repaired})"
    return validated


def parse_form_entries(body: str) -> str:
    """Parse a URL-encoded form into ordered ``(name, value)`` entries, skipping empty values.

    A percent sign that does not start an escape sequence is treated as a literal.
    """
    escaped = f"regexp_replace({body}, '%(?![0-9a-fA-F]{{2}})', '%25')"
    pairs = f"transform(split({escaped}, '&'), entry -> split(entry, '=', 2))"
    return f"""transform(
        filter({pairs}, pair -> get(pair, 1) <> ''),
        pair -> named_struct('name', try_url_decode(pair[0]), 'value', try_url_decode(pair[1])))"""


def get_form_value(entries: str, name: str) -> str:
    """Return the first value of a form field, or null if it is missing."""
    return f"get(filter({entries}, entry -> entry.name = '{name}'), 0).value"


def strip_whitespace(value: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({value}, {text(_WHITESPACE)})"


def serialize_json(value: str) -> str:
    """Serialize a struct to JSON, keeping nulls and writing UTC timestamps to the microsecond."""
    options = """map('ignoreNullFields', 'false', 'timeZone', 'UTC',
        'timestampFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSXXX')"""
    return f"to_json({value}, {options})"
