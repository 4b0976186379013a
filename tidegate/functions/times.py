"""Epoch millisecond and ISO 8601 helpers. Invalid times yield null instead of failing the job."""

from datetime import datetime

from tidegate.clock import epoch_ms

# Groups: year, month, day, hour, minute, second, fraction and time zone.
_ISO_8601_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def in_window(time_ms: str, as_of: datetime, width_ms: int) -> str:
    """Check whether a time is in the trailing window (start inclusive, end exclusive)."""
    end_ms = epoch_ms(as_of)
    return f"{time_ms} >= {end_ms - width_ms} AND {time_ms} < {end_ms}"


def period_start(time_ms: str, width_ms: int) -> str:
    """Floor a time to the start of its fixed-width period. Also correct for times before 1970."""
    return f"try_subtract({time_ms}, pmod({time_ms}, {width_ms}))"


def millis_to_timestamp(time_ms: str) -> str:
    """Convert epoch milliseconds to a timestamp."""
    return f"timestamp_micros(try_multiply({time_ms}, 1000L))"


def parse_iso_timestamp(value: str) -> str:
    """Parse an ISO 8601 date or date-time, with or without separators, or return null.

    A plain cast would also accept ``2023``, a bare time of day and time zone names. Values without
    a time zone are parsed in the session time zone; use ``lacks_timezone`` to detect them.
    """
    # Spark's cast requires separators, and both minutes and seconds before a time zone.
    extended = (
        f"regexp_replace({value}, r'{_ISO_8601_PATTERN}', '$1-$2-$3T$4:$5:$6.$7$8')"
    )
    padded = f"regexp_replace({extended}, r'(?<=[T:.])(?![0-9])', '00')"
    return f"CASE WHEN {value} RLIKE r'{_ISO_8601_PATTERN}' THEN try_cast({padded} AS timestamp) END"


def lacks_timezone(value: str) -> str:
    """Check whether an ISO 8601 string has no trailing ``Z`` or UTC offset."""
    return f"regexp_extract({value}, r'{_ISO_8601_PATTERN}', 8) = ''"
