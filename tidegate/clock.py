"""Duration constants and epoch conversions. Business timestamps are epoch milliseconds."""

from datetime import UTC, datetime, timedelta

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert to epoch microseconds. Reject naive datetimes, which depend on the host time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"the clock needs a time zone, got {dt.isoformat()}")
    return (dt - _EPOCH) // timedelta(microseconds=1)


def epoch_ms(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return epoch_micros(dt) // 1000
