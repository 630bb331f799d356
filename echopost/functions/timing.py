"""Re-delivery timing expressions in epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, pmod, unix_millis

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Sentinel that is later than any real release time but still a valid Spark timestamp.
END_OF_TIME_MS = 9_000_000_000_000_000

# Spark's watermark starts at the epoch. Watermarked times are shifted by this offset so none falls behind that initial value.
WATERMARK_SHIFT_MS = 1_000_000 * DAY_MS

_MAX_INT64_MS = 2**63 - 1


def record_ms() -> Column:
    """Return the record's event time, according to the producer's clock."""
    return unix_millis("record_ts")


def arrival_ms() -> Column:
    """Return the record's arrival time, according to the consumer's clock."""
    return unix_millis("arrival_ts")


def lag_ms() -> Column:
    """Return the lag from event time to arrival, which is negative for a future-dated record."""
    return arrival_ms() - record_ms()


def release_ms(
    event_time_ms: Column, scheduled_ms: Column, delay_ms: Column | int
) -> Column:
    """Compute when a delayed copy is due.

    The delay is measured from event time, so lag shortens the remaining wait and a future timestamp extends
    it. A record whose delay has already elapsed is not dropped; it is released 1 ms after it is scheduled.
    """
    return greatest(event_time_ms + delay_ms, scheduled_ms + 1)


def release_fits_int64(event_time_ms: Column, delay_ms: Column | int) -> Column:
    """Check that the release time does not overflow int64. Timestamps are safe, but a stored event time can be any integer."""
    return event_time_ms <= _MAX_INT64_MS - greatest(lit(delay_ms), lit(0))


def due_ms(delay_ms: Column | int) -> Column:
    """Compute the release time of a record scheduled on arrival."""
    return release_ms(record_ms(), arrival_ms(), delay_ms)


def whole_seconds(duration_ms: Column) -> Column:
    """Convert milliseconds to seconds, truncating toward zero."""
    return call_function("div", duration_ms, lit(SECOND_MS))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down (toward negative infinity) to a multiple of ``step``."""
    return value - pmod(value, lit(step))
