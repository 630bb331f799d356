"""Compute release times for second copies and determine which are pending."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_millis,
    try_subtract,
    when,
)

from echopost.functions import timing
from echopost.operators.payloads import stamp
from echopost.policy import DEFAULT_POLICY, Policy


def with_release_time(
    records: DataFrame, policy: Policy = DEFAULT_POLICY, started_ms: int | None = None
) -> DataFrame:
    """Add ``record_ms``, ``wait_ms`` (the full configured delay), ``scheduled_ms`` and ``release_ms``.

    A record is scheduled on arrival, or at ``started_ms`` if it arrived while the service was down.
    """
    scheduled_ms = (
        timing.arrival_ms()
        if started_ms is None
        else greatest(timing.arrival_ms(), lit(started_ms))
    )
    return records.withColumns(
        {
            "record_ms": timing.record_ms(),
            "wait_ms": lit(policy.wait_ms).cast("bigint"),
            "scheduled_ms": scheduled_ms,
            "release_ms": timing.release_ms(
                timing.record_ms(), scheduled_ms, policy.wait_ms
            ),
        }
    )


def with_arrival_lag(scheduled: DataFrame) -> DataFrame:
    """Add lag metrics as of scheduling time: ``lag_ms``, ``overdue`` and ``remaining_ms``.

    ``reported_lag_s`` is the elapsed part of the delay in whole seconds, capped just below the full
    delay for every overdue record.
    """
    remaining_ms = col("release_ms") - col("scheduled_ms")
    return scheduled.withColumns(
        {
            "lag_ms": try_subtract("scheduled_ms", "record_ms"),
            "overdue": col("record_ms") < col("scheduled_ms") - col("wait_ms"),
            "remaining_ms": remaining_ms,
            "reported_lag_s": timing.whole_seconds(col("wait_ms") - remaining_ms),
        }
    )


def with_hold_time(scheduled: DataFrame, release_col: str = "release_ms") -> DataFrame:
    """Add ``hold_s``, the whole seconds between the latest scheduling time and the release."""
    return scheduled.withColumn(
        "hold_s", timing.whole_seconds(col(release_col) - col("scheduled_ms"))
    )


def prepare(
    records: DataFrame, policy: Policy = DEFAULT_POLICY, started_ms: int | None = None
) -> DataFrame:
    """Schedule, validate, key and stamp records, adding all columns needed to build both copies."""
    return stamp(with_release_time(records, policy, started_ms), policy)


def drop_raw_bytes(prepared: DataFrame) -> DataFrame:
    """Null out ``record_value`` for valid records to save storage; only rejects still need their raw bytes."""
    return prepared.withColumn(
        "record_value", when(col("reject_reason").isNotNull(), col("record_value"))
    )


def to_pending(prepared: DataFrame) -> DataFrame:
    """Convert valid prepared records to pending second copies, dropping columns only the first copy needs."""
    valid_records = prepared.where(col("reject_reason").isNull())
    return valid_records.drop(
        "record_key", "record_value", "record_ts", "headers", "reject_reason"
    )


def pending_at(
    records: DataFrame, as_of_ms: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the second copies of records that had arrived by ``as_of_ms`` and were released after it."""
    # Filter on the stored timestamps so that predicate pushdown skips files and only matching rows are parsed.
    has_arrived = col("arrival_ts") < timestamp_millis(lit(as_of_ms + 1))
    not_due = col("record_ts") >= timestamp_millis(lit(as_of_ms + 1 - policy.wait_ms))
    just_arrived = col("arrival_ts") >= timestamp_millis(lit(as_of_ms))
    return to_pending(
        prepare(records.where(has_arrived & (not_due | just_arrived)), policy)
    )


def resume(
    pending: DataFrame, at_ms: Column | int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reschedule pending copies with the current policy's delay, measured from their latest record's timestamp."""
    scheduled_ms = lit(at_ms).cast("bigint")
    created_ms = coalesce(
        *(name for name in ("last_record_ms", "record_ms") if name in pending.columns)
    )
    return pending.withColumns(
        {
            "wait_ms": lit(policy.wait_ms).cast("bigint"),
            "scheduled_ms": scheduled_ms,
            "release_ms": timing.release_ms(created_ms, scheduled_ms, policy.wait_ms),
        }
    )
