"""Capacity reports: backlog over time, at peak, per key and for alternative wait durations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from echopost.functions import envelope, timing
from echopost.operators.payloads import filter_valid_records
from echopost.operators.skew import skew_join, with_running_aggregates
from echopost.policy import DEFAULT_POLICY, Policy, millis
from echopost.sources.scratch import leaving_only_result, materialize

CANDIDATE_WAITS = (
    timedelta(seconds=10),
    timedelta(seconds=30),
    timedelta(minutes=1),
    timedelta(minutes=2),
    timedelta(hours=1),
    timedelta(days=1),
)

_SLOT_MS = 5 * timing.SECOND_MS


def backlog_timeline(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the arrivals, releases and end-of-minute backlog for each minute with activity."""
    change = col("change")
    per_minute = (
        filter_valid_records(records, policy)
        .select(length("record_value").alias("size"), _backlog_deltas(policy.wait_ms))
        .groupBy(timing.floor_to(col("at_ms"), timing.MINUTE_MS).alias("minute_ms"))
        .agg(
            count_if(change > 0).alias("arrived"),
            count_if(change < 0).alias("released"),
            F.sum(change * col("size")).alias("net_bytes"),
        )
    )
    backlog_aggs = {
        "pending": (F.sum, col("arrived") - col("released")),
        "pending_bytes": (F.sum, col("net_bytes")),
    }
    return with_running_aggregates(
        materialize(per_minute), [], col("minute_ms"), timing.DAY_MS, backlog_aggs
    ).drop("net_bytes")


@leaving_only_result
def peak_backlog(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each partition's peak backlog in records and in bytes, for sizing its state store."""
    size = length("record_value").alias("size")
    in_bytes = col("in_bytes")
    valid_records = materialize(
        filter_valid_records(records, policy).select(
            "partition_no", "record_ts", "arrival_ts", size
        )
    )
    deltas = (
        valid_records.withColumn("in_bytes", explode(lit([False, True])))
        .select("*", _backlog_deltas(policy.wait_ms))
        .withColumn("change", col("change") * when(in_bytes, col("size")).otherwise(1))
    )
    peaks = (
        _find_peaks(deltas, ["partition_no", "in_bytes"])
        .groupBy("partition_no")
        .agg(
            F.max(when(~in_bytes, col("peak"))).alias("peak_pending"),
            F.max(when(~in_bytes, col("peak_ms"))).alias("peak_ms"),
            F.max(when(in_bytes, col("peak"))).alias("peak_bytes"),
        )
    )
    return (
        valid_records.groupBy("partition_no")
        .agg(count("*").alias("records"))
        .join(peaks, "partition_no")
    )


@leaving_only_result
def compare_waits(
    records: DataFrame,
    waits: Sequence[timedelta] = CANDIDATE_WAITS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the overdue count, mean hold time and peak backlog per candidate wait. Payloads are parsed once."""
    waits_ms = [
        lit(wait_ms).cast("bigint") for wait_ms in sorted(set(map(millis, waits)))
    ]
    valid_records = materialize(
        filter_valid_records(records, policy).select("record_ts", "arrival_ts")
    )

    def summarize_wait(wait_ms: Column) -> Column:
        return struct(
            wait_ms.alias("wait_ms"),
            count("*").alias("records"),
            count_if(timing.lag_ms() > wait_ms).alias("overdue"),
            avg(timing.due_ms(wait_ms) - timing.arrival_ms()).alias("mean_hold_ms"),
        )

    summaries = valid_records.agg(
        array(*map(summarize_wait, waits_ms)).alias("waits")
    ).select(inline("waits"))
    records_per_wait = valid_records.withColumn("wait_ms", explode(array(*waits_ms)))
    peaks = _find_peaks(
        records_per_wait.select("wait_ms", _backlog_deltas(col("wait_ms"))), ["wait_ms"]
    )
    return summaries.join(peaks, "wait_ms", "left").select(
        *summaries.columns, coalesce("peak", lit(0)).alias("peak_pending")
    )


def output_rates(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return hourly output counts and the peak per-second rate, for sizing the output and its consumers.

    A first copy is emitted when its record arrives. Ties for the peak resolve to the earliest second.
    """
    second_ms = col("second_ms")
    copies = col("copies")
    return (
        filter_valid_records(records, policy)
        .select(_backlog_deltas(policy.wait_ms))
        .groupBy(timing.floor_to(col("at_ms"), timing.SECOND_MS).alias("second_ms"))
        .agg(
            count("*").alias("copies"),
            count_if(col("change") < 0).alias("second_copies"),
        )
        .groupBy(timing.floor_to(second_ms, timing.HOUR_MS).alias("hour_ms"))
        .agg(
            F.sum(copies).alias("copies"),
            F.sum("second_copies").alias("second_copies"),
            F.max(copies).alias("peak_per_second"),
            max_by(second_ms, array(copies, -second_ms)).alias("peak_ms"),
        )
    )


def hot_keys(
    records: DataFrame, top_n: int = 20, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top keys by valid record count, with their share of records, bytes and total hold time."""
    key_stats = materialize(
        filter_valid_records(records, policy)
        .groupBy("record_key")
        .agg(
            count("*").alias("records"),
            F.sum(length("record_value")).alias("value_bytes"),
            F.sum(timing.due_ms(policy.wait_ms) - timing.arrival_ms()).alias("held_ms"),
        )
    )
    sort_order = (col("records").desc(), col("record_key"))
    top_keys = (
        key_stats.where(col("record_key").isNotNull()).orderBy(*sort_order).limit(top_n)
    )
    return top_keys.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        envelope.key_text().alias("key_text"),
        "records",
        (col("records") / key_stats.agg(F.sum("records")).scalar()).alias("share"),
        "value_bytes",
        "held_ms",
    )


def _backlog_deltas(wait_ms: Column | int) -> Column:
    """Explode each record into two (``at_ms``, ``change``) rows: +1 at arrival and -1 at release."""
    return inline(
        array(
            struct(timing.arrival_ms().alias("at_ms"), lit(1).alias("change")),
            struct(timing.due_ms(wait_ms).alias("at_ms"), lit(-1).alias("change")),
        )
    )


def _find_peaks(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's exact maximum running total (``peak``) and when it is first reached (``peak_ms``).

    The first pass aggregates deltas into slots of a few seconds. A slot is then scanned per millisecond
    only if its starting total plus its positive deltas reaches the highest starting total of any slot.
    """
    slot_keys = [*keys, "slot_ms"]
    level_before = col("level_before")
    slotted_deltas = deltas.withColumn(
        "slot_ms", timing.floor_to(col("at_ms"), _SLOT_MS)
    )
    key_window = Window.partitionBy(*keys)
    candidate_slots = materialize(
        slotted_deltas.groupBy(*slot_keys)
        .agg(
            F.sum("change").alias("net"),
            F.sum(when(col("change") > 0, col("change"))).alias("rises"),
        )
        .withColumn(
            "level_before",
            F.sum("net").over(key_window.orderBy("slot_ms")) - col("net"),
        )
        .withColumn("highest_seen", F.max(level_before).over(key_window))
        .where(level_before + col("rises") >= col("highest_seen"))
        .select(*slot_keys, level_before)
    )
    return (
        skew_join(slotted_deltas, candidate_slots, slot_keys, "at_ms", "inner")
        .groupBy(*slot_keys, level_before, "at_ms")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "level",
            level_before
            + F.sum("change").over(Window.partitionBy(*slot_keys).orderBy("at_ms")),
        )
        .groupBy(*keys)
        .agg(
            F.max("level").alias("peak"),
            max_by("at_ms", array("level", -col("at_ms"))).alias("peak_ms"),
        )
    )
