"""Reports on duplicate input payloads: resends and re-ingested output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    struct,
    unhex,
    when,
    xxhash64,
)

from echopost.functions import documents, timing
from echopost.operators.payloads import payload_fingerprint, stamp, filter_valid_records
from echopost.operators.skew import (
    TIME_BLOCK,
    skew_join,
    filter_duplicate_keys,
    with_running_aggregates,
)
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources.scratch import leaving_only_result, materialize


@leaving_only_result
def duplicate_payloads(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize each duplicate payload, counting the copies that arrived while an equal one was pending.

    ``overlapping`` is counted across the topic and ``overlapping_local`` within each copy's partition.
    """
    raw_fingerprint = documents.fingerprint(col("record_value")).alias("spelling")
    duplicates = _duplicate_payload_records(records, policy, raw_fingerprint)
    totals = duplicates.groupBy("payload").agg(
        count("*").alias("copies"),
        count_distinct("spelling").alias("spellings"),
        count_distinct("partition_no").alias("partition_count"),
        F.min("arrival_ms").alias("first_ms"),
        F.max("arrival_ms").alias("last_ms"),
    )
    report = totals.join(_find_overlaps(duplicates), "payload")
    return report.select(_content_key(), *report.drop("payload").columns)


def _duplicate_payload_records(
    records: DataFrame, policy: Policy, *extra_columns: Column
) -> DataFrame:
    """Return valid records with duplicate payloads, replacing the payload text with its fingerprint."""
    arrivals = materialize(
        filter_valid_records(records, policy).select(
            "record_id",
            "partition_no",
            payload_fingerprint().alias("payload"),
            timing.arrival_ms().alias("arrival_ms"),
            timing.due_ms(policy.wait_ms).alias("due_ms"),
            *extra_columns,
        )
    )
    return filter_duplicate_keys(arrivals, ["payload"], "record_id")


def _content_key() -> Column:
    return lower(F.hex("payload")).alias("content_key")


def _find_overlaps(duplicates: DataFrame) -> DataFrame:
    """Count each payload's overlapping copies in two scopes: topic-wide (null scope) and within a partition."""
    arrival_ms = col("arrival_ms")
    is_topic_scope = col("scope").isNull()
    per_timestamp = (
        duplicates.withColumn(
            "scope", explode(array(lit(None), struct("partition_no")))
        )
        .groupBy("payload", "scope", arrival_ms)
        .agg(count("*").alias("copies"), F.max("due_ms").alias("due_ms"))
    )
    max_due_agg = {"waiting_until_ms": (F.max, col("due_ms"))}
    # Among copies with the same arrival time, only the first can be non-overlapping.
    overlap_count = col("copies") - when(
        arrival_ms <= col("waiting_until_ms"), 0
    ).otherwise(1)
    return (
        with_running_aggregates(
            per_timestamp,
            ["payload", "scope"],
            arrival_ms,
            TIME_BLOCK,
            max_due_agg,
            inclusive=False,
        )
        .groupBy("payload")
        .agg(
            F.sum(when(is_topic_scope, overlap_count)).alias("overlapping"),
            F.sum(when(~is_topic_scope, overlap_count)).alias("overlapping_local"),
        )
    )


@leaving_only_result
def timer_faults(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Find the faults duplicates cause in a service with one timer per record but one store entry per payload.

    In such a service, equal payloads in a partition share an entry, which the first timer sends and deletes.
    A later timer is ``orphaned`` if the entry is missing, and ``premature`` if it instead sends an entry
    stored by a newer record. Returns one row per faulty timer.
    """
    entry_keys = ["partition_no", "payload"]
    at_ms = col("at_ms")
    due_ms = col("due_ms")
    timers = _duplicate_payload_records(records, policy)
    events = (
        timers.withColumn("at_ms", explode(array("arrival_ms", due_ms)))
        .groupBy(*entry_keys, at_ms)
        .agg(
            bool_or(at_ms < due_ms).alias("stores"),
            F.min(when(at_ms == due_ms, col("record_id"))).alias("first_timer"),
        )
    )
    preceding_aggs = {
        "stored_ms": (F.max, when(col("stores"), at_ms)),
        "sent_ms": (F.max, when(col("first_timer").isNotNull(), at_ms)),
    }
    entry_states = with_running_aggregates(
        events, entry_keys, at_ms, TIME_BLOCK, preceding_aggs, inclusive=False
    ).withColumnRenamed("at_ms", "due_ms")
    # Within a millisecond, records are stored first, then timers fire in record id order.
    is_deleted = ~col("stores") & (col("stored_ms") <= col("sent_ms"))
    fault = when(is_deleted | (col("record_id") != col("first_timer")), "orphaned")
    fault = fault.when(col("arrival_ms") <= col("sent_ms"), "premature")
    return (
        skew_join(timers, entry_states, [*entry_keys, "due_ms"], "record_id", "inner")
        .select(
            "record_id", "partition_no", _content_key(), due_ms, fault.alias("fault")
        )
        .where(col("fault").isNotNull())
    )


@leaving_only_result
def looped_back_records(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find records that match the stamped form of an earlier unstamped record, each with its latest source."""
    arrival_ms = col("arrival_ms")
    already_stamped = col("came_stamped")
    arrivals = materialize(
        stamp(records, policy)
        .where(col("reject_reason").isNull())
        .withColumn("stamped_key", documents.content_key(col("value")))
        .select(
            "record_id",
            timing.arrival_ms().alias("arrival_ms"),
            unhex("stamped_key").alias("payload"),
            (col("stamped_key") == col("content_key")).alias("came_stamped"),
        )
    )
    candidates = arrivals.where(already_stamped)
    per_timestamp = (
        skew_join(
            arrivals,
            materialize(candidates.select("payload").distinct()),
            ["payload"],
            "record_id",
            "left_semi",
        )
        .groupBy("payload", arrival_ms)
        .agg(F.max(when(~already_stamped, col("record_id"))).alias("source_id"))
    )
    latest_source_agg = {
        "source": (
            F.max,
            when(col("source_id").isNotNull(), struct(arrival_ms, "source_id")),
        )
    }
    sources = with_running_aggregates(
        per_timestamp,
        ["payload"],
        arrival_ms,
        TIME_BLOCK,
        latest_source_agg,
        inclusive=False,
    )
    return (
        skew_join(
            candidates,
            sources.where(col("source").isNotNull()),
            ["payload", "arrival_ms"],
            "record_id",
            "inner",
        )
        .withColumn("gap_ms", arrival_ms - col("source.arrival_ms"))
        .select(
            "record_id", col("source.source_id").alias("source_record_id"), "gap_ms"
        )
    )


def approx_distinct_payloads(
    records: DataFrame, policy: Policy = DEFAULT_POLICY, precision: int = 14
) -> DataFrame:
    """Estimate distinct payload counts per arrival hour and cumulatively, using HyperLogLog sketches.

    A sketch has 2 ** ``precision`` registers; the default gives a standard error of 0.8%.
    """
    hourly_sketches = (
        filter_valid_records(records, policy)
        .select(
            timing.floor_to(timing.arrival_ms(), timing.HOUR_MS).alias("hour_ms"),
            xxhash64(documents.to_canonical_json(col("document"))).alias("payload"),
        )
        .groupBy("hour_ms")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("payload", precision).alias("sketch"),
        )
    )
    cumulative_agg = {"so_far": (hll_union_agg, col("sketch"))}
    return with_running_aggregates(
        materialize(hourly_sketches),
        [],
        col("hour_ms"),
        7 * timing.DAY_MS,
        cumulative_agg,
    ).select(
        "hour_ms",
        "records",
        hll_sketch_estimate("sketch").alias("payloads"),
        hll_sketch_estimate("so_far").alias("payloads_so_far"),
    )
