"""Reports on a service's store changelogs: hold times, release latency and key collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    min_by,
    struct,
    unix_millis,
    when,
)

from echopost.functions import documents, timing
from echopost.operators.changelog import (
    ENTRY_KEY,
    with_previous_change,
    with_schedule_fields,
)
from echopost.operators.payloads import payload_fingerprint, with_document
from echopost.operators.schedule import with_hold_time
from echopost.operators.skew import (
    ID_BLOCK,
    value_distribution,
    percentile,
    with_running_aggregates,
)
from echopost.sources.scratch import materialize


def entry_hold_times(schedule_changes: DataFrame) -> DataFrame:
    """Return one row per entry lifecycle: consecutive puts and, if released, the delete that ended them."""
    change_id = col("change_id")
    is_delete = col("store_value").isNull()
    changes = schedule_changes.withColumn("changed_ms", unix_millis("change_ts"))
    next_delete = {"end": (F.min, when(is_delete, struct(change_id, "changed_ms")))}
    lifecycles = (
        with_running_aggregates(changes, ENTRY_KEY, -change_id, ID_BLOCK, next_delete)
        .where(~is_delete)
        .groupBy(*ENTRY_KEY, "end")
        .agg(
            F.min(change_id).alias("first_change_id"),
            min_by("changed_ms", change_id).alias("opened_ms"),
            count("*").alias("schedulings"),
            max_by("store_value", change_id).alias("store_value"),
        )
        .withColumn("released_ms", col("end.changed_ms"))
    )
    return with_hold_time(with_schedule_fields(lifecycles), "released_ms").select(
        "first_change_id",
        *ENTRY_KEY,
        "opened_ms",
        "schedulings",
        "scheduled_ms",
        "released_ms",
        "hold_s",
    )


def release_punctuality(
    schedule_changes: DataFrame, tolerance_ms: int = timing.SECOND_MS
) -> DataFrame:
    """Summarize release lateness per partition and hour, relative to the last scheduled due time.

    A release is a delete directly after a parseable put. It is late if its lateness exceeds ``tolerance_ms``.
    """
    record_ms = col("record_ms")
    scheduled_ms = col("scheduled_ms")
    wait_ms = col("wait_ms")
    is_parseable = (
        record_ms.isNotNull() & scheduled_ms.isNotNull() & wait_ms.isNotNull()
    )
    changes = with_schedule_fields(schedule_changes).select(
        *ENTRY_KEY,
        "change_id",
        when(is_parseable, timing.release_ms(record_ms, scheduled_ms, wait_ms)).alias(
            "due_ms"
        ),
        when(col("store_value").isNull(), unix_millis("change_ts")).alias(
            "released_ms"
        ),
    )
    lateness_ms = col("released_ms") - col("previous.due_ms")
    releases = (
        with_previous_change(materialize(changes), "due_ms")
        .where(lateness_ms.isNotNull())
        .withColumn("hour_ms", timing.floor_to(col("released_ms"), timing.HOUR_MS))
    )
    group_cols = ["partition_no", "hour_ms"]
    value = col("value")
    return (
        value_distribution(releases, group_cols, lateness_ms)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("releases"),
            F.sum(when(value < 0, col("count")).otherwise(0)).alias("early"),
            F.sum(when(value > tolerance_ms, col("count")).otherwise(0)).alias("late"),
            percentile(50).alias("p50_ms"),
            percentile(99).alias("p99_ms"),
            F.max(value).alias("max_ms"),
        )
    )


def store_key_collisions(payload_changes: DataFrame) -> DataFrame:
    """Find store keys shared by distinct payloads, and count how often one overwrote another still pending."""
    is_json_object = documents.is_object(col("document"))
    changes = with_document(payload_changes, "store_value").select(
        *ENTRY_KEY,
        "change_id",
        when(is_json_object, payload_fingerprint()).alias("payload"),
    )
    overwritten_change_id = when(
        col("previous.payload") != col("payload"), col("previous.change_id")
    )
    return (
        with_previous_change(materialize(changes), "payload")
        .where(col("payload").isNotNull())
        .groupBy("store_key")
        .agg(
            count_distinct("payload").alias("payloads"),
            count("*").alias("puts"),
            count_distinct("partition_no").alias("partition_count"),
            count(overwritten_change_id).alias("overwrites"),
            F.min(overwritten_change_id).alias("first_lost_change_id"),
        )
        .where(col("payloads") > 1)
    )
