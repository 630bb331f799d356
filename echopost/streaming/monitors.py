"""Streaming queries that monitor the service's input and output."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    session_window,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from echopost.functions import envelope, timing
from echopost.operators.payloads import (
    filter_json_objects,
    payload_fingerprint,
    payload_key,
    filter_valid_records,
    with_reject_reason,
)
from echopost.operators.skew import TIME_BLOCK, skew_join, with_running_aggregates
from echopost.policy import DEFAULT_POLICY, Policy, to_interval_string, millis
from echopost.sources.files import ROUTE_COLUMN
from echopost.sources.tables import CARRIED, CarriedTable, MergedTable
from echopost.sources.topics import OUTPUT, Folder
from echopost.streaming.carry import StatefulOperator, start_stateful_query
from echopost.streaming.feeds import Feed
from echopost.streaming.launch import (
    TRIGGER_AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_append_query,
    start_foreach_batch_query,
    start_merge_query,
)

REJECT_ALERT_SCHEMA = (
    "producer string, window_ms bigint, records bigint, rejected bigint"
)
BURST_SCHEMA = "content_key string, start_ms bigint, end_ms bigint, records bigint"
MISSING_COPY_SCHEMA = "sent_id bigint, key_text string, deadline_ms bigint"
HEAVY_PAYLOAD_SCHEMA = "content_key string, copies bigint, total bigint"

_LAG_TOTALS_SCHEMA = (
    "partition_no bigint, minute_ms bigint, records bigint, overdue bigint, future_dated bigint, "
    "remaining_ms decimal(38,0), max_lag_ms bigint"
)
_TRACKED_COPY_SCHEMA = f"{MISSING_COPY_SCHEMA}, payload binary, at_ms bigint"


def start_lag_monitor(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    pace: TriggerConfig = TRIGGER_AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of lag metrics per partition and arrival minute; see :func:`read_lag_metrics`.

    The table stores partial aggregates that any later batch can update, so late records are always counted.
    """
    lag = timing.lag_ms()
    record_metrics = records.select(
        "partition_no",
        timing.floor_to(timing.arrival_ms(), timing.MINUTE_MS).alias("minute_ms"),
        lit(1).alias("records"),
        (lag > policy.wait_ms).cast("int").alias("overdue"),
        (lag < 0).cast("int").alias("future_dated"),
        (timing.due_ms(policy.wait_ms) - timing.arrival_ms())
        .cast("decimal(38,0)")
        .alias("remaining_ms"),
        lag.alias("max_lag_ms"),
    )
    return start_merge_query(
        record_metrics,
        _get_lag_table(records.sparkSession, table_path),
        checkpoint,
        pace,
    )


def read_lag_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """Return total, overdue and future-dated counts, max lag and mean remaining delay per partition and minute."""
    mean_remaining_ms = col("remaining_ms").cast("double") / col("records")
    return (
        _get_lag_table(spark, table_path)
        .read()
        .withColumn("mean_remaining_ms", mean_remaining_ms)
        .drop("remaining_ms")
    )


def _get_lag_table(spark: SparkSession, path: str) -> MergedTable:
    def aggregate_metrics(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("records", "overdue", "future_dated", "remaining_ms")
        )
        return df.groupBy("partition_no", "minute_ms").agg(
            *sums, F.max("max_lag_ms").alias("max_lag_ms")
        )

    return MergedTable(spark, path, _LAG_TOTALS_SCHEMA, aggregate_metrics)


def start_reject_alerts(
    feed: Feed,
    alerts: Folder,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    window: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    min_rejected: int = 2,
    min_percent: int = 20,
) -> StreamingQuery:
    """Emit one alert per producer and sliding window whose reject count and rate both reach their thresholds."""
    feed = feed.continuing(checkpoint)
    validation_results = with_reject_reason(feed.records, policy).select(
        envelope.producer().alias("producer"), "reject_reason", "arrival_ts"
    )
    record_count = col("records")
    reject_count = col("rejected")
    watermark_shift = timedelta(milliseconds=timing.WATERMARK_SHIFT_MS)
    alerts_df = (
        feed.watermarked(validation_results)
        .groupBy(
            "producer",
            F.window(
                "event_ts",
                to_interval_string(window),
                to_interval_string(slide),
                to_interval_string(watermark_shift % slide),
            ),
        )
        .agg(
            count("arrival_ts").alias("records"),
            count("reject_reason").alias("rejected"),
        )
        .where(
            (reject_count >= max(min_rejected, 1))
            & (reject_count * 100 >= record_count * min_percent)
        )
        .select(
            "producer",
            (unix_millis("window.start") - millis(watermark_shift)).alias("window_ms"),
            record_count,
            reject_count,
        )
    )
    return start_append_query(alerts_df, alerts, checkpoint, feed.pace)


def start_burst_watch(
    feed: Feed,
    bursts: Folder,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    gap: timedelta = timedelta(minutes=1),
    min_records: int = 3,
) -> StreamingQuery:
    """Detect retry storms: session windows of one payload with at most ``gap`` between consecutive arrivals."""
    feed = feed.continuing(checkpoint)
    arrivals = filter_valid_records(feed.records, policy).select(
        payload_key().alias("content_key"), "arrival_ts"
    )
    arrival_ms = timing.arrival_ms()
    bursts_df = (
        feed.watermarked(arrivals)
        .groupBy("content_key", session_window("event_ts", to_interval_string(gap)))
        .agg(
            F.min(arrival_ms).alias("start_ms"),
            F.max(arrival_ms).alias("end_ms"),
            count(arrival_ms).alias("records"),
        )
        .where(col("records") >= max(min_records, 1))
        .drop("session_window")
    )
    return start_append_query(bursts_df, bursts, checkpoint, feed.pace)


def start_missing_copy_alerts(
    feed: Feed,
    alerts: Folder,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    tolerance: timedelta = timedelta(seconds=10),
    key_pattern: str = envelope.DECIMAL_KEY,
) -> StreamingQuery:
    """Monitor an output stream and emit one alert per first copy whose second copy misses its deadline.

    A second copy with the same payload matches if it arrives between ``tolerance`` before the first copy
    and ``tolerance`` after its own due time. Matching is not one-to-one: each first copy is checked only
    against the next second copy of its payload, so frequent payloads cost no more than rare ones.
    """
    tolerance_ms = millis(tolerance)
    is_first = ~envelope.is_second_copy(key_pattern)
    deadline = (
        greatest(timing.record_ms() + policy.wait_ms, timing.arrival_ms())
        + tolerance_ms
    )
    copies = filter_json_objects(feed.records).select(
        "clock_ms",
        "sent_id",
        when(is_first, envelope.key_text()).alias("key_text"),
        when(is_first, deadline).alias("deadline_ms"),
        payload_fingerprint().alias("payload"),
        (timing.arrival_ms() - when(is_first, tolerance_ms).otherwise(0)).alias(
            "at_ms"
        ),
    )

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame, clock_ms: int
    ) -> DataFrame:
        at_ms = col("at_ms")
        deadline_ms = col("deadline_ms")
        is_second = deadline_ms.isNull()
        tracked_copies = state_df.unionByName(batch_df.select(state_df.columns))
        payload_times = tracked_copies.groupBy("payload", at_ms).agg(
            bool_or(is_second).alias("has_second")
        )
        next_second_agg = {"answer_ms": (F.min, when(col("has_second"), at_ms))}
        next_second_times = with_running_aggregates(
            payload_times, ["payload"], -at_ms, TIME_BLOCK, next_second_agg
        ).drop("has_second")
        route = (
            when(is_second, when(at_ms + tolerance_ms >= clock_ms, CARRIED))
            .when(col("answer_ms") <= deadline_ms, None)
            .when(deadline_ms < clock_ms, OUTPUT)
            .otherwise(CARRIED)
        )
        return (
            skew_join(
                tracked_copies, next_second_times, ["payload", "at_ms"], "sent_id"
            )
            .withColumn(ROUTE_COLUMN, route)
            .where(col(ROUTE_COLUMN).isNotNull())
            .drop("answer_ms")
        )

    expiry_ms = coalesce("deadline_ms", col("at_ms") + tolerance_ms) + 1
    return start_stateful_query(
        feed,
        copies,
        StatefulOperator(process_batch, _TRACKED_COPY_SCHEMA, "payload", expiry_ms),
        {OUTPUT: alerts},
        checkpoint,
    )


def start_heavy_payload_monitor(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    min_support: float = 0.005,
    pace: TriggerConfig = TRIGGER_AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of the most frequent payloads (heavy hitters); see :func:`read_heavy_payloads`.

    Every payload whose fraction of valid records reaches ``min_support`` is included, and none below half of it.
    The state is a single frequent-items sketch with a frequency error below ``min_support / 10``.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(40 / min_support)
    top_k = call_function(
        "approx_top_k", col("content_key"), lit(k), lit(max_items_tracked)
    )
    heavy_hitters = (
        filter_valid_records(records, policy)
        .select(payload_key().alias("content_key"))
        .agg(top_k.alias("top"), count("*").alias("total"))
        .select(
            inline("top").alias("content_key", "copies"),
            "total",
            lit(CARRIED).alias(ROUTE_COLUMN),
        )
        .where(col("copies") >= col("total") * (0.75 * min_support))
    )
    snapshot_table = CarriedTable(table_path, HEAVY_PAYLOAD_SCHEMA)

    def overwrite_snapshot(batch: MicroBatch) -> None:
        batch.claim(table_path)
        snapshot_table.commit(batch.rows, {}, batch.job, batch.number)

    return start_foreach_batch_query(
        heavy_hitters, overwrite_snapshot, checkpoint, pace, mode="complete"
    )


def read_heavy_payloads(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the current heavy-hitter payloads with their estimated ``copies`` and the exact ``total``."""
    return CarriedTable(table_path, HEAVY_PAYLOAD_SCHEMA).read(spark)
