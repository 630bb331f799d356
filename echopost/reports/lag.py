"""Arrival lag reports by producer, hour and partition. Payloads are not read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from echopost.functions import envelope, timing
from echopost.operators.skew import (
    ID_BLOCK,
    value_distribution,
    percentile,
    with_running_aggregates,
)
from echopost.policy import DEFAULT_POLICY, Policy


def producer_lag_profile(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute exact lag percentiles per producer, to detect slow producers and clock skew."""
    lag = col("value")
    return (
        value_distribution(
            records.withColumn("producer", envelope.producer()),
            ["producer"],
            timing.lag_ms(),
        )
        .groupBy("producer")
        .agg(
            F.sum("count").alias("records"),
            F.sum(when(lag < 0, col("count")).otherwise(0)).alias("future_dated"),
            F.sum(when(lag > policy.wait_ms, col("count")).otherwise(0)).alias(
                "overdue"
            ),
            F.min(lag).alias("min_lag_ms"),
            *(
                percentile(percent).alias(f"p{percent}_lag_ms")
                for percent in (50, 95, 99)
            ),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def approx_lag_quantiles(records: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate lag quantiles per arrival hour, plus an overall row with a null ``hour_ms``.

    Only quantile summaries are shuffled. ``rank_error`` bounds each estimate's relative rank error.
    """
    percents = (50, 90, 99)
    lag_quantiles = percentile_approx(
        timing.lag_ms(), [percent / 100 for percent in percents], int(1 / rank_error)
    )
    aggs = count("*").alias("records"), lag_quantiles.alias("lags")
    hourly = records.groupBy(
        timing.floor_to(timing.arrival_ms(), timing.HOUR_MS).alias("hour_ms")
    ).agg(*aggs)
    return hourly.unionByName(records.agg(*aggs), allowMissingColumns=True).select(
        "hour_ms",
        "records",
        *(
            col("lags")[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percents)
        ),
    )


def overdue_episodes(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Find each partition's runs of consecutive overdue records, whose two copies were sent back to back."""
    offset = col("log_offset")
    is_overdue = timing.lag_ms() > policy.wait_ms
    on_time_count_agg = {"episode": (F.sum, (~is_overdue).cast("bigint"))}
    return (
        with_running_aggregates(
            records,
            ["partition_no"],
            offset,
            ID_BLOCK,
            on_time_count_agg,
            ties=["record_id"],
        )
        .where(is_overdue)
        .groupBy("partition_no", "episode")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count("*").alias("records"),
            F.min(timing.arrival_ms()).alias("start_ms"),
            F.max(timing.arrival_ms()).alias("end_ms"),
            F.max(timing.lag_ms()).alias("max_lag_ms"),
        )
        .drop("episode")
    )


def partition_log_health(records: DataFrame) -> DataFrame:
    """Report offset gaps, out-of-order record timestamps and the longest idle period per partition."""
    offset = col("log_offset")
    preceding_aggs = {
        "previous": (
            F.max,
            struct(offset, "record_id", timing.arrival_ms().alias("arrival_ms")),
        ),
        "newest_ms": (F.max, timing.record_ms()),
    }
    missing_offsets = greatest(offset - col("previous.log_offset") - 1, lit(0))
    lateness_ms = greatest(col("newest_ms") - timing.record_ms(), lit(0))
    idle_ms = greatest(timing.arrival_ms() - col("previous.arrival_ms"), lit(0))
    return (
        with_running_aggregates(
            records,
            ["partition_no"],
            offset,
            ID_BLOCK,
            preceding_aggs,
            ties=["record_id"],
            inclusive=False,
        )
        .groupBy("partition_no")
        .agg(
            count("*").alias("records"),
            count_if(missing_offsets > 0).alias("gaps"),
            F.sum(missing_offsets).alias("missing_offsets"),
            count_if(lateness_ms > 0).alias("out_of_order"),
            F.max(lateness_ms).alias("max_behind_ms"),
            F.max(idle_ms).alias("max_idle_ms"),
        )
    )
