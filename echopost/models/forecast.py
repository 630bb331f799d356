"""Forecast each partition's arrivals per minute for the next hour.

Two forecasts are blended. One distributes a partition's recent hourly volume using the topic-wide
seasonal profile, which smooths out noise and one-off spikes. The other uses the partition's own
median for each minute, which preserves partition-specific seasonality. The blend weight minimises
the squared error on the last observed hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    try_element_at,
    when,
)

from echopost.functions import timing
from echopost.sources.scratch import leaving_only_result, materialize

_MINUTES = 60


@leaving_only_result
def forecast_arrivals(
    records: DataFrame, from_ms: int, history_hours: int = 5, decay: float = 0.3
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts for the hour starting at ``from_ms``, fitting on earlier arrivals.

    Every partition with earlier records gets a row for all sixty minutes. ``decay`` is the weight of
    an hour's volume relative to the following hour.
    """
    counts = materialize(_minute_counts(records, from_ms, history_hours + 1))
    candidates = materialize(_candidate_forecasts(counts, history_hours, decay))
    forecast_diff = col("shared") - col("own")
    residual = col("actual") - col("own")
    last_hour = candidates.where(col("target") == -1)
    best_weight = last_hour.agg(
        try_divide(
            F.sum(forecast_diff * residual), F.sum(forecast_diff * forecast_diff)
        )
    )
    weight = greatest(least(best_weight.scalar(), lit(1.0)), lit(0.0))
    return candidates.where(col("target") == 0).select(
        "partition_no",
        (lit(from_ms).cast("bigint") + col("minute") * timing.MINUTE_MS).alias(
            "minute_ms"
        ),
        "actual",
        (weight * col("shared") + (1 - weight) * col("own")).alias("forecast"),
    )


def _minute_counts(records: DataFrame, from_ms: int, lookback_hours: int) -> DataFrame:
    """Count arrivals per partition, ``hour`` (0 is the forecast hour) and ``minute``, filling gaps with zero."""
    start_offset = -lookback_hours * _MINUTES
    offset = col("offset")
    # Older records are only needed to discover partitions, so clamp them to one bucket before the first minute.
    clamped_offset = greatest(
        floor((timing.arrival_ms() - from_ms) / timing.MINUTE_MS), lit(start_offset - 1)
    )
    count_by_minute = map_from_entries(collect_list(struct(offset, "count")))
    return (
        records.where(
            col("arrival_ts") < timestamp_millis(lit(from_ms + timing.HOUR_MS))
        )
        .groupBy("partition_no", clamped_offset.alias("offset"))
        .count()
        .groupBy("partition_no")
        .agg(F.min(offset).alias("since"), count_by_minute.alias("counts"))
        .where(col("since") < 0)
        .withColumn("offset", explode(sequence(lit(start_offset), lit(_MINUTES - 1))))
        .select(
            "partition_no",
            floor(offset / _MINUTES).alias("hour"),
            pmod(offset, lit(_MINUTES)).alias("minute"),
            coalesce(try_element_at("counts", offset), lit(0)).alias("count"),
        )
    )


def _candidate_forecasts(
    counts: DataFrame, history_hours: int, decay: float
) -> DataFrame:
    """Compute the ``shared`` and ``own`` forecasts for ``target`` hours -1 and 0, each from its preceding hours."""
    age = col("target") - col("hour")
    count = col("count")
    counts_by_target = counts.withColumn("target", explode(lit([-1, 0]))).where(
        age.between(0, history_hours)
    )
    seasonal_profile = (
        counts_by_target.where(age > 0)
        .groupBy("target", "hour", "minute")
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "share",
            try_divide(count, F.sum(count).over(Window.partitionBy("target", "hour"))),
        )
        .groupBy("target", "minute")
        .agg(median("share").alias("share"))
        .withColumn(
            "share",
            try_divide("share", F.sum("share").over(Window.partitionBy("target"))),
        )
    )
    recency_weight = F.pow(lit(decay), age - 1) / sum(
        decay**hours for hours in range(history_hours)
    )
    volume = F.sum("recent").over(Window.partitionBy("target", "partition_no"))
    return (
        counts_by_target.groupBy("target", "partition_no", "minute")
        .agg(
            F.max(when(age == 0, count)).alias("actual"),
            median(when(age > 0, count)).alias("own"),
            F.sum(when(age > 0, count * recency_weight)).alias("recent"),
        )
        .join(seasonal_profile, ["target", "minute"])
        .withColumn("shared", volume * coalesce("share", lit(1 / _MINUTES)))
        .drop("recent", "share")
    )
