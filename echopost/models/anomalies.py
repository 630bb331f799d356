"""Detect lag anomalies and classify their causes.

A record's baseline lag is its producer's median lag plus its partition's median residual. A record is
late or early if it deviates from the baseline by more than a tolerance. Each partition and producer has
its own baseline rate of these outliers. A period is anomalous if most of its records are outliers in
the same direction, significantly more than the baseline rate predicts.

* ``reader_stall``: one partition is late for several producers at once.
* ``clock_drift``: one producer is early, which only clock skew can cause, or late by a steady amount.
* ``offline_sender``: one producer is late by widely varying amounts, as when it sends a backlog.

Two more causes apply to a producer's entire history:

* ``wrong_clock``: its baseline lag itself indicates clock skew.
* ``often_offline``: a significant share of its records is far later than its normal lag range.

Records within reader stalls are excluded when scoring producer periods, so that stalls are not
attributed to producers. The ``often_offline`` check also excludes the producer's own anomalous periods.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from echopost.functions import envelope, timing
from echopost.operators.skew import skew_join
from echopost.policy import millis
from echopost.sources.scratch import leaving_only_result, materialize

_QUANTILE_ACCURACY = 1000
_MAJORITY = 2 / 3
# Lag is considered steady if its interquartile range (IQR) is below this fraction of its median.
_MAX_CLOCK_IQR_RATIO = 0.2
# Extreme outlier threshold as a multiple of (IQR + tolerance), and a healthy producer's maximum rate of them.
_OUTLIER_IQR_MULTIPLIER = 10
_OUTLIER_RATE = 0.02


@leaving_only_result
def lag_anomalies(
    records: DataFrame,
    tolerance: timedelta = timedelta(seconds=2),
    partition_period: timedelta = timedelta(minutes=1),
    producer_period: timedelta = timedelta(minutes=5),
    min_surprise: float = 12.0,
) -> DataFrame:
    """Return one row per run of consecutive anomalous periods of a partition or producer, with its ``cause``.

    ``shift_ms`` is the typical deviation from baseline lag. ``surprise`` is the highest log-likelihood
    ratio among the periods: the probability of a period reaching it by chance is at most exp(-surprise).
    """
    tolerance_ms = millis(tolerance)
    lags = materialize(
        records.select(
            "partition_no",
            # Wrap in a struct for a null-safe join key, so records without a producer form one group.
            struct(envelope.producer().alias("name")).alias("producer"),
            timing.arrival_ms().alias("arrival_ms"),
            timing.lag_ms().alias("shift_ms"),
        )
    )
    producer_stats = materialize(
        lags.groupBy("producer").agg(*_summary_aggregates(tolerance_ms))
    )
    residuals = _subtract_median(lags, producer_stats, "producer")
    partition_stats = materialize(residuals.groupBy("partition_no").agg(_quartiles()))
    residuals = _subtract_median(residuals, partition_stats, "partition_no")

    is_significant = col("surprise") >= min_surprise
    partition_periods = _with_period(residuals, partition_period)
    stalls = materialize(
        _detect_reader_stalls(partition_periods, tolerance_ms).where(is_significant)
    )
    without_stalls = skew_join(
        partition_periods, stalls, ["partition_no", "period"], "shift_ms", "left_anti"
    )

    normal_spans = producer_stats.select(
        "producer", (_iqr() + tolerance_ms).alias("normal_span_ms")
    )
    producer_periods = _with_period(without_stalls, producer_period)
    faults = materialize(
        _detect_sender_faults(producer_periods, normal_spans, tolerance_ms).where(
            is_significant
        )
    )
    without_faults = skew_join(
        producer_periods, faults, ["producer", "period"], "shift_ms", "left_anti"
    )

    persistent_faults = _detect_wrong_clocks(producer_stats).unionByName(
        _detect_often_offline(without_faults, normal_spans, tolerance_ms)
    )
    producer_anomalies = faults.unionByName(
        persistent_faults.where(is_significant).withColumn("period", lit(0))
    )
    return _merge_consecutive_periods(
        stalls.unionByName(producer_anomalies, allowMissingColumns=True)
    )


def _detect_reader_stalls(residuals: DataFrame, tolerance_ms: int) -> DataFrame:
    periods = _score_periods(residuals, "partition_no", tolerance_ms)
    return periods.where((_median() > tolerance_ms) & col("several_late")).withColumn(
        "cause", lit("reader_stall")
    )


def _detect_sender_faults(
    residuals: DataFrame, normal_spans: DataFrame, tolerance_ms: int
) -> DataFrame:
    periods = _score_periods(residuals, "producer", tolerance_ms).where(
        _outlier_rate() >= _MAJORITY
    )
    # In large samples even a small shift is significant, so it must also exceed the producer's normal range.
    periods = (
        periods.join(normal_spans, "producer")
        .where(F.abs(_median()) > col("normal_span_ms"))
        .drop("normal_span_ms")
    )
    return periods.withColumn(
        "cause", when(_is_clock_skew(), "clock_drift").otherwise("offline_sender")
    )


def _detect_wrong_clocks(producer_stats: DataFrame) -> DataFrame:
    scored = _with_log_likelihood_ratio(producer_stats, usual_share=lit(0.5))
    return scored.where((_outlier_rate() >= _MAJORITY) & _is_clock_skew()).withColumn(
        "cause", lit("wrong_clock")
    )


def _detect_often_offline(
    residuals: DataFrame, normal_spans: DataFrame, tolerance_ms: int
) -> DataFrame:
    residual = col("shift_ms")
    outlier_stats = (
        skew_join(residuals, normal_spans, ["producer"], "arrival_ms")
        .withColumn(
            "shift_ms",
            when(residual > col("normal_span_ms") * _OUTLIER_IQR_MULTIPLIER, residual),
        )
        .groupBy("producer")
        .agg(*_summary_aggregates(tolerance_ms))
    )
    scored = _with_log_likelihood_ratio(outlier_stats, usual_share=lit(_OUTLIER_RATE))
    return scored.where(_outlier_rate() >= 2 * _OUTLIER_RATE).withColumn(
        "cause", lit("often_offline")
    )


def _quartiles() -> Column:
    return percentile_approx("shift_ms", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(
        "quartiles"
    )


def _median() -> Column:
    return col("quartiles")[1]


def _iqr() -> Column:
    return col("quartiles")[2] - col("quartiles")[0]


def _outlier_rate() -> Column:
    return col("off_records") / col("records")


def _is_clock_skew() -> Column:
    return (_median() < 0) | (_iqr() < _median() * _MAX_CLOCK_IQR_RATIO)


def _summary_aggregates(tolerance_ms: int) -> list[Column]:
    is_late = col("shift_ms") > tolerance_ms
    late_producer_hash = when(is_late, xxhash64("producer"))
    return [
        count("*").alias("records"),
        count_if(is_late).alias("late"),
        count_if(col("shift_ms") < -tolerance_ms).alias("early"),
        (F.min(late_producer_hash) < F.max(late_producer_hash)).alias("several_late"),
        F.min("arrival_ms").alias("start_ms"),
        F.max("arrival_ms").alias("end_ms"),
        _quartiles(),
    ]


def _subtract_median(lags: DataFrame, stats: DataFrame, group_key: str) -> DataFrame:
    joined = skew_join(
        lags,
        stats.select(group_key, _median().alias("median_ms")),
        [group_key],
        "arrival_ms",
    )
    return joined.withColumn("shift_ms", col("shift_ms") - col("median_ms")).drop(
        "median_ms"
    )


def _with_period(residuals: DataFrame, period: timedelta) -> DataFrame:
    return residuals.withColumn("period", floor(col("arrival_ms") / millis(period)))


def _score_periods(
    residuals: DataFrame, group_key: str, tolerance_ms: int
) -> DataFrame:
    """Score each period against its group's baseline rate of outliers in the same direction."""
    group_window = Window.partitionBy(group_key)
    total_late = F.sum("late").over(group_window)
    total_early = F.sum("early").over(group_window)
    total_outliers = when(col("late") >= col("early"), total_late).otherwise(
        total_early
    )
    periods = residuals.groupBy(group_key, "period").agg(
        *_summary_aggregates(tolerance_ms)
    )
    return _with_log_likelihood_ratio(
        periods,
        usual_share=(total_outliers + 1) / (F.sum("records").over(group_window) + 2),
    )


def _with_log_likelihood_ratio(stats: DataFrame, usual_share: Column) -> DataFrame:
    """Add ``off_records`` and its binomial log-likelihood ratio, which is 0 unless the count is above expected."""

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    total = col("records")
    outliers = col("off_records")
    expected = col("expected")
    ratio = when(
        outliers > expected,
        log_ratio_term(outliers, expected)
        + log_ratio_term(total - outliers, total - expected),
    ).otherwise(0.0)
    counts = stats.withColumns(
        {"off_records": greatest("late", "early"), "expected": total * usual_share}
    )
    return counts.withColumn("surprise", ratio).drop("expected")


def _merge_consecutive_periods(periods: DataFrame) -> DataFrame:
    """Merge consecutive periods with the same cause and the same partition or producer (gaps and islands)."""
    group_keys = ["cause", "partition_no", "producer"]
    episode = col("period") - row_number().over(
        Window.partitionBy(*group_keys).orderBy("period")
    )
    return (
        periods.withColumn("producer", col("producer.name"))
        .withColumn("episode", episode)
        .groupBy(*group_keys, "episode")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("records").alias("records"),
            F.sum("off_records").alias("off_records"),
            avg(_median()).cast("bigint").alias("shift_ms"),
            F.round(F.max("surprise"), 1).alias("surprise"),
        )
        .drop("episode")
    )
