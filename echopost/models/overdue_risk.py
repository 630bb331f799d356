"""Predict which records will be overdue on arrival, with lag exceeding the configured wait.

The model is a hierarchy of rates: overall, per producer, and per producer and record kind. Each rate
is shrunk toward its parent rate according to the between-group variance at its level, estimated from
the training data (empirical Bayes). A level with no signal therefore has no effect.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    length,
    lit,
    log,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from echopost.functions import envelope, timing
from echopost.operators.skew import skew_join
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources.scratch import leaving_only_result, materialize

_GROUPING_LEVELS = (["_producer"], ["_producer", "_kind"])


@dataclass(frozen=True)
class OverdueModel:
    """Fitted overdue rates for scoring records that arrive at or after ``cutoff_ms``."""

    cutoff_ms: int
    wait_ms: int
    overall_rate: float
    level_rates: tuple[DataFrame, ...]

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``risk``, using only features available when a record is produced."""
        scored = _with_features(records).withColumn("risk", lit(self.overall_rate))
        for keys, rates in zip(_GROUPING_LEVELS, self.level_rates):
            scored = skew_join(scored, rates, keys, "record_id")
            scored = scored.withColumn("risk", coalesce("_rate", "risk")).drop("_rate")
        # A record whose wait expired before the cutoff was still in flight, so it must be overdue.
        is_known_overdue = (
            timing.record_ms() + self.wait_ms < self.cutoff_ms
            if self.level_rates
            else lit(False)
        )
        return scored.select(
            *records.columns,
            when(is_known_overdue, 1.0).otherwise(col("risk")).alias("risk")
        )


def fit(
    records: DataFrame, cutoff_ms: int, policy: Policy = DEFAULT_POLICY
) -> OverdueModel:
    """Fit the model on records that arrived before the cutoff. If there are none, every risk is 0.5."""
    group_counts = materialize(
        _with_features(
            records.where(col("arrival_ts") < timestamp_millis(lit(cutoff_ms)))
        )
        .groupBy(*_GROUPING_LEVELS[-1])
        .agg(
            F.count("*").alias("records"),
            count_if(timing.lag_ms() > policy.wait_ms).alias("overdue"),
        )
    )
    overall_rate = group_counts.agg(F.sum("overdue") / F.sum("records")).first()[0]
    if overall_rate is None:
        return OverdueModel(cutoff_ms, policy.wait_ms, 0.5, ())
    group_counts = group_counts.withColumn("_rate", lit(overall_rate))
    level_rates = []
    for keys in _GROUPING_LEVELS:
        level_rates.append(_smoothed_rates(group_counts, keys))
        group_counts = group_counts.drop("_rate").join(level_rates[-1], keys)
    return OverdueModel(cutoff_ms, policy.wait_ms, overall_rate, tuple(level_rates))


@leaving_only_result
def held_out_risk(
    records: DataFrame, cutoff_ms: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit on arrivals before the cutoff and return each held-out record's ``risk`` and ``overdue`` label."""
    holdout = records.where(col("arrival_ts") >= timestamp_millis(lit(cutoff_ms)))
    scored = fit(records, cutoff_ms, policy).score(holdout)
    return scored.select(
        "record_id", (timing.lag_ms() > policy.wait_ms).alias("overdue"), "risk"
    )


def _with_features(records: DataFrame) -> DataFrame:
    """Add feature columns, wrapped in structs to make them null-safe join keys."""
    kind = struct(
        floor(log(4.0, length("record_value") + 1)).alias("size_class"),
        col("record_key").isNull().alias("keyless"),
        envelope.get_header("caused-by").isNotNull().alias("follow_up"),
    )
    return records.withColumns(
        {"_producer": struct(envelope.producer().alias("name")), "_kind": kind}
    )


def _smoothed_rates(group_counts: DataFrame, keys: list[str]) -> DataFrame:
    count = col("records")
    overdue = col("overdue")
    prior = col("_rate")
    sums = F.sum(count).cast("double").alias("records"), F.sum(overdue).alias("overdue")
    groups = group_counts.groupBy(*keys, prior).agg(*sums)
    # Beta-binomial moment estimate of the intraclass correlation (ICC): the between-group share of variance.
    binomial_variance = count * prior * (1 - prior)
    excess_variance = (overdue - count * prior) ** 2 - binomial_variance
    estimate = groups.agg(
        try_divide(F.sum(excess_variance), F.sum(binomial_variance * (count - 1)))
    ).first()[0]
    icc = min(max(round(estimate or 0.0, 4), 0.0), 1.0)
    weight = count * icc / (1 + (count - 1) * icc)
    return groups.select(
        *keys, (weight * overdue / count + (1 - weight) * prior).alias("_rate")
    )
