"""Allocate exact source quotas across equally sized shards using only Spark SQL functions.

Each node of a binary tree holds a shard range and an allocation of each source's quota. The left child gets a
multivariate hypergeometric sample and the right child gets the remainder. The leaves have the same distribution
as a global random shuffle of all blocks, although tasks only ever process per-node counts.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from echopost.session import shuffle_partitions

# Outcomes more than this many standard deviations from the mean have a probability below double precision.
_MAX_STD_DEVIATIONS = 10
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, total: int, shards: int, seed: int) -> DataFrame:
    """Split each ``source_no``'s ``quota`` into one range per ``shard``, with ``count`` draws beginning at ``start``.

    ``total`` is the sum of the quotas. A source's ranges are disjoint and cover its quota, and shard sizes differ
    by at most one. The root node holds one entry per source, so there should be at most thousands of sources.
    """
    allocation = _quota_struct(col("source_no"), lit(0), col("quota"))
    nodes = quotas.agg(sort_array(collect_list(allocation)).alias("shares"))
    nodes = nodes.select(
        lit(0).cast("bigint").alias("low"),
        lit(shards).cast("bigint").alias("high"),
        "shares",
    )
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)

    def block_offset(shard: Column) -> Column:
        return shard * (total // shards) + least(shard, lit(total % shards))

    def make_node(start: Column, stop: Column, allocations: Column) -> Column:
        non_empty = F.filter(allocations, lambda alloc: alloc["count"] > 0)
        return struct(start.alias("low"), stop.alias("high"), non_empty.alias("shares"))

    sizes = block_offset(high) - block_offset(low), block_offset(middle) - block_offset(
        low
    )
    left_counts = multivariate_hypergeometric(
        col("shares.count"), *sizes, xxhash64(lit(seed), low, high)
    )
    left = zip_with(
        "shares",
        "drawn",
        lambda alloc, k: _quota_struct(alloc["source_no"], alloc["start"], k),
    )
    right = zip_with(
        "shares",
        "drawn",
        lambda alloc, k: _quota_struct(
            alloc["source_no"], alloc["start"] + k, alloc["count"] - k
        ),
    )
    children = F.filter(
        array(make_node(low, middle, left), make_node(middle, high, right)),
        lambda c: c["low"] < c["high"],
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.withColumn("drawn", left_counts).select(inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, shuffle_partitions(quotas.sparkSession)), "low"
            )
    return nodes.select(low.alias("shard"), inline("shares")).where(col("count") > 0)


def multivariate_hypergeometric(
    counts: Column, total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``n_draws`` draws without replacement, one category at a time."""

    def make_state(
        remaining_total: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            remaining_total.alias("unseen"),
            remaining_draws.alias("wanted"),
            sampled_counts.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining_total = acc["unseen"] - count
        remaining_draws = acc["wanted"]
        outcome = hypergeometric(
            count, remaining_total, remaining_draws, xxhash64(seed, size(acc["taken"]))
        )
        # Bind the outcome through a single-element array so that it is not recomputed for each reference.
        return transform(
            array(outcome),
            lambda k: make_state(
                remaining_total, remaining_draws - k, array_append(acc["taken"], k)
            ),
        )[0]

    return aggregate(
        counts,
        make_state(total, n_draws, array().cast("array<bigint>")),
        sample_category,
    )["taken"]


def hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``n_draws`` draws without replacement, using the Gumbel-max trick."""
    mean = n_draws.cast("double") * n_good / greatest(n_good + n_bad, lit(1))
    max_deviation = _MAX_STD_DEVIATIONS * (sqrt(mean) + 1)
    lower_bound = greatest(lit(0), n_draws - n_bad, floor(mean - max_deviation))
    upper_bound = least(n_good, n_draws, ceil(mean + max_deviation))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_best(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2**52
        best = greatest(
            acc["best"], make_candidate(acc["weight"] - log(-log(uniform)), k)
        )
        pmf_ratio = (n_good - k) / (k + 1) * (n_draws - k) / (n_bad - n_draws + k + 1)
        return make_state(acc["weight"] + log(pmf_ratio), best)

    initial_state = make_state(lit(0.0), make_candidate(lit(-inf), lower_bound))
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_best)[
        "best"
    ]["outcome"]


def _quota_struct(source_no: Column, start: Column, count: Column) -> Column:
    return struct(
        source_no.alias("source_no"),
        start.cast("bigint").alias("start"),
        count.alias("count"),
    )
