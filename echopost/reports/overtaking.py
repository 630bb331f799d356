"""Detect stale second copies, which are sent after a newer operation on the same subscription and could undo it.

Record B overtakes A if it has the same subscription, a different payload and a later record timestamp,
and arrives during A's hold interval (arrival to release). Record pairs are never enumerated.

Each subscription is a single block. A hot subscription is split into time blocks that each fit in a task.

* In the first and last block of a hold interval, overtakers are counted in memory.
* The blocks in between are merged into aligned spans of 1, 2, 4, ... blocks. Every arrival in such a span
  is within the hold interval, so only record timestamps need comparing, which reduces to a running count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from echopost.functions import timing
from echopost.operators.payloads import (
    prevent_inlining,
    integer_at,
    payload_fingerprint,
    with_document,
)
from echopost.operators.skew import skew_join, with_running_aggregates
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.reports import overtaking_blocks
from echopost.session import shuffle_partitions
from echopost.sources.scratch import leaving_only_result, materialize

_SUBSCRIPTION_KEY = ["subscription_id"]
_SPAN_KEY = ["subscription_id", "power", "span"]
_HELD_RECORD_COLUMNS = ["record_id", "subscription_id", "release_ms"]

# Blocks and spans are 2 ** power milliseconds wide. Blocks fall back to 1 ms if none of these powers fits.
_BLOCK_POWERS = list(range(6, 23))
_ROWS_PER_CALL = 20_000
_MAX_BLOCK_ROWS = 1_000_000


@leaving_only_result
def stale_redeliveries(
    records: DataFrame, policy: Policy = DEFAULT_POLICY, block_rows: int | None = None
) -> DataFrame:
    """Return each overtaken record with its overtaker count and its latest overtaker.

    ``block_rows`` is the maximum number of rows per block. It defaults to half the rows per core, bounded
    to fit in memory, and affects only performance, not the result.
    """
    operations = materialize(
        with_document(records)
        .withColumn("subscription_id", prevent_inlining(integer_at("inputs", "id")))
        .where(col("subscription_id").isNotNull())
        .select(
            "record_id",
            "subscription_id",
            payload_fingerprint().alias("payload"),
            timing.record_ms().alias("record_ms"),
            timing.arrival_ms().alias("arrival_ms"),
            timing.due_ms(policy.wait_ms).alias("release_ms"),
        )
    )
    num_rows = operations.count()
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    block_rows = block_rows or min(
        max(num_rows // (2 * num_cores), _ROWS_PER_CALL), _MAX_BLOCK_ROWS
    )
    num_batches = max(math.ceil(num_rows / _ROWS_PER_CALL), 1)
    hot_keys = materialize(
        operations.groupBy("subscription_id").count().where(col("count") > block_rows)
    )
    if hot_keys.isEmpty():
        return _count_in_blocks(_assign_single_block(operations), num_batches).drop(
            "newest_ms"
        )

    block_powers = materialize(
        _choose_block_powers(
            skew_join(
                operations, hot_keys, _SUBSCRIPTION_KEY, "record_id", "left_semi"
            ),
            block_rows,
        )
    )
    with_powers = materialize(
        skew_join(operations, block_powers, _SUBSCRIPTION_KEY, "record_id")
    )
    cold_rows = with_powers.where(col("block_power").isNull())
    hot_rows = with_powers.where(col("block_power").isNotNull())
    return (
        _count_in_blocks(
            _assign_single_block(cold_rows).unionByName(
                _assign_boundary_blocks(hot_rows)
            ),
            num_batches,
        )
        .unionByName(_count_in_spans(hot_rows))
        .groupBy(*_HELD_RECORD_COLUMNS)
        .agg(
            F.sum("overtakers").alias("overtakers"),
            F.max(struct("newest_ms", "newest_record_id"))["newest_record_id"].alias(
                "newest_record_id"
            ),
        )
    )


def _number(timestamp_ms: Column | str, power: Column | str) -> Column:
    """Return the index of the block or span of 2 ** ``power`` milliseconds that contains the timestamp."""
    return call_function("shiftright", timestamp_ms, power)


def _choose_block_powers(operations: DataFrame, block_rows: int) -> DataFrame:
    """Choose each subscription's largest block width with at most ``block_rows`` arrivals and releases per block."""
    events = operations.select(
        "subscription_id", explode(array("arrival_ms", "release_ms")).alias("at_ms")
    )
    return (
        events.groupBy(
            "subscription_id",
            timing.floor_to(col("at_ms"), 2 ** _BLOCK_POWERS[0]).alias("at_ms"),
        )
        .count()
        .withColumn("power", explode(lit(_BLOCK_POWERS)))
        .groupBy("subscription_id", "power", _number("at_ms", "power"))
        .agg(F.sum("count").alias("rows"))
        .groupBy("subscription_id", "power")
        .agg((F.max("rows") <= block_rows).alias("fits"))
        .groupBy("subscription_id")
        .agg(F.max(when(col("fits"), col("power")).otherwise(0)).alias("block_power"))
    )


def _assign_single_block(operations: DataFrame) -> DataFrame:
    return operations.withColumns(
        {"block": lit(0).cast("bigint"), "arrives": lit(True)}
    )


def _assign_boundary_blocks(operations: DataFrame) -> DataFrame:
    """Assign each record to its arrival and release blocks, skipping 1 ms blocks, which spans fully cover."""
    first_block = _number("arrival_ms", "block_power")
    last_block = _number("release_ms", "block_power")
    return (
        operations.where(col("block_power") > 0)
        .withColumn("block", explode(array_distinct(array(first_block, last_block))))
        .withColumn("arrives", col("block") == first_block)
    )


def _count_in_blocks(blocks: DataFrame, num_batches: int) -> DataFrame:
    """Count overtakers within each block. Most blocks are tiny, so many are batched into one pandas UDF call."""
    batched = blocks.withColumn(
        "call", pmod(xxhash64("subscription_id", "block"), lit(num_batches))
    )
    # Repartition explicitly: AQE would coalesce these partitions by byte size, which understates their cost.
    batched = batched.repartition(
        min(num_batches, shuffle_partitions(blocks.sparkSession)), "call"
    )
    return batched.groupBy("call").applyInPandas(
        overtaking_blocks.count_overtakers, overtaking_blocks.SCHEMA
    )


def _count_in_spans(operations: DataFrame) -> DataFrame:
    """Return partial counts that sum to the ``overtakers`` arriving between a hold interval's boundary blocks."""

    def is_overtaker(other: Column) -> Column:
        return (other["record_ms"] > col("record_ms")) & (
            other["payload"] != col("payload")
        )

    arrivals, hold_spans = _spans(operations)
    overtaken = (
        skew_join(
            hold_spans,
            _latest_arrivals_per_span(arrivals),
            _SPAN_KEY,
            "record_id",
            "inner",
        )
        .select(
            *hold_spans.columns,
            prevent_inlining(array_max(F.filter("leaders", is_overtaker))).alias(
                "newest"
            ),
        )
        .where(col("newest").isNotNull())
    )
    events = materialize(overtaken.unionByName(arrivals, allowMissingColumns=True))
    # Count newer arrivals with any payload (null series), then subtract those with the held record's payload.
    events = events.withColumn("series", explode(array(lit(None), "payload")))
    is_arrival = col("newest").isNull()
    newer_count = col("newer")
    count_agg = {"newer": (F.sum, is_arrival.cast("bigint"))}
    return (
        with_running_aggregates(
            events,
            [*_SPAN_KEY, "series"],
            -col("record_ms"),
            timing.SECOND_MS,
            count_agg,
            ties=[is_arrival],
        )
        .where(~is_arrival)
        .select(
            *_HELD_RECORD_COLUMNS,
            when(col("series").isNull(), newer_count)
            .otherwise(-newer_count)
            .alias("overtakers"),
            col("newest.record_ms").alias("newest_ms"),
            col("newest.record_id").alias("newest_record_id"),
        )
    )


def _spans(operations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each record's arrival spans, and the spans covering its hold interval between the boundary blocks."""
    block_power = col("block_power")
    span = col("span")
    # An overtaker is due after the record it overtakes, so its release is past every span of that hold interval.
    # Spans wide enough to contain both a record's arrival and its release can therefore be skipped.
    max_power = least(
        length(F.bin(col("arrival_ms").bitwiseXOR(col("release_ms")))) - 1, lit(62)
    )
    per_power = operations.where(max_power >= block_power).withColumn(
        "power", explode(sequence(block_power, max_power))
    )
    arrivals = per_power.withColumn("span", _number("arrival_ms", "power"))

    # At each width, select the span at either end of the hold interval unless a wider span inside it covers it.
    exclusive_start_ms = col("arrival_ms") - (block_power == 0).cast("int")
    low = _number(exclusive_start_ms, "power") + 1
    high = _number("release_ms", "power")
    edge_spans = array(when(low % 2 != 0, low), when(high % 2 != 0, high - 1))
    return arrivals, per_power.where(low < high).withColumn(
        "span", explode(edge_spans)
    ).where(span.isNotNull())


def _latest_arrivals_per_span(arrivals: DataFrame) -> DataFrame:
    """Return the latest record for each of a span's two most recent payloads.

    Keeping two ensures that at least one differs from the held record's payload.
    """
    latest_first_window = Window.partitionBy(*_SPAN_KEY).orderBy(col("newest").desc())
    return (
        arrivals.groupBy(*_SPAN_KEY, "payload")
        .agg(F.max(struct("record_ms", "record_id", "payload")).alias("newest"))
        # Spark applies this limit in every task before the shuffle, so a large span does not cause skew.
        .withColumn("place", row_number().over(latest_first_window))
        .where(col("place") <= 2)
        .groupBy(*_SPAN_KEY)
        .agg(collect_list("newest").alias("leaders"))
    )
