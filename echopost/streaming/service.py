"""Streaming re-delivery service, driven by the wall clock or a replay clock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from echopost.functions.envelope import DELAYED, IMMEDIATE
from echopost.operators.copies import (
    to_second_copies,
    to_first_copies,
    build_both_copies,
)
from echopost.operators.schedule import to_pending, prepare, with_release_time
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources import schemas
from echopost.sources.topics import Outlets, Topic
from echopost.streaming.checkpoints import Generation, ServiceCheckpoint
from echopost.streaming.feeds import Feed
from echopost.streaming.hold import hold_until_due, read_held
from echopost.streaming.launch import start_append_query, get_state_partition_count


def start_service(
    feed: Feed,
    outlets: Outlets,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    backlog: DataFrame | None = None,
    started_ms: int | None = None,
    run_no: int | None = None,
) -> StreamingQuery:
    """Start the service, or restart it from its checkpoint.

    Both copies of every valid record are written to the output, and invalid records are quarantined.
    A record whose second copy is due within its own micro-batch is emitted without a shuffle. Only the
    remaining records are buffered, so the state holds about one delay period of input.

    If the delay has changed since the previous run, pending copies are rescheduled from their record time.
    A micro-batch left uncommitted by the previous run must first be completed with the old delay. This
    happens automatically when running on the wall clock.

    The observed metrics ``deliveries`` in the query's progress report what each micro-batch emitted.

    Args:
        backlog: Pending copies to take over from another service. Loaded only on the first start.
        started_ms: Start time of this run on the replay clock. No second copy is emitted before it. If the
            delay has changed, a time before the end of the previous run is rejected.
        run_no: Run number added to every row this run emits.
    """
    service_checkpoint = _get_service_checkpoint(feed.records.sparkSession, checkpoint)
    generation = service_checkpoint.open(
        feed,
        policy,
        backlog,
        started_ms,
        lambda recovery_feed, previous_policy: start_service(
            recovery_feed, outlets, checkpoint, previous_policy
        ),
    )
    feed = feed.continuing(checkpoint)
    due, pending = _split_due_and_pending(prepare(feed.records, policy, started_ms))
    pending = _force_shuffle_reuse(pending)
    released = _with_actual_release_time(
        _delay_with_backlog(to_pending(pending), service_checkpoint, generation, feed),
        feed,
        started_ms,
    )
    copies = build_both_copies(due).unionByName(to_first_copies(pending))
    copies = copies.unionByName(to_second_copies(released), allowMissingColumns=True)
    if run_no is not None:
        copies = copies.withColumn("run_no", lit(run_no))
    return start_append_query(_with_metrics(copies), outlets, checkpoint, feed.pace)


def read_pending(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a service's pending second copies from its checkpoint without modifying the state."""
    return _get_service_checkpoint(spark, checkpoint).pending()


def start_delay_queue(
    feed: Feed, output: Topic, checkpoint: str, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Start a plain delay queue that emits each record once, unchanged and unparsed, when it is due."""
    feed = feed.continuing(checkpoint)
    due, pending = _split_due_and_pending(with_release_time(feed.records, policy))
    released = _with_actual_release_time(
        hold_until_due(pending, feed.steady_ticks()), feed
    )
    return start_append_query(due.unionByName(released), output, checkpoint, feed.pace)


def _get_service_checkpoint(spark: SparkSession, path: str) -> ServiceCheckpoint:
    return ServiceCheckpoint(
        spark,
        path,
        schemas.PENDING,
        lambda generation: _filter_by_generation(generation, read_held(spark, path)),
    )


def _filter_by_generation(generation: Generation, df: DataFrame) -> DataFrame:
    return df.where(col("generation") == generation.number).drop("generation")


def _split_due_and_pending(scheduled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those due within their own micro-batch and those that must be buffered in state."""
    is_due = col("release_ms") <= col("clock_ms")
    return scheduled.where(is_due).drop("clock_ms"), scheduled.where(~is_due).drop(
        "clock_ms"
    )


def _delay_with_backlog(
    pending: DataFrame,
    service_checkpoint: ServiceCheckpoint,
    generation: Generation,
    feed: Feed,
) -> DataFrame:
    """Buffer new and backlog copies until they are due, and emit only those of the current generation."""
    pending = pending.withColumn("emission", lit(DELAYED))
    all_pending = pending.unionByName(service_checkpoint.backlog_stream(pending.schema))
    released = hold_until_due(
        all_pending.withColumn("generation", lit(generation.number)),
        feed.steady_ticks(),
    )
    # Block predicate pushdown: the filter must apply to the stateful operator's output, not its input.
    return _filter_by_generation(
        generation,
        _unpack_with_optimizer_barrier(released.select(struct("*").alias("row"))),
    )


def _force_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Make two branches of a stream reuse one shuffle, which is cheaper than stamping the payloads twice."""
    packed = df.select(struct("*").alias("row")).repartition(
        get_state_partition_count(df.sparkSession), "row"
    )
    return _unpack_with_optimizer_barrier(packed)


def _unpack_with_optimizer_barrier(packed: DataFrame) -> DataFrame:
    """Expand the ``row`` struct with a generator that blocks Catalyst's filter and projection pushdown."""
    return packed.select(inline(array("row")))


def _with_actual_release_time(
    released: DataFrame, feed: Feed, started_ms: int | None = None
) -> DataFrame:
    """Set ``release_ms`` to the actual emission time if that is later than the due time."""
    if feed.live:
        return released.withColumn(
            "release_ms", greatest("release_ms", unix_millis(current_timestamp()))
        )
    if started_ms is not None:
        return released.withColumn(
            "release_ms", greatest("release_ms", lit(started_ms + 1))
        )
    return released


def _with_metrics(copies: DataFrame) -> DataFrame:
    is_first = col("emission") == IMMEDIATE
    scheduled_ms = col("scheduled_ms")
    return copies.observe(
        "deliveries",
        count_if(is_first).alias("first_copies"),
        count_if(~is_first).alias("second_copies"),
        count("reject_reason").alias("rejects"),
        F.max(when(is_first, scheduled_ms - col("record_ms"))).alias("max_lag_ms"),
        F.max(when(~is_first, unix_millis("record_ts") - scheduled_ms)).alias(
            "max_hold_ms"
        ),
    )
