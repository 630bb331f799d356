"""Queries that run the redelivery service in batch, live, replay, restart and takeover scenarios."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from echopost.functions import envelope, order, timing
from echopost.operators import schedule
from echopost.operators.copies import with_delivery_columns, second_copies_to_pending
from echopost.operators.ordering import enforce_offset_order, read_positions
from echopost.plans import recovery
from echopost.plans.backfill import (
    backfill,
    coalesced_backfill,
    deliver_recoverable,
    typed_backfill,
)
from echopost.plans.scheduled import ScheduledRedelivery
from echopost.policy import DEFAULT_POLICY, Policy, epoch_ms
from echopost.queries.dataset import (
    RESTART_MS,
    STOP_MS,
    TAKEOVER_MS,
    Dataset,
    Workspace,
)
from echopost.reports import accounts
from echopost.sources import schemas
from echopost.sources.files import write_once
from echopost.sources.topics import Folder
from echopost.streaming.coalesced import read_open_entries, start_coalescing_service
from echopost.streaming.feeds import wall_clock_feed
from echopost.streaming.launch import TRIGGER_AVAILABLE_NOW
from echopost.streaming.replay import Replay
from echopost.streaming.service import read_pending, start_delay_queue, start_service

HOURLY_CUTOFFS_MS = range(
    epoch_ms("2024-05-14T22:00"), epoch_ms("2024-05-15T03:00") + 1, timing.HOUR_MS
)
DRAIN_MS = epoch_ms("2024-05-15T03:00")

_DELIVERY_COLUMNS = ("record_id", "emission", "out_key", "value", "emit_ms")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("input_records", parsed=True)


def redeliver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliver the stored topic in one batch, returning both copies of each valid record with their emit times.

    The two rows are distinguished by ``emission`` and contain the key, payload, timestamp and header
    count as written. Invalid records are quarantined and excluded from the result.
    """
    workspace = Workspace(spark, "backfill")
    backfill(_records(spark, data_dir), workspace.outlets)
    return with_delivery_columns(workspace.output.read(spark, schemas.COPY)).select(
        *_DELIVERY_COLUMNS, "header_count"
    )


def redeliver_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service on wall-clock time until the topic is consumed and all due copies are sent.

    The result matches :func:`redeliver_backfill`, except that second copies carry their actual release
    time. Records that are not yet due remain in the checkpoint and have only a first copy.
    """
    workspace = Workspace(spark, "live")
    feed = wall_clock_feed(
        Dataset(spark, data_dir).stream("input_records", parsed=True),
        TRIGGER_AVAILABLE_NOW,
    )
    start_service(feed, workspace.outlets, workspace.checkpoint).awaitTermination()
    return with_delivery_columns(workspace.output.read(spark, schemas.COPY)).select(
        *_DELIVERY_COLUMNS, "header_count"
    )


def redeliver_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic using its recorded arrival times to produce deterministic output.

    The result matches :func:`redeliver_backfill` but is produced by the streaming service, which finishes
    with empty state.
    """
    workspace = Workspace(spark, "replay")
    replay = Replay(_records(spark, data_dir), workspace.path("replay"))
    replay.play(start_service(replay.feed(), workspace.outlets, workspace.checkpoint))
    return with_delivery_columns(workspace.output.read(spark, schemas.COPY)).select(
        *_DELIVERY_COLUMNS, "header_count"
    )


def redeliver_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, sending first copies in offset order per partition, each before its second copy.

    A record is processed once it and all records at lower offsets have arrived. ``position`` is a copy's
    sequence number within its partition in the output, and ``sent_ms`` is its send time.
    """
    workspace = Workspace(spark, "in-order")
    replay = Replay(
        enforce_offset_order(Dataset(spark, data_dir).table("input_records")),
        workspace.path("replay"),
    )
    replay.play(
        start_service(replay.feed(), workspace.outlets.in_order(), workspace.checkpoint)
    )
    sent = with_delivery_columns(read_positions(spark, workspace.output))
    sent_ms = order.send_time_ms(sent).alias("sent_ms")
    return sent.select(
        "record_id", "emission", "partition_no", "position", "out_key", "value", sent_ms
    )


def drain_quarantine(
    spark: SparkSession, data_dir: str, at_ms: int = DRAIN_MS
) -> DataFrame:
    """Deliver the topic, then deliver payloads recovered from its quarantine to the same output.

    Both steps are idempotent and run twice to simulate a retry. ``item_no`` is a recovered payload's
    index in its source record, or -1 for a record that was already valid.
    """
    workspace = Workspace(spark, "drain")
    for _ in range(2):
        backfill(_records(spark, data_dir), workspace.outlets)
    for _ in range(2):
        deliver_recoverable(
            spark, workspace.outlets, Folder(workspace.path("recovered")), at_ms
        )
    sent = with_delivery_columns(workspace.output.read(spark, schemas.COPY)).fillna(
        {"item_no": -1}
    )
    return sent.select(
        "record_id", "item_no", "emission", "out_key", "value", "emit_ms"
    )


def _run_with_restart(
    records: DataFrame,
    workspace: Workspace,
    stop_ms: int,
    restart_ms: int,
    policy: Policy,
) -> DataFrame:
    """Run the service until ``stop_ms``, restart it from its checkpoint with ``policy``, and return its output."""
    replay = Replay(records, workspace.path("replay"), stops=[stop_ms])
    replay.play(
        start_service(replay.feed(), workspace.outlets, workspace.checkpoint, run_no=1),
        until_ms=stop_ms,
    )
    replay.play(
        start_service(
            replay.feed(),
            workspace.outlets,
            workspace.checkpoint,
            policy,
            started_ms=restart_ms,
            run_no=2,
        )
    )
    return workspace.output.read(records.sparkSession, schemas.TAGGED_COPY)


def redeliver_across_restart(
    spark: SparkSession,
    data_dir: str,
    stop_ms: int = STOP_MS,
    restart_ms: int = RESTART_MS,
) -> DataFrame:
    """Restart the service while copies are pending, tagging each copy with the run that sent it.

    Copies that become due during the downtime are sent one millisecond after the restart.
    """
    sent = _run_with_restart(
        _records(spark, data_dir),
        Workspace(spark, "restart"),
        stop_ms,
        restart_ms,
        DEFAULT_POLICY,
    )
    return with_delivery_columns(sent).select(*_DELIVERY_COLUMNS, "run_no")


def restart_with_new_wait(
    spark: SparkSession,
    data_dir: str,
    stop_ms: int = STOP_MS,
    restart_ms: int = RESTART_MS,
    new_wait: timedelta = timedelta(minutes=2),
) -> DataFrame:
    """Restart the service with a new wait time and return each second copy with the schedule it used.

    ``phase`` is ``before`` for copies sent by the first run, ``resumed`` for those it left pending and
    ``after`` for later arrivals. ``hold_s`` is measured from when the copy was last scheduled.
    """
    sent = _run_with_restart(
        _records(spark, data_dir),
        Workspace(spark, "new-wait"),
        stop_ms,
        restart_ms,
        Policy(new_wait),
    )
    emission = col("emission")
    phase = (
        when(emission == envelope.RESUMED, "resumed")
        .when(col("run_no") == 1, "before")
        .otherwise("after")
    )
    second_copies = sent.where(emission != envelope.IMMEDIATE).withColumn(
        "phase", phase
    )
    return schedule.with_hold_time(second_copies_to_pending(second_copies)).select(
        "record_id",
        "phase",
        "content_key",
        "wait_ms",
        "scheduled_ms",
        "release_ms",
        "hold_s",
    )


def _run_until(records: DataFrame, workspace: Workspace, stop_ms: int) -> None:
    replay = Replay(records, workspace.path("replay"), stops=[stop_ms])
    replay.play(
        start_service(replay.feed(), workspace.outlets, workspace.checkpoint),
        until_ms=stop_ms,
    )


def pending_from_checkpoint(
    spark: SparkSession, data_dir: str, stop_ms: int = STOP_MS
) -> DataFrame:
    """Run the service until ``stop_ms`` and read the pending second copies from its checkpoint.

    The result comes solely from the state store, and the service can still be restarted afterwards.
    """
    workspace = Workspace(spark, "stopped")
    _run_until(_records(spark, data_dir), workspace, stop_ms)
    return read_pending(spark, workspace.checkpoint).select(
        "record_id", "content_key", "value", "record_ms", "release_ms"
    )


def account_for_records(
    spark: SparkSession, data_dir: str, stop_ms: int = STOP_MS
) -> DataFrame:
    """Run the service until ``stop_ms`` and check that every received record is delivered, pending or quarantined.

    Returns one row per partition and outcome (``fate``). Any other outcome indicates an error, and
    ``first_record_id`` identifies a record to investigate.
    """
    workspace = Workspace(spark, "accounts")
    records = _records(spark, data_dir)
    _run_until(records, workspace, stop_ms)
    outcomes = accounts.classify_record_outcomes(
        records.where(timing.arrival_ms() <= stop_ms),
        workspace.output.read(spark, schemas.COPY),
        workspace.quarantine.read(spark, schemas.REJECT),
        read_pending(spark, workspace.checkpoint),
    )
    return accounts.count_outcomes_by_partition(outcomes)


def redeliver_with_takeover(
    spark: SparkSession, data_dir: str, takeover_ms: int = TAKEOVER_MS
) -> DataFrame:
    """Drain the backlog of a stopped legacy service while redelivering new input.

    Each stored entry is sent once as ``resumed``, with its store key and unmodified payload. ``source_id``
    is the schedule's ``change_id`` for stored entries and the ``record_id`` for copies of new records.
    """
    workspace = Workspace(spark, "takeover")
    dataset = Dataset(spark, data_dir)
    backlog = recovery.take_over_stores(
        dataset.table("payload_changelog"),
        dataset.table("schedule_changelog"),
        workspace.path("stores"),
        takeover_ms,
    )
    replay = Replay(_records(spark, data_dir), workspace.path("replay"))
    replay.play(
        start_service(
            replay.feed(), workspace.outlets, workspace.checkpoint, backlog=backlog
        )
    )
    return with_delivery_columns(workspace.output.read(spark, schemas.COPY)).select(
        "emission", col("record_id").alias("source_id"), "out_key", "value", "emit_ms"
    )


def redeliver_coalesced_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliver in one batch, coalescing second copies of concurrently pending duplicates across all partitions.

    Every record gets its own first copy. A coalesced second copy has the ID of the first record to arrive,
    the group's earliest due time, and the group's record count in ``merged``.
    """
    workspace = Workspace(spark, "coalesced-backfill")
    coalesced_backfill(_records(spark, data_dir), workspace.outlets)
    return with_delivery_columns(
        workspace.output.read(spark, schemas.MERGED_COPY)
    ).select(*_DELIVERY_COLUMNS, "merged")


def redeliver_coalesced_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, coalescing second copies of concurrently pending duplicates within each partition.

    The result has the same schema as :func:`redeliver_coalesced_backfill`.
    """
    workspace = Workspace(spark, "coalesced-stream")
    replay = Replay(_records(spark, data_dir), workspace.path("replay"))
    replay.play(
        start_coalescing_service(replay.feed(), workspace.outlets, workspace.checkpoint)
    )
    return with_delivery_columns(
        workspace.output.read(spark, schemas.MERGED_COPY)
    ).select(*_DELIVERY_COLUMNS, "merged")


def recover_shared_entries(
    spark: SparkSession,
    data_dir: str,
    stop_ms: int = STOP_MS,
    restart_ms: int = RESTART_MS,
    new_wait: timedelta = timedelta(minutes=2),
) -> DataFrame:
    """Stop the coalescing service, snapshot its open entries, and restore them in a new service with ``new_wait``.

    Returns one row per entry from either run. A ``resumed`` entry is due at its last record's timestamp plus
    the new wait time, and duplicates that arrive after the restart are still merged into it.
    """
    workspace = Workspace(spark, "shared-entries")
    replay = Replay(
        _records(spark, data_dir), workspace.path("replay"), stops=[stop_ms]
    )
    replay.play(
        start_coalescing_service(
            replay.feed(), workspace.outlets, workspace.checkpoint
        ),
        until_ms=stop_ms,
    )
    write_once(read_open_entries(spark, workspace.checkpoint), workspace.table)

    feed = replay.feed(after_ms=stop_ms)
    backlog = Folder(workspace.table).read(spark, schemas.OPEN_ENTRY)
    takeover_kwargs = {
        "policy": Policy(new_wait),
        "backlog": backlog,
        "started_ms": restart_ms,
    }
    replay.play(
        start_coalescing_service(
            feed, workspace.outlets, workspace.path("successor"), **takeover_kwargs
        )
    )
    sent = workspace.output.read(spark, schemas.MERGED_COPY)
    emission = col("emission")
    second_copies = sent.where(emission != envelope.IMMEDIATE).withColumn(
        "resumed", emission == envelope.RESUMED
    )
    return second_copies_to_pending(second_copies).select(
        "record_id",
        "partition_no",
        "content_key",
        "value",
        "merged",
        "resumed",
        "release_ms",
    )


def redeliver_hourly_runs(
    spark: SparkSession, data_dir: str, cutoffs_ms: Sequence[int] = HOURLY_CUTOFFS_MS
) -> DataFrame:
    """Redeliver in scheduled batch runs and report which run sent each copy, or null if it is still pending.

    Returns one row per valid record, based on the output and the pending table after the final run. The
    final run also processes records that arrived after its cutoff.
    """
    workspace = Workspace(spark, "hourly")
    records = _records(spark, data_dir)
    job = ScheduledRedelivery(spark, workspace.outlets, workspace.path("state"))
    for cutoff_ms in cutoffs_ms:
        job.run(records, cutoff_ms, take_all=cutoff_ms == cutoffs_ms[-1])

    sent = workspace.output.read(spark, schemas.TAGGED_COPY)
    is_first_copy = col("emission") == envelope.IMMEDIATE
    first_copies = sent.where(is_first_copy).select(
        "record_id", col("run_no").alias("immediate_run")
    )
    second_copies = second_copies_to_pending(sent.where(~is_first_copy)).unionByName(
        job.pending(), allowMissingColumns=True
    )
    return second_copies.join(first_copies, "record_id").select(
        "record_id",
        "content_key",
        "release_ms",
        "immediate_run",
        col("run_no").alias("delayed_run"),
    )


def redeliver_typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliver requests with a declared schema, keeping their payloads in typed columns.

    Returns two rows per request, even if it was exported more than once. A null ``inputs`` is initialized
    to hold the stamp.
    """
    workspace = Workspace(spark, "typed")
    typed_backfill(
        spark.read.parquet(Dataset(spark, data_dir).path("typed_requests")),
        workspace.output,
    )
    return workspace.output.read(spark, schemas.REQUEST_COPY)


def delay_only_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service as a plain delay queue that emits each record once, unchanged, when it is due.

    Payloads are not parsed, so null and malformed values are delayed like any other.
    """
    workspace = Workspace(spark, "delay")
    replay = Replay(
        Dataset(spark, data_dir).table("input_records"), workspace.path("replay")
    )
    replay.play(
        start_delay_queue(replay.feed(), workspace.output, workspace.checkpoint)
    )
    released = schedule.with_arrival_lag(
        workspace.output.read(spark, schemas.RELEASED_RECORD)
    )
    header_count = envelope.header_count().alias("header_count")
    return released.select(
        "record_id", "record_key", "record_value", header_count, "release_ms", "overdue"
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's arrival lag and remaining hold time.

    A record is ``overdue`` if its lag exceeds the wait time, in which case both copies are sent back to back.
    """
    scheduled = schedule.with_release_time(
        Dataset(spark, data_dir).table("input_records")
    )
    return schedule.with_hold_time(schedule.with_arrival_lag(scheduled)).select(
        "record_id",
        "lag_ms",
        "overdue",
        "release_ms",
        "remaining_ms",
        "reported_lag_s",
        "hold_s",
    )


def pending_backlog(
    spark: SparkSession, data_dir: str, moment_ms: int = STOP_MS
) -> DataFrame:
    """Return the records that had arrived but were not yet released as of ``moment_ms``.

    The backlog is computed from the stored topic, so it needs no checkpoint and works for any past timestamp.
    """
    return schedule.pending_at(
        Dataset(spark, data_dir).table("input_records"), moment_ms
    ).select(
        "record_id",
        "content_key",
        "value",
        "wait_ms",
        "scheduled_ms",
        "record_ms",
        "release_ms",
    )
