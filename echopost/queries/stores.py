"""Queries over the legacy service's state stores and logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from echopost.operators import schedule
from echopost.operators.changelog import (
    ENTRY_KEY,
    PAYLOAD_STORE,
    SCHEDULE_STORE,
    restore,
)
from echopost.plans import recovery
from echopost.plans.logs import PARSED_LINE_SCHEMA, load_logs
from echopost.queries.dataset import STOP_MS, TAKEOVER_MS, Dataset, Workspace
from echopost.reports import logs, stores
from echopost.sources import schemas
from echopost.sources.topics import Folder
from echopost.streaming.consumers import read_store_mirror, start_store_mirror


def restore_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the payload and schedule stores from their changelogs and report which entries are complete.

    Returns one row per entry remaining in either store. Only entries whose ``status`` is ``complete`` can
    be resumed.
    """
    workspace = Workspace(spark, "restore")
    dataset = Dataset(spark, data_dir)
    output_paths = workspace.path("backlog"), workspace.path("set_aside")
    recovery.restore_stores(
        dataset.table("payload_changelog"),
        dataset.table("schedule_changelog"),
        *output_paths
    )
    return recovery.read_restored(spark, *output_paths).drop("change_id")


def resume_backlog(
    spark: SparkSession, data_dir: str, at_ms: int = TAKEOVER_MS
) -> DataFrame:
    """Reschedule stored entries that have no active timer and return their new schedules.

    The due time is based on each entry's record timestamp and the current wait time, not the stored one.
    """
    workspace = Workspace(spark, "resume")
    dataset = Dataset(spark, data_dir)
    restored = restore(
        dataset.table("payload_changelog"), dataset.table("schedule_changelog")
    )
    recovery.resume_schedules(
        restored, dataset.table("active_timers"), workspace.table, at_ms
    )
    resumed = recovery.read_schedules(spark, workspace.table).where(
        col("resumed_ms") == at_ms
    )
    return schedule.with_hold_time(schedule.with_arrival_lag(resumed)).select(
        *ENTRY_KEY,
        "value",
        "record_ms",
        "wait_ms",
        "scheduled_ms",
        "release_ms",
        "overdue",
        "hold_s"
    )


def export_backlog(
    spark: SparkSession, data_dir: str, moment_ms: int = STOP_MS
) -> DataFrame:
    """Export the backlog at ``moment_ms`` as payload and schedule changelogs to bootstrap a store-based service.

    Returns one put per ``store`` and entry. Duplicate payloads within a partition share an entry.
    """
    workspace = Workspace(spark, "export")
    pending = schedule.pending_at(
        Dataset(spark, data_dir).table("input_records"), moment_ms
    )
    recovery.export_backlog(
        pending, workspace.path(PAYLOAD_STORE), workspace.path(SCHEDULE_STORE)
    )
    payload_changelog, schedule_changelog = (
        Folder(workspace.path(store))
        .read(spark, schemas.CHANGE)
        .withColumn("store", lit(store))
        for store in (PAYLOAD_STORE, SCHEDULE_STORE)
    )
    return payload_changelog.union(schedule_changelog).select(
        "store", *ENTRY_KEY, "change_id", "store_value"
    )


def mirror_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payload store's changelog into a table of pending entries.

    Returns one row per entry whose latest change is a put, even if changes arrive out of order.
    """
    workspace = Workspace(spark, "mirror")
    changelog = Dataset(spark, data_dir).stream("payload_changelog")
    start_store_mirror(
        changelog, workspace.table, workspace.checkpoint
    ).awaitTermination()
    return read_store_mirror(spark, workspace.table)


def entry_hold_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store entry lifecycle with its hold time in seconds, from last scheduling to release.

    A lifecycle is a sequence of puts up to the next delete. ``released_ms`` is null while it is still pending.
    """
    return stores.entry_hold_times(Dataset(spark, data_dir).table("schedule_changelog"))


def release_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how early or late entries were released, per partition and hour.

    Percentiles are exact. A release counts as ``late`` if it is more than one second past its due time.
    """
    return stores.release_punctuality(
        Dataset(spark, data_dir).table("schedule_changelog")
    )


def store_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store key collisions and the pending payloads lost to them.

    With 32-bit keys, one payload can overwrite another, whose second copy is then never sent.
    """
    return stores.store_key_collisions(
        Dataset(spark, data_dir).table("payload_changelog", parsed=True)
    )


def parse_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw worker log lines into a typed table.

    Returns one row per line. ``kind`` is ``lag``, ``sent``, ``resume``, ``state``, or ``other`` for
    unrecognized lines.
    """
    workspace = Workspace(spark, "logs")
    load_logs(Dataset(spark, data_dir).table("service_logs"), workspace.output)
    return workspace.output.read(spark, PARSED_LINE_SCHEMA).drop("line_text")


def worker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker outage with its duration and the number of entries resumed afterwards.

    An outage starts when a worker leaves the RUNNING state and ends when it next re-enters it. ``up_ms``
    is null if the worker has not recovered.
    """
    return logs.worker_outages(Dataset(spark, data_dir).table("service_logs"))
