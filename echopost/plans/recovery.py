"""Recover second copies that were still pending when a service stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from echopost.functions import timing
from echopost.operators.changelog import (
    COMPLETE,
    ENTRY_KEY,
    PAYLOAD_STORE,
    RESTORED_SCHEMA,
    SCHEDULE_STORE,
    to_backlog,
    to_changelog_puts,
    restore,
)
from echopost.operators.copies import to_second_copies
from echopost.operators.schedule import resume
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.reports.deliveries import missing_copies
from echopost.sources.files import ROUTE_COLUMN, Location, write_routes
from echopost.sources.scratch import temporary_tables
from echopost.sources.tables import MergedTable
from echopost.sources.topics import Topic, exclude_existing

_SCHEDULE_SCHEMA = (
    "partition_no bigint, store_key string, resumed_ms bigint, value string, "
    "record_ms bigint, wait_ms bigint, scheduled_ms bigint"
)


def restore_stores(
    payload_changes: DataFrame,
    schedule_changes: DataFrame,
    backlog_path: str,
    quarantine_path: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Write a stopped service's complete entries to ``backlog_path`` and the rest to ``quarantine_path``.

    Entries whose release time would overflow int64 are also quarantined. The changelogs no longer change, so
    the restore is skipped if the backlog already exists.
    """
    if Location(payload_changes.sparkSession, backlog_path).exists():
        return
    is_resumable = (col("status") == COMPLETE) & timing.release_fits_int64(
        col("record_ms"), policy.wait_ms
    )
    route = when(is_resumable, "backlog").otherwise("set_aside")
    restored = restore(payload_changes, schedule_changes).withColumn(
        ROUTE_COLUMN, route
    )
    route_paths = {"set_aside": quarantine_path, "backlog": backlog_path}
    write_routes(restored, route_paths, always=route_paths)


def read_restored(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the entries written by :func:`restore_stores`."""
    return spark.read.schema(RESTORED_SCHEMA).parquet(*paths)


def take_over_stores(
    payload_changes: DataFrame,
    schedule_changes: DataFrame,
    base_path: str,
    at_ms: int,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the initial ``backlog`` for a replacement service from the previous service's state stores.

    Restored entries are written to ``complete`` under ``base_path``, and those that cannot be resumed to
    ``set_aside``. No copy is released before ``at_ms``.
    """
    restore_stores(
        payload_changes,
        schedule_changes,
        f"{base_path}/complete",
        f"{base_path}/set_aside",
        policy,
    )
    complete_entries = read_restored(
        payload_changes.sparkSession, f"{base_path}/complete"
    )
    return to_backlog(complete_entries).withColumn(
        "scheduled_ms", lit(at_ms).cast("bigint")
    )


def export_backlog(
    pending: DataFrame, payload_changelog_path: str, schedule_changelog_path: str
) -> None:
    """Write pending copies as two new changelogs, the inverse of :func:`take_over_stores`.

    Unlike a checkpoint, these are plain tables that a different service implementation can bootstrap from.
    """
    route_paths = {
        PAYLOAD_STORE: payload_changelog_path,
        SCHEDULE_STORE: schedule_changelog_path,
    }
    write_routes(
        to_changelog_puts(pending).withColumnRenamed("store", ROUTE_COLUMN),
        route_paths,
        always=route_paths,
    )


def resume_schedules(
    restored: DataFrame,
    timers: DataFrame,
    table_path: str,
    at_ms: int,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Upsert a new schedule for every complete entry that has no timer; see :func:`read_schedules`.

    An entry with a timer keeps its existing row, or is inserted with its stored schedule. Entries
    whose release time would overflow int64 cannot be scheduled and are skipped.
    """
    active_timers = timers.select(*ENTRY_KEY, lit(True).alias("active")).distinct()
    has_no_timer = col("active").isNull()
    schedules = (
        restored.where(col("status") == COMPLETE)
        .join(active_timers, ENTRY_KEY, "left")
        .select(
            *ENTRY_KEY,
            when(has_no_timer, at_ms).cast("bigint").alias("resumed_ms"),
            col("payload").alias("value"),
            "record_ms",
            when(has_no_timer, policy.wait_ms)
            .otherwise(col("wait_ms"))
            .alias("wait_ms"),
            when(has_no_timer, at_ms)
            .otherwise(col("scheduled_ms"))
            .alias("scheduled_ms"),
        )
        .where(timing.release_fits_int64(col("record_ms"), col("wait_ms")))
    )
    _schedule_table(restored.sparkSession, table_path).merge(schedules)


def read_schedules(spark: SparkSession, table_path: str) -> DataFrame:
    """Read each entry's current schedule and ``release_ms``. ``resumed_ms`` is null if it was never resumed."""
    release_ms = timing.release_ms(
        col("record_ms"), col("scheduled_ms"), col("wait_ms")
    )
    return (
        _schedule_table(spark, table_path).read().withColumn("release_ms", release_ms)
    )


def _schedule_table(spark: SparkSession, path: str) -> MergedTable:
    def get_latest_schedules(schedules: DataFrame) -> DataFrame:
        latest_schedule = F.max(
            struct("resumed_ms", "scheduled_ms", "wait_ms", "record_ms", "value")
        ).alias("schedule")
        return (
            schedules.groupBy(*ENTRY_KEY)
            .agg(latest_schedule)
            .select(*ENTRY_KEY, "schedule.*")
        )

    return MergedTable(spark, path, _SCHEDULE_SCHEMA, get_latest_schedules)


def resend_missing_copies(
    sent: DataFrame,
    payload_changes: DataFrame,
    output: Topic,
    at_ms: int,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Resend lost second copies. Each uses its first copy's ``sent_id`` as its ``record_id``."""
    with temporary_tables():
        unsent = exclude_existing(
            missing_copies(sent, payload_changes), [output], "record_id"
        )
        output.append(to_second_copies(resume(unsent, at_ms, policy)))
