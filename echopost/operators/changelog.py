"""Read the changelogs of a service that kept its backlog in two key-value state stores.

One store held each pending payload and the other its schedule. Every input partition had its own
stores, so entries are identified by partition and key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    max_by,
    struct,
    timestamp_millis,
    to_json,
    when,
)

from echopost.functions import documents
from echopost.operators.payloads import integer_at, with_document
from echopost.operators.skew import ID_BLOCK, with_running_aggregates

ENTRY_KEY = ["partition_no", "store_key"]
COMPLETE = "complete"
PAYLOAD_STORE = "payload"
SCHEDULE_STORE = "schedule"

RESTORED_SCHEMA = (
    "partition_no bigint, store_key string, status string, payload string, "
    "wait_ms bigint, scheduled_ms bigint, record_ms bigint, change_id bigint"
)

# Maps each column to its source field in the stored schedule JSON.
_SCHEDULE_MEMBERS = {
    "wait_ms": "interval",
    "scheduled_ms": "scheduledTs",
    "record_ms": "recordTs",
}


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each entry's latest change by ``change_id``, including tombstones."""
    non_key_columns = [column for column in changes.columns if column not in ENTRY_KEY]
    return (
        changes.groupBy(*ENTRY_KEY)
        .agg(max_by(struct(*non_key_columns), "change_id").alias("last"))
        .select(*ENTRY_KEY, "last.*")
    )


def get_live_entries(changes: DataFrame) -> DataFrame:
    """Return the entries that remain in a store after applying all changes."""
    return latest_changes(changes).where(col("store_value").isNotNull())


def with_schedule_fields(changes: DataFrame) -> DataFrame:
    """Add the schedule's ``wait_ms``, ``scheduled_ms`` and ``record_ms``. Non-integer values become null."""
    fields = {column: integer_at(name) for column, name in _SCHEDULE_MEMBERS.items()}
    return (
        with_document(changes, "store_value", faithful=False)
        .withColumns(fields)
        .drop("document")
    )


def with_previous_change(changes: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct with ``change_id`` and the given columns from the entry's preceding change."""
    aggregates = {"previous": (F.max, struct("change_id", *columns))}
    return with_running_aggregates(
        changes, ENTRY_KEY, col("change_id"), ID_BLOCK, aggregates, inclusive=False
    )


def restore(payload_changes: DataFrame, schedule_changes: DataFrame) -> DataFrame:
    """Rebuild both stores and full outer join their entries. ``change_id`` comes from the schedule store.

    ``status`` is ``complete`` if the entry can be resumed, ``payload_only`` or ``schedule_only`` if it is
    in only one store, and ``unreadable`` if the payload is not a JSON object or the record time is missing.
    """
    payloads = get_live_entries(payload_changes).select(
        *ENTRY_KEY, col("store_value").alias("payload")
    )
    schedules = with_schedule_fields(get_live_entries(schedule_changes))
    status = (
        when(col("change_id").isNull(), "payload_only")
        .when(col("payload").isNull(), "schedule_only")
        .when(
            documents.is_object(col("document")) & col("record_ms").isNotNull(),
            COMPLETE,
        )
        .otherwise("unreadable")
    )
    return with_document(payloads.join(schedules, ENTRY_KEY, "full"), "payload").select(
        *ENTRY_KEY,
        status.alias("status"),
        "payload",
        "wait_ms",
        "scheduled_ms",
        "record_ms",
        "change_id",
    )


def to_backlog(restored: DataFrame) -> DataFrame:
    """Convert complete entries to resumable pending copies, preserving the store key and payload verbatim."""
    return restored.where(col("status") == COMPLETE).select(
        col("change_id").alias("record_id"),
        "partition_no",
        col("store_key").alias("content_key"),
        col("payload").alias("value"),
        "record_ms",
    )


def to_changelog_puts(pending: DataFrame) -> DataFrame:
    """Convert pending copies to changelog puts, each labelled with its target ``store``.

    A store has one entry per partition and key, so identical payloads are deduplicated to the earliest due.
    """
    earliest_due = F.min(
        struct("release_ms", "record_id", "value", *_SCHEDULE_MEMBERS)
    ).alias("entry")
    fields = (col(column).alias(name) for column, name in _SCHEDULE_MEMBERS.items())
    schedule = to_json(struct(col("store_key").alias("recordKey"), *fields))
    value_by_store = create_map(
        lit(PAYLOAD_STORE), "value", lit(SCHEDULE_STORE), schedule
    )
    return (
        pending.groupBy("partition_no", col("content_key").alias("store_key"))
        .agg(earliest_due)
        .select(*ENTRY_KEY, "entry.*")
        .select(
            col("record_id").alias("change_id"),
            *ENTRY_KEY,
            explode(value_by_store).alias("store", "store_value"),
            timestamp_millis("scheduled_ms").alias("change_ts"),
        )
    )
