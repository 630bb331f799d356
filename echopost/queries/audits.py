"""Queries that audit, repair and consume the output topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from echopost.functions import envelope, timing
from echopost.operators.copies import with_delivery_columns
from echopost.plans import recovery
from echopost.policy import epoch_ms
from echopost.queries.dataset import TAKEOVER_MS, Dataset, Workspace
from echopost.reports import deliveries
from echopost.sources import schemas
from echopost.sources.hourly import HourlyTopic
from echopost.streaming import consumers, monitors
from echopost.streaming.replay import Replay

MAINTENANCE_MS = epoch_ms("2024-05-14T20:30")


def _read_sent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("sent_records", parsed=True)


def pair_sent_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each payload was sent twice and measure the delay between its copies.

    Returns one row per payload, with ``status`` set to ``paired``, ``uneven``, ``first_only`` or ``second_only``.
    """
    return deliveries.pair_sent_copies(_read_sent_records(spark, data_dir))


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile releases in the store changelog against second copies in the output.

    Returns one row per store key: ``unsent`` if it has more deletes than copies, ``undeleted`` if it has
    fewer, and ``balanced`` otherwise.
    """
    dataset = Dataset(spark, data_dir)
    return deliveries.reconcile_deliveries(
        dataset.table("payload_changelog"), dataset.table("sent_records")
    )


def resend_missing_copies(
    spark: SparkSession, data_dir: str, at_ms: int = TAKEOVER_MS
) -> DataFrame:
    """Send the missing second copy of payloads that were sent once and are no longer pending in the store.

    Each copy uses the text of its first copy and the payload's most recent store key.
    """
    workspace = Workspace(spark, "resend")
    changelog = Dataset(spark, data_dir).table("payload_changelog", parsed=True)
    recovery.resend_missing_copies(
        _read_sent_records(spark, data_dir), changelog, workspace.output, at_ms
    )
    return with_delivery_columns(workspace.output.read(spark, schemas.COPY)).select(
        col("record_id").alias("first_sent_id"), "out_key", "value", "emit_ms"
    )


def takeover_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new input records that the legacy service already forwarded.

    A record matches a first copy on key, timestamp and stamped payload. ``second_sent`` indicates whether
    the second copy was also sent, in which case the record needs no further delivery.
    """
    return deliveries.takeover_overlap(
        Dataset(spark, data_dir).table("input_records"),
        _read_sent_records(spark, data_dir),
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the output, including all copies of each sampled payload.

    Sampling is based on a content hash, so every audit selects the same payloads.
    """
    return deliveries.audit_sample(_read_sent_records(spark, data_dir))


def dedupe_sent_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the output stream while preserving intentional second copies.

    Returns one row per key, value and timestamp, regardless of how far apart the duplicates arrive.
    """
    workspace = Workspace(spark, "dedupe")
    sent = Dataset(spark, data_dir).stream("sent_records")
    consumers.start_deduplication(
        sent, workspace.output, workspace.checkpoint
    ).awaitTermination()
    return workspace.output.read(
        spark, f"{schemas.SENT_RECORD}, emission string"
    ).select(
        "record_key",
        "record_value",
        timing.record_ms().alias("record_ms"),
        "emission",
        "sent_id",
    )


def compact_output_topic(
    spark: SparkSession,
    data_dir: str,
    at_ms: int = MAINTENANCE_MS,
    retention: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Stream the output into hourly partitions, apply compaction and retention at ``at_ms``, then resume writing.

    Returns one row per record in the final table. ``compacted`` marks records stored in a compacted file.
    """
    workspace = Workspace(spark, "upkeep")
    sent = Dataset(spark, data_dir).table("sent_records")
    topic = HourlyTopic(spark, workspace.table)
    replay = Replay(
        sent,
        workspace.path("replay"),
        stops=[at_ms - timing.HOUR_MS, at_ms],
        drain=False,
    )

    def run_writer(until_ms: int | None) -> None:
        feed = replay.feed()
        records = feed.records.select(sent.columns)
        replay.play(
            consumers.start_hourly_copy(
                records, topic, workspace.checkpoint, feed.pace
            ),
            until_ms,
        )

    run_writer(until_ms=at_ms)
    topic.tidy(at_ms, retention)
    run_writer(until_ms=None)
    return topic.read(schemas.SENT_RECORD).select(
        "sent_id",
        "hour_ms",
        "partition_no",
        "log_offset",
        "record_key",
        "record_value",
        timing.record_ms().alias("record_ms"),
        envelope.header_count().alias("header_count"),
        "compacted",
    )


def missing_copy_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the output stream through its last row and alert on late or missing second copies.

    Returns one row per first copy with no second copy by ``deadline_ms``, ten seconds after it was due.
    """
    workspace = Workspace(spark, "missing-copies")
    replay = Replay(
        _read_sent_records(spark, data_dir), workspace.path("replay"), drain=False
    )
    replay.play(
        monitors.start_missing_copy_alerts(
            replay.feed(), workspace.output, workspace.checkpoint
        )
    )
    return workspace.output.read(spark, monitors.MISSING_COPY_SCHEMA)


def apply_operations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the output, including redeliveries, into a table of current subscriptions.

    The operation with the latest start time takes precedence for each subscription, so a second copy
    cannot overwrite newer state.
    """
    workspace = Workspace(spark, "subscriptions")
    sent = Dataset(spark, data_dir).stream("sent_records", parsed=True)
    consumers.start_subscriptions(
        sent, workspace.table, workspace.checkpoint
    ).awaitTermination()
    return consumers.read_subscriptions(spark, workspace.table)
