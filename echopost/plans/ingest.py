"""Ingest records into the input topic and quarantine invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from echopost.operators.payloads import with_reject_reason
from echopost.operators.redrive import unwrap_rejects
from echopost.operators.typed import encode_records, request_records
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources.topics import Outlets, Topic, read_existing, exclude_existing


def publish(records: DataFrame, outlets: Outlets) -> None:
    """Publish records unchanged, quarantining those that the source failed to parse.

    Text lines are assigned IDs above the highest ID in the outlets. The ID is also used as the offset.
    """
    if "reject_reason" not in records.columns:
        records = records.withColumn("reject_reason", lit(None).cast("string"))
    if "file_id" in records.columns:
        published = read_existing(
            records.sparkSession, outlets.routes.values(), "record_id bigint"
        )
        max_id = (
            None if published is None else published.agg(F.max("record_id")).first()[0]
        )
        records = records.withColumn(
            "record_id", monotonically_increasing_id() + (max_id or 0) + 1
        )
        records = records.withColumn("log_offset", col("record_id"))
    outlets.append(outlets.unsent(records))


def publish_requests(exports: DataFrame, topic: Topic) -> None:
    """Publish each typed request as one unstamped JSON record."""
    topic.append(
        encode_records(exclude_existing(request_records(exports), [topic], "record_id"))
    )


def quarantine_invalid(
    records: DataFrame, outlets: Outlets, policy: Policy = DEFAULT_POLICY
) -> None:
    """Route valid records to the output and invalid records to the quarantine, without modifying them."""
    outlets.append(with_reject_reason(outlets.unsent(records), policy).drop("document"))


def redrive(
    records: DataFrame, outlets: Outlets, policy: Policy = DEFAULT_POLICY
) -> None:
    """Publish payloads recovered from batched or double-encoded rejects, and quarantine unrecoverable rejects."""
    outlets.append(outlets.unsent(unwrap_rejects(records, policy)))
