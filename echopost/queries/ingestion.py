"""Queries for ingestion, payload decoding and invalid record handling."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit

from echopost.functions import envelope, timing
from echopost.operators import payloads
from echopost.plans import ingest
from echopost.queries.dataset import Dataset, Workspace
from echopost.reports import schema_profile
from echopost.sources import schemas
from echopost.sources.topics import Folder, Outlets
from echopost.streaming.consumers import start_archive


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("input_records", parsed=True)


def publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed requests as keyed JSON records in the input topic's format.

    Returns one unstamped record per request, read back from the output. Null fields are serialized as JSON null.
    """
    workspace = Workspace(spark, "publish")
    ingest.publish_requests(
        spark.read.parquet(Dataset(spark, data_dir).path("typed_requests")),
        workspace.output,
    )
    return workspace.output.read(spark).select(
        col("record_id").alias("request_id"),
        "record_key",
        "record_value",
        timing.record_ms().alias("record_ms"),
    )


def archive_input_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic partitioned by arrival date and hour, and return summary statistics.

    Returns one row per UTC date, hour and topic partition, with counts, offsets and byte totals for
    reconciliation against the source.
    """
    workspace = Workspace(spark, "archive")
    start_archive(
        Dataset(spark, data_dir).stream("input_records"),
        workspace.table,
        workspace.checkpoint,
    ).awaitTermination()
    archive = spark.read.schema(schemas.ARCHIVED_RECORD).parquet(workspace.table)
    return archive.groupBy("arrival_date", "arrival_hour", "partition_no").agg(
        count("*").alias("records"),
        count_if(col("record_value").isNull()).alias("null_values"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.sum(coalesce(length("record_key"), lit(0))).alias("key_bytes"),
        F.sum(coalesce(length("record_value"), lit(0))).alias("value_bytes"),
        F.sum(envelope.header_count()).alias("header_count"),
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw keys and values into typed columns for the standard payload fields.

    Returns one row per record. No type coercion is applied: missing fields and type mismatches yield null.
    """
    return payloads.decode_records(_records(spark, data_dir))


def decode_with_schema(
    spark: SparkSession, data_dir: str, schema: str = schemas.VERSION_2_PAYLOAD
) -> DataFrame:
    """Decode payloads using ``schema``, which defaults to the fields added in version 2.

    Unlike :func:`decode_records`, this applies Spark casts, so ``"1"`` can be read as a number. Values that
    cannot be cast become null.
    """
    return payloads.with_typed_payload(_records(spark, data_dir), schema).select(
        "record_id", "payload.*"
    )


def convert_topic(
    spark: SparkSession, data_dir: str, format: str = "json"
) -> DataFrame:
    """Copy the topic to another file format and return the converted records."""
    workspace = Workspace(spark, "convert")
    output, quarantine = (
        Folder(workspace.path(name), format, {"compression": "snappy"})
        for name in ("copy", "aside")
    )
    ingest.publish(_records(spark, data_dir), Outlets(output, quarantine))
    return output.read(spark).select(
        "record_id",
        "record_key",
        "record_value",
        timing.record_ms().alias("record_ms"),
        timing.arrival_ms().alias("arrival_ms"),
        envelope.header_count().alias("header_count"),
    )


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid and quarantined records, and return the latter with their reject reasons.

    Records are preserved byte for byte so they can be repaired and resubmitted.
    """
    workspace = Workspace(spark, "quarantine")
    ingest.quarantine_invalid(_records(spark, data_dir), workspace.outlets)
    return workspace.quarantine.read(spark, schemas.REJECT).select(
        "record_id", "partition_no", "log_offset", "reject_reason", "record_value"
    )


def redrive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover payloads from records that were rejected as batched or double-encoded.

    Returns one unstamped row per valid recovered payload. ``item_no`` is its index in the batch.
    """
    workspace = Workspace(spark, "redrive")
    ingest.redrive(_records(spark, data_dir), workspace.outlets)
    return workspace.output.read(spark, schemas.RECOVERED_RECORD).select(
        "record_id",
        "item_no",
        "repair",
        envelope.key_text().alias("out_key"),
        col("record_value").cast("string").alias("value"),
        timing.record_ms().alias("record_ms"),
    )


def set_nested_field(
    spark: SparkSession,
    data_dir: str,
    pointer: str = "/meta/delivery/mode",
    value: Any = "twice",
) -> DataFrame:
    """Set a nested field in every payload, creating missing parents and preserving other fields.

    ``status`` is ``set``, ``not_object``, or ``blocked`` if a parent is neither null nor an object.
    """
    return payloads.set_json_field(_records(spark, data_dir), pointer, value).select(
        "record_id", "status", "value"
    )


def content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical JSON for each value and a content key derived solely from it.

    There is one row per record, regardless of JSON type. Both columns are null if the value is not valid JSON.
    """
    return payloads.with_content_key(_records(spark, data_dir)).select(
        "record_id", "canonical", "content_key"
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and types, including when each was first and last seen.

    Returns one row per path and JSON type, at any nesting depth, to help detect producer schema drift.
    """
    return schema_profile.payload_schema_profile(_records(spark, data_dir))
