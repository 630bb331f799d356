"""Streaming consumers that materialize a topic as an archive, a deduplicated copy or a keyed table."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    lit,
    regexp_substr,
    sha2,
    struct,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from echopost.functions import documents, envelope, timing
from echopost.operators.changelog import ENTRY_KEY, latest_changes
from echopost.operators.payloads import (
    prevent_inlining,
    integer_at,
    string_at,
    with_document,
)
from echopost.policy import now_ms
from echopost.sources import schemas
from echopost.sources.files import WRITER_DEFAULTS
from echopost.sources.hourly import HourlyTopic
from echopost.sources.tables import MergedTable
from echopost.sources.topics import Topic
from echopost.streaming.launch import (
    TRIGGER_AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start,
    start_append_query,
    start_foreach_batch_query,
    start_merge_query,
)

# In ascending precedence, to break ties between operations with the same start time.
_OPCODES = ["insert", "update", "delete"]
_OPERATION_SCHEMA = "subscription_id bigint, start_s bigint, precedence bigint, value string, opcode string"

_CONSUMER_GRACE_MS = 10 * timing.MINUTE_MS


def start_archive(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger_config: TriggerConfig = TRIGGER_AVAILABLE_NOW,
) -> StreamingQuery:
    """Archive every record exactly once, byte for byte, partitioned by UTC arrival date and hour.

    Read the archive from its root with Spark, so the file sink's metadata log excludes files from failed batches.
    """
    day_start = timing.floor_to(timing.arrival_ms(), timing.DAY_MS)
    with_partition_cols = records.withColumns(
        {
            "arrival_date": date_from_unix_date(
                (day_start / timing.DAY_MS).cast("int")
            ),
            "arrival_hour": ((timing.arrival_ms() - day_start) / timing.HOUR_MS).cast(
                "int"
            ),
        }
    )
    writer = with_partition_cols.writeStream.format("parquet").partitionBy(
        "arrival_date", "arrival_hour"
    )
    return start(
        records.sparkSession,
        writer.options(path=path, **WRITER_DEFAULTS["parquet"]),
        checkpoint,
        trigger_config,
    )


def start_hourly_copy(
    records: DataFrame,
    topic: HourlyTopic,
    checkpoint: str,
    trigger_config: TriggerConfig = TRIGGER_AVAILABLE_NOW,
    retention: timedelta | None = None,
) -> StreamingQuery:
    """Append every record exactly once to a topic partitioned by hour.

    If ``retention`` is set, the query also runs topic maintenance once per wall-clock hour. Consumers get
    a grace period of a few minutes to finish reading an hour before it is compacted.
    """
    last_maintenance_hour = None

    def append_batch(batch: MicroBatch) -> None:
        nonlocal last_maintenance_hour
        topic.append(batch.rows, batch.label)
        cutoff_ms = now_ms() - _CONSUMER_GRACE_MS
        if (
            retention is not None
            and cutoff_ms // timing.HOUR_MS != last_maintenance_hour
        ):
            topic.tidy(cutoff_ms, retention)
            last_maintenance_hour = cutoff_ms // timing.HOUR_MS

    return start_foreach_batch_query(records, append_batch, checkpoint, trigger_config)


def start_deduplication(
    deliveries: DataFrame,
    sink: Topic,
    checkpoint: str,
    key_pattern: str = envelope.DECIMAL_KEY,
    trigger_config: TriggerConfig = TRIGGER_AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate an at-least-once output and add an ``emission`` label to each remaining row.

    Duplicates have the same key, value and millisecond timestamp. Second copies differ in key and timestamp,
    so they are kept. Duplicates can arrive arbitrarily late, so the state retains 32 bytes per delivery.
    """
    hashes = (
        coalesce(sha2(name, 256), lit("null"))
        for name in ("record_key", "record_value")
    )
    fingerprinted = deliveries.withColumn(
        "_delivery", documents.fingerprint(concat_ws(":", *hashes, timing.record_ms()))
    )

    @arrow_udf("boolean")
    def is_first_in_arrow_batch(fingerprints: pa.Array) -> pa.Array:
        # Spark's deduplication has no map-side step, so a burst of duplicates would all go to one task. An
        # aggregation has one, but would store the payloads in state. Only fingerprints are sent to this UDF.
        return pa.array(~fingerprints.to_pandas().duplicated())

    prefiltered = fingerprinted.where(
        is_first_in_arrow_batch.asNondeterministic()("_delivery")
    )
    deduplicated = prefiltered.dropDuplicates(["_delivery"]).drop("_delivery")
    return start_append_query(
        deduplicated.withColumn("emission", envelope.emission(key_pattern)),
        sink,
        checkpoint,
        trigger_config,
    )


def start_store_mirror(
    changes: DataFrame,
    path: str,
    checkpoint: str,
    trigger_config: TriggerConfig = TRIGGER_AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply a store's puts and deletes to a table; see :func:`read_store_mirror`.

    Deletes are kept as tombstones, so that a late-arriving older put cannot restore a deleted entry.
    """
    return start_merge_query(
        changes, _mirror_table(changes.sparkSession, path), checkpoint, trigger_config
    )


def read_store_mirror(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest put for each entry that has not been deleted."""
    puts = _mirror_table(spark, path).read().where(col("store_value").isNotNull())
    return puts.select(
        *ENTRY_KEY,
        "change_id",
        "store_value",
        unix_millis("change_ts").alias("changed_ms")
    )


def _mirror_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, schemas.CHANGE, latest_changes)


def start_subscriptions(
    deliveries: DataFrame,
    path: str,
    checkpoint: str,
    trigger_config: TriggerConfig = TRIGGER_AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert operations from the re-delivery output into a table; see :func:`read_subscriptions`.

    Conflicts are resolved by latest start time rather than arrival order, so a second copy never
    overwrites a newer operation that arrived between the two copies. Rows without a valid operation are skipped.
    """
    digits = regexp_substr(string_at("inputs", "starttime"), lit(r"\A[0-9]{1,18}\z"))
    fields = struct(
        integer_at("inputs", "id").alias("subscription_id"),
        digits.cast("bigint").alias("start_s"),
        string_at("inputs", "opcode").alias("opcode"),
    )
    operations = (
        with_document(deliveries)
        .select("document", prevent_inlining(fields).alias("fields"))
        .select("fields.*", documents.to_canonical_json(col("document")).alias("value"))
        .withColumn("precedence", array_position(lit(_OPCODES), col("opcode")))
        .where(
            col("subscription_id").isNotNull()
            & col("start_s").isNotNull()
            & (col("precedence") > 0)
        )
    )
    return start_merge_query(
        operations,
        _subscriptions_table(deliveries.sparkSession, path),
        checkpoint,
        trigger_config,
    )


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest operation for each subscription that has not been deleted."""
    current = _subscriptions_table(spark, path).read().where(col("opcode") != "delete")
    return current.select("subscription_id", "opcode", "start_s", "value")


def _subscriptions_table(spark: SparkSession, path: str) -> MergedTable:
    def get_latest_operations(operations: DataFrame) -> DataFrame:
        latest = F.max(struct("start_s", "precedence", "value", "opcode")).alias(
            "winner"
        )
        return (
            operations.groupBy("subscription_id")
            .agg(latest)
            .select("subscription_id", "winner.*")
        )

    return MergedTable(spark, path, _OPERATION_SCHEMA, get_latest_operations)
