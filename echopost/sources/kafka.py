"""Kafka source and sink, with conversions between Kafka messages and records."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_substr,
    shiftleft,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)

from echopost.functions import envelope, timing
from echopost.functions.order import is_second, send_order_columns
from echopost.policy import millis, now_ms

FORMAT = "kafka"

# Spark's Kafka sink cannot set a record's timestamp, so the original is preserved in a header.
TIME_HEADER = "record-ms"
REASON_HEADER = "reject-reason"

# A record ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 47

_STREAM_RECORDS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath.

    Attributes:
        name: The topic name.
        options: Connection settings such as ``kafka.bootstrap.servers``. Excluded from ``repr``
            because they may contain credentials.
        keep_order: Whether to send each input partition's first copies in order, each before its
            second copy. This limits write parallelism to the number of input partitions.
        patience: Maximum time to delay a batch until all its second copies are due.
    """

    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    keep_order: bool = True
    patience: timedelta = timedelta(minutes=2)

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        """Return reader options. Defaults start at the earliest offset and split large partitions across cores."""
        defaults = {
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        return {
            **defaults,
            **self.options,
            "subscribe": self.name,
            "includeHeaders": "true",
        }

    def writer_options(self) -> dict[str, str]:
        """Return writer options, requiring acks from all in-sync replicas regardless of the caller's setting."""
        return {**self.options, "topic": self.name, "kafka.acks": "all"}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current contents as a batch."""
        return from_kafka(spark.read.load(format=FORMAT, **self.reader_options(spark)))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, limiting the number of records per micro-batch."""
        rate_limit = {
            "maxOffsetsPerTrigger": str(
                spark.sparkContext.defaultParallelism * _STREAM_RECORDS_PER_CORE
            )
        }
        return from_kafka(
            spark.readStream.load(
                format=FORMAT, **rate_limit | self.reader_options(spark)
            )
        )

    def written(self, spark: SparkSession, schema: str) -> None:
        """Return None: Kafka does not store record IDs, so previously sent records cannot be identified."""
        return None

    def append(self, records: DataFrame, label: str | None = None) -> None:
        """Send records to the topic. Kafka has no batch labels, so a retried batch produces duplicates.

        Consumers see messages immediately, so this blocks until every second copy is due. The whole batch
        is rejected if the wait would exceed ``patience``.
        """
        last_due_ms = (
            records.where(is_second(records)).agg(F.max(timing.record_ms())).first()[0]
        )
        delay_ms = 0 if last_due_ms is None else last_due_ms - now_ms()
        if delay_ms > millis(self.patience):
            raise ValueError(
                f"a second copy is not due for {delay_ms} ms; the service or scheduled runs can hold it"
            )
        time.sleep(max(delay_ms, 0) / timing.SECOND_MS)
        messages = to_kafka(sort_for_sending(records) if self.keep_order else records)
        messages.write.save(format=FORMAT, mode="append", **self.writer_options())


def read_connection_options(path: str) -> dict[str, str]:
    """Load Spark options from a ``name=value`` Kafka client config file, keeping credentials off the command line."""
    with open(path, encoding="utf-8") as lines:
        settings = [
            line.split("=", 1)
            for line in map(str.strip, lines)
            if line and not line.startswith("#")
        ]
    if any(len(setting) != 2 for setting in settings):
        raise ValueError(
            f"every setting in {path} must be one line of the form name=value"
        )
    return {f"kafka.{name.strip()}": value.strip() for name, value in settings}


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records. Kafka stores a single timestamp, which also serves as arrival time."""
    partition = col("partition").cast("bigint")
    header_ms = regexp_substr(
        envelope.get_header(TIME_HEADER), lit(r"\A-?[0-9]{1,15}\z")
    )
    return messages.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("record_id"),
        partition.alias("partition_no"),
        col("offset").alias("log_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        coalesce(timestamp_millis(header_ms.cast("bigint")), "timestamp").alias(
            "record_ts"
        ),
        col("timestamp").alias("arrival_ts"),
        _without_time_header().alias("headers"),
        lit(None).cast("int").alias("item_no"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to Kafka sink rows. Second copies need no headers, as their timestamp is the send time."""
    headers = _with_header(_without_time_header(), TIME_HEADER, timing.record_ms())
    if "reject_reason" in records.columns:
        reason = col("reject_reason")
        headers = when(reason.isNull(), headers).otherwise(
            _with_header(headers, REASON_HEADER, reason)
        )
    headers = when(~is_second(records), headers)
    return records.select(
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        headers.alias("headers"),
    )


def sort_for_sending(records: DataFrame) -> DataFrame:
    """Sort each input partition into send order in one task, making ``scheduled_ms`` non-decreasing by offset."""
    df = records.withColumn(
        "_lane", coalesce("partition_no", xxhash64("record_key"))
    ).repartition("_lane")
    if "scheduled_ms" in records.columns:
        offset_window = Window.partitionBy("_lane").orderBy("log_offset")
        running_max_ms = F.max(when(~is_second(records), col("scheduled_ms"))).over(
            offset_window
        )
        min_second_copy_ts = when(
            is_second(records), timestamp_millis(running_max_ms + 1)
        )
        df = df.withColumns(
            {
                "scheduled_ms": running_max_ms,
                "record_ts": greatest("record_ts", min_second_copy_ts),
            }
        )
    return df.sortWithinPartitions(*send_order_columns(records)).drop("_lane")


def _with_header(headers: Column, name: str, value: Column) -> Column:
    header = struct(
        lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
    )
    return concat(coalesce(headers, array()), array(header))


def _without_time_header() -> Column:
    return F.filter("headers", lambda header: ~header["key"].eqNullSafe(TIME_HEADER))
