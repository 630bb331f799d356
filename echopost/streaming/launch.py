"""Helpers for starting streaming queries with the settings that the library's stateful operators require."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from echopost.policy import to_interval_string
from echopost.session import configure, is_local, get_unset_settings, overridden
from echopost.sources.files import Location, write_text_once
from echopost.sources.tables import MergedTable
from echopost.sources.topics import Outlets, Topic

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a hot key's session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_REQUIRED_SETTINGS = {
    # The delay queue would release rows early under the "max" policy.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Makes Spark filter late rows using the previous micro-batch's watermark.
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per file rename.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Threads that share a session must not see each other's settings while they start a query.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Configuration for triggering a query's micro-batches.

    Attributes:
        trigger: Keyword arguments for ``DataStreamWriter.trigger``.
        settings: Spark settings to apply with the trigger.
        admit: A validation hook called with the batch ID before each micro-batch. Raises to abort the batch.
    """

    trigger: Mapping[str, Any]
    settings: Mapping[str, str] = field(default_factory=dict)
    admit: Callable[[int], None] = lambda batch_id: None


TRIGGER_AVAILABLE_NOW = TriggerConfig({"availableNow": True})
TRIGGER_ONCE = TriggerConfig({"once": True})


def every(interval: timedelta) -> TriggerConfig:
    """Return a processing-time trigger that runs one micro-batch per interval until the query is stopped."""
    return TriggerConfig({"processingTime": to_interval_string(interval)})


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a crash it is replayed with the same rows, query ID (``job``) and batch ID (``number``)."""

    rows: DataFrame
    job: str
    number: int

    @property
    def label(self) -> str:
        """A batch identifier that is unique even across queries writing to the same sink."""
        return f"{self.job}-{self.number}"

    def claim(self, table_path: str) -> None:
        """Make this query the table's only writer. Another query's batch IDs would restart at 0 and be skipped."""
        owner_file = Location(self.rows.sparkSession, table_path) / "_job"
        if not owner_file.exists():
            write_text_once(owner_file, self.job)
        if owner_file.read_text() != self.job:
            raise ValueError(f"{table_path} is kept by a query with another checkpoint")


def get_state_partition_count(spark: SparkSession) -> int:
    """Return a new query's state partition count: the session's shuffle partitions if set, else one per core.

    Each partition costs a task and a commit per micro-batch, so local mode is capped at the number of cores.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or cores)
    return min(num_partitions, cores) if is_local(spark) else num_partitions


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query with temporary config overrides. The query keeps its own copy, and the session is restored."""
    defaults = _STATE_STORE_DEFAULTS | (
        _MOUNTED_CHECKPOINT_DEFAULTS if Location(spark, checkpoint).is_mounted() else {}
    )
    with _query_start_lock:
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_state_partition_count(spark))
        }
        with overridden(
            configure(spark),
            {
                **get_unset_settings(spark, defaults),
                **_REQUIRED_SETTINGS,
                **shuffle_conf,
                **trigger_config.settings,
            },
        ):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger_config.trigger)
                .start()
            )


def start_foreach_batch_query(
    stream: DataFrame,
    handler: Callable[[MicroBatch], Any],
    checkpoint: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trigger_config.admit(batch_id)
        handler(
            MicroBatch(
                batch_df,
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            )
        )

    return start(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        trigger_config,
    )


def start_append_query(
    stream: DataFrame,
    sink: Topic | Outlets,
    checkpoint: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that appends to a sink: exactly once for folders, at least once for Kafka."""
    return start_foreach_batch_query(
        stream,
        lambda batch: sink.append(batch.rows, batch.label),
        checkpoint,
        trigger_config,
    )


def start_merge_query(
    stream: DataFrame,
    table: MergedTable,
    checkpoint: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into a table, exactly once."""

    def merge_batch(batch: MicroBatch) -> None:
        batch.claim(table.path)
        table.merge(batch.rows, batch.number)

    return start_foreach_batch_query(stream, merge_batch, checkpoint, trigger_config)


def ensure_no_late_rows_dropped(query: StreamingQuery) -> None:
    """Raise an error if a recent micro-batch dropped late rows, which the library's clocks are designed to prevent."""
    for progress in query.recentProgress:
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise RuntimeError(
                f"micro-batch {progress.batchId} dropped {num_dropped} rows that were behind its clock"
            )


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the ``with`` block exits, even if it raises."""
    try:
        yield query
    finally:
        query.stop()
