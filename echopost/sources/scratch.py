"""Intermediate results, persisted to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from echopost.session import configure, is_local, shuffle_partitions
from echopost.sources.files import WRITER_DEFAULTS, Location, WrittenFolder, write_new

ROW_NO = "row_no"

# Allow a bucketed join when the bucket columns are a subset of the join keys.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_WRITER_NO = "writer_no"
_BUCKETS_PER_CORE = 2
_MAX_BUCKETS = 100_000

_Arguments = ParamSpec("_Arguments")

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_folders: WeakKeyDictionary[DataFrame, WrittenFolder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="echopost-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/echopost/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. Using Parquet also
    provides size statistics for join planning and enables column pruning.
    """
    return _store(rows, _cleanup.get())


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but add a unique ``row_no`` and bucket so :func:`join_by_row_id` need not shuffle it.

    The table is bucketed by writer task ID, so the write needs no shuffle either.
    """
    spark = configure(rows.sparkSession)
    table_name = f"echopost_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "rows")
    rows = rows.withColumn(ROW_NO, monotonically_increasing_id()).withColumn(
        _WRITER_NO, _writer_task_id()
    )
    # With fewer buckets than shuffle partitions, Spark may still choose to shuffle the table.
    num_buckets = max(
        _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark),
    )
    options = WRITER_DEFAULTS["parquet"] | {
        "compression": "snappy",
        "path": Location(spark, path).uri,
    }
    if cleanup := _cleanup.get():
        cleanup.callback(WrittenFolder(Location(spark, path)).discard)
    rows.write.bucketBy(min(num_buckets, _MAX_BUCKETS), _WRITER_NO).saveAsTable(
        table_name, "parquet", **options
    )
    # Bucketing requires a catalog table. The plan retains the bucket spec, so the entry can be dropped immediately.
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


def join_by_row_id(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Left-join rows from :func:`materialize_with_row_ids` to ``updates`` on ``row_no``.

    With ``COPARTITIONED_JOIN_CONF`` applied, only ``updates`` is shuffled.
    """
    keyed_updates = updates.withColumn(_WRITER_NO, _writer_task_id()).hint(
        "shuffle_hash"
    )
    return drop_row_ids(rows.join(keyed_updates, [_WRITER_NO, ROW_NO], "left"))


def drop_row_ids(rows: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`materialize_with_row_ids`."""
    return rows.drop(ROW_NO, _WRITER_NO)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _folders.pop(table).discard()


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that :func:`materialize` wrote within this context.

    Yields a function for materializing a result that outlives the context.
    """
    materialize_result = partial(_store, cleanup=_cleanup.get())
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield materialize_result


def leaving_only_result(
    report: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a report to materialize its result eagerly and delete its intermediate tables."""

    @wraps(report)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with temporary_tables() as materialize_result:
            return materialize_result(report(*args, **kwargs))

    return wrapper


def _writer_task_id() -> Column:
    """Extract the task's partition ID, which ``monotonically_increasing_id`` stores above the lower 33 bits."""
    return shiftright(ROW_NO, 33)


def _store(rows: DataFrame, cleanup: ExitStack | None) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "rows")
    # Spark chooses broadcast joins by file size, so stronger compression would understate the data size.
    output_dir = write_new(rows, path, compression="snappy")
    if cleanup:
        cleanup.callback(output_dir.discard)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folders[table] = output_dir
    return table
