"""A delay queue implemented as a streaming aggregation, so that buffered rows never leave the JVM.

In append mode, Spark emits a group and evicts its state when the watermark reaches the group's event
time. Here the event time is the row's due time, and the watermark tracks the clock.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
)

from echopost.functions.timing import END_OF_TIME_MS, WATERMARK_SHIFT_MS

_DUE_COLUMN = "due_ts"
_NEVER_MS = END_OF_TIME_MS + 1


def hold_until_due(df: DataFrame, ticks: DataFrame) -> DataFrame:
    """Buffer each row in state until the feed's clock reaches its ``release_ms``, then emit and evict it.

    State is keyed by the whole row, so hot keys or payloads do not cause skew. Identical rows share
    a counter and are all emitted. A row must be due after the clock time of all earlier micro-batches,
    which :meth:`Feed.continuing` ensures. A row due after ``END_OF_TIME_MS`` keeps its
    ``release_ms`` and is emitted when a recorded clock reaches ``END_OF_TIME_MS``.
    """
    row_counts = (
        _with_due_time(df, ticks)
        .groupBy(_DUE_COLUMN, *df.columns)
        .agg(count("*").alias("_copies"))
    )
    return _explode_copies(row_counts).drop(_DUE_COLUMN)


def read_held(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the rows buffered by :func:`hold_until_due` from a query's checkpoint without modifying its state."""
    # The reader needs the state store coordinator, which only starts on first use of the streaming query manager.
    _ = spark.streams
    state = spark.read.format("statestore").load(checkpoint)
    return _explode_copies(
        state.select("key.*", col("value.count").alias("_copies"))
    ).drop(_DUE_COLUMN)


def _with_due_time(df: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the due time column, with a watermark that tracks the clock rather than the due times.

    Spark requires a watermark on the grouping column, where one future-dated row would advance it too
    far. The global watermark is the minimum of all watermarks, so each tick advances the due-time
    watermark to the far future and sets a second watermark to the clock.
    """
    with_due_time = df.withColumn(_DUE_COLUMN, least("release_ms", lit(END_OF_TIME_MS)))
    sentinel_ticks = ticks.select(
        greatest("next_clock_ms", lit(_NEVER_MS)).alias(_DUE_COLUMN)
    )
    due_stream = _with_shifted_watermark(
        with_due_time.unionByName(sentinel_ticks, allowMissingColumns=True)
    )
    clock_stream = _with_shifted_watermark(
        ticks.select(col("next_clock_ms").alias(_DUE_COLUMN))
    )
    # These filters remove all ticks. They reference the event time, so Catalyst cannot push them below the watermarks.
    is_sentinel = unix_millis(_DUE_COLUMN) == _NEVER_MS + WATERMARK_SHIFT_MS
    return due_stream.where(~is_sentinel).unionByName(
        clock_stream.where(is_sentinel), allowMissingColumns=True
    )


def _with_shifted_watermark(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _DUE_COLUMN, timestamp_millis(col(_DUE_COLUMN) + WATERMARK_SHIFT_MS)
    ).withWatermark(_DUE_COLUMN, "0 seconds")


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    return row_counts.withColumn("_copies", explode(sequence(lit(1), "_copies"))).drop(
        "_copies"
    )
