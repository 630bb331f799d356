"""Record streams paired with a clock, so that the same jobs can run live or on a historical replay."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_millis,
    unix_millis,
)

from echopost.functions import timing
from echopost.streaming.batch_log import BatchLog
from echopost.streaming.launch import TRIGGER_AVAILABLE_NOW, TriggerConfig, every

EVERY_SECOND = every(timedelta(seconds=1))


@dataclass(frozen=True)
class Feed:
    """A record stream and its clock.

    Attributes:
        records: A stream with ``clock_ms``, the clock time of each record's micro-batch. All records in
            later micro-batches arrive after that time.
        ticks: One heartbeat row per micro-batch, including empty ones. It has ``clock_ms`` and
            ``next_clock_ms``, a lower bound on the next micro-batch's clock time. Watermarks use
            the latter, because Spark applies them one micro-batch after computing them.
        pace: The micro-batch trigger configuration.
        live: Whether released copies are stamped with wall-clock time rather than their due time.
        reached_ms: The time up to which a recorded clock has already been replayed, if any.
    """

    records: DataFrame
    ticks: DataFrame
    pace: TriggerConfig
    live: bool
    reached_ms: int | None = None

    def continuing(self, checkpoint: str) -> "Feed":
        """Return a feed that resumes from a checkpoint with a monotonic clock.

        The clock is clamped to the checkpoint's watermark until wall-clock time catches up. If the wall clock
        moves backwards while the query runs, the query fails before any data is lost and can be restarted.
        """
        if not self.live:
            return self
        log = BatchLog(self.records.sparkSession, checkpoint)
        min_clock_ms = log.watermark_ms()

        def validate_batch(batch_id: int) -> None:
            started_ms, watermark_ms = log.times(batch_id)
            if max(started_ms, min_clock_ms) < watermark_ms:
                raise RuntimeError(
                    f"the clock was set back by {watermark_ms - started_ms} ms or more; start again"
                )
            self.pace.admit(batch_id)

        clock = greatest("clock_ms", lit(min_clock_ms))
        records = self.records.withColumns(
            {"clock_ms": clock, "arrival_ts": _arrival_time(clock)}
        )
        ticks = self.ticks.withColumns({"clock_ms": clock, "next_clock_ms": clock})
        return replace(
            self,
            records=records,
            ticks=ticks,
            pace=replace(self.pace, admit=validate_batch),
        )

    def steady_ticks(self) -> DataFrame:
        """Return at least one tick per micro-batch. ``availableNow`` yields only one, so records also act as ticks."""
        if not self.live:
            return self.ticks
        # A checkpoint requires the same sources under any trigger. With limit(0), this one is listed but never read.
        tick_source = (
            self.records
            if self.pace.trigger == TRIGGER_AVAILABLE_NOW.trigger
            else self.records.limit(0)
        )
        return self.ticks.union(
            tick_source.select("clock_ms", col("clock_ms").alias("next_clock_ms"))
        )

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Add ``event_ts``, the arrival millisecond plus the watermark shift, with a watermark that tracks the clock.

        Windows on it close on time while the input is idle, and no record is dropped as late. Tick rows
        remain in the result with a null ``arrival_ts``, so count that column rather than all rows.
        """
        event_ts = timestamp_millis(
            coalesce(timing.arrival_ms(), "next_clock_ms") + timing.WATERMARK_SHIFT_MS
        )
        with_ticks = df.unionByName(self.ticks, allowMissingColumns=True)
        return with_ticks.withColumn("event_ts", event_ts).withWatermark(
            "event_ts", "0 seconds"
        )


def wall_clock_feed(
    records: DataFrame, trigger_config: TriggerConfig = EVERY_SECOND
) -> Feed:
    """Create a processing-time feed, where a record arrives when its micro-batch starts.

    Spark checkpoints the batch timestamp, so a batch replayed after a crash sees the same time.
    """
    now = unix_millis(current_timestamp())
    return Feed(
        records.withColumns({"arrival_ts": _arrival_time(now), "clock_ms": now}),
        _clock_ticks(records, now),
        trigger_config,
        True,
    )


def draining_feed(
    records: DataFrame, trigger_config: TriggerConfig = EVERY_SECOND
) -> Feed:
    """Create a feed that uses recorded timestamps and drains all pending rows in every micro-batch.

    Copies are stamped with their due time, as in a backfill, regardless of when the service runs. Use this
    feed for re-delivery only: windowed aggregations would treat its records as late.
    """
    end = lit(timing.END_OF_TIME_MS)
    return Feed(
        records.withColumn("clock_ms", end),
        _clock_ticks(records, end),
        trigger_config,
        live=False,
    )


def _arrival_time(clock: Column) -> Column:
    """Return the clock time minus 1 ms, so that an overdue record is due in its own micro-batch."""
    return timestamp_millis(clock - 1)


def _clock_ticks(records: DataFrame, clock: Column) -> DataFrame:
    rate_stream = records.sparkSession.readStream.load(
        format="rate-micro-batch",
        rowsPerBatch=1,
        numPartitions=1,
        advanceMillisPerBatch=0,
    )
    # The rate source's timestamp stays at the epoch. Referencing it stops Catalyst from constant-folding the clock.
    tick_ms = greatest(clock, unix_millis("timestamp"))
    return rate_stream.select(tick_ms.alias("clock_ms"), tick_ms.alias("next_clock_ms"))
