"""Replay stored records as a stream, using their recorded arrival times as the clock."""

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from echopost.functions import timing
from echopost.sources.files import Location, write_once, write_text_once
from echopost.streaming.feeds import Feed
from echopost.streaming.launch import (
    TriggerConfig,
    ensure_no_late_rows_dropped,
    stopping,
)

# A no-data micro-batch would apply the next step's watermark before that step is replayed.
_REPLAY_TRIGGER = TriggerConfig(
    {"processingTime": "0 seconds"},
    {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
)

_STEP_ROWS_PER_CORE = 1_000_000
_MAX_STEPS_PER_TASK = 8
_FILES_PER_CORE = 3
_MIN_FILE_ROWS = 10_000
_MIN_BUCKETS = 2
_MAX_BUCKETS = 1000


class Replay:
    """Replay stored records as a stream, using their ``arrival_ts`` as the clock.

    A single pass partitions the records into steps of roughly equal size, each named after its end time.
    Each step becomes one micro-batch, so no row is late regardless of storage order. The steps are
    persisted in ``folder``, and a new instance on that folder resumes where the previous one stopped.
    A changed set of input files is rejected, because the existing steps would omit the new records.

    Args:
        stops: Timestamps at which :meth:`play` can be asked to stop.
        drain: Whether to advance the clock past the last arrival until no rows are pending.
        num_buckets: Number of equal-sized buckets; derived from the record count by default.
    """

    def __init__(
        self,
        records: DataFrame,
        folder: str,
        stops: Sequence[int] = (),
        drain: bool = True,
        num_buckets: int | None = None,
    ):
        self._spark = records.sparkSession
        self._schema = (
            f"{records.schema.toDDL()}, clock_ms bigint, next_clock_ms bigint"
        )
        self._ahead = Location(self._spark, f"{folder}/ahead")
        self._played = Location(self._spark, f"{folder}/played")
        _ensure_input_unchanged(Location(self._spark, f"{folder}/input"), records)
        if not self._ahead.exists():
            record_count, (*boundaries, last_arrival_ms) = _compute_bucket_boundaries(
                records, num_buckets
            )
            end_ms = timing.END_OF_TIME_MS if drain else last_arrival_ms
            self._write_steps(
                records, record_count, sorted({*boundaries, *stops, end_ms})
            )
        self._played.make_folder()

    def feed(self, after_ms: int | None = None) -> Feed:
        """Return the input stream for a query. When taking over from another, ``after_ms`` skips records up to its stop."""
        stream_df = self._spark.readStream.schema(self._schema).parquet(
            self._played.path, recursiveFileLookup=True
        )
        records = stream_df.where(col("next_clock_ms").isNull()).drop("next_clock_ms")
        if after_ms is not None:
            records = records.where(col("clock_ms") > after_ms)
        ticks = stream_df.where(col("next_clock_ms").isNotNull()).select(
            "clock_ms", "next_clock_ms"
        )
        reached_ms = max(map(int, self._played.labels("step")), default=None)
        return Feed(records, ticks, _REPLAY_TRIGGER, live=False, reached_ms=reached_ms)

    def play(self, query: StreamingQuery, until_ms: int | None = None) -> None:
        """Run a query that reads :meth:`feed` until a configured stop or the end of the replay, then stop it."""
        with stopping(query):
            pending_steps = self._ahead.labels("step")
            if until_ms is not None and str(
                until_ms
            ) not in pending_steps + self._played.labels("step"):
                raise ValueError(f"{until_ms} is not one of this replay's stops")
            _process_all_available(query)
            for clock_ms in sorted(map(int, pending_steps)):
                if until_ms is None or clock_ms <= until_ms:
                    (self._ahead / f"step={clock_ms}").move_to(
                        self._played / f"step={clock_ms}"
                    )
                    _process_all_available(query)

    def _write_steps(
        self, records: DataFrame, record_count: int, boundaries: list[int]
    ) -> None:
        steps = _assign_replay_steps(records, boundaries)
        if len(boundaries) > _MAX_STEPS_PER_TASK:
            # Rebalance, or unsorted input would make every task write a small file for every step.
            steps = steps.hint("rebalance", "step")
        # Cap the file size, or sorted input would produce too few files per step to use all cores.
        target_file_count = (
            len(boundaries)
            * self._spark.sparkContext.defaultParallelism
            * _FILES_PER_CORE
        )
        write_once(
            steps,
            self._ahead.path,
            partitionBy="step",
            maxRecordsPerFile=max(record_count // target_file_count, _MIN_FILE_ROWS),
        )


def _ensure_input_unchanged(marker: Location, records: DataFrame) -> None:
    file_list_hash = hashlib.sha256(
        "\n".join(sorted(records.inputFiles())).encode()
    ).hexdigest()
    if (
        not write_text_once(marker, file_list_hash)
        and marker.read_text() != file_list_hash
    ):
        raise ValueError(
            "the input has changed since this replay began; play it with a new folder and checkpoint"
        )


def _process_all_available(query: StreamingQuery) -> None:
    # The first call can return early if a directory listing started just before the new files were added.
    query.processAllAvailable()
    query.processAllAvailable()
    ensure_no_late_rows_dropped(query)


def _compute_bucket_boundaries(
    records: DataFrame, num_buckets: int | None
) -> tuple[int, list[int]]:
    """Return the record count and the last arrival time in each roughly equal-sized bucket."""
    probabilities = expr(
        f"array{tuple(bucket / _MAX_BUCKETS for bucket in range(1, _MAX_BUCKETS))}"
    )
    arrival_ms = timing.arrival_ms()
    aggregates = (
        count("*"),
        percentile_approx(arrival_ms, probabilities, _MAX_BUCKETS),
        F.max(arrival_ms),
    )
    record_count, quantiles, last_arrival_ms = records.agg(*aggregates).first()
    if record_count == 0:
        return record_count, [0] * _MIN_BUCKETS
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    target_buckets = num_buckets or math.ceil(
        record_count / (num_cores * _STEP_ROWS_PER_CORE)
    )
    num_buckets = min(max(target_buckets, _MIN_BUCKETS), _MAX_BUCKETS)
    return record_count, [
        quantiles[bucket * _MAX_BUCKETS // num_buckets - 1]
        for bucket in range(1, num_buckets)
    ] + [last_arrival_ms]


def _assign_replay_steps(records: DataFrame, boundaries: list[int]) -> DataFrame:
    """Tag each record with its step's ``clock_ms`` and add one clock tick row per step."""
    clock_arrays = (
        lit(timestamps).cast("array<bigint>")
        for timestamps in (boundaries, [*boundaries[1:], boundaries[-1]])
    )
    ticks = records.sparkSession.tvf.inline(arrays_zip(*clock_arrays)).toDF(
        "clock_ms", "next_clock_ms"
    )
    bucketed_records = records.withColumn(
        "clock_ms", _binary_search_ceiling(timing.arrival_ms(), boundaries)
    )
    return bucketed_records.unionByName(ticks, allowMissingColumns=True).withColumn(
        "step", col("clock_ms")
    )


def _binary_search_ceiling(timestamp_ms: Column, boundaries: list[int]) -> Column:
    """Build a binary search expression for the first of the ascending boundaries at or after ``timestamp_ms``."""
    if len(boundaries) == 1:
        return lit(boundaries[0]).cast("bigint")
    lower_half = boundaries[: len(boundaries) // 2]
    upper_half = boundaries[len(boundaries) // 2 :]
    lower_branch = when(
        timestamp_ms <= lower_half[-1], _binary_search_ceiling(timestamp_ms, lower_half)
    )
    return lower_branch.otherwise(_binary_search_ceiling(timestamp_ms, upper_half))
