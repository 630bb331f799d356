"""Stateful streaming queries that persist their state in a table between micro-batches.

Spark's keyed state sends all rows of a key to one task. Logic that needs a payload's rows in order
instead runs the batch operators, which split hot payloads, over the new rows and the state rows.

The table is split into segments by the micro-batch that wrote them and by due-time bucket. A
micro-batch rewrites only the segments that contain a due row or share a key with a new row.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from echopost.functions import timing
from echopost.operators.skew import skew_join
from echopost.session import overridden
from echopost.sources.files import (
    ROUTE_COLUMN,
    Location,
    WrittenFolder,
    write_text_once,
)
from echopost.sources.scratch import (
    COPARTITIONED_JOIN_CONF,
    materialize,
    temporary_tables,
)
from echopost.sources.tables import CARRIED
from echopost.sources.topics import Folder, Topic, append_routes
from echopost.streaming.feeds import Feed
from echopost.streaming.launch import MicroBatch, start_foreach_batch_query

# Boundaries between buckets, as the time remaining until a row is due.
_DUE_BUCKET_BOUNDS_MS = (
    10 * timing.SECOND_MS,
    45 * timing.SECOND_MS,
    5 * timing.MINUTE_MS,
    timing.HOUR_MS,
)

# Above this many segments, the smallest are compacted into the current rewrite.
_MAX_SEGMENTS = 128


@dataclass(frozen=True)
class StatefulOperator:
    """The processing logic and state definition of a stateful query.

    Attributes:
        step: Takes the new rows, a subset of the state and the clock time, and returns rows with a route. The
            subset includes at least the state rows that are due or share a key with a new row.
        schema: The schema of the state rows.
        key: The column that matches new rows to state rows.
        due_ms: The clock time at which a state row must be processed even without new input.
    """

    step: Callable[[DataFrame, DataFrame, int], DataFrame]
    schema: str
    key: str
    due_ms: Column


class StateSegment(NamedTuple):
    span: int
    label: str
    rows: int
    first_due_ms: int


class SegmentedStateStore:
    """A query's state table, stored inside its checkpoint so that the two stay together."""

    def __init__(self, checkpoint: str, schema: str):
        self._path = f"{checkpoint}/carried"
        self._schema = schema
        self._spans = [
            Folder(f"{self._path}/span-{bucket}")
            for bucket in range(len(_DUE_BUCKET_BOUNDS_MS) + 1)
        ]
        self._made: dict[StateSegment | int, WrittenFolder] = {}
        self._current: set[StateSegment | int] = set()

    def segments(
        self, spark: SparkSession, before: int | None = None
    ) -> list[StateSegment]:
        """List the segments in the latest manifest, or in the last one preceding batch ID ``before``."""
        batch_ids = [
            i
            for i in map(int, self._lists(spark).labels("step"))
            if before is None or i < before
        ]
        manifest = (
            json.loads((self._lists(spark) / f"step={max(batch_ids)}").read_text())
            if batch_ids
            else []
        )
        return [StateSegment(*fields) for fields in manifest]

    def read(self, spark: SparkSession, segments: Sequence[StateSegment]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(*map(self._folder, segments))

    def holding(
        self, segments: Sequence[StateSegment], keys: DataFrame
    ) -> list[StateSegment]:
        """Return the segments that contain any of the keys, reading only the key and segment ID columns."""
        if not segments:
            return []
        reader = keys.sparkSession.read.schema(
            f"{keys.schema.toDDL()}, _span int, _label string"
        )
        state_keys = reader.parquet(*map(self._folder, segments)).distinct()
        matched = skew_join(
            state_keys,
            materialize(keys.distinct()),
            keys.columns,
            "_label",
            "left_semi",
        )
        segment_ids = set(matched.select("_span", "_label").distinct().collect())
        return [
            segment
            for segment in segments
            if (segment.span, segment.label) in segment_ids
        ]

    def commit(
        self,
        batch: MicroBatch,
        df: DataFrame,
        topics: Mapping[str, Topic],
        retained: Sequence[StateSegment],
    ) -> None:
        """Write routed rows to the topics, and store rows with ``_span`` and ``_due_ms`` alongside retained segments.

        The segment manifest is written last, so a failed micro-batch is retried from the same state.
        """
        spark = df.sparkSession
        bucket = col("_span")
        metrics = Observation()
        routes = {
            f"{CARRIED}-{index}": folder for index, folder in enumerate(self._spans)
        }
        due_by_route = {
            route: when(bucket == index, col("_due_ms"))
            for index, route in enumerate(routes)
        }
        df = df.observe(
            metrics,
            *(
                struct(count(due), F.min(due)).alias(route)
                for route, due in due_by_route.items()
            ),
        )
        route = coalesce(concat(lit(f"{CARRIED}-"), bucket), ROUTE_COLUMN)
        df = df.withColumns(
            {ROUTE_COLUMN: route, "_label": when(bucket.isNotNull(), batch.label)}
        ).drop("_due_ms")
        written_folders = append_routes(df, {**topics, **routes}, batch.label)
        added = {
            route: StateSegment(index, batch.label, *metrics.get[route])
            for index, route in enumerate(routes)
        }
        segments = [*retained, *(segment for segment in added.values() if segment.rows)]
        manifest_file = self._lists(spark) / f"step={batch.number}"
        if write_text_once(manifest_file, json.dumps(segments)):
            self._made[batch.number] = WrittenFolder(manifest_file)
        self._made |= {
            added[route]: written_folders[route]
            for route in written_folders.keys() & routes
        }

        previous, self._current = self._current, {batch.number, *segments}
        for obsolete in self._made.keys() - previous - self._current:
            self._made.pop(obsolete).discard()

    def _folder(self, segment: StateSegment) -> str:
        return self._spans[segment.span].batch_path(segment.label)

    def _lists(self, spark: SparkSession) -> Location:
        return Location(spark, f"{self._path}/segments")


def start_stateful_query(
    feed: Feed,
    df: DataFrame,
    operator: StatefulOperator,
    topics: Mapping[str, Topic],
    checkpoint: str,
    state_overrides: Mapping[int, DataFrame] | None = None,
) -> StreamingQuery:
    """Run the operator on each micro-batch with new rows or due state. ``df`` must retain the feed's ``clock_ms``.

    Args:
        state_overrides: Rows that replace the entire state at the start of a micro-batch, keyed by batch ID.
    """
    state = SegmentedStateStore(checkpoint, operator.schema)

    def process_batch(batch: MicroBatch) -> None:
        spark = batch.rows.sparkSession
        metrics = Observation()
        observed = batch.rows.observe(
            metrics, F.max("clock_ms").alias("clock_ms"), count("_is_new").alias("new")
        )
        with temporary_tables(), overridden(spark, COPARTITIONED_JOIN_CONF):
            new_rows = materialize(
                observed.where(col("_is_new")).drop("_is_new", "clock_ms")
            )
            clock_ms = metrics.get["clock_ms"]
            override = (state_overrides or {}).get(batch.number)
            segments = (
                state.segments(spark, before=batch.number) if override is None else []
            )
            retained = [
                segment
                for segment in segments
                if clock_ms is None or segment.first_due_ms > clock_ms
            ]
            if metrics.get["new"]:
                unaffected = set(retained) - set(
                    state.holding(retained, new_rows.select(operator.key))
                )
                retained = sorted(
                    unaffected, key=lambda segment: (-segment.rows, segment)
                )[:_MAX_SEGMENTS]
            elif retained == segments and override is None and batch.number > 0:
                return
            state_rows = (
                state.read(spark, sorted(set(segments) - set(retained)))
                if override is None
                else override
            )
            state.commit(
                batch,
                _bucket_by_due_time(
                    operator.step(new_rows, state_rows, clock_ms),
                    operator.due_ms,
                    clock_ms,
                ),
                topics,
                retained,
            )

    with_ticks = df.withColumn("_is_new", lit(True)).unionByName(
        feed.ticks.select("clock_ms"), allowMissingColumns=True
    )
    return start_foreach_batch_query(with_ticks, process_batch, checkpoint, feed.pace)


def _bucket_by_due_time(routed: DataFrame, due_ms: Column, clock_ms: int) -> DataFrame:
    bucket = sum(
        (due_ms > clock_ms + bound_ms).cast("int") for bound_ms in _DUE_BUCKET_BOUNDS_MS
    )
    return routed.withColumns(
        {"_span": when(col(ROUTE_COLUMN) == CARRIED, bucket), "_due_ms": due_ms}
    )
