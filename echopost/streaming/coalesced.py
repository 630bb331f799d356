"""A re-delivery service that coalesces duplicate payloads into one pending entry and one second copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from echopost.functions.envelope import DELAYED
from echopost.functions.timing import END_OF_TIME_MS
from echopost.operators.coalesce import coalesce_pending
from echopost.operators.copies import to_first_copies, release_due
from echopost.operators.schedule import to_pending, prepare, drop_raw_bytes
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources import schemas
from echopost.sources.files import ROUTE_COLUMN
from echopost.sources.tables import CARRIED
from echopost.sources.topics import OUTPUT, Outlets, route_by_validity
from echopost.streaming.carry import (
    SegmentedStateStore,
    StatefulOperator,
    start_stateful_query,
)
from echopost.streaming.checkpoints import ServiceCheckpoint
from echopost.streaming.feeds import Feed


def start_coalescing_service(
    feed: Feed,
    outlets: Outlets,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    per_partition: bool = True,
    *,
    backlog: DataFrame | None = None,
    started_ms: int | None = None,
) -> StreamingQuery:
    """Emit every first copy, and one second copy per entry with its ``merged`` count.

    Open entries are stored in the checkpoint and evicted on release. Backlog entries, and all entries after
    a delay change, are rescheduled from their last record's time and labelled ``resumed``. New duplicates
    are merged into them as usual. ``backlog`` and ``started_ms`` work as in the non-coalescing service.
    """

    def start_recovery_query(
        recovery_feed: Feed, previous_policy: Policy
    ) -> StreamingQuery:
        return start_coalescing_service(
            recovery_feed, outlets, checkpoint, previous_policy, per_partition
        )

    service_checkpoint = _service_checkpoint(feed.records.sparkSession, checkpoint)
    generation = service_checkpoint.open(
        feed, policy, backlog, started_ms, start_recovery_query
    )
    due_ms = least("release_ms", lit(END_OF_TIME_MS))

    def coalesce_and_release(
        prepared: DataFrame, open_entries: DataFrame, clock_ms: int
    ) -> DataFrame:
        new_entries = to_pending(prepared).withColumn("emission", lit(DELAYED))
        entries = coalesce_pending(
            new_entries.unionByName(open_entries, allowMissingColumns=True),
            per_partition,
        )
        entries = entries.withColumn(
            ROUTE_COLUMN, when(due_ms <= clock_ms, OUTPUT).otherwise(CARRIED)
        )
        if feed.live or started_ms is not None:
            earliest_ms = clock_ms if feed.live else started_ms + 1
            entries = entries.withColumn(
                "release_ms", greatest("release_ms", lit(earliest_ms))
            )
        first_copies = route_by_validity(
            to_first_copies(prepared).withColumn("merged", lit(1))
        )
        return first_copies.unionByName(
            release_due(entries, col(ROUTE_COLUMN) == OUTPUT), allowMissingColumns=True
        )

    prepared = drop_raw_bytes(prepare(feed.records, policy, started_ms))
    operator = StatefulOperator(
        coalesce_and_release, schemas.OPEN_ENTRY, "content_key", due_ms
    )
    state_overrides = {generation.first_batch: service_checkpoint.backlog(generation)}
    return start_stateful_query(
        feed, prepared, operator, outlets.routes, checkpoint, state_overrides
    )


def read_open_entries(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a coalescing service's unreleased entries, which another service can use as its ``backlog``."""
    return _service_checkpoint(spark, checkpoint).pending()


def _service_checkpoint(spark: SparkSession, path: str) -> ServiceCheckpoint:
    state = SegmentedStateStore(path, schemas.OPEN_ENTRY)
    return ServiceCheckpoint(
        spark,
        path,
        schemas.OPEN_ENTRY,
        lambda _: state.read(spark, state.segments(spark)),
    )
