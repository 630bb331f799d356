"""Re-deliver stored records in a single batch. Each copy is timestamped with its emission time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, timestamp_millis

from echopost.operators.coalesce import coalesce_pending
from echopost.operators.copies import to_second_copies, to_first_copies, redeliver
from echopost.operators.redrive import unwrap_rejects
from echopost.operators.schedule import to_pending, prepare, drop_raw_bytes
from echopost.operators.typed import to_request_copies, redeliver_typed, request_records
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.session import overridden
from echopost.sources.schemas import IDENTITY_COLUMNS
from echopost.sources.scratch import (
    COPARTITIONED_JOIN_CONF,
    materialize_with_row_ids,
    temporary_tables,
    drop_row_ids,
)
from echopost.sources.topics import Folder, Outlets, exclude_existing


def backfill(
    records: DataFrame, outlets: Outlets, policy: Policy = DEFAULT_POLICY
) -> None:
    """Write both copies of each valid record and quarantine the rest, in one pass without a shuffle.

    A rerun skips records that already exist in either outlet.
    """
    outlets.append(redeliver(outlets.unsent(records), policy))


def coalesced_backfill(
    records: DataFrame,
    outlets: Outlets,
    policy: Policy = DEFAULT_POLICY,
    per_partition: bool = False,
) -> None:
    """Like :func:`backfill`, but duplicate payloads pending at the same time in this run share one second copy."""
    with temporary_tables(), overridden(records.sparkSession, COPARTITIONED_JOIN_CONF):
        prepared = materialize_with_row_ids(
            drop_raw_bytes(prepare(outlets.unsent(records), policy))
        )
        first_copies = to_first_copies(drop_row_ids(prepared)).withColumn(
            "merged", lit(1).cast("bigint")
        )
        second_copies = to_second_copies(
            coalesce_pending(to_pending(prepared), per_partition)
        ).drop("last_record_ms")
        outlets.append(
            first_copies.unionByName(second_copies, allowMissingColumns=True)
        )


def deliver_recoverable(
    spark: SparkSession,
    outlets: Outlets,
    recovery_topic: Folder,
    at_ms: int,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Recover payloads from the quarantine and deliver them to their intended output.

    The payloads are appended to ``recovery_topic`` with an arrival time no earlier than ``at_ms``, then processed
    by a regular backfill. The quarantine is not modified, and reruns do not recover or send duplicates.
    """
    arrival_ts = greatest("arrival_ts", timestamp_millis(lit(at_ms)))
    rejects = outlets.quarantine.read(spark).withColumn("arrival_ts", arrival_ts)
    payloads = unwrap_rejects(rejects, policy).where(col("reject_reason").isNull())
    recovery_topic.append(
        exclude_existing(payloads, [recovery_topic], *IDENTITY_COLUMNS)
    )
    backfill(recovery_topic.read(spark), outlets, policy)


def typed_backfill(
    exports: DataFrame, table: Folder, policy: Policy = DEFAULT_POLICY
) -> None:
    """Write both copies of each typed request to one typed table. Raises ValueError on a schema mismatch."""
    copies = to_request_copies(redeliver_typed(request_records(exports), policy))
    table.append(exclude_existing(copies, [table], "request_id"))
