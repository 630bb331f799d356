"""Re-delivery through scheduled batch runs, for teams that do not run a streaming job."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, when

from echopost.functions import timing
from echopost.functions.envelope import DELAYED
from echopost.operators.copies import second_copies_to_pending, redeliver
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources import schemas
from echopost.sources.files import ROUTE_COLUMN, Location, write_text_once
from echopost.sources.tables import CARRIED, CarriedTable
from echopost.sources.topics import Outlets, route_by_validity


@dataclass(frozen=True)
class Run:
    """The scope of one run: arrivals in (``after_ms``, ``through_ms``] and releases up to ``cutoff_ms``.

    The run also processes earlier arrivals from ``new_files``, the input files that no previous run has seen.
    """

    job: str
    number: int
    cutoff_ms: int
    after_ms: int | None
    through_ms: int
    new_files: list[str]


class ScheduledRedelivery:
    """An incremental batch job that carries unreleased second copies between runs in a pending table.

    Each run is recorded in a write-ahead ledger. An interrupted run is replayed with its recorded
    parameters before the next starts, so a retry never loses or duplicates a copy, regardless of its cutoff.

    Args:
        state: The directory for the ledger and the pending table.
    """

    def __init__(
        self,
        spark: SparkSession,
        outlets: Outlets,
        state: str,
        policy: Policy = DEFAULT_POLICY,
    ):
        self._spark = spark
        self._outlets = outlets
        self._policy = policy
        self._ledger = Location(spark, f"{state}/ledger")
        self._pending = CarriedTable(f"{state}/pending", schemas.COPY)

    def run(self, records: DataFrame, cutoff_ms: int, take_all: bool = False) -> None:
        """Send the first copies of new arrivals up to the cutoff, and the second copies due by then.

        Late-arriving files are picked up by the next run. A non-file source must be complete up to the
        cutoff. With ``take_all``, arrivals after the cutoff are processed too. Copies are tagged with their
        ``run_no``. No new run starts if the cutoff was already reached.
        """
        runs = self._runs()
        last_run = max(runs, key=lambda run: run.number, default=None)
        new_files = sorted(
            set(records.inputFiles()).difference(*(run.new_files for run in runs))
        )
        if last_run and last_run.number != self._pending.last_step(self._spark):
            self._execute(last_run, records.where(~_is_from_files(new_files)))
        if last_run and cutoff_ms <= last_run.cutoff_ms:
            return
        after_ms = last_run and last_run.through_ms
        latest_arrival_ms = (
            records.agg(F.max(timing.arrival_ms())).first()[0] if take_all else None
        )
        through_ms = max(
            bound
            for bound in (cutoff_ms, after_ms, latest_arrival_ms)
            if bound is not None
        )
        job_id, run_no = (
            (last_run.job, last_run.number + 1) if last_run else (uuid.uuid4().hex, 1)
        )
        run = Run(job_id, run_no, cutoff_ms, after_ms, through_ms, new_files)
        if not write_text_once(self._ledger / f"run={run_no}", json.dumps(asdict(run))):
            raise RuntimeError(f"run {run_no} was started by another process")
        self._execute(run, records)

    def pending(self) -> DataFrame:
        """Return the second copies that have not been released yet."""
        return second_copies_to_pending(self._pending.read(self._spark))

    def _runs(self) -> list[Run]:
        entries = (
            self._ledger / f"run={run_no}" for run_no in self._ledger.labels("run")
        )
        return [Run(**json.loads(entry.read_text())) for entry in entries]

    def _execute(self, run: Run, records: DataFrame) -> None:
        batch = records.where(
            col("arrival_ts") < timestamp_millis(lit(run.through_ms + 1))
        )
        if run.after_ms is not None:
            # Use two scans: one prunes row groups by timestamp and the other prunes files by path.
            is_recent = col("arrival_ts") >= timestamp_millis(lit(run.after_ms + 1))
            batch = batch.where(is_recent).union(
                batch.where(~is_recent & _is_from_files(run.new_files))
            )
        copies = redeliver(batch, self._policy).unionByName(
            self._pending.read(self._spark, before=run.number), allowMissingColumns=True
        )
        not_due = (col("emission") == DELAYED) & (timing.record_ms() > run.cutoff_ms)
        routed = route_by_validity(copies).withColumns(
            {
                ROUTE_COLUMN: when(not_due, CARRIED).otherwise(col(ROUTE_COLUMN)),
                "run_no": lit(run.number),
            }
        )
        self._pending.commit(routed, self._outlets.routes, run.job, run.number)


def _is_from_files(files: list[str]) -> Column:
    """Check whether a row comes from one of ``files``, matching both URI forms Spark uses (``:///`` and ``:/``)."""
    uris = {uri for file in files for uri in (file, file.replace(":///", ":/", 1))}
    return col("_metadata.file_path").isin(*uris) if files else lit(False)
