"""Dataset access (one ``<name>.parquet`` per table), job workspaces and default query timestamps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from echopost.policy import epoch_ms
from echopost.sources import schemas
from echopost.sources.scratch import new_scratch_path
from echopost.sources.topics import Folder, Outlets

TAKEOVER_MS = epoch_ms("2024-05-14T21:00:30")
STOP_MS = epoch_ms("2024-05-15T00:00:00")
RESTART_MS = epoch_ms("2024-05-15T00:00:30")

_SCHEMAS = {
    "input_records": schemas.RECORD,
    "sent_records": schemas.SENT_RECORD,
    "payload_changelog": schemas.CHANGE,
    "schedule_changelog": schemas.CHANGE,
    "active_timers": schemas.TIMER,
    "service_logs": schemas.LOG_LINE,
}

# Set this to true to repartition tables that have too few row groups to use all cores.
SPREAD_INPUT = "spark.echopost.spreadInput"


@dataclass(frozen=True)
class Dataset:
    """Reader that loads tables with their declared schemas.

    Parsing payloads is much more expensive than reading them, so when ``SPREAD_INPUT`` is enabled, tables
    read with ``parsed=True`` are first repartitioned across all cores. Otherwise, reading adds no shuffle.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, parsed: bool = False) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self._source(name, parsed).read(self.spark, _SCHEMAS[name])

    def stream(self, name: str, parsed: bool = False) -> DataFrame:
        """Read the full table as a streaming DataFrame."""
        return self._source(name, parsed).stream(self.spark, _SCHEMAS[name])

    def _source(self, name: str, parsed: bool) -> Folder:
        should_repartition = (
            parsed and self.spark.conf.get(SPREAD_INPUT, "false").lower() == "true"
        )
        return Folder(
            self.path(name),
            spread_by=_SCHEMAS[name].split()[0] if should_repartition else None,
        )


class Workspace:
    """Isolated scratch directories for a single job run."""

    def __init__(self, spark: SparkSession, job: str):
        self._root = new_scratch_path(spark, job)
        self.output = Folder(self.path("output"))
        self.quarantine = Folder(self.path("quarantine"))
        self.outlets = Outlets(self.output, self.quarantine)
        self.checkpoint = self.path("checkpoint")
        self.table = self.path("table")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"
