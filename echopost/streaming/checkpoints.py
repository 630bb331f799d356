"""Checkpoint data that the re-delivery service stores alongside Spark's own progress and state.

A query's state cannot be modified externally. Copies that must be scheduled from outside, because
they are migrated from another service or the delay has changed, are written to a backlog folder that
the query reads. Each change to the delay starts a new generation, whose backlog supersedes all
state left by earlier generations.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from echopost.functions.envelope import RESUMED
from echopost.operators.schedule import resume
from echopost.policy import Policy, now_ms
from echopost.sources.files import Location, write_once
from echopost.streaming.batch_log import BatchLog
from echopost.streaming.feeds import Feed
from echopost.streaming.launch import TRIGGER_ONCE


@dataclass(frozen=True, order=True)
class Generation:
    """A range of micro-batches that use the same delay, starting at ``first_batch``."""

    number: int
    wait_ms: int
    first_batch: int


class ServiceCheckpoint:
    """The checkpoint folder of one service.

    Args:
        schema: The schema of the pending copies.
        read_state: Reads a generation's pending copies from the service's state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        read_state: Callable[[Generation], DataFrame],
    ):
        self._spark = spark
        self._backlogs = Location(spark, f"{path}/backlog")
        self._log = BatchLog(spark, path)
        self._schema = schema
        self._read_state = read_state

    def generation(self) -> Generation | None:
        """Return the current generation, or None if the service has never been started."""
        labels = self._backlogs.labels("generation")
        return max(
            (Generation(*map(int, label.split("-"))) for label in labels), default=None
        )

    def open(
        self,
        feed: Feed,
        policy: Policy,
        backlog: DataFrame | None,
        started_ms: int | None,
        start_query: Callable[[Feed, Policy], StreamingQuery],
    ) -> Generation:
        """Return this run's generation, creating one on the first run (from ``backlog``) or if the delay changed.

        ``start_query`` starts the service. It is used to finish an uncommitted micro-batch with its original delay.
        """
        current = self.generation()
        if current is None:
            return self._begin(0, policy, backlog, started_ms)
        if current.wait_ms == policy.wait_ms:
            return current
        if feed.live:
            if self._log.has_open_batch():
                previous_policy = replace(
                    policy, wait=timedelta(milliseconds=current.wait_ms)
                )
                start_query(
                    replace(feed, pace=TRIGGER_ONCE), previous_policy
                ).awaitTermination()
            started_ms = max(now_ms(), self._log.watermark_ms())
        elif self._log.has_open_batch():
            raise RuntimeError(
                "the last run stopped within a micro-batch; let it catch up once under its old wait"
            )
        elif (
            started_ms is None
            or feed.reached_ms is not None
            and started_ms < feed.reached_ms
        ):
            raise ValueError(
                f"to change the wait on a recorded clock, give a start no earlier than {feed.reached_ms}"
            )
        return self._begin(current.number + 1, policy, self.pending(), started_ms)

    def backlog(self, generation: Generation) -> DataFrame:
        """Read the copies that were pending at the start of a generation."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder(generation).path
        )

    def backlog_stream(self, schema: StructType) -> DataFrame:
        """Stream all backlogs. Each is read once, in full, in its generation's first micro-batch."""
        return self._spark.readStream.schema(schema).parquet(
            self._backlogs.path, recursiveFileLookup=True
        )

    def pending(self) -> DataFrame:
        """Return the pending second copies as of the last committed micro-batch."""
        generation = self.generation()
        if generation is None:
            raise ValueError(
                f"no service has run with the checkpoint {self._backlogs.parent.path}"
            )
        has_committed_batch = self._log.finished() > generation.first_batch
        return (
            self._read_state(generation)
            if has_committed_batch
            else self.backlog(generation)
        )

    def _begin(
        self,
        number: int,
        policy: Policy,
        backlog: DataFrame | None,
        started_ms: int | None,
    ) -> Generation:
        generation = Generation(number, policy.wait_ms, self._log.finished())
        if backlog is None:
            self._folder(generation).make_folder()
        else:
            resumed = resume(
                backlog,
                col("scheduled_ms") if started_ms is None else started_ms,
                policy,
            )
            write_once(
                resumed.withColumn("emission", lit(RESUMED)),
                self._folder(generation).path,
            )
        return generation

    def _folder(self, generation: Generation) -> Location:
        return self._backlogs / "generation={}-{}-{}".format(*astuple(generation))
