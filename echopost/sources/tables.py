"""Incrementally updated Parquet tables, for clusters without a transactional table format."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from echopost.sources.files import Location, WrittenFolder, write_once
from echopost.sources.topics import Folder, Topic, append_routes

CARRIED = "carried"


class MergedTable:
    """A keyed table that merges each batch of changes exactly once, based on its batch ID.

    Rows are stored in segments named ``batches=<first>-<last>``. A new batch is compacted with the latest
    segments as long as each spans no more batches than have been combined so far. A table of n batches
    therefore has about log n segments, and a merge rarely rewrites much of the table.

    Args:
        reduce_fn: Reduces rows to one per key. The result must not depend on how the rows were
            partially aggregated before, as with a sum or a maximum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ):
        self.path = path
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._fold = reduce_fn
        self._made: dict[range, WrittenFolder] = {}

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable until the second subsequent merge."""
        segments = self._segments()
        df = self._load(self._spark, segments)
        return self._fold(df) if len(segments) > 1 else df

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch unless its ID is already committed. ``batch_id`` defaults to the next ID."""
        segments = self._segments()
        next_batch_id = segments[-1].stop if segments else 0
        if batch_id is not None and batch_id < next_batch_id:
            return
        for superseded in self._made.keys() - set(segments):
            self._made.pop(superseded).discard()
        batch_range = range(
            next_batch_id, (next_batch_id if batch_id is None else batch_id) + 1
        )
        segments_to_compact = []
        while segments and len(segments[-1]) <= len(batch_range):
            segments_to_compact.append(segments.pop())
            batch_range = range(segments_to_compact[-1].start, batch_range.stop)
        if segments_to_compact:
            changes = changes.unionByName(
                self._load(changes.sparkSession, segments_to_compact)
            )
        if segment_dir := write_once(self._fold(changes), self._path(batch_range)):
            self._made[batch_range] = segment_dir

    def _segments(self) -> list[range]:
        """Return the batch ranges of the active segments (those not contained in another), oldest first."""
        bounds = (label.split("-") for label in self._root.labels("batches"))
        active_segments: list[range] = []
        for batch_range in sorted(
            (range(int(a), int(b) + 1) for a, b in bounds),
            key=lambda r: (r.start, -r.stop),
        ):
            if not active_segments or batch_range.start >= active_segments[-1].stop:
                active_segments.append(batch_range)
        return active_segments

    def _path(self, batch_range: range) -> str:
        return f"{self._root.path}/batches={batch_range.start}-{batch_range.stop - 1}"

    def _load(self, spark: SparkSession, segments: list[range]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(*map(self._path, segments))


class CarriedTable:
    """A versioned state table of pending rows, passed from each numbered step to the next.

    Each step reads the previous version and writes a new one along with its other outputs, so a
    retried step starts from the same state. Completed rows are deleted by omitting them from the new version.
    """

    def __init__(self, path: str, schema: str):
        self._folder = Folder(path)
        self._schema = schema
        self._made: list[WrittenFolder] = []

    def last_step(self, spark: SparkSession) -> int | None:
        """Return the latest committed step number, or None if there is none."""
        return max(self._versions(spark), default=None)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one preceding step ``before``."""
        versions = self._versions(spark)
        steps = sorted(step for step in versions if before is None or step < before)
        return spark.read.schema(self._schema).parquet(
            *(versions[step] for step in steps[-1:])
        )

    def commit(
        self, df: DataFrame, topics: Mapping[str, Topic], job_name: str, step: int
    ) -> None:
        """Commit a step: write rows routed to ``CARRIED`` as the new version and append the rest to the topics.

        The version is committed last, so its presence guarantees that the step's other outputs were written.
        """
        created_dirs = append_routes(
            df,
            {**topics, CARRIED: self._folder},
            f"{job_name}-{step}",
            always=[CARRIED],
        )
        if CARRIED in created_dirs:
            self._made.append(created_dirs[CARRIED])
        while len(self._made) > 2:
            self._made.pop(0).discard()

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        labels = Location(spark, self._folder.path).labels("batch")
        return {
            int(label.rpartition("-")[2]): self._folder.batch_path(label)
            for label in labels
        }
