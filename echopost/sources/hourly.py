"""A file-backed topic partitioned by arrival hour, with compaction and retention."""

import json
import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from echopost.functions import timing
from echopost.policy import millis
from echopost.sources.files import (
    UNLIMITED_FILE_AGE,
    Location,
    WrittenFolder,
    staging_beside,
    write_new,
    write_text_once,
)

_REPLACES_MANIFEST = "_replaces"


class HourlyTopic:
    """A topic stored in ``hour=<epoch ms>/batch=<label>`` on append, and in ``.../merged=<n>`` after compaction.

    A compacted directory is committed with a manifest of those it replaces, and expiry writes a single marker file.
    Both are therefore atomic and do not depend on the old directories being deleted. An instance deletes only
    the paths it wrote; :meth:`leftovers` lists the obsolete paths left by earlier processes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._made: dict[str, WrittenFolder] = {}

    def append(self, records: DataFrame, label: str) -> None:
        """Append a batch to its hourly partitions, skipping any that have expired or ever received this label."""
        hour_ms = timing.floor_to(timing.arrival_ms(), timing.HOUR_MS)
        cutoff_ms = self._kept_from()
        with staging_beside(self._hour(0)) as staging:
            write_new(
                records.withColumn("hour", hour_ms), staging.path, partitionBy="hour"
            )
            for hour in (
                hour for hour in map(int, staging.labels("hour")) if hour >= cutoff_ms
            ):
                hour_dir, batch_name = self._hour(hour), f"batch={label}"
                if not hour_dir.exists():
                    self._made[hour_dir.path] = WrittenFolder(hour_dir)
                if batch_name not in self._replaced(hour) and (
                    staging / f"hour={hour}"
                ).move_to(hour_dir / batch_name):
                    self._made[(hour_dir / batch_name).path] = WrittenFolder(
                        hour_dir / batch_name
                    )

    def read(self, schema: str) -> DataFrame:
        """Read each retained record once, adding ``hour_ms`` and a ``compacted`` flag."""
        paths = [
            (self._hour(hour) / name).path
            for hour in self._kept_hours()
            for name in self._parts(hour)
        ]
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .withColumns(
                {
                    "hour_ms": timing.floor_to(timing.arrival_ms(), timing.HOUR_MS),
                    "compacted": col("_metadata.file_path").rlike(
                        r"/merged=\d+/[^/]*$"
                    ),
                }
            )
        )

    def stream(self, schema: str) -> DataFrame:
        """Stream batches as they are appended. Compaction does not affect consumers that already read those hours."""
        reader = self._spark.readStream.schema(schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.parquet(
            f"{self._root.path}/hour=*/batch=*", recursiveFileLookup=True
        )

    def tidy(
        self, as_of_ms: int, retention: timedelta, target_file_bytes: int = 256 * 2**20
    ) -> None:
        """Expire hours that ended at least ``retention`` before ``as_of_ms``, and compact the other completed hours.

        Safe to rerun, including after a failure. An hour is compacted again if it has received late records.
        """
        cutoff_ms = (as_of_ms - millis(retention)) // timing.HOUR_MS * timing.HOUR_MS
        marker = self._root / f"_kept_from={cutoff_ms}"
        if cutoff_ms > self._kept_from() and write_text_once(marker, ""):
            self._made[marker.path] = WrittenFolder(marker)
        for hour in self._kept_hours():
            if hour + timing.HOUR_MS <= as_of_ms and any(
                name.startswith("batch=") for name in self._parts(hour)
            ):
                self._merge(hour, target_file_bytes)
        for path in self._made.keys() & self.leftovers():
            self._made.pop(path).discard()
        self._made = {
            path: handle
            for path, handle in self._made.items()
            if Location(self._spark, path).exists()
        }

    def leftovers(self) -> list[str]:
        """Return the obsolete paths that are safe to delete."""
        cutoff_ms = self._kept_from()
        hours = map(int, self._root.labels("hour"))
        stale_markers = (
            f"_kept_from={ms}"
            for ms in map(int, self._root.labels("_kept_from"))
            if ms < cutoff_ms
        )
        expired = (f"hour={hour}" for hour in hours if hour < cutoff_ms)
        replaced = (
            f"hour={hour}/{name}"
            for hour in self._kept_hours()
            for name in self._replaced(hour).intersection(self._hour(hour).names())
        )
        return sorted(
            f"{self._root.path}/{name}"
            for name in (*stale_markers, *expired, *replaced)
        )

    def _merge(self, hour: int, target_file_bytes: int) -> None:
        hour_dir = self._hour(hour)
        names = self._parts(hour)
        num_files = math.ceil(
            sum((hour_dir / name).size() for name in names) / target_file_bytes
        )
        df = self._spark.read.parquet(
            *((hour_dir / name).path for name in names), mergeSchema=True
        )
        target = hour_dir / f"merged={self._merges(hour) + 1}"
        with staging_beside(target) as staging:
            write_new(df.coalesce(num_files), staging.path)
            (staging / _REPLACES_MANIFEST).make_file(
                json.dumps(sorted(self._replaced(hour).union(names))).encode()
            )
            if staging.move_to(target):
                self._made[target.path] = WrittenFolder(target)

    def _hour(self, hour: int) -> Location:
        return self._root / f"hour={hour}"

    def _kept_from(self) -> float:
        return max(map(int, self._root.labels("_kept_from")), default=-math.inf)

    def _kept_hours(self) -> list[int]:
        cutoff_ms = self._kept_from()
        return [
            hour for hour in map(int, self._root.labels("hour")) if hour >= cutoff_ms
        ]

    def _merges(self, hour: int) -> int:
        return max(map(int, self._hour(hour).labels("merged")), default=0)

    def _replaced(self, hour: int) -> set[str]:
        version = self._merges(hour)
        return set(
            json.loads(
                (
                    self._hour(hour) / f"merged={version}/{_REPLACES_MANIFEST}"
                ).read_text()
            )
            if version
            else ()
        )

    def _parts(self, hour: int) -> set[str]:
        names = {
            name
            for name in self._hour(hour).names()
            if name.startswith(("batch=", "merged="))
        }
        return names - self._replaced(hour)
