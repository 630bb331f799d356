"""Micro-batch metadata from a streaming query's checkpoint."""

import json

from pyspark.sql import SparkSession

from echopost.functions.timing import WATERMARK_SHIFT_MS
from echopost.sources.files import Location


class BatchLog:
    """Reader for a checkpoint's offset and commit logs."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._root = Location(spark, checkpoint)

    def finished(self) -> int:
        """Return the number of committed micro-batches, which is also the next batch ID."""
        return self._length("commits")

    def has_open_batch(self) -> bool:
        """Return whether there is an uncommitted micro-batch, which Spark will replay on restart."""
        return self._length("offsets") != self.finished()

    def watermark_ms(self) -> int:
        """Return the last committed watermark, converted to clock time."""
        num_commits = self.finished()
        return _remove_watermark_shift(
            self._entry("commits", num_commits - 1)["nextBatchWatermarkMs"]
            if num_commits
            else 0
        )

    def times(self, batch_id: int) -> tuple[int, int]:
        """Return a micro-batch's planning timestamp and the value of :meth:`watermark_ms` at that time."""
        metadata = self._entry("offsets", batch_id)
        return metadata["batchTimestampMs"], _remove_watermark_shift(
            metadata["batchWatermarkMs"]
        )

    def _length(self, log_name: str) -> int:
        return max(
            (
                int(name) + 1
                for name in (self._root / log_name).names()
                if name.isdigit()
            ),
            default=0,
        )

    def _entry(self, log_name: str, batch_id: int) -> dict:
        return json.loads(
            (self._root / f"{log_name}/{batch_id}").read_text().splitlines()[1]
        )


def _remove_watermark_shift(watermark_ms: int) -> int:
    return watermark_ms - WATERMARK_SHIFT_MS
