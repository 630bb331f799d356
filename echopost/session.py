"""Spark session configuration required by the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Unlike INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers avoid sorting payloads when a task writes to only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_MIN_LISTING_TASKS = 32


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings. Operators call this automatically."""
    # Keep the last value for duplicate JSON keys; Spark would otherwise reject the document.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Cap file listing parallelism. By default Spark uses one task per batch directory, up to 10,000.
    listing_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks)
    }
    for key, value in get_unset_settings(spark, _DEFAULTS | listing_conf).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of ``settings`` not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
