"""Process stored records in partition offset order, and reconstruct the write order of output copies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, struct

from echopost.operators.skew import ID_BLOCK, skew_join, with_running_aggregates
from echopost.sources import schemas
from echopost.sources.scratch import materialize
from echopost.sources.topics import Folder

# Captures the micro-batch ID, task number and per-task file counter from an output file path.
_FILE_NUMBERS_PATTERN = r"/batch=[^/]*-(\d+)/part-(\d+)-[0-9a-f-]{36}[.-]c(\d+)[^/]*$"


def enforce_offset_order(records: DataFrame) -> DataFrame:
    """Set ``arrival_ts`` to its running maximum per partition, so records arrive in offset order as for a consumer."""
    aggregates = {"arrival_ts": (F.max, col("arrival_ts"))}
    return with_running_aggregates(
        records,
        ["partition_no"],
        col("log_offset"),
        ID_BLOCK,
        aggregates,
        ties=["record_id"],
    )


def read_positions(spark: SparkSession, output: Folder) -> DataFrame:
    """Read the copies that one stream wrote to an ordered Parquet folder, adding their per-partition ``position``.

    Positions start at 1 and are ordered by batch, file and row. Only per-file aggregates are sorted.
    """
    segment_key = struct("partition_no", "_metadata.file_path").alias("_stretch")
    copies = output.read(spark, schemas.COPY).select(
        "*", segment_key, col("_metadata.row_index").alias("_row")
    )
    segment_stats = copies.groupBy("_stretch").agg(
        count("*").alias("rows"), F.max("_row").alias("last_row")
    )
    file_order = (
        regexp_extract("_stretch.file_path", _FILE_NUMBERS_PATTERN, group).cast(
            "bigint"
        )
        for group in (1, 2, 3)
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("_stretch.partition_no").orderBy(*file_order)
    )
    offsets = materialize(
        segment_stats.select(
            "_stretch", (cumulative_rows - col("last_row")).alias("_offset")
        )
    )
    joined = skew_join(copies, offsets, ["_stretch"], "_row")
    return joined.withColumn("position", col("_offset") + col("_row")).drop(
        "_stretch", "_row", "_offset"
    )
