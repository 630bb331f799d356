"""Load worker log lines into a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from echopost.reports.logs import OTHER, parse_lines
from echopost.sources.topics import Folder, exclude_existing

PARSED_LINE_SCHEMA = (
    "log_id bigint, worker string, kind string, logged_ms bigint, store_key string, lag_s bigint, "
    "from_state string, to_state string, line_text string"
)


def load_logs(lines: DataFrame, table: Folder) -> None:
    """Deduplicate, parse and append new log lines. Only unrecognized lines keep their ``line_text``."""
    parsed = parse_lines(
        exclude_existing(lines, [table], "log_id").dropDuplicates(["log_id"])
    )
    table.append(
        parsed.withColumn("line_text", when(col("kind") == OTHER, col("line_text")))
    )
