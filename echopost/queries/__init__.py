"""The library's jobs and reports, ready to run on a directory of Parquet tables.

Every query takes a SparkSession and that directory, and returns a DataFrame. Queries that write output
store it under ``spark.checkpoint.dir`` and read it back as their result. The ``sql`` directory contains
DuckDB equivalents of some queries, and the tests compare the two implementations.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from echopost.queries import audits, ingestion, redelivery, stores, traffic


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (redelivery, ingestion, stores, audits, traffic)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
