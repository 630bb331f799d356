import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from echopost import Folder, Outlets
from echopost.session import overridden
from tests.awkward_tables import write_awkward_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The tests run many small jobs, so query planning and compilation dominate the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use UTC+05:45 to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the sample, edge-case and empty datasets, keyed by name."""
    paths = {
        name: Path(os.environ["TEST_DATA_DIR"], name)
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    for name, write_tables in (
        ("awkward", write_awkward_tables),
        ("empty", write_empty_tables),
    ):
        paths[name] = tmp_path_factory.mktemp(name)
        write_tables(paths[name])
    return {name: str(path) for name, path in paths.items()}


@pytest.fixture
def outlets(tmp_path):
    return Outlets(
        Folder(str(tmp_path / "output")), Folder(str(tmp_path / "quarantine"))
    )


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategies used on large datasets."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
