"""Atomic, write-once directory output on any Hadoop file system.

Data is written to a hidden staging directory and then renamed into place. Nothing is ever overwritten.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from echopost.session import configure

ROUTE_COLUMN = "route"

# By default a file stream ignores new files modified more than a week before the latest file.
UNLIMITED_FILE_AGE = "36500d"

WRITER_DEFAULTS = {
    # IDs, timestamps and payloads are high-cardinality. Attempting dictionary encoding costs a sixth of backfill time.
    "parquet": {"parquet.enable.dictionary": "false", "compression": "zstd"},
    # By default Spark's JSON writer truncates timestamps to milliseconds.
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"},
}


class Location:
    """A Hadoop path bound to the file system for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark,
            self._system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether the path is on an OS-mounted file system, such as a local disk or an NFS share."""
        return self._system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the child names, or an empty list if the path does not exist."""
        statuses = self._system.listStatus(self._hadoop_path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def labels(self, column: str) -> list[str]:
        """Return the partition values of children named ``column=value``."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def make_file(self, content: bytes) -> None:
        with closing(self._system.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> bool:
        """Rename this path to ``target``. Return False without moving anything if ``target`` exists."""
        if target.exists():
            return False
        self._system.mkdirs(target._hadoop_path.getParent())
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        return True

    def shares_file_system(self, other: "Location") -> bool:
        return self._system.getUri().equals(other._system.getUri())


class WrittenFolder:
    """A handle to a directory created by this process. Only these directories can be deleted."""

    def __init__(self, location: Location):
        self._location = location

    def discard(self) -> None:
        self._location._system.delete(self._location._hadoop_path, True)


@contextmanager
def staging_beside(target: Location) -> Iterator[Location]:
    staging = target.parent / f"_staging-{uuid.uuid4().hex}"
    try:
        yield staging
    finally:
        WrittenFolder(staging).discard()


def write_new(
    df: DataFrame, path: str, format: str = "parquet", **options: Any
) -> WrittenFolder:
    """Write a DataFrame to a new directory, failing if it already exists."""
    spark = configure(df.sparkSession)
    df.write.save(
        path, format, "errorifexists", **WRITER_DEFAULTS.get(format, {}) | options
    )
    return WrittenFolder(Location(spark, path))


def write_text_once(target: Location, text: str) -> bool:
    """Atomically write a small text file. If it already exists, leave it unchanged and return False."""
    with staging_beside(target) as staging:
        staging.make_file(text.encode())
        return staging.move_to(target)


def write_once(df: DataFrame, path: str, **options: Any) -> WrittenFolder | None:
    """Atomically write a DataFrame as Parquet. If ``path`` already exists, leave it unchanged and return None."""
    target = Location(df.sparkSession, path)
    with staging_beside(target) as staging:
        write_new(df, staging.path, **options)
        return WrittenFolder(target) if staging.move_to(target) else None


def write_routes(
    df: DataFrame,
    paths: Mapping[str, str],
    always: Collection[str] = (),
    format: str = "parquet",
    **options: str,
) -> dict[str, WrittenFolder]:
    """Partition rows by their ``route`` column into directories on the same file system, in a single pass.

    Directories are committed in the order of ``paths`` and existing ones are skipped, so retrying an
    interrupted write completes it. An empty route gets a directory only if it is listed in ``always``.
    Returns the created directories, keyed by route.
    """
    targets = {route: Location(df.sparkSession, path) for route, path in paths.items()}
    created_dirs = {}
    with staging_beside(next(iter(targets.values()))) as staging:
        write_new(df, staging.path, format, partitionBy=ROUTE_COLUMN, **options)
        if unknown_routes := sorted(set(staging.labels(ROUTE_COLUMN)) - set(targets)):
            raise ValueError(f"no folder was given for the routes {unknown_routes}")
        for route, target in targets.items():
            partition_dir = staging / f"{ROUTE_COLUMN}={route}"
            target.parent.make_folder()
            if route in always:
                partition_dir.make_folder()
            if partition_dir.exists() and partition_dir.move_to(target):
                created_dirs[route] = WrittenFolder(target)
    return created_dirs
