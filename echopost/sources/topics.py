"""Topics of keyed records, backed by a folder or a Kafka broker."""

import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from echopost.functions.order import send_order_columns
from echopost.session import configure
from echopost.sources import schemas
from echopost.sources.files import (
    UNLIMITED_FILE_AGE,
    ROUTE_COLUMN,
    Location,
    WrittenFolder,
    write_routes,
)
from echopost.sources.kafka import KafkaTopic
from echopost.sources.scratch import materialize, temporary_tables

OUTPUT = "output"
QUARANTINE = "quarantine"

_STREAM_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class Folder:
    """A file-backed topic. Each append writes one ``batch=<label>`` subfolder, exactly once.

    Attributes:
        path: The folder path. Reads also accept a single file.
        format: A Spark file format that supports binary and array columns: parquet, orc or json.
        options: Passed to Spark's reader and writer.
        spread_by: A column to repartition by after reading. The shuffle only pays off when
            payloads are stored in too few files to use all cores.
        keep_order: Whether to sort each batch of copies into send order, across its files in file name
            order. This costs a shuffle, but a hot partition is still written by many tasks.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    spread_by: str | None = None
    keep_order: bool = False

    def read(self, spark: SparkSession, schema: str = schemas.RECORD) -> DataFrame:
        """Read the folder's current contents with an explicit schema."""
        options = {"recursiveFileLookup": "true", **self.options}
        return self._spread(
            configure(spark).read.load(self.path, self.format, schema, **options)
        )

    def stream(self, spark: SparkSession, schema: str = schemas.RECORD) -> DataFrame:
        """Stream the files oldest first, limiting the input size of each micro-batch."""
        options = {
            "recursiveFileLookup": "true",
            "maxFileAge": UNLIMITED_FILE_AGE,
            **self.options,
        }
        if "maxFilesPerTrigger" not in options:
            cores = spark.sparkContext.defaultParallelism
            options.setdefault(
                "maxBytesPerTrigger", str(cores * _STREAM_BYTES_PER_CORE)
            )
        path = self.path
        if Location(spark, path).is_file():
            # The file stream source requires a folder or a glob, so use a glob that matches only this file.
            folder, slash, name = path.rpartition("/")
            path = f"{folder}{slash}{{{name}}}"
        return self._spread(
            configure(spark).readStream.load(path, self.format, schema, **options)
        )

    def written(self, spark: SparkSession, schema: str) -> DataFrame | None:
        """Return previously appended records, or None if the folder does not exist yet."""
        return self.read(spark, schema) if Location(spark, self.path).exists() else None

    def append(self, records: DataFrame, label: str | None = None) -> None:
        """Append a batch unless it is empty or its label already exists. The label defaults to a unique ID."""
        append_routes(
            records.withColumn(ROUTE_COLUMN, lit(OUTPUT)), {OUTPUT: self}, label
        )

    def batch_path(self, label: str) -> str:
        return f"{self.path}/batch={label}"

    def _spread(self, df: DataFrame) -> DataFrame:
        if self.spread_by is None:
            return df
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, self.spread_by
        )


Topic = Folder | KafkaTopic


def append_routes(
    df: DataFrame,
    topics: Mapping[str, Topic],
    label: str | None = None,
    always: Collection[str] = (),
) -> dict[str, WrittenFolder]:
    """Append each row to the topic named by its ``route`` column, evaluating the input once.

    Folder writes are idempotent per ``label``, so retries are safe. The label defaults to a unique ID.
    Folder routes in ``always`` are written even if the batch is empty. Returns the created folders by route.
    """
    label = label or uuid.uuid4().hex
    if _are_compatible_folders(df.sparkSession, list(topics.values())):
        first = next(iter(topics.values()))
        paths = {route: folder.batch_path(label) for route, folder in topics.items()}
        with temporary_tables():
            if first.keep_order:
                # Materialize first, because the sort's range partitioning scans its input twice.
                df = materialize(df).orderBy(
                    ROUTE_COLUMN, "partition_no", *send_order_columns(df)
                )
            return write_routes(df, paths, always, first.format, **first.options)
    written_folders = {}
    df.persist()
    try:
        for route, topic in topics.items():
            route_df = df.where(col(ROUTE_COLUMN) == route)
            if isinstance(topic, Folder):
                written_folders |= append_routes(
                    route_df, {route: topic}, label, always
                )
            else:
                topic.append(route_df.drop(ROUTE_COLUMN), label)
    finally:
        df.unpersist()
    return written_folders


def _are_compatible_folders(spark: SparkSession, topics: list[Topic]) -> bool:
    first, *others = topics
    return all(isinstance(topic, Folder) for topic in topics) and all(
        (other.format, other.options, other.keep_order)
        == (first.format, first.options, first.keep_order)
        and Location(spark, other.path).shares_file_system(Location(spark, first.path))
        for other in others
    )


def read_existing(
    spark: SparkSession, topics: Iterable[Topic], schema: str
) -> DataFrame | None:
    """Return the union of all records known to be in the topics, or None if nothing has been written."""
    existing_dfs = [
        df for topic in topics if (df := topic.written(spark, schema)) is not None
    ]
    return reduce(DataFrame.union, existing_dfs) if existing_dfs else None


def exclude_existing(
    df: DataFrame, topics: Iterable[Topic], key: str, *nullable_keys: str
) -> DataFrame:
    """Drop rows that already exist in any of the topics, making a batch job idempotent.

    The anti-join uses ``key`` and any additional ``nullable_keys``. A null ``key`` fails the job.
    The join is skipped on the first run, when nothing has been written.
    """
    missing_key_error = raise_error(
        f"a row has no {key}, so a rerun could not tell whether it was sent"
    )
    df = df.withColumn(key, coalesce(key, missing_key_error))
    existing = read_existing(
        df.sparkSession,
        topics,
        df.select(key, *nullable_keys).schema.toNullable().toDDL(),
    )
    if existing is None:
        return df
    return df.join(
        existing.distinct(),
        [df[name].eqNullSafe(existing[name]) for name in existing.columns],
        "left_anti",
    )


@dataclass(frozen=True)
class Outlets:
    """A job's sinks: an output topic for valid records and a quarantine topic for rejected ones."""

    output: Topic
    quarantine: Topic

    @property
    def routes(self) -> dict[str, Topic]:
        return {OUTPUT: self.output, QUARANTINE: self.quarantine}

    def in_order(self) -> "Outlets":
        """Return a copy that preserves each input partition's order, including for folder sinks."""
        return Outlets(
            *(replace(topic, keep_order=True) for topic in self.routes.values())
        )

    def unsent(self, records: DataFrame) -> DataFrame:
        """Return the records not yet written to either sink. Text lines are matched by ``file_id``."""
        keys = (
            ["file_id"]
            if "file_id" in records.columns
            else [n for n in schemas.IDENTITY_COLUMNS if n in records.columns]
        )
        return exclude_existing(records, self.routes.values(), *keys)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Write rows with a ``reject_reason`` to the quarantine topic and the rest to the output topic."""
        append_routes(route_by_validity(df), self.routes, label)


def route_by_validity(df: DataFrame) -> DataFrame:
    """Add a ``route`` column that selects each row's :class:`Outlets` sink based on ``reject_reason``."""
    return df.withColumn(
        ROUTE_COLUMN, when(col("reject_reason").isNull(), OUTPUT).otherwise(QUARANTINE)
    )
