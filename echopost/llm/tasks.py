"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from echopost.session import get_unset_settings, overridden
from echopost.sources.files import Location
from echopost.sources.scratch import (
    materialize,
    release,
    temporary_tables,
    new_scratch_path,
)

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20

# By default Spark sends batches of up to 64 MB, and the JVM and the worker each hold several off-heap copies.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

Columns = Mapping[str, Any]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python workers on machines that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
    target.make_file(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _shipped_contexts.add(spark.sparkContext)


@contextmanager
def staged_job(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope a job with several materialized steps, yielding the function that materializes its result.

    Each step's shuffle files are deleted once its table is written. Intermediate tables are deleted on exit.
    """
    eager_cleanup = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overridden(spark, eager_cleanup), temporary_tables() as materialize_result:
        yield materialize_result


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``df`` as the build side.

    Use it on a narrow table that grows with the corpus, to avoid broadcasting it or sorting the wide side.
    """
    return df.hint("shuffle_hash")


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_rows(df: DataFrame, id_col: str, content: Column) -> DataFrame:
    """Keep one arbitrary row per id and ``content``, treating nulls as equal.

    Duplicate ids are found by scanning only the id column, and only rows with those ids are sorted.
    """
    temp_col = temp_column_name()
    dup_ids = materialize(
        df.groupBy(col(id_col).alias(temp_col))
        .count()
        .where(col("count") > 1)
        .select(temp_col)
    )
    if dup_ids.isEmpty():
        release(dup_ids)
        return df
    same_id = col(id_col).eqNullSafe(col(temp_col))
    deduped = (
        df.join(dup_ids, same_id, "left_semi")
        .withColumn(temp_col, content)
        .dropDuplicates([id_col, temp_col])
    )
    return df.join(dup_ids, same_id, "left_anti").union(deduped.drop(temp_col))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, with null as empty, so that even invalid UTF-8 can be passed to Python."""
    return coalesce(col(column).cast("binary"), lit(b""))


def cut(values: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a binary array into slices of about ``budget`` bytes. Individual values are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    return iter_key_runs((np.cumsum(sizes) - sizes) // budget)


def iter_key_runs(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with equal keys."""
    if len(keys[0]):
        key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(keys[0])]
        ):
            yield slice(start, stop)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slicer: Callable[[pa.Array], Iterable[slice]] = cut,
) -> DataFrame:
    """Apply ``func`` to each slice of ``input_col`` and add the resulting columns, replacing any of the same name.

    Only the input column is sent to Python, and no shuffle is needed.
    """
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slicer(values):
                yield _to_record_batch(
                    func(values[chunk]), arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    output_cols = {name: col(result_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(result_col, udf(input_col))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns | None],
    schema: str,
) -> DataFrame:
    """Group rows by integer keys and apply ``func`` to each group. The caller must bound the group size.

    Many groups share an Arrow batch, so small groups are much cheaper than with ``applyInArrow``.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return filter(None, map(func, _iter_groups(batches, keys)))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    group_batches, current_key = [], None
    for batch in batches:
        key_arrays = [batch[key].to_numpy() for key in keys]
        for run in iter_key_runs(*key_arrays):
            key = [key_array[run.start] for key_array in key_arrays]
            if group_batches and key != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch[run])
            current_key = key
    if group_batches:
        yield pa.Table.from_batches(group_batches)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position within that list."""
    parent_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - (np.cumsum(lengths) - lengths)[parent_idx],
    )


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    for key, value in get_unset_settings(spark, _ARROW_DEFAULTS).items():
        spark.conf.set(key, value)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
