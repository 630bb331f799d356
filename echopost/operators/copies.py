"""Build the two copies of a record in wire format: key bytes, JSON bytes, timestamp and headers.

Both carry the same stamped payload. The first keeps the record's key, timestamp and headers. The second
uses the content key and release time, and has no headers. ``emission`` identifies the copy, and any
other input columns pass through.

A resumed entry may be due after the maximum supported timestamp. Its copy then has a null ``record_ts``,
and its emit time is ``record_ms + wait_ms``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lit,
    timestamp_millis,
    when,
)

from echopost.functions import envelope, timing
from echopost.functions.envelope import DELAYED, IMMEDIATE
from echopost.operators.schedule import prepare
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources import schemas

_COPY_SOURCE_COLUMNS = ("content_key", "value", "release_ms")


def _first_copy_columns() -> dict[str, Column]:
    return {
        "record_key": envelope.key_text().cast("binary"),
        "record_value": col("value").cast("binary"),
    }


def _second_copy_columns() -> dict[str, Column]:
    return {
        "record_key": col("content_key").cast("binary"),
        "record_value": col("value").cast("binary"),
        "record_ts": when(
            col("release_ms") <= timing.END_OF_TIME_MS, timestamp_millis("release_ms")
        ),
        "headers": lit(None).cast(schemas.HEADERS),
    }


def _copy_ms() -> Column:
    return coalesce(timing.record_ms(), col("record_ms") + col("wait_ms"))


def _build_copies(prepared: DataFrame, emissions: list[str]) -> DataFrame:
    immediate_columns = _first_copy_columns()
    emission = col("emission")
    output_columns = {
        name: when(emission == DELAYED, delayed_value)
        .when(emission == IMMEDIATE, immediate_columns.get(name, col(name)))
        .otherwise(col(name))
        for name, delayed_value in _second_copy_columns().items()
    }
    labels = explode_outer(when(col("reject_reason").isNull(), lit(emissions)))
    return (
        prepared.withColumn("emission", labels)
        .withColumns(output_columns)
        .drop(*_COPY_SOURCE_COLUMNS)
    )


def build_both_copies(prepared: DataFrame) -> DataFrame:
    """Build the first and second copy of each prepared record.

    An invalid record yields one unchanged row with its ``reject_reason``, so that a single pass over
    the input feeds both the output and the quarantine.
    """
    return _build_copies(prepared, [IMMEDIATE, DELAYED])


def to_first_copies(prepared: DataFrame) -> DataFrame:
    """Build first copies only, passing invalid records through as in :func:`build_both_copies`."""
    return _build_copies(prepared, [IMMEDIATE])


def to_second_copies(pending: DataFrame) -> DataFrame:
    """Convert pending rows to second copies, preserving an existing ``emission`` column."""
    emission_column = (
        {} if "emission" in pending.columns else {"emission": lit(DELAYED)}
    )
    return pending.withColumns(_second_copy_columns() | emission_column).drop(
        *_COPY_SOURCE_COLUMNS
    )


def release_due(pending: DataFrame, is_due: Column) -> DataFrame:
    """Convert due rows to second copies and leave the rest pending. Expects ``emission`` to be set already."""
    output_columns = {
        name: when(is_due, value) for name, value in _second_copy_columns().items()
    }
    return pending.withColumns(
        output_columns
        | {name: when(~is_due, col(name)) for name in _COPY_SOURCE_COLUMNS}
    )


def second_copies_to_pending(copies: DataFrame) -> DataFrame:
    """Convert stored, unsent second copies back to pending rows."""
    source_columns = {
        "content_key": col("record_key").cast("string"),
        "value": col("record_value").cast("string"),
        "release_ms": _copy_ms(),
    }
    return copies.withColumns(source_columns).drop(*_second_copy_columns(), "emission")


def redeliver(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply the full redelivery pipeline as a projection: one scan, one parse per record and no shuffle."""
    return build_both_copies(prepare(records, policy))


def with_delivery_columns(copies: DataFrame) -> DataFrame:
    """Add human-readable delivery columns: ``out_key``, ``value``, ``emit_ms`` and ``header_count``."""
    return copies.withColumns(
        {
            "out_key": col("record_key").cast("string"),
            "value": col("record_value").cast("string"),
            "emit_ms": _copy_ms(),
            "header_count": envelope.header_count(),
        }
    )
