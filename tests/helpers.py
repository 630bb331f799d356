"""Helpers for building small test inputs and comparing results."""

import time
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from echopost import Folder
from echopost.operators.copies import with_delivery_columns
from echopost.sources import schemas
from echopost.sources.files import Location
from tests.awkward_tables import write_table


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return bytes(value) if isinstance(value, bytearray) else value


def assert_same_rows(df, expected):
    """Assert that rows match as multisets. Pass expected rows as tuples, or as dicts to also check column names."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
    actual_counts = Counter(map(_normalize_value, df.collect()))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows such as {sorted(unexpected, key=repr)[:3]}; "
        f"{missing.total()} missing rows such as {sorted(missing, key=repr)[:3]}"
    )


def make_record(
    record_id,
    value=b"{}",
    created_ms=0,
    arrival_ms=None,
    key=b"k",
    partition=0,
    headers=None,
):
    """Build an input record for :func:`add_file`, using the record ID as its offset."""
    arrival_ms = created_ms if arrival_ms is None else arrival_ms
    header_list = headers and [
        {"key": name, "value": content} for name, content in headers.items()
    ]
    return (
        record_id,
        partition,
        record_id,
        key,
        value,
        created_ms * 1000,
        arrival_ms * 1000,
        header_list,
    )


def make_change(change_id, store_key, store_value, partition=0):
    """Build a changelog row for :func:`add_file`."""
    return change_id, partition, store_key, store_value, 0


def add_file(path, rows, table="input_records"):
    """Add a Parquet file to a directory atomically, since a streaming query may be reading from it."""
    folder = Path(path)
    folder.mkdir(parents=True, exist_ok=True)
    write_table(folder / "_incoming", table, rows)
    (folder / "_incoming").rename(folder / f"{time.time_ns()}.parquet")
    return Folder(str(folder))


def sent(spark, outlets, *columns):
    """Read the emitted copies from the output sink and select the given columns."""
    return with_delivery_columns(
        outlets.output.read(spark, f"{schemas.MERGED_COPY}, run_no int")
    ).select(*columns)


def read_quarantine(spark, outlets):
    return outlets.quarantine.read(spark, schemas.REJECT).select(
        "record_id", "reject_reason"
    )


def wait_until(condition, timeout_s=90):
    deadline = time.monotonic() + timeout_s
    while not condition():
        assert time.monotonic() < deadline, "the condition was not met in time"
        time.sleep(0.2)


@contextmanager
def crashing_after(last_write):
    """Inject and expect a crash right after a file or directory is moved to a path containing ``last_write``."""
    original_move_to = Location.move_to

    def move_and_fail(source, target):
        moved = original_move_to(source, target)
        if moved and last_write in target.path:
            raise OSError("crash made up for the test")
        return moved

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crash made up for the test"
    ):
        patch.setattr(Location, "move_to", move_and_fail)
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(query, data_dir):
    """Register a directory's Parquet tables as DuckDB views, run the query and return a list of dicts."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table().to_pylist()
