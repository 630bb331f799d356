"""Load tables as Python rows with epoch-millisecond timestamps, using the standard library for JSON handling."""

import copy
import hashlib
import json
import re
from collections import defaultdict
from decimal import Decimal
from functools import cache
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

WAIT_MS = 60_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
MIDNIGHT_MS = 1_715_731_200_000
RESTART_MS = MIDNIGHT_MS + 30_000
TAKEOVER_MS = MIDNIGHT_MS - 3 * HOUR_MS + 30_000

NOT_JSON = object()


def _reject_json_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_json_constant
)


def parse(raw):
    if raw is None:
        return NOT_JSON
    try:
        json_text = (raw.decode() if isinstance(raw, bytes) else raw).strip(" \t\r\n")
        value, end = _DECODER.raw_decode(json_text)
    except ValueError:
        return NOT_JSON
    return (
        value if isinstance(value, dict | list) or end == len(json_text) else NOT_JSON
    )


def canonical(value):
    if isinstance(value, dict):
        names = sorted(value, key=lambda name: name.encode("utf-16-be"))
        return (
            "{"
            + ",".join(f"{canonical(name)}:{canonical(value[name])}" for name in names)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        formatted = format(value, "f")
        return (
            "0"
            if value == 0
            else formatted.rstrip("0").rstrip(".") if "." in formatted else formatted
        )
    return re.sub(
        r"\\(?:u(....)|.)", _uppercase_hex_escape, json.dumps(value, ensure_ascii=False)
    )


def _uppercase_hex_escape(escape):
    """Uppercase the hex digits of a Unicode escape to match the canonical form; Python emits lowercase."""
    return f"\\u{escape[1].upper()}" if escape[1] else escape[0]


def sha256(content):
    return hashlib.sha256(content.encode()).hexdigest()


def with_field(document, path, value):
    """Return a copy of the document with a nested field set, or None if a non-null parent is not an object."""
    updated = parent = copy.deepcopy(document)
    for name in path[:-1]:
        if parent.get(name) is None:
            parent[name] = {}
        parent = parent[name]
        if not isinstance(parent, dict):
            return None
    parent[path[-1]] = value
    return updated


def is_valid(document):
    return isinstance(document, dict) and isinstance(
        document.get("inputs"), dict | None
    )


def at(document, *path):
    for name in path:
        document = document.get(name) if isinstance(document, dict) else None
    return document


def as_integer(value):
    return (
        int(value)
        if isinstance(value, Decimal)
        and value == int(value)
        and -(2**63) <= value < 2**63
        else None
    )


def string(value):
    return value if isinstance(value, str) else None


def text(raw):
    return None if raw is None else raw.decode(errors="replace")


def get_header(record, name):
    values = [
        header["value"]
        for header in record.headers or []
        if header and header["key"] == name
    ]
    return text(values[-1]) if values else None


def groups(rows, key, sort_key=None):
    grouped = defaultdict(list)
    for row in sorted(rows, key=sort_key) if sort_key else rows:
        grouped[key(row)].append(row)
    return grouped


def nearest_rank_percentile(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def _add_payload_fields(row, raw):
    row.document = parse(raw)
    row.payload = canonical(row.document) if isinstance(row.document, dict) else None


def _add_record_fields(row):
    _add_payload_fields(row, row.record_value)
    row.lag = row.arrival_ts - row.record_ts
    row.due = max(row.record_ts + WAIT_MS, row.arrival_ts + 1)
    row.is_second = bool(re.fullmatch(rb"-?[0-9]+", row.record_key or b""))
    row.valid = is_valid(row.document)
    if row.valid:
        row.content_key = sha256(row.payload)
        row.stamped = canonical(with_field(row.document, ["inputs", "second"], "Y"))


@cache
def _load(folder, name):
    table = pq.read_table(f"{folder}/{name}.parquet")
    columns = {}
    for field in table.schema:
        column = table[field.name]
        if pa.types.is_timestamp(field.type):
            columns[field.name] = [
                None if us is None else us // 1000
                for us in column.cast(pa.int64()).to_pylist()
            ]
        else:
            columns[field.name] = column.to_pylist()
    rows = [
        SimpleNamespace(**dict(zip(columns, values)))
        for values in zip(*columns.values())
    ]
    for row in rows:
        if "record_value" in columns:
            _add_record_fields(row)
        elif "store_value" in columns:
            _add_payload_fields(row, row.store_value)
    return rows


class Tables:
    """Expose the Parquet tables in a directory as attributes."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        return _load(self.folder, name)

    @property
    def valid(self):
        return [record for record in self.input_records if record.valid]
