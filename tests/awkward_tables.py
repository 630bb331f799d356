"""Small edge-case tables with ties, boundary timestamps, hot keys and malformed values.

All data is synthetic, including the corrupted text and the log lines.
"""

import json
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.model import HOUR_MS, MIDNIGHT_MS, TAKEOVER_MS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ENVELOPE_FIELDS = {
    "partition_no": pa.int64(),
    "log_offset": pa.int64(),
    "record_key": pa.binary(),
    "record_value": pa.binary(),
    "record_ts": _TIMESTAMP_TYPE,
    "arrival_ts": _TIMESTAMP_TYPE,
    "headers": pa.list_(pa.struct({"key": pa.string(), "value": pa.binary()})),
}
_CHANGELOG_FIELDS = {
    "change_id": pa.int64(),
    "partition_no": pa.int64(),
    "store_key": pa.string(),
    "store_value": pa.string(),
    "change_ts": _TIMESTAMP_TYPE,
}
_INPUT_STRING_FIELDS = ("starttime", "opcode", "msisdn", "customer_id", "second")
SCHEMAS = {
    "input_records": {"record_id": pa.int64(), **_ENVELOPE_FIELDS},
    "sent_records": {"sent_id": pa.int64(), **_ENVELOPE_FIELDS},
    "payload_changelog": _CHANGELOG_FIELDS,
    "schedule_changelog": _CHANGELOG_FIELDS,
    "active_timers": {
        "store_key": pa.string(),
        "partition_no": pa.int64(),
        "worker": pa.string(),
    },
    "service_logs": {
        "log_id": pa.int64(),
        "worker": pa.string(),
        "line_text": pa.string(),
    },
    "keyed_lines": {
        "file_name": pa.string(),
        "line_text": pa.string(),
        "loaded_ts": _TIMESTAMP_TYPE,
    },
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
    },
    "typed_requests": {
        "request_id": pa.int64(),
        "request_key": pa.string(),
        "created_ts": _TIMESTAMP_TYPE,
        "received_ts": _TIMESTAMP_TYPE,
        "version": pa.int64(),
        "correlation_id": pa.string(),
        "client_time_zone": pa.string(),
        "inputs": pa.struct(
            {"id": pa.int64(), **dict.fromkeys(_INPUT_STRING_FIELDS, pa.string())}
        ),
    },
}

EDGE_CASE_VALUES = [
    None,
    b"",
    b"  ",
    b"{}",
    b" { } trailing",
    b"null",
    b"true false",
    b"404 not found",
    b"-1.50 ",
    b'"text" more',
    b'"{\\"inputs\\":{\\"id\\":1.0}}"',
    b'"[{}]"',
    b'"{} x"',
    b'[{"b":1,"a":2},null,{"inputs":3},[{}],{},{}]',
    b"[]",
    b"{'a':1}",
    b'{"a":NaN}',
    b'{"a":"\xe9"}',
    b"{} \xff",
    b'\xef\xbb\xbf{"a":1}',
    b'{"inputs":{"id":1',
    b'{"inputs":null,"version":"1"}',
    b'{"inputs":"{}"}',
    b'{"inputs":[],"meta":0}',
    b'{"inputs":5,"inputs":{"id":2,"id":1.00}}',
    b'{"inputs":{},"inputs":false}',
    b'{"Inputs":7,"meta":{"delivery":null},"correlationId":5}',
    b'{"meta":{"delivery":{"mode":[1,{"mode":2}],"z":null}},"version":1.5}',
    b'{"meta":{"delivery":"x"},"version":9223372036854775808,"inputs":{"id":-9223372036854775808}}',
    b'{"second":"N","inputs":{"second":"N","x":{"second":"N"}}}',
    b'{"a\\"second":1,"b":{"second":12},"inputs":{"second":1}}',
    b'{"previous":{"inputs":{"second":"N"}},"inputs":{"note":"\\"second\\":\\"N\\"","id":true}}',
    b'{"*":[[1,"2"],{"*":null}],"a/b":{"~":{}},"":{"":-0.0},"k 1:":"\\\\","n" : [ -1 , "x:" ]}',
    '{"\uffff":1,"\U0001f600":"\\u001f\\u007f\\/\\ud83d\\ude00","é":0.000000010}'.encode(),
]
_RECORD_KEYS = [
    None,
    b"",
    b"null",
    b"hot",
    b"hot",
    b"hot",
    b"HOT",
    b"\xff\xfe",
    b"\xfe\xff",
    b"a\xe2\x82",
    b"12\n",
    b"-",
]
_STORE_KEYS = ["7", "7", "7", "-7", "07", *map(str, range(100, 130))]
_LAGS_MS = [
    0,
    0,
    0,
    1,
    10_000,
    20_000,
    30_000,
    59_999,
    60_000,
    60_001,
    90_000,
    -1500,
    -20_000,
    -24 * HOUR_MS,
    MIDNIGHT_MS + 5,
]
_TEXTS = [
    None,
    "",
    "N",
    "Y",
    'say "hi"\\',
    "line\nbreak\x01\x7f",
    "größe \U0001f4f6",
    "null",
]


def write_table(path, table_name, rows):
    """Write row tuples to a single Parquet file. Timestamps must be in microseconds."""
    schema = pa.schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_empty_tables(folder):
    for table_name in SCHEMAS:
        write_table(folder / f"{table_name}.parquet", table_name, [])


def write_awkward_tables(folder, seed=1, size=900):
    dice = random.Random(seed)
    records = _generate_input_records(dice, size)
    tables = {
        "input_records": records,
        "sent_records": _generate_sent_records(dice, records),
        "payload_changelog": _generate_changelog(
            dice, size // 2, _generate_stored_payload
        ),
        "schedule_changelog": _generate_changelog(
            dice, size // 2, _generate_stored_schedule
        ),
        "active_timers": [
            (dice.choice(_STORE_KEYS), dice.randrange(3), "standby") for _ in range(30)
        ],
        "service_logs": _with_duplicates(dice, _generate_log_lines(dice, size // 2)),
        "typed_requests": _with_duplicates(
            dice, [_generate_request(dice, request_id) for request_id in range(-3, 60)]
        ),
        "keyed_lines": _with_duplicates(
            dice, [_generate_keyed_line(dice) for _ in range(150)]
        ),
        "events": _with_duplicates(
            dice, [_generate_event(dice, event_id) for event_id in range(-20, 40)]
        ),
    }
    for table_name, rows in tables.items():
        write_table(
            folder / f"{table_name}.parquet", table_name, dice.sample(rows, len(rows))
        )


def _with_duplicates(dice, rows):
    return rows + dice.choices(rows, k=len(rows) // 5)


def _generate_timestamp_ms(dice, base_ms=MIDNIGHT_MS):
    """Return a random timestamp on a ten-second grid near one of a few hour boundaries, with up to 1 ms of jitter."""
    hour_offset = dice.choice([0, 0, 0, 0, 0, -2, -3, 1, 2, 3, 5])
    return (
        base_ms
        + hour_offset * HOUR_MS
        + dice.randint(-12, 12) * 10_000
        + dice.choice([0, 0, 0, 1, -1])
    )


def _to_micros_with_jitter(dice, timestamp_ms):
    return timestamp_ms * 1000 + dice.choice([0, 1, 999])


def _generate_payload(dice, second_flag=None):
    if dice.random() < 0.15:
        return dice.choice(EDGE_CASE_VALUES)
    content_rng = random.Random(0 if dice.random() < 0.35 else dice.randrange(160))
    inputs = {
        "id": content_rng.choice([1, 1, 1, *range(2, 12)]),
        "opcode": content_rng.choice(
            ["insert", "update", "update", "delete", "Update"]
        ),
        "starttime": content_rng.choice(["9", "10", "010", "10", "10\n", 11, "1" * 19]),
        "second": second_flag or dice.choice(["N", "N", "N", "N", "Y", None]),
    }
    document = {
        "version": dice.choice([1, 1.0]),
        "inputs": inputs,
        "correlationId": f"c{content_rng.randrange(120)}",
    }
    return json.dumps(document, sort_keys=dice.random() < 0.5).encode()


def _generate_headers(dice):
    candidate_headers = [
        {
            "key": "producer",
            "value": dice.choice([b"web", b"web", b"Web", b"\xff", b"", None]),
        },
        {"key": "producer", "value": b"web"},
        {
            "key": "caused-by",
            "value": dice.choice([b"c%d" % dice.randrange(130), b"c1", None]),
        },
        dice.choice(
            [{"key": "Producer", "value": b"x"}, {"key": None, "value": b"x"}, None]
        ),
    ]
    return (
        None
        if dice.random() < 0.1
        else dice.sample(candidate_headers, dice.randint(0, 4))
    )


def _generate_input_records(dice, size):
    rows, offset = [], 0
    for index in range(size):
        offset += dice.choice([1, 1, 1, 2, 3000])
        arrival_ms = _generate_timestamp_ms(dice)
        value = _generate_payload(dice)
        headers = _generate_headers(dice)
        if index < 45:
            # Causal graph: a 40-record chain, a 3-record cycle, a record pointing into the cycle and a self-loop.
            parent_index = {40: 42, 44: 44}.get(index, index - 1)
            value = b'{"correlationId":"n%d"}' % index
            headers = [{"key": "caused-by", "value": b"n%d" % parent_index}]
        key = (
            dice.choice(_RECORD_KEYS)
            if dice.random() < 0.8
            else b"k%d" % dice.randrange(30)
        )
        created_us = _to_micros_with_jitter(dice, arrival_ms - dice.choice(_LAGS_MS))
        partition = dice.choice([0, 0, 1, 10])
        rows.append(
            (
                index - 5,
                partition,
                offset,
                key,
                value,
                created_us,
                _to_micros_with_jitter(dice, arrival_ms),
                headers,
            )
        )
    return rows


def _generate_sent_records(dice, records):
    copies = []
    for _, _, _, key, value, created_us, _, _ in dice.sample(
        records, len(records) // 8
    ):
        copies.append(
            (
                key,
                value and value.replace(b'"second": "N"', b'"second": "Y"'),
                created_us,
            )
        )
    for _ in range(len(records) // 3):
        key = (
            dice.choice(_STORE_KEYS).encode()
            if dice.random() < 0.3
            else dice.choice(_RECORD_KEYS)
        )
        copies.append(
            (
                key,
                _generate_payload(dice, "Y"),
                _to_micros_with_jitter(dice, _generate_timestamp_ms(dice)),
            )
        )
    return [
        (
            index,
            index % 2,
            index,
            *copy,
            _to_micros_with_jitter(dice, _generate_timestamp_ms(dice)),
            None,
        )
        for index, copy in enumerate(_with_duplicates(dice, copies))
    ]


def _generate_stored_payload(dice):
    return (_generate_payload(dice, "Y") or b"").decode(errors="replace")


def _generate_stored_schedule(dice):
    scheduled_ms = _generate_timestamp_ms(dice, TAKEOVER_MS)
    schedule = {
        "interval": dice.choice([60_000, 30_000.0]),
        "scheduledTs": scheduled_ms,
    }
    schedule["recordTs"] = scheduled_ms - dice.choice(_LAGS_MS)
    if dice.random() < 0.25:
        schedule[dice.choice(list(schedule))] = dice.choice([None, "5", 1.5, [1]])
    return json.dumps(schedule)[: 20 if dice.random() < 0.1 else None]


def _generate_changelog(dice, size, generate_value):
    return [
        (
            change_id,
            dice.randrange(3),
            dice.choice(_STORE_KEYS),
            None if dice.random() < 0.35 else generate_value(dice),
            _to_micros_with_jitter(dice, _generate_timestamp_ms(dice, TAKEOVER_MS)),
        )
        for change_id in dice.sample(range(-1000, 60_000), size)
    ]


def _generate_log_lines(dice, size):
    states = [
        "RUNNING",
        "RUNNING",
        "RUNNING",
        "ERROR",
        "NOT_RUNNING",
        "odd-1",
        "to=x",
        "",
    ]
    keys = ["1", "-22", "9" * 18, "9" * 19, "k=ä", "", "\u0661"]
    lines = []
    for log_id in dice.sample(range(10 * size), size):
        timestamp = (
            datetime.fromtimestamp(_generate_timestamp_ms(dice) / 1000, UTC).isoformat(
                timespec="milliseconds"
            )[:-6]
            + "Z"
        )
        if dice.random() < 0.1:
            timestamp = dice.choice(
                [
                    "2023-02-29T00:00:00.000Z",
                    "2024-05-14T24:00:00.000Z",
                    "2024-05-14T23:59:60.000Z",
                    "",
                ]
            )
        event = dice.choice(
            [
                f"lag key={dice.choice(keys)} seconds={dice.choice(keys)}",
                f"sent key={dice.choice(keys)}",
                *[f"resume key={dice.choice(keys)}"] * 3,
                *[f"state from={dice.choice(states)} to={dice.choice(states)}"] * 3,
            ]
        )
        lines.append(
            (
                log_id,
                dice.choice("aab"),
                f"{timestamp} {event}" + dice.choice([""] * 12 + [" ", "\n"]),
            )
        )
    return lines


def _generate_request(dice, request_id):
    created_ms = _generate_timestamp_ms(dice) - dice.choice(_LAGS_MS)
    inputs = {
        "id": dice.choice([None, 1, 2**63 - 1]),
        **{name: dice.choice(_TEXTS) for name in _INPUT_STRING_FIELDS},
    }
    return (
        request_id,
        dice.choice(_TEXTS),
        _to_micros_with_jitter(dice, created_ms),
        dice.choice(
            [None, _to_micros_with_jitter(dice, created_ms + dice.choice(_LAGS_MS))]
        ),
        dice.choice([None, 1]),
        dice.choice(_TEXTS),
        dice.choice(_TEXTS),
        dice.choice([None, inputs, inputs]),
    )


def _generate_keyed_line(dice):
    line = dice.choice(
        ["k:", "k:", "null:", ":", " é :", "a:b:", ""]
    ) + _generate_stored_payload(dice)
    file_name = dice.choice(
        [
            "a.txt",
            "A.txt",
            "_hidden",
            "with space+%20.txt",
            "x/y=z.gz",
            "007",
            "größe[1]*",
            "",
        ]
    )
    return (
        file_name,
        dice.choice([line] * 8 + ["", "# note"]),
        _to_micros_with_jitter(dice, _generate_timestamp_ms(dice)),
    )


def _generate_event(dice, event_id):
    timestamp_us = dice.choice(
        [None, -1, *[_to_micros_with_jitter(dice, _generate_timestamp_ms(dice))] * 6]
    )
    return event_id, timestamp_us, dice.choice([None, -4, 17]), dice.choice(_TEXTS)
