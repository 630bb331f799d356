"""Operators for records whose payload has a declared schema and needs no JSON parsing.

A typed record has ``record_id``, a string ``record_key``, the struct ``payload``, ``record_ts`` and
``arrival_ts``. It can be encoded for a topic or re-delivered directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    parse_json,
    struct,
    timestamp_diff,
    timestamp_micros,
    to_json,
    variant_get,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from echopost.functions import documents, timing
from echopost.functions.envelope import DELAYED, IMMEDIATE
from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources import schemas

# Maps each request payload column to its JSON field name.
_REQUEST_MEMBERS = {
    "version": "version",
    "correlation_id": "correlationId",
    "client_time_zone": "clientTimeZone",
    "inputs": "inputs",
}


def to_typed_records(
    df: DataFrame,
    record_id: Column,
    key: Column,
    payload: Column,
    created_ts: Column,
    received_ts: Column | None = None,
) -> DataFrame:
    """Convert the rows of any table to typed records.

    Rows without a creation time are dropped, since the delay is measured from it. The arrival time
    defaults to the creation time when ``received_ts`` is omitted or null.
    """
    return df.where(created_ts.isNotNull()).select(
        record_id.cast("bigint").alias("record_id"),
        key.cast("string").alias("record_key"),
        payload.alias("payload"),
        created_ts.alias("record_ts"),
        (
            created_ts if received_ts is None else coalesce(received_ts, created_ts)
        ).alias("arrival_ts"),
    )


def payload_json(records: DataFrame) -> Column:
    """Serialize ``payload`` as canonical JSON, including null fields."""
    canonical = _canonicalize(col("payload"), records.schema["payload"].dataType)
    return to_json(canonical, {"ignoreNullFields": "false"})


def encode_records(records: DataFrame) -> DataFrame:
    """Encode typed records in the topic format, with a UTF-8 key and a JSON value. Payloads are not stamped."""
    return records.select(
        "record_id",
        lit(None).cast("bigint").alias("partition_no"),
        lit(None).cast("bigint").alias("log_offset"),
        col("record_key").cast("binary").alias("record_key"),
        payload_json(records).cast("binary").alias("record_value"),
        "record_ts",
        "arrival_ts",
        lit(None).cast(schemas.HEADERS).alias("headers"),
    )


def redeliver_typed(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return both copies of each typed record: ``emission``, ``out_key``, ``emit_ms`` and the stamped ``payload``.

    The second copy has the same content key as it would get if the record were encoded first.
    """

    def build_copy(emission: str, key: Column, emit_ms: Column) -> Column:
        return struct(
            lit(emission).alias("emission"),
            key.alias("out_key"),
            emit_ms.alias("emit_ms"),
        )

    copies = array(
        build_copy(IMMEDIATE, col("record_key"), timing.record_ms()),
        build_copy(
            DELAYED,
            documents.content_key(payload_json(records)),
            timing.due_ms(policy.wait_ms),
        ),
    )
    path = documents.parse_json_pointer(policy.pointer)
    stamped = _with_field(
        col("payload"), records.schema["payload"].dataType, path, lit(policy.value)
    )
    return records.select("record_id", inline(copies), stamped.alias("payload"))


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns declared in ``schema``. Raises ValueError on a missing column or type mismatch."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            "the input lacks the declared schema: " + "; ".join(mismatches)
        )
    return df.select(expected_schema.names)


def request_records(exports: DataFrame) -> DataFrame:
    """Validate the schema of exported requests, deduplicate them and convert them to typed records."""
    requests = require_schema(exports, schemas.REQUEST).distinct()
    payload = struct(
        *(col(column).alias(name) for column, name in _REQUEST_MEMBERS.items())
    )
    timestamps = col("created_ts"), col("received_ts")
    return to_typed_records(
        requests, col("request_id"), col("request_key"), payload, *timestamps
    )


def to_request_copies(copies: DataFrame) -> DataFrame:
    """Flatten the payload of typed request copies back into the original export columns."""
    payload_cols = (
        col("payload")[name].alias(column) for column, name in _REQUEST_MEMBERS.items()
    )
    return copies.select(
        col("record_id").alias("request_id"),
        "emission",
        "out_key",
        "emit_ms",
        *payload_cols,
    )


def event_records(events: DataFrame) -> DataFrame:
    """Convert an event table (event_id, ts, user_id, event_type) to typed version 1 requests, keyed by user.

    A ``ts`` without a time zone is interpreted as UTC.
    """
    created_ts = col("ts")
    if isinstance(events.schema["ts"].dataType, TimestampNTZType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        created_ts = timestamp_micros(timestamp_diff("MICROSECOND", epoch, created_ts))
    inputs = struct(
        col("event_id").alias("id"),
        col("user_id").cast("string").alias("customer_id"),
        col("event_type").alias("opcode"),
        lit("N").alias("second"),
    )
    payload = struct(
        lit(1).alias("version"),
        col("event_id").cast("string").alias("correlationId"),
        inputs.alias("inputs"),
    )
    return to_typed_records(
        events, col("event_id"), col("user_id"), payload, created_ts
    )


def _canonicalize(value: Column, data_type: DataType) -> Column:
    """Normalize a value so that Spark's JSON writer serializes it as canonical JSON."""
    if isinstance(data_type, StructType):
        names = sorted(data_type.names, key=lambda name: name.encode("utf-16-be"))
        fields = (
            _canonicalize(value[name], data_type[name].dataType).alias(name)
            for name in names
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, StringType | IntegralType | BooleanType):
        return value
    # Fractional numbers, maps and other types are normalized by a slower round trip through a variant.
    return variant_get(
        parse_json(to_json(array(value), {"ignoreNullFields": "false"})),
        "$[0]",
        "variant",
    )


def _with_field(
    column: Column, data_type: DataType, path: list[str], value: Column
) -> Column:
    """Set a nested field like ``Column.withField``, but create parent structs that are null."""
    if not path:
        return value.cast(data_type)
    name, *rest = path
    if not isinstance(data_type, StructType) or name not in data_type.names:
        raise ValueError(f"{data_type.simpleString()} has no field {name!r}")
    fields = {field: column[field] for field in data_type.names}
    fields[name] = _with_field(column[name], data_type[name].dataType, rest, value)
    return struct(*(expr.alias(field) for field, expr in fields.items()))
