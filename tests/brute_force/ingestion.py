"""Reference implementations for encoding, decoding and editing payloads."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

from tests.brute_force.model import (
    HOUR_MS,
    NOT_JSON,
    at,
    canonical,
    groups,
    as_integer,
    is_valid,
    parse,
    sha256,
    string,
    text,
    with_field,
)
from tests.brute_force.redelivery import serialize_request


def publish_requests(tables):
    for request in {row.request_id: row for row in tables.typed_requests}.values():
        yield dict(
            request_id=request.request_id,
            record_key=(
                None if request.request_key is None else request.request_key.encode()
            ),
            record_value=serialize_request(request).encode(),
            record_ms=request.created_ts,
        )


def archive_input_stream(tables):
    for (epoch_hour, partition), records in groups(
        tables.input_records,
        lambda record: (record.arrival_ts // HOUR_MS, record.partition_no),
    ).items():
        hour_start = datetime.fromtimestamp(epoch_hour * 3600, UTC)
        yield dict(
            arrival_date=hour_start.date(),
            arrival_hour=hour_start.hour,
            partition_no=partition,
            records=len(records),
            null_values=sum(record.record_value is None for record in records),
            first_offset=min(record.log_offset for record in records),
            last_offset=max(record.log_offset for record in records),
            key_bytes=sum(len(record.record_key or b"") for record in records),
            value_bytes=sum(len(record.record_value or b"") for record in records),
            header_count=sum(len(record.headers or []) for record in records),
        )


def decode_records(tables):
    for record in tables.input_records:
        document, inputs = record.document, at(record.document, "inputs")
        yield dict(
            record_id=record.record_id,
            key_text=text(record.record_key),
            record_ms=record.record_ts,
            is_object=isinstance(document, dict),
            version=as_integer(at(document, "version")),
            correlation_id=string(at(document, "correlationId")),
            client_time_zone=string(at(document, "clientTimeZone")),
            subscription_id=as_integer(at(inputs, "id")),
            **{
                name: string(at(inputs, name))
                for name in ("starttime", "opcode", "msisdn", "customer_id")
            },
            second_flag=string(at(inputs, "second")),
        )


def convert_topic(tables):
    for record in tables.input_records:
        yield dict(
            record_id=record.record_id,
            record_key=record.record_key,
            record_value=record.record_value,
            record_ms=record.record_ts,
            arrival_ms=record.arrival_ts,
            header_count=len(record.headers or []),
        )


def quarantine_invalid_records(tables):
    for record in tables.input_records:
        if record.record_value is None:
            reason = "null_value"
        elif record.document is NOT_JSON:
            reason = "malformed_json"
        elif not isinstance(record.document, dict):
            reason = "root_not_object"
        elif not record.valid:
            reason = "parent_not_object"
        else:
            continue
        yield dict(
            record_id=record.record_id,
            partition_no=record.partition_no,
            log_offset=record.log_offset,
            reject_reason=reason,
            record_value=record.record_value,
        )


def redrive_rejects(tables):
    for record in tables.input_records:
        if isinstance(record.document, list):
            repair, candidates = "unbatched", record.document
        elif isinstance(record.document, str):
            repair = "unquoted"
            candidates = [parse(record.document)]
        else:
            continue
        for item_no, candidate in enumerate(candidates):
            if is_valid(candidate):
                yield dict(
                    record_id=record.record_id,
                    item_no=item_no,
                    repair=repair,
                    out_key=text(record.record_key),
                    value=canonical(candidate),
                    record_ms=record.record_ts,
                )


def set_nested_field(tables):
    for record in tables.input_records:
        updated_document = record.payload and with_field(
            record.document, ["meta", "delivery", "mode"], "twice"
        )
        status = (
            "set" if updated_document else "blocked" if record.payload else "not_object"
        )
        yield dict(
            record_id=record.record_id,
            status=status,
            value=updated_document and canonical(updated_document),
        )


def content_keys(tables):
    for record in tables.input_records:
        canonical_json = (
            None if record.document is NOT_JSON else canonical(record.document)
        )
        yield dict(
            record_id=record.record_id,
            canonical=canonical_json,
            content_key=canonical_json and sha256(canonical_json),
        )


def _walk_json_nodes(value, path):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    if isinstance(value, dict):
        children = [
            (name.replace("~", "~0").replace("/", "~1"), child)
            for name, child in value.items()
        ]
    else:
        children = [("*", child) for child in value] if isinstance(value, list) else []
    for segment, child in children:
        yield f"{path}/{segment}", type_names.get(type(child), "number")
        yield from _walk_json_nodes(child, f"{path}/{segment}")


def payload_schema_profile(tables):
    occurrences_by_node = defaultdict(list)
    for record in tables.input_records:
        if record.payload:
            for node, count in Counter(_walk_json_nodes(record.document, "")).items():
                occurrences_by_node[node].append((count, record.arrival_ts))
    for (path, json_type), occurrences in occurrences_by_node.items():
        counts, arrival_times = zip(*occurrences)
        yield dict(
            path=path,
            json_type=json_type,
            occurrences=sum(counts),
            records=len(occurrences),
            first_ms=min(arrival_times),
            last_ms=max(arrival_times),
        )
