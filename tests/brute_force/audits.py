"""Reference implementations for the output topic's audits and consumers."""

import re

from tests.brute_force.model import (
    HOUR_MS,
    MIDNIGHT_MS,
    TAKEOVER_MS,
    WAIT_MS,
    at,
    groups,
    as_integer,
    string,
    text,
)
from tests.brute_force.stores import materialize_store


def _group_copies_by_payload(tables):
    return groups(
        (row for row in tables.sent_records if row.payload),
        lambda row: row.payload,
        lambda row: row.sent_id,
    )


def pair_sent_copies(tables):
    for copies in _group_copies_by_payload(tables).values():
        first_copies = {
            (copy.record_ts, copy.record_key) for copy in copies if not copy.is_second
        }
        second_copies = {
            (copy.record_ts, copy.record_key) for copy in copies if copy.is_second
        }
        if first_copies and second_copies:
            gap_ms = min(sent_ms for sent_ms, _ in second_copies) - min(
                sent_ms for sent_ms, _ in first_copies
            )
            status = "paired" if len(first_copies) == len(second_copies) else "uneven"
        else:
            gap_ms = None
            status = "first_only" if first_copies else "second_only"
        yield dict(
            first_sent_id=copies[0].sent_id,
            first_copies=len(first_copies),
            second_copies=len(second_copies),
            repeats=len(copies) - len(first_copies) - len(second_copies),
            gap_ms=gap_ms,
            status=status,
        )


def reconcile_deliveries(tables):
    changes_by_key = groups(tables.payload_changelog, lambda change: change.store_key)
    second_copies_by_key = groups(
        (row for row in tables.sent_records if row.is_second),
        lambda row: text(row.record_key),
    )
    for key in changes_by_key.keys() | second_copies_by_key.keys():
        delete_count = sum(change.store_value is None for change in changes_by_key[key])
        sent_count = len({copy.record_ts for copy in second_copies_by_key[key]})
        yield dict(
            store_key=key,
            puts=len(changes_by_key[key]) - delete_count,
            deletes=delete_count,
            pending=len(materialize_store(changes_by_key[key])),
            sent=sent_count,
            status=(
                "balanced"
                if delete_count == sent_count
                else "unsent" if delete_count > sent_count else "undeleted"
            ),
        )


def resend_missing_copies(tables):
    pending_payloads = {
        put.payload for put in materialize_store(tables.payload_changelog).values()
    }
    latest_key_by_payload = {
        put.payload: put.store_key
        for put in sorted(tables.payload_changelog, key=lambda put: put.change_id)
    }
    for payload, copies in _group_copies_by_payload(tables).items():
        if payload not in pending_payloads and not any(
            copy.is_second for copy in copies
        ):
            yield dict(
                first_sent_id=copies[0].sent_id,
                out_key=latest_key_by_payload.get(payload),
                value=text(copies[0].record_value),
                emit_ms=max(copies[0].record_ts + WAIT_MS, TAKEOVER_MS + 1),
            )


def takeover_overlap(tables):
    copies_by_payload = _group_copies_by_payload(tables)
    for record in tables.valid:
        copies, match_key = copies_by_payload[record.stamped], (
            record.record_ts,
            record.record_key,
        )
        first_copies = [
            copy
            for copy in copies
            if not copy.is_second and (copy.record_ts, copy.record_key) == match_key
        ]
        if first_copies:
            second_sent = any(
                copy.is_second and copy.record_ts >= record.record_ts + WAIT_MS
                for copy in copies
            )
            yield dict(
                record_id=record.record_id,
                first_sent_id=first_copies[0].sent_id,
                second_sent=second_sent,
            )


def missing_copy_alerts_stream(tables):
    last_arrival_ms = max((row.arrival_ts for row in tables.sent_records), default=0)
    for copies in _group_copies_by_payload(tables).values():
        for candidate in copies:
            deadline_ms = (
                max(candidate.record_ts + WAIT_MS, candidate.arrival_ts) + 10_000
            )
            has_match = any(
                copy.is_second
                and candidate.arrival_ts - 10_000 <= copy.arrival_ts <= deadline_ms
                for copy in copies
            )
            if (
                not candidate.is_second
                and not has_match
                and deadline_ms < last_arrival_ms
            ):
                yield dict(
                    sent_id=candidate.sent_id,
                    key_text=text(candidate.record_key),
                    deadline_ms=deadline_ms,
                )


def apply_operations_stream(tables):
    opcodes = ["insert", "update", "delete"]
    latest_operations = {}
    for row in tables.sent_records:
        inputs = at(row.document, "inputs")
        subscription_id = as_integer(at(inputs, "id"))
        opcode = at(inputs, "opcode")
        start_time = string(at(inputs, "starttime"))
        if (
            subscription_id is not None
            and opcode in opcodes
            and re.fullmatch("[0-9]{1,18}", start_time or "")
        ):
            operation = (int(start_time), opcodes.index(opcode), row.payload.encode())
            latest_operations[subscription_id] = max(
                operation, latest_operations.get(subscription_id, operation)
            )
    for subscription_id, (start_time, opcode_rank, value) in latest_operations.items():
        if opcodes[opcode_rank] != "delete":
            yield dict(
                subscription_id=subscription_id,
                opcode=opcodes[opcode_rank],
                start_s=start_time,
                value=value.decode(),
            )


def compact_output_topic(tables):
    maintenance_ms = MIDNIGHT_MS - 7 * HOUR_MS // 2
    for copy in tables.sent_records:
        hour_ms = copy.arrival_ts // HOUR_MS * HOUR_MS
        if hour_ms + HOUR_MS > maintenance_ms - HOUR_MS:
            yield dict(
                sent_id=copy.sent_id,
                hour_ms=hour_ms,
                partition_no=copy.partition_no,
                log_offset=copy.log_offset,
                record_key=copy.record_key,
                record_value=copy.record_value,
                record_ms=copy.record_ts,
                header_count=len(copy.headers or []),
                compacted=hour_ms + HOUR_MS <= maintenance_ms,
            )
