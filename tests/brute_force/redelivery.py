"""Brute-force reference implementations of the redelivery service's output."""

from tests.brute_force.model import (
    HOUR_MS,
    MIDNIGHT_MS,
    RESTART_MS,
    TAKEOVER_MS,
    WAIT_MS,
    canonical,
    groups,
    is_valid,
    parse,
    sha256,
    text,
    with_field,
)
from tests.brute_force.stores import get_complete_entries


def _build_first_copy(record, **extra):
    return dict(
        record_id=record.record_id,
        emission="immediate",
        out_key=text(record.record_key),
        value=record.stamped,
        emit_ms=record.record_ts,
        **extra,
    )


def _build_second_copy(record, emit_ms, **extra):
    return _build_first_copy(record, **extra) | dict(
        emission="delayed", out_key=record.content_key, emit_ms=emit_ms
    )


def redeliver_backfill(tables):
    for record in tables.valid:
        yield _build_first_copy(record, header_count=len(record.headers or []))
        yield _build_second_copy(record, record.due, header_count=0)


def redeliver_replay_stream(tables):
    return redeliver_backfill(tables)


def redeliver_across_restart(tables):
    for record in tables.valid:
        yield _build_first_copy(
            record, run_no=1 if record.arrival_ts <= MIDNIGHT_MS else 2
        )
        if record.due <= MIDNIGHT_MS:
            yield _build_second_copy(record, record.due, run_no=1)
        else:
            yield _build_second_copy(record, max(record.due, RESTART_MS + 1), run_no=2)


def _redeliver_coalesced(tables, group_key):
    for records in groups(
        tables.valid, group_key, lambda record: (record.arrival_ts, record.record_id)
    ).values():
        entries = []
        for record in records:
            yield _build_first_copy(record, merged=1)
            if entries and record.arrival_ts <= entries[-1]["emit_ms"]:
                entries[-1]["emit_ms"] = min(entries[-1]["emit_ms"], record.due)
                entries[-1]["merged"] += 1
            else:
                entries.append(_build_second_copy(record, record.due, merged=1))
        yield from entries


def redeliver_coalesced_backfill(tables):
    return _redeliver_coalesced(tables, lambda record: record.payload)


def redeliver_coalesced_stream(tables):
    return _redeliver_coalesced(
        tables, lambda record: (record.partition_no, record.payload)
    )


def redeliver_with_takeover(tables):
    for payload, schedule, record_ms in get_complete_entries(tables):
        yield dict(
            emission="resumed",
            source_id=schedule.change_id,
            out_key=schedule.store_key,
            value=payload.store_value,
            emit_ms=max(record_ms + WAIT_MS, TAKEOVER_MS + 1),
        )
    for record in tables.valid:
        for copy in (_build_first_copy(record), _build_second_copy(record, record.due)):
            yield dict(
                emission=copy.pop("emission"), source_id=copy.pop("record_id"), **copy
            )


def redeliver_hourly_runs(tables):
    cutoffs = {run: MIDNIGHT_MS + (run - 3) * HOUR_MS for run in range(1, 7)}
    for record in tables.valid:
        yield dict(
            record_id=record.record_id,
            content_key=record.content_key,
            release_ms=record.due,
            immediate_run=next(
                (run for run, cutoff in cutoffs.items() if cutoff >= record.arrival_ts),
                6,
            ),
            delayed_run=next(
                (run for run, cutoff in cutoffs.items() if cutoff >= record.due), None
            ),
        )


def serialize_request(request):
    return canonical(
        dict(
            version=request.version,
            correlationId=request.correlation_id,
            clientTimeZone=request.client_time_zone,
            inputs=request.inputs,
        )
    )


def redeliver_typed_requests(tables):
    null_inputs = dict.fromkeys(
        ["id", "starttime", "opcode", "msisdn", "customer_id", "second"]
    )
    for request in {row.request_id: row for row in tables.typed_requests}.values():
        arrival_ms = (
            request.created_ts if request.received_ts is None else request.received_ts
        )
        for emission, key, emit_ms in (
            ("immediate", request.request_key, request.created_ts),
            (
                "delayed",
                sha256(serialize_request(request)),
                max(request.created_ts + WAIT_MS, arrival_ms + 1),
            ),
        ):
            yield dict(
                request_id=request.request_id,
                emission=emission,
                out_key=key,
                emit_ms=emit_ms,
                version=request.version,
                correlation_id=request.correlation_id,
                client_time_zone=request.client_time_zone,
                inputs=(request.inputs or null_inputs) | {"second": "Y"},
            )


def delay_only_stream(tables):
    for record in tables.input_records:
        yield dict(
            record_id=record.record_id,
            record_key=record.record_key,
            record_value=record.record_value,
            header_count=len(record.headers or []),
            release_ms=record.due,
            overdue=record.lag > WAIT_MS,
        )


def arrival_lag(tables):
    for record in tables.input_records:
        remaining_ms = record.due - record.arrival_ts
        yield dict(
            record_id=record.record_id,
            lag_ms=record.lag,
            overdue=record.lag > WAIT_MS,
            release_ms=record.due,
            remaining_ms=remaining_ms,
            reported_lag_s=int((WAIT_MS - remaining_ms) / 1000),
            hold_s=remaining_ms // 1000,
        )


def pending_backlog(tables):
    for record in tables.valid:
        if record.arrival_ts <= MIDNIGHT_MS < record.due:
            yield dict(
                record_id=record.record_id,
                content_key=record.content_key,
                value=record.stamped,
                wait_ms=WAIT_MS,
                scheduled_ms=record.arrival_ts,
                record_ms=record.record_ts,
                release_ms=record.due,
            )


def pending_from_checkpoint(tables):
    for row in pending_backlog(tables):
        yield {
            name: value
            for name, value in row.items()
            if name not in ("wait_ms", "scheduled_ms")
        }


def account_for_records(tables):
    def get_status(record):
        return (
            "quarantined"
            if not record.valid
            else "delivered" if record.due <= MIDNIGHT_MS else "pending"
        )

    arrived = (
        record for record in tables.input_records if record.arrival_ts <= MIDNIGHT_MS
    )
    for (partition, status), records in groups(
        arrived, lambda record: (record.partition_no, get_status(record))
    ).items():
        first_record_id = min(record.record_id for record in records)
        yield dict(
            partition_no=partition,
            fate=status,
            records=len(records),
            first_record_id=first_record_id,
        )


def restart_with_new_wait(tables):
    for record in tables.valid:
        phase = (
            "before"
            if record.due <= MIDNIGHT_MS
            else "resumed" if record.arrival_ts <= MIDNIGHT_MS else "after"
        )
        wait_ms = WAIT_MS if phase == "before" else 2 * WAIT_MS
        scheduled_ms = (
            record.arrival_ts
            if phase == "before"
            else max(record.arrival_ts, RESTART_MS)
        )
        release_ms = max(record.record_ts + wait_ms, scheduled_ms + 1)
        yield dict(
            record_id=record.record_id,
            phase=phase,
            content_key=record.content_key,
            wait_ms=wait_ms,
            scheduled_ms=scheduled_ms,
            release_ms=release_ms,
            hold_s=(release_ms - scheduled_ms) // 1000,
        )


def redeliver_in_order(tables):
    by_partition = groups(
        tables.input_records,
        lambda record: record.partition_no,
        lambda r: (r.log_offset, r.record_id),
    )
    for partition, records in by_partition.items():
        copies, processed_ms = [], records[0].arrival_ts
        for record in records:
            processed_ms = max(processed_ms, record.arrival_ts)
            if record.valid:
                copies += [
                    _build_first_copy(record) | dict(emit_ms=processed_ms),
                    _build_second_copy(record, max(record.due, processed_ms + 1)),
                ]
        copies.sort(key=lambda copy: (copy["emit_ms"], copy["emission"] == "delayed"))
        for position, copy in enumerate(copies, 1):
            position_fields = dict(partition_no=partition, position=position)
            message_fields = dict(
                out_key=copy["out_key"], value=copy["value"], sent_ms=copy["emit_ms"]
            )
            yield dict(
                record_id=copy["record_id"],
                emission=copy["emission"],
                **position_fields,
                **message_fields,
            )


def drain_quarantine(tables):
    for record in tables.input_records:
        candidates = {-1: record.document}
        arrival_ms = record.arrival_ts
        if isinstance(record.document, list | str):
            nested_payloads = (
                record.document
                if isinstance(record.document, list)
                else [parse(record.document)]
            )
            candidates = dict(enumerate(nested_payloads))
            arrival_ms = max(arrival_ms, MIDNIGHT_MS + 3 * HOUR_MS)
        for item_no, payload in candidates.items():
            if is_valid(payload):
                id_fields = dict(record_id=record.record_id, item_no=item_no)
                value = canonical(with_field(payload, ["inputs", "second"], "Y"))
                due_ms = max(record.due, arrival_ms + 1)
                for emission, key, emit_ms in (
                    ("immediate", text(record.record_key), record.record_ts),
                    ("delayed", sha256(canonical(payload)), due_ms),
                ):
                    yield dict(
                        **id_fields,
                        emission=emission,
                        out_key=key,
                        value=value,
                        emit_ms=emit_ms,
                    )


def recover_shared_entries(tables):
    def upsert_entry(entries, record, arrival_ms, wait_ms):
        due_ms = max(record.record_ts + wait_ms, arrival_ms + 1)
        if entries and arrival_ms <= entries[-1]["release_ms"]:
            entries[-1] |= dict(
                merged=entries[-1]["merged"] + 1,
                release_ms=min(entries[-1]["release_ms"], due_ms),
            )
        else:
            id_fields = dict(
                record_id=record.record_id,
                partition_no=record.partition_no,
                content_key=record.content_key,
            )
            entries.append(
                dict(
                    **id_fields,
                    value=record.stamped,
                    merged=1,
                    resumed=False,
                    release_ms=due_ms,
                )
            )

    grouped = groups(
        tables.valid,
        lambda r: (r.partition_no, r.payload),
        lambda r: (r.arrival_ts, r.record_id),
    )
    for records in grouped.values():
        entries, pre_shutdown = [], [
            record for record in records if record.arrival_ts <= MIDNIGHT_MS
        ]
        for record in pre_shutdown:
            upsert_entry(entries, record, record.arrival_ts, WAIT_MS)
        if entries and entries[-1]["release_ms"] > MIDNIGHT_MS:
            entries[-1] |= dict(
                resumed=True,
                release_ms=max(
                    pre_shutdown[-1].record_ts + 2 * WAIT_MS, RESTART_MS + 1
                ),
            )
        for record in records[len(pre_shutdown) :]:
            upsert_entry(
                entries, record, max(record.arrival_ts, RESTART_MS), 2 * WAIT_MS
            )
        yield from entries
