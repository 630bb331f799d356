"""Brute-force reference implementations of the state store changelog and worker log queries."""

import json
import re
from collections import defaultdict
from datetime import datetime
from itertools import pairwise, takewhile
from types import SimpleNamespace

from tests.brute_force.model import (
    HOUR_MS,
    MIDNIGHT_MS,
    TAKEOVER_MS,
    WAIT_MS,
    at,
    groups,
    as_integer,
    nearest_rank_percentile,
)

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"


def group_changes_by_entry(changes):
    return groups(
        changes,
        lambda change: (change.partition_no, change.store_key),
        lambda change: change.change_id,
    )


def materialize_store(changes):
    return {
        key: history[-1]
        for key, history in group_changes_by_entry(changes).items()
        if history[-1].store_value is not None
    }


def _get_integer_field(change, name):
    return as_integer(at(change.document, name)) if change else None


def get_complete_entries(tables):
    payloads = materialize_store(tables.payload_changelog)
    for entry_key, schedule in materialize_store(tables.schedule_changelog).items():
        if (
            entry_key in payloads
            and payloads[entry_key].payload
            and _get_integer_field(schedule, "recordTs") is not None
        ):
            yield payloads[entry_key], schedule, _get_integer_field(
                schedule, "recordTs"
            )


def restore_stores(tables):
    payloads = materialize_store(tables.payload_changelog)
    schedules = materialize_store(tables.schedule_changelog)
    for entry_key in payloads.keys() | schedules.keys():
        payload = payloads.get(entry_key)
        schedule = schedules.get(entry_key)
        if payload and schedule:
            status = (
                "complete"
                if payload.payload
                and _get_integer_field(schedule, "recordTs") is not None
                else "unreadable"
            )
        else:
            status = "payload_only" if payload else "schedule_only"
        yield dict(
            partition_no=entry_key[0],
            store_key=entry_key[1],
            status=status,
            payload=payload and payload.store_value,
            wait_ms=_get_integer_field(schedule, "interval"),
            scheduled_ms=_get_integer_field(schedule, "scheduledTs"),
            record_ms=_get_integer_field(schedule, "recordTs"),
        )


def resume_backlog(tables):
    active_timer_keys = {
        (timer.partition_no, timer.store_key) for timer in tables.active_timers
    }
    for payload, _, record_ms in get_complete_entries(tables):
        if (payload.partition_no, payload.store_key) not in active_timer_keys:
            release_ms = max(record_ms + WAIT_MS, TAKEOVER_MS + 1)
            yield dict(
                partition_no=payload.partition_no,
                store_key=payload.store_key,
                value=payload.store_value,
                record_ms=record_ms,
                wait_ms=WAIT_MS,
                scheduled_ms=TAKEOVER_MS,
                release_ms=release_ms,
                overdue=TAKEOVER_MS - record_ms > WAIT_MS,
                hold_s=(release_ms - TAKEOVER_MS) // 1000,
            )


def export_backlog(tables):
    pending = (
        record
        for record in tables.valid
        if record.arrival_ts <= MIDNIGHT_MS < record.due
    )
    for (partition, key), records in groups(
        pending, lambda record: (record.partition_no, record.content_key)
    ).items():
        first_due = min(records, key=lambda record: (record.due, record.record_id))
        schedule = dict(
            recordKey=key,
            interval=WAIT_MS,
            scheduledTs=first_due.arrival_ts,
            recordTs=first_due.record_ts,
        )
        for store, value in (
            ("payload", first_due.stamped),
            ("schedule", json.dumps(schedule, separators=(",", ":"))),
        ):
            yield dict(
                store=store,
                partition_no=partition,
                store_key=key,
                change_id=first_due.record_id,
                store_value=value,
            )


def mirror_store_stream(tables):
    for (partition, key), put in materialize_store(tables.payload_changelog).items():
        yield dict(
            partition_no=partition,
            store_key=key,
            change_id=put.change_id,
            store_value=put.store_value,
            changed_ms=put.change_ts,
        )


def entry_hold_times(tables):
    for (partition, key), history in group_changes_by_entry(
        tables.schedule_changelog
    ).items():
        puts = []
        for change in [*history, None]:
            if change and change.store_value is not None:
                puts.append(change)
            elif puts:
                scheduled_ms = _get_integer_field(puts[-1], "scheduledTs")
                released_ms = change and change.change_ts
                yield dict(
                    first_change_id=puts[0].change_id,
                    partition_no=partition,
                    store_key=key,
                    opened_ms=puts[0].change_ts,
                    schedulings=len(puts),
                    scheduled_ms=scheduled_ms,
                    released_ms=released_ms,
                    hold_s=(
                        None
                        if None in (scheduled_ms, released_ms)
                        else int((released_ms - scheduled_ms) / 1000)
                    ),
                )
                puts = []


def release_punctuality(tables):
    lateness = defaultdict(list)
    for history in group_changes_by_entry(tables.schedule_changelog).values():
        for put, delete in pairwise(history):
            wait_ms, scheduled_ms, record_ms = (
                _get_integer_field(put, name)
                for name in ("interval", "scheduledTs", "recordTs")
            )
            if delete.store_value is None and None not in (
                wait_ms,
                scheduled_ms,
                record_ms,
            ):
                lateness_ms = delete.change_ts - max(
                    record_ms + wait_ms, scheduled_ms + 1
                )
                lateness[
                    delete.partition_no, delete.change_ts // HOUR_MS * HOUR_MS
                ].append(lateness_ms)
    for (partition, hour_ms), values in lateness.items():
        yield dict(
            partition_no=partition,
            hour_ms=hour_ms,
            releases=len(values),
            early=sum(value < 0 for value in values),
            late=sum(value > 1000 for value in values),
            p50_ms=nearest_rank_percentile(values, 50),
            p99_ms=nearest_rank_percentile(values, 99),
            max_ms=max(values),
        )


def store_key_collisions(tables):
    for key, changes in groups(
        tables.payload_changelog, lambda change: change.store_key
    ).items():
        puts = [change for change in changes if change.payload]
        overwritten_ids = [
            old.change_id
            for history in group_changes_by_entry(changes).values()
            for old, new in pairwise(history)
            if old.payload and new.payload and old.payload != new.payload
        ]
        if len({put.payload for put in puts}) > 1:
            yield dict(
                store_key=key,
                payloads=len({put.payload for put in puts}),
                puts=len(puts),
                partition_count=len({put.partition_no for put in puts}),
                overwrites=len(overwritten_ids),
                first_lost_change_id=min(overwritten_ids, default=None),
            )


def _parse_log_lines(tables, key_pattern, state_pattern):
    patterns = {
        "lag": rf"key=(?P<store_key>{key_pattern}) seconds=(?P<lag_s>-?\d{{1,18}})",
        "sent": rf"key=(?P<store_key>{key_pattern})",
        "resume": rf"key=(?P<store_key>{key_pattern})",
        "state": rf"from=(?P<from_state>{state_pattern}) to=(?P<to_state>{state_pattern})",
    }
    for line in {row.log_id: row for row in tables.service_logs}.values():
        row = dict(log_id=line.log_id, worker=line.worker, kind="other")
        row |= dict.fromkeys(
            ["logged_ms", "store_key", "lag_s", "from_state", "to_state"]
        )
        for kind, pattern in patterns.items():
            if match := re.fullmatch(
                f"({_TIMESTAMP_PATTERN}) {kind} {pattern}", line.line_text, re.A
            ):
                try:
                    logged_ms = round(
                        datetime.fromisoformat(match[1]).timestamp() * 1000
                    )
                except ValueError:
                    continue
                row |= match.groupdict() | dict(kind=kind, logged_ms=logged_ms)
        yield row | dict(lag_s=row["lag_s"] and int(row["lag_s"]))


def parse_service_logs(tables):
    return _parse_log_lines(tables, r"-?\d{1,18}", "[A-Z_]+")


def worker_outages(tables):
    parsed = _parse_log_lines(tables, r"\S+", r"\S+")
    events = [
        SimpleNamespace(**row) for row in parsed if row["kind"] in ("state", "resume")
    ]
    for worker, lines in groups(
        events, lambda line: line.worker, lambda line: (line.logged_ms, line.log_id)
    ).items():
        for position, line in enumerate(lines):
            if line.from_state == "RUNNING" and line.to_state != "RUNNING":
                later_events = iter(lines[position + 1 :])
                recovery = next(
                    (event for event in later_events if event.to_state == "RUNNING"),
                    None,
                )
                yield dict(
                    log_id=line.log_id,
                    worker=worker,
                    to_state=line.to_state,
                    down_ms=line.logged_ms,
                    up_ms=recovery and recovery.logged_ms,
                    downtime_ms=recovery and recovery.logged_ms - line.logged_ms,
                    resumed=len(
                        list(
                            takewhile(
                                lambda event: event.kind == "resume", later_events
                            )
                        )
                    ),
                )
