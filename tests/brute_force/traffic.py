"""Brute-force reference implementations of the input topic's reporting and monitoring queries."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise
from statistics import fmean

from tests.brute_force.model import (
    HOUR_MS,
    MINUTE_MS,
    WAIT_MS,
    at,
    groups,
    get_header,
    as_integer,
    nearest_rank_percentile,
    string,
    text,
)


def _group_by_partition(records):
    return groups(
        records, lambda record: record.partition_no, lambda record: record.log_offset
    )


def _group_by_content_key(tables):
    return groups(
        tables.valid,
        lambda record: record.content_key,
        lambda record: (record.arrival_ts, record.record_id),
    )


def _compute_backlog_levels(records, wait_ms, weight=lambda record: 1):
    """Return the weighted running total of pending records at each arrival and release timestamp."""
    deltas = Counter()
    for record in records:
        deltas[record.arrival_ts] += weight(record)
        deltas[max(record.record_ts + wait_ms, record.arrival_ts + 1)] -= weight(record)
    timestamps = sorted(deltas)
    return dict(zip(timestamps, accumulate(deltas[ts] for ts in timestamps)))


def backlog_timeline(tables):
    records = tables.valid
    for minute in {
        ts // MINUTE_MS for record in records for ts in (record.arrival_ts, record.due)
    }:
        pending = [
            record
            for record in records
            if record.arrival_ts < (minute + 1) * MINUTE_MS <= record.due
        ]
        yield dict(
            minute_ms=minute * MINUTE_MS,
            arrived=sum(record.arrival_ts // MINUTE_MS == minute for record in records),
            released=sum(record.due // MINUTE_MS == minute for record in records),
            pending=len(pending),
            pending_bytes=sum(len(record.record_value) for record in pending),
        )


def peak_backlog(tables):
    for partition, records in _group_by_partition(tables.valid).items():
        levels = _compute_backlog_levels(records, WAIT_MS)
        yield dict(
            partition_no=partition,
            records=len(records),
            peak_pending=max(levels.values()),
            peak_ms=max(levels, key=levels.get),
            peak_bytes=max(
                _compute_backlog_levels(
                    records, WAIT_MS, lambda record: len(record.record_value)
                ).values()
            ),
        )


def compare_waits(tables):
    records = tables.valid
    for wait_ms in (10_000, 30_000, 60_000, 120_000, 3_600_000, 86_400_000):
        yield dict(
            wait_ms=wait_ms,
            records=len(records),
            overdue=sum(record.lag > wait_ms for record in records),
            mean_hold_ms=(
                fmean(max(wait_ms - record.lag, 1) for record in records)
                if records
                else None
            ),
            peak_pending=max(
                _compute_backlog_levels(records, wait_ms).values(), default=0
            ),
        )


def output_rates(tables):
    copies = [
        (ts, ts == record.due)
        for record in tables.valid
        for ts in (record.arrival_ts, record.due)
    ]
    for hour, hourly_copies in groups(copies, lambda copy: copy[0] // HOUR_MS).items():
        per_second = Counter(sorted(ts // 1000 for ts, _ in hourly_copies))
        yield dict(
            hour_ms=hour * HOUR_MS,
            copies=len(hourly_copies),
            second_copies=sum(is_delayed for _, is_delayed in hourly_copies),
            peak_per_second=max(per_second.values()),
            peak_ms=max(per_second, key=per_second.get) * 1000,
        )


def hot_keys(tables):
    valid_records = tables.valid
    by_key = groups(
        (record for record in valid_records if record.record_key is not None),
        lambda record: record.record_key,
    )
    for rank, key in enumerate(
        sorted(by_key, key=lambda key: (-len(by_key[key]), key))[:20], 1
    ):
        yield dict(
            place=rank,
            key_text=text(key),
            records=len(by_key[key]),
            share=len(by_key[key]) / len(valid_records),
            value_bytes=sum(len(record.record_value) for record in by_key[key]),
            held_ms=sum(record.due - record.arrival_ts for record in by_key[key]),
        )


def producer_lag_profile(tables):
    for producer, records in groups(
        tables.input_records, lambda record: get_header(record, "producer")
    ).items():
        lags = [record.lag for record in records]
        yield dict(
            producer=producer,
            records=len(lags),
            future_dated=sum(lag < 0 for lag in lags),
            overdue=sum(lag > WAIT_MS for lag in lags),
            min_lag_ms=min(lags),
            **{
                f"p{percent}_lag_ms": nearest_rank_percentile(lags, percent)
                for percent in (50, 95, 99)
            },
            max_lag_ms=max(lags),
        )


def overdue_episodes(tables):
    for partition, records in _group_by_partition(tables.input_records).items():
        for is_overdue, group in groupby(records, lambda record: record.lag > WAIT_MS):
            episode = list(group)
            if is_overdue:
                yield dict(
                    partition_no=partition,
                    first_offset=episode[0].log_offset,
                    last_offset=episode[-1].log_offset,
                    records=len(episode),
                    start_ms=min(record.arrival_ts for record in episode),
                    end_ms=max(record.arrival_ts for record in episode),
                    max_lag_ms=max(record.lag for record in episode),
                )


def partition_log_health(tables):
    for partition, records in _group_by_partition(tables.input_records).items():
        timestamps = [record.record_ts for record in records]
        lateness = [
            max_ts - ts for max_ts, ts in zip(accumulate(timestamps, max), timestamps)
        ]
        yield dict(
            partition_no=partition,
            records=len(records),
            gaps=sum(
                curr.log_offset - prev.log_offset > 1
                for prev, curr in pairwise(records)
            ),
            missing_offsets=records[-1].log_offset
            - records[0].log_offset
            + 1
            - len(records),
            out_of_order=sum(lateness_ms > 0 for lateness_ms in lateness),
            max_behind_ms=max(lateness),
            max_idle_ms=max(
                [
                    0,
                    *(
                        curr.arrival_ts - prev.arrival_ts
                        for prev, curr in pairwise(records)
                    ),
                ]
            ),
        )


def duplicate_payloads(tables):
    for key, records in _group_by_content_key(tables).items():
        pending_partitions = [
            {
                earlier.partition_no
                for earlier in records[:position]
                if record.arrival_ts <= earlier.due
            }
            for position, record in enumerate(records)
        ]
        if len(records) > 1:
            yield dict(
                content_key=key,
                copies=len(records),
                spellings=len({record.record_value for record in records}),
                partition_count=len({record.partition_no for record in records}),
                first_ms=records[0].arrival_ts,
                last_ms=records[-1].arrival_ts,
                overlapping=sum(map(bool, pending_partitions)),
                overlapping_local=sum(
                    record.partition_no in partitions
                    for record, partitions in zip(records, pending_partitions)
                ),
            )


def timer_faults(tables):
    for (partition, key), records in groups(
        tables.valid, lambda row: (row.partition_no, row.content_key)
    ).items():
        events = [(record.arrival_ts, False, record.record_id) for record in records]
        events += [(record.due, True, record.record_id) for record in records]
        stored_ids = set()
        for ts, is_timer, record_id in sorted(events):
            if is_timer and record_id not in stored_ids:
                fault = "premature" if stored_ids else "orphaned"
                yield dict(
                    record_id=record_id,
                    partition_no=partition,
                    content_key=key,
                    due_ms=ts,
                    fault=fault,
                )
            stored_ids = set() if is_timer else stored_ids | {record_id}


def looped_back_records(tables):
    unstamped = (
        record
        for record in tables.valid
        if at(record.document, "inputs", "second") != "Y"
    )
    originals = groups(
        unstamped,
        lambda record: record.stamped,
        lambda record: (record.arrival_ts, record.record_id),
    )
    for record in tables.valid:
        if sources := [
            source
            for source in originals[record.payload]
            if source.arrival_ts < record.arrival_ts
        ]:
            yield dict(
                record_id=record.record_id,
                source_record_id=sources[-1].record_id,
                gap_ms=record.arrival_ts - sources[-1].arrival_ts,
            )


def stale_redeliveries(tables):
    subscriptions = groups(
        tables.input_records,
        lambda record: as_integer(at(record.document, "inputs", "id")),
    )
    subscriptions.pop(None, None)
    for subscription_id, records in subscriptions.items():
        for pending in records:
            newer_updates = [
                (other.record_ts, other.record_id)
                for other in records
                if pending.arrival_ts <= other.arrival_ts < pending.due
                and other.record_ts > pending.record_ts
                and other.payload != pending.payload
            ]
            if newer_updates:
                yield dict(
                    record_id=pending.record_id,
                    subscription_id=subscription_id,
                    release_ms=pending.due,
                    overtakers=len(newer_updates),
                    newest_record_id=max(newer_updates)[1],
                )


def causation_chains(tables):
    latest_first = sorted(tables.valid, key=lambda record: -record.record_id)
    id_by_correlation = {
        string(at(record.document, "correlationId")): record.record_id
        for record in latest_first
    } | {None: None}
    parent_ids = {
        record.record_id: id_by_correlation.get(get_header(record, "caused-by"))
        for record in latest_first
    }
    for record_id, parent_id in parent_ids.items():
        current_id, visited = record_id, set()
        while current_id not in visited and parent_ids[current_id] is not None:
            visited.add(current_id)
            current_id = parent_ids[current_id]
        root_id, depth = (
            (None, None) if current_id in visited else (current_id, len(visited))
        )
        yield dict(
            record_id=record_id,
            parent_record_id=parent_id,
            root_record_id=root_id,
            depth=depth,
        )


def lag_monitor_stream(tables):
    for (partition, minute), records in groups(
        tables.input_records,
        lambda record: (record.partition_no, record.arrival_ts // MINUTE_MS),
    ).items():
        lags = [record.lag for record in records]
        yield dict(
            partition_no=partition,
            minute_ms=minute * MINUTE_MS,
            records=len(lags),
            overdue=sum(lag > WAIT_MS for lag in lags),
            future_dated=sum(lag < 0 for lag in lags),
            max_lag_ms=max(lags),
            mean_remaining_ms=fmean(max(WAIT_MS - lag, 1) for lag in lags),
        )


def reject_alerts_stream(tables):
    slide_ms = 5 * MINUTE_MS
    windows = defaultdict(list)
    for record in tables.input_records:
        latest_start = record.arrival_ts // slide_ms * slide_ms
        for start in (latest_start - slide_ms, latest_start):
            windows[get_header(record, "producer"), start].append(not record.valid)
    for (producer, start), reject_flags in windows.items():
        if sum(reject_flags) >= 2 and 5 * sum(reject_flags) >= len(reject_flags):
            yield dict(
                producer=producer,
                window_ms=start,
                records=len(reject_flags),
                rejected=sum(reject_flags),
            )


def resend_bursts_stream(tables):
    for key, records in _group_by_content_key(tables).items():
        bursts = []
        for record in records:
            if not bursts or record.arrival_ts - bursts[-1][-1] > 60_000:
                bursts.append([])
            bursts[-1].append(record.arrival_ts)
        for burst in bursts:
            if len(burst) >= 3:
                yield dict(
                    content_key=key,
                    start_ms=burst[0],
                    end_ms=burst[-1],
                    records=len(burst),
                )
