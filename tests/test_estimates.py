"""Tests that approximate and nondeterministic queries stay within their guaranteed bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from echopost.policy import now_ms
from echopost.queries import audits, ingestion, redelivery, traffic
from echopost.reports.duplicates import approx_distinct_payloads
from tests.brute_force import redelivery as brute_force
from tests.brute_force.model import HOUR_MS, WAIT_MS, Tables, at, groups, text
from tests.helpers import add_file, make_record


@pytest.fixture(params=["awkward", "sf0.01", "empty"])
def tables(request, data_dirs):
    return Tables(data_dirs[request.param])


def test_live_stream_emits_copies_during_run_and_never_early(spark, tables):
    start_ms = now_ms()
    result = redelivery.redeliver_live_stream(spark, tables.folder).collect()
    end_ms = now_ms()
    copies_by_key = {(row.record_id, row.emission): row.asDict() for row in result}
    created_ms_by_id = {record.record_id: record.record_ts for record in tables.valid}
    assert len(result) == 2 * len(created_ms_by_id)
    for expected in brute_force.redeliver_backfill(tables):
        actual = copies_by_key[expected["record_id"], expected["emission"]]
        if actual["emission"] == "delayed":
            assert (
                max(start_ms, created_ms_by_id[actual["record_id"]] + WAIT_MS)
                <= actual["emit_ms"]
                <= end_ms
            )
            expected["emit_ms"] = actual["emit_ms"]
        assert actual == expected


def test_deduplication_keeps_one_row_per_delivery(spark, tables):
    deliveries = groups(
        tables.sent_records,
        lambda row: (row.record_key, row.record_value, row.record_ts),
    )
    for key, value, record_ms, emission, sent_id in audits.dedupe_sent_stream(
        spark, tables.folder
    ).collect():
        rows = deliveries.pop((key, value, record_ms))
        assert (sent_id, emission == "delayed") in {
            (row.sent_id, row.is_second) for row in rows
        }
    assert not deliveries


def test_lag_quantiles_are_within_their_rank_error(spark, tables):
    records_by_hour = groups(
        tables.input_records, lambda record: record.arrival_ts // HOUR_MS * HOUR_MS
    ) | {None: tables.input_records}
    for hour_ms, record_count, *estimates in traffic.approx_lag_quantiles(
        spark, tables.folder
    ).collect():
        lags = sorted(record.lag for record in records_by_hour.pop(hour_ms))
        assert record_count == len(lags)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates if lags else []):
            assert lags[0] <= estimate <= lags[-1] and estimates == sorted(estimates)
            assert bisect_left(lags, estimate) <= (quantile + 0.002) * record_count + 1
            assert bisect_right(lags, estimate) >= (quantile - 0.002) * record_count - 1
    assert not records_by_hour


def test_distinct_payload_counts_are_within_five_percent(spark, tables):
    records_by_hour = groups(
        tables.valid, lambda record: record.arrival_ts // HOUR_MS * HOUR_MS
    )
    seen_payloads = set()
    for row in sorted(traffic.approx_distinct_payloads(spark, tables.folder).collect()):
        payloads = [record.payload for record in records_by_hour.pop(row.hour_ms)]
        seen_payloads.update(payloads)
        assert row.records == len(payloads)
        assert (row.payloads, row.payloads_so_far) == pytest.approx(
            (len(set(payloads)), len(seen_payloads)), rel=0.05, abs=2
        )
    assert not records_by_hour


def test_distinct_payload_counts_accumulate_across_months(spark, tmp_path):
    rows = [
        make_record(n, b'{"n":%d}' % (n % 9000), created_ms=n // 3000 * 500 * HOUR_MS)
        for n in range(12_000)
    ]
    estimates = sorted(
        approx_distinct_payloads(add_file(tmp_path, rows).read(spark)).collect()
    )
    assert [row.payloads_so_far for row in estimates] == pytest.approx(
        [3000, 6000, 9000, 9000], rel=0.05
    )


def test_finds_all_heavy_hitters_and_excludes_rare_payloads(spark, tables):
    counts = Counter(record.content_key for record in tables.valid)
    heavy_hitters = traffic.approx_heavy_payloads_stream(spark, tables.folder).collect()
    total = counts.total()
    assert {key for key, count in counts.items() if count >= 0.005 * total} <= {
        row.content_key for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total == total
        assert (
            abs(row.copies - counts[row.content_key])
            <= 0.0025 * total
            <= counts[row.content_key]
        )


def test_audit_sample_is_deterministic_and_keeps_all_rows_for_ten_percent_of_payloads(
    spark, tables
):
    sample = sorted(audits.audit_sample(spark, tables.folder).collect())
    payloads = {row.sent_id: row.payload for row in tables.sent_records if row.payload}
    sampled_payloads = {payloads[row.sent_id] for row in sample}
    distinct_count = len(set(payloads.values()))
    assert (
        abs(len(sampled_payloads) - 0.1 * distinct_count)
        <= 1.5 * math.sqrt(distinct_count) + 1
    )
    assert sample == sorted(
        (
            row.sent_id,
            "delayed" if row.is_second else "immediate",
            text(row.record_value),
        )
        for row in tables.sent_records
        if row.payload in sampled_payloads
    )
    assert sample == sorted(audits.audit_sample(spark, tables.folder).collect())


def test_decodes_fields_matching_declared_schema(spark, tables):
    rows = {
        row.record_id: row.asDict(True)
        for row in ingestion.decode_with_schema(spark, tables.folder).collect()
    }
    assert len(rows) == len(tables.input_records)
    for record in tables.input_records:
        amount = at(record.document, "inputs", "amount")
        channel = at(record.document, "meta", "channel")
        assert at(rows[record.record_id], "inputs", "amount") == (
            amount and float(amount)
        )
        assert at(rows[record.record_id], "meta", "channel") == channel
