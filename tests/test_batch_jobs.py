"""Tests for batch job output, idempotency and crash recovery."""

import os

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_millis

from echopost import Folder, KeyedLines, Outlets
from echopost.functions.envelope import CONTENT_KEY
from echopost.operators import typed
from echopost.operators.changelog import restore
from echopost.operators.copies import with_delivery_columns, redeliver
from echopost.operators.schedule import pending_at, with_arrival_lag
from echopost.plans import ingest, recovery
from echopost.plans.backfill import backfill, coalesced_backfill, typed_backfill
from echopost.plans.logs import PARSED_LINE_SCHEMA, load_logs
from echopost.plans.scheduled import ScheduledRedelivery
from echopost.reports.accounts import classify_record_outcomes
from echopost.reports.deliveries import pair_sent_copies
from echopost.sources import schemas
from tests.brute_force.model import sha256
from tests.helpers import (
    add_file,
    assert_same_rows,
    make_change,
    crashing_after,
    read_quarantine,
    make_record,
    sent,
)

STAMPED_PAYLOAD = '{"inputs":{"second":"Y"}}'


@pytest.fixture
def source(tmp_path):
    headers = {"producer": b"web"}
    rows = [
        make_record(1, b"{ }", 1000, 3000, headers=headers),
        make_record(2, b"[{},3]", 5, 6, b"\xff", headers=headers),
    ]
    return add_file(tmp_path / "input", rows)


@pytest.mark.parametrize("job", [backfill, coalesced_backfill])
def test_backfill_recovers_from_crash_and_is_idempotent(spark, source, outlets, job):
    with crashing_after("/output/"):
        job(source.read(spark), outlets)
    for _ in range(2):
        job(source.read(spark), outlets)
    assert_same_rows(
        sent(spark, outlets, "out_key", "value", "emit_ms", "headers"),
        [
            ("k", STAMPED_PAYLOAD, 1000, [("producer", b"web")]),
            (sha256("{}"), STAMPED_PAYLOAD, 61_000, None),
        ],
    )
    expected_rejects = (
        source.read(spark)
        .where("record_id = 2")
        .withColumn("reason", lit("root_not_object"))
    )
    assert_same_rows(
        outlets.quarantine.read(spark, schemas.REJECT), expected_rejects.collect()
    )


def test_audit_pairs_backfill_copies_by_content_key(spark, source, outlets):
    backfill(source.read(spark), outlets)
    audit = pair_sent_copies(
        outlets.output.read(spark).withColumnRenamed("record_id", "sent_id"),
        CONTENT_KEY,
    )
    assert_same_rows(audit.select("status", "gap_ms"), [("paired", 60_000)])


def test_invalid_records_are_quarantined_and_redriven_if_recoverable(
    spark, source, outlets, tmp_path
):
    add_file(source.path, [make_record(3, None)])
    ingest.quarantine_invalid(source.read(spark), outlets)
    assert_same_rows(
        outlets.output.read(spark), source.read(spark).where("record_id = 1").collect()
    )

    redrive_outlets = Outlets(
        Folder(str(tmp_path / "recovered")), Folder(str(tmp_path / "hopeless"))
    )
    for _ in range(2):
        ingest.redrive(outlets.quarantine.read(spark), redrive_outlets)
    recovered = redrive_outlets.output.read(spark).select(
        "record_id", "record_key", "record_value", "headers"
    )
    assert_same_rows(recovered, [(2, b"\xff", b"{}", [("producer", b"web")])])
    assert_same_rows(read_quarantine(spark, redrive_outlets), [(3, "null_value")])


def test_each_text_file_is_published_once(spark, outlets, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    for name in "ab":
        (landing_dir / name).write_text(f"{name}:1\n{name}:1\n# note\n")
        ingest.publish(KeyedLines(str(landing_dir)).read(spark), outlets)
    assert_same_rows(
        outlets.output.read(spark).select("record_key"),
        [[b"a"], [b"a"], [b"b"], [b"b"]],
    )
    assert_same_rows(
        read_quarantine(spark, outlets).drop("record_id"), [["no_separator"]] * 2
    )


@pytest.mark.parametrize(
    ("job", "second_copies"), [(backfill, 4), (coalesced_backfill, 2)]
)
def test_lines_from_same_named_files_are_published_and_sent_once(
    spark, outlets, tmp_path, job, second_copies
):
    publish_outlets = Outlets(
        Folder(str(tmp_path / "topic")), Folder(str(tmp_path / "unsplit"))
    )
    for day in ("mon", "tue"):
        file = tmp_path / "the drop" / day / "requests.txt"
        file.parent.mkdir(parents=True)
        file.write_text("k:{}\nk:{}\n")
        os.utime(file, (5, 5))
        for _ in range(2):
            ingest.publish(
                KeyedLines(str(tmp_path / "the drop")).read(spark), publish_outlets
            )
            job(publish_outlets.output.read(spark), outlets)
    file_ids = publish_outlets.output.read(spark, "file_id string")
    assert_same_rows(
        file_ids, [["mon/requests.txt@5000"], ["tue/requests.txt@5000"]] * 2
    )
    assert_same_rows(
        sent(spark, outlets, "emission"),
        [["immediate"]] * 4 + [["delayed"]] * second_copies,
    )


@pytest.mark.parametrize(
    ("job", "second_copies"),
    [
        (backfill, [(0, None), (1, None), (3, None)]),
        (coalesced_backfill, [(0, 2), (3, 1)]),
    ],
)
def test_redriven_payloads_are_delivered_to_original_output(
    spark, outlets, tmp_path, job, second_copies
):
    redrive_outlets = Outlets(Folder(str(tmp_path / "recovered")), outlets.quarantine)
    job(
        add_file(
            tmp_path / "input",
            [make_record(1, b'[{},{},2,{"n":3}]'), make_record(2, None)],
        ).read(spark),
        outlets,
    )
    for _ in range(2):
        ingest.redrive(outlets.quarantine.read(spark), redrive_outlets)
        job(redrive_outlets.output.read(spark), outlets)
    copies = sent(spark, outlets, "item_no", "merged")
    assert_same_rows(
        copies.where("emission = 'immediate'").drop("merged"), [[0], [1], [3]]
    )
    assert_same_rows(copies.where("emission = 'delayed'"), second_copies)
    assert_same_rows(
        read_quarantine(spark, outlets), [(1, "root_not_object"), (2, "null_value")]
    )


def test_backfill_raises_on_null_record_id(spark, source, outlets):
    with pytest.raises(Exception, match="a row has no record_id"):
        backfill(add_file(source.path, [make_record(None)]).read(spark), outlets)


def test_next_scheduled_run_delivers_late_file_once(spark, outlets, tmp_path):
    def add_record_and_run(record_id, cutoff_ms):
        records = add_file(
            tmp_path / "late input", [make_record(record_id, created_ms=5)]
        ).read(spark)
        ScheduledRedelivery(spark, outlets, str(tmp_path / "state")).run(
            records, cutoff_ms
        )

    add_record_and_run(1, 100_000)
    with crashing_after("/ledger/"):
        add_record_and_run(2, 200_000)
    add_record_and_run(3, 300_000)
    add_record_and_run(4, 400_000)
    assert_same_rows(
        sent(spark, outlets, "record_id", "run_no"),
        [(1, 1), (2, 2), (3, 3), (4, 4)] * 2,
    )


@pytest.mark.parametrize(
    "last_write", ["/ledger/", "/output/", "/quarantine/", "/pending/"]
)
def test_next_scheduled_run_completes_crashed_run(spark, outlets, tmp_path, last_write):
    rows = [
        make_record(1, created_ms=0),
        make_record(2, created_ms=70_000),
        make_record(3, None, 80_000),
        make_record(4, b"{}", 190_000),
    ]
    records = add_file(tmp_path / "input", rows).read(spark)

    def make_job():
        return ScheduledRedelivery(spark, outlets, str(tmp_path / "state"))

    make_job().run(records, 10_000)
    with crashing_after(last_write):
        make_job().run(records, 100_000)
    for cutoff_ms in (200_000, 200_000, 100_000):
        make_job().run(records, cutoff_ms)
    assert_same_rows(
        sent(spark, outlets, "record_id", "emission", "run_no"),
        [
            (1, "immediate", 1),
            (1, "delayed", 2),
            (2, "immediate", 2),
            (2, "delayed", 3),
            (4, "immediate", 3),
        ],
    )
    assert_same_rows(read_quarantine(spark, outlets), [(3, "null_value")])
    assert_same_rows(
        make_job().pending().select("record_id", "value", "release_ms"),
        [(4, STAMPED_PAYLOAD, 250_000)],
    )


def test_typed_jobs_reject_schema_mismatch_and_are_idempotent(
    spark, data_dirs, tmp_path
):
    exports = spark.read.parquet(f"{data_dirs['awkward']}/typed_requests.parquet")
    table = Folder(str(tmp_path / "table"))
    topic = Folder(str(tmp_path / "topic"), "json")
    with pytest.raises(
        ValueError, match="version should be bigint but is string; inputs .* is missing"
    ):
        typed_backfill(exports.drop("inputs").withColumn("version", lit("1")), table)
    for _ in range(2):
        typed_backfill(exports, table)
        ingest.publish_requests(exports, topic)
    request_count = exports.select("request_id").distinct().count()
    assert (
        topic.read(spark).count(),
        table.read(spark, schemas.REQUEST_COPY).count(),
    ) == (request_count, 2 * request_count)


def test_typed_redelivery_matches_encoded_redelivery(spark):
    payload = expr(
        "named_struct('z', map('b', 1.50, 'a', NULL), 'inputs', named_struct('second', 'N', 'amount', 2.0D),"
        " 'list', array(named_struct('y', 1, 'x', CAST(NULL AS DOUBLE))), 'none', CAST(NULL AS DECIMAL(3, 1)))"
    )
    records = typed.to_typed_records(
        spark.range(2), col("id"), col("id"), payload, timestamp_millis("id")
    )
    copies = typed.redeliver_typed(records)
    columns = ["record_id", "emission", "out_key", "emit_ms"]
    expected = with_delivery_columns(redeliver(typed.encode_records(records))).select(
        *columns, "value"
    )
    assert_same_rows(
        copies.select(*columns, typed.payload_json(copies)), expected.collect()
    )


def _make_changelog_df(spark, path, rows):
    return add_file(path, rows, "payload_changelog").read(spark, schemas.CHANGE)


def test_repeated_resume_leaves_entries_with_timers_unchanged(spark, tmp_path):
    schedule_json = '{"interval":30000,"scheduledTs":5,"recordTs":0}'
    payloads = _make_changelog_df(
        spark, tmp_path / "payloads", [make_change(1, key, "{}") for key in "abc"]
    )
    schedules = _make_changelog_df(
        spark,
        tmp_path / "schedules",
        [make_change(1, key, schedule_json) for key in "abc"],
    )
    table_path = str(tmp_path / "table")
    for at_ms, timer_keys in ((10_000, "a"), (70_000, "ab")):
        timers = spark.createDataFrame(
            [(key, 0, "standby") for key in timer_keys], schemas.TIMER
        )
        recovery.resume_schedules(
            restore(payloads, schedules), timers, table_path, at_ms
        )
    assert_same_rows(
        recovery.read_schedules(spark, table_path).select(
            "store_key", "scheduled_ms", "release_ms"
        ),
        [("a", 5, 30_000), ("b", 10_000, 60_000), ("c", 70_000, 70_001)],
    )


def test_extreme_timestamps_are_preserved_exactly_or_quarantined(spark, tmp_path):
    timestamps = {"far": 10**18, "first": -(2**63), "last": 2**63 - 1}
    payloads = _make_changelog_df(
        spark, tmp_path / "payloads", [make_change(1, key, "{}") for key in timestamps]
    )
    schedules = _make_changelog_df(
        spark,
        tmp_path / "schedules",
        [make_change(1, k, f'{{"recordTs":{timestamps[k]}}}') for k in timestamps],
    )
    table_path = str(tmp_path / "table")
    empty_timers = spark.createDataFrame([], schemas.TIMER)
    recovery.resume_schedules(
        restore(payloads, schedules), empty_timers, table_path, at_ms=7
    )
    resumed = with_arrival_lag(recovery.read_schedules(spark, table_path)).select(
        "store_key", "release_ms", "overdue"
    )
    assert_same_rows(resumed, [("far", 10**18 + 60_000, False), ("first", 8, True)])
    assert (
        recovery.take_over_stores(
            payloads, schedules, str(tmp_path / "stores"), at_ms=7
        ).count()
        == 2
    )
    assert_same_rows(
        recovery.read_restored(spark, str(tmp_path / "stores/set_aside")).select(
            "store_key"
        ),
        [["last"]],
    )


def test_missing_copy_is_resent_once_without_headers(spark, outlets, tmp_path):
    first_copies = [
        make_record(1, b'{"n": 1}', headers={"producer": b"web"}),
        make_record(2, b'{"n":2}'),
    ]
    sent_records = add_file(tmp_path / "sent", first_copies, "sent_records").read(
        spark, schemas.SENT_RECORD
    )
    change_rows = [
        make_change(1, "7", '{"n":1.0}'),
        make_change(2, "7", None),
        make_change(3, "8", '{"n":2}'),
    ]
    changes = _make_changelog_df(spark, tmp_path / "payloads", change_rows)
    for at_ms in (90_000, 95_000):
        recovery.resend_missing_copies(sent_records, changes, outlets.output, at_ms)
    assert_same_rows(
        sent(spark, outlets, "out_key", "value", "emit_ms", "headers"),
        [("7", '{"n": 1}', 90_001, None)],
    )


def test_backlog_round_trips_through_exported_changelogs(spark, source, tmp_path):
    pending = pending_at(source.read(spark), 5000)
    changelog_paths = [str(tmp_path / name) for name in ("payloads", "schedules")]
    recovery.export_backlog(pending, *changelog_paths)
    changelogs = (Folder(path).read(spark, schemas.CHANGE) for path in changelog_paths)
    backlog = recovery.take_over_stores(
        *changelogs, str(tmp_path / "stores"), at_ms=3000
    )
    assert_same_rows(backlog, pending.select(backlog.columns).collect())
    assert not backlog.isEmpty()


def test_only_unparsed_log_lines_keep_their_text(spark, tmp_path):
    # Synthetic log lines.
    lines = [
        (1, "w", "2024-05-14T18:00:16.785Z sent key=-5"),
        (2, "w", "stack trace"),
        (2, "w", "stack trace"),
    ]
    table = Folder(str(tmp_path / "table"))
    for _ in range(2):
        load_logs(spark.createDataFrame(lines, schemas.LOG_LINE), table)
    loaded = table.read(spark, PARSED_LINE_SCHEMA).select(
        "kind", "store_key", "line_text"
    )
    assert_same_rows(loaded, [("sent", "-5", None), ("other", None, "stack trace")])


def test_reconciliation_classifies_record_outcomes(spark):
    def make_df(*record_ids, emission=None):
        schema = "record_id bigint, partition_no bigint, emission string"
        return spark.createDataFrame(
            [(record_id, 0, emission) for record_id in record_ids], schema
        )

    copies = make_df(1, 2, 4, 6, 7, 8, 9, emission="immediate").union(
        make_df(1, 6, 6, 7, emission="delayed")
    )
    outcomes = classify_record_outcomes(
        make_df(*range(1, 9)), copies, rejects=make_df(3, 8), pending=make_df(2, 7)
    )
    expected = [
        "delivered",
        "pending",
        "quarantined",
        "lost",
        "lost",
        "repeated",
        "repeated",
        "repeated",
        "foreign",
    ]
    assert_same_rows(outcomes.select("record_id", "fate"), enumerate(expected, 1))
