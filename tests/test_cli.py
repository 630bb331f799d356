import os
import subprocess
import sys
from pathlib import Path

import pytest

from echopost import Folder, KafkaTopic
from echopost.cli import build_parser, options, run_command
from echopost.plans.recovery import read_restored, read_schedules
from echopost.sources import schemas
from echopost.sources.hourly import HourlyTopic
from echopost.streaming.consumers import read_store_mirror
from echopost.streaming.monitors import read_lag_metrics
from tests.helpers import (
    add_file,
    assert_same_rows,
    make_change,
    read_quarantine,
    make_record,
    sent,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write sample input and return a CLI runner that expands ``@`` to the test's temporary directory."""
    add_file(
        tmp_path / "input",
        [
            make_record(1, b"{}", 1000),
            make_record(2, b"{}", 2000),
            make_record(3, b"[{}]"),
        ],
    )

    def run_cli(line):
        run_command(
            spark,
            build_parser().parse_args(
                [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
            ),
        )

    return run_cli


@pytest.mark.parametrize(
    ("command", "releases"),
    [
        ("backfill", [6500, 7500]),
        ("backfill --coalesce", [6500]),
        ("replay --checkpoint @checkpoint", [6500, 7500]),
        ("scheduled --state @state --cutoff 1970-01-01T00:00:07", [6500]),
    ],
)
def test_jobs_use_paths_and_policy_from_cli_args(
    spark, run, outlets, command, releases
):
    run(
        f"{command} --source @input --output @output --quarantine @quarantine --wait 5.5 --pointer /a --value [1]"
    )
    expected = [('{"a":[1]}', emit_ms) for emit_ms in (1000, 2000, *releases)]
    assert_same_rows(sent(spark, outlets, "value", "emit_ms"), expected)
    assert_same_rows(read_quarantine(spark, outlets), [(3, "root_not_object")])


def test_lines_are_published_served_and_consumed(spark, run, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "requests.txt").write_text('null|{"inputs":{"second":"N"}}\n')
    run(
        "publish --source lines:@drop --separator | --output json:@topic --quarantine json:@unsplit"
    )
    run(
        "serve --source json:@topic --output @output --quarantine @bad --checkpoint @service --wait 3600 --once"
    )
    run("pending --checkpoint @service --save @pending")
    run("consume dedupe --source @output --into @clean --checkpoint @consumer --once")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pending")).select("value"),
        [['{"inputs":{"second":"Y"}}']],
    )
    deduplicated = Folder(str(tmp_path / "clean")).read(spark, schemas.COPY)
    assert_same_rows(
        deduplicated.select("record_key", "emission"), [(b"null", "immediate")]
    )


def test_archived_records_are_quarantined_redriven_delayed_and_monitored(
    spark, run, tmp_path
):
    run("watch archive --source @input --into @archive --checkpoint @archiver --once")
    run("quarantine --source @archive --output @valid --quarantine @rejects")
    run("redrive --source @rejects --output @recovered --quarantine @hopeless")
    run("delay --source @recovered --output @delayed --checkpoint @queue --once")
    run("watch lag --source @delayed --into @metrics --checkpoint @monitor --once")
    assert_same_rows(
        Folder(str(tmp_path / "delayed"))
        .read(spark)
        .select("record_id", "record_value"),
        [(3, b"{}")],
    )
    assert_same_rows(
        read_lag_metrics(spark, str(tmp_path / "metrics")).select("records"), [[1]]
    )


def test_saved_backlog_is_served_in_order_and_quarantine_is_drained(
    spark, run, outlets, tmp_path
):
    (tmp_path / "idle").mkdir()
    sink_args = "--output @output --quarantine @quarantine"
    run(f"serve --source @input {sink_args} --checkpoint @first --wait 9e9 --once")
    run("pending --checkpoint @first --save @backlog")
    run(
        f"serve --source @idle {sink_args} --checkpoint @second --backlog @backlog --coalesce --once"
    )
    run(f"drain {sink_args} --recovered @recovered")
    second_copies = sent(spark, outlets, "record_id", "emission", "merged").where(
        "emission != 'immediate'"
    )
    assert_same_rows(second_copies, [(1, "resumed", 2), (3, "delayed", None)])
    run("consume hourly --source @output --into @hourly --checkpoint @copier --once")
    assert (
        HourlyTopic(spark, str(tmp_path / "hourly")).read(schemas.SENT_RECORD).count()
        == 5
    )


def test_state_stores_of_stopped_service_are_restored_resumed_and_migrated(
    spark, run, outlets, tmp_path
):
    add_file(
        tmp_path / "payloads",
        [make_change(1, "7", "{}"), make_change(2, "8", "{}")],
        "payload_changelog",
    )
    add_file(
        tmp_path / "schedules",
        [make_change(1, "7", '{"recordTs":5}')],
        "schedule_changelog",
    )
    add_file(tmp_path / "timers", [], "active_timers")
    run(
        "restore --payloads @payloads --schedules @schedules --backlog @backlog --set-aside @aside"
    )
    run(
        "resume --backlog @backlog --timers @timers --into @resumed --at 1970-01-01T00:00:01"
    )
    run("mirror --payloads @payloads --into @mirror --checkpoint @mirroring --once")
    service_args = "--source @input --output @output --quarantine @quarantine --checkpoint @service --once"
    run(f"serve {service_args} --take-over @payloads @schedules")
    assert_same_rows(
        read_restored(spark, str(tmp_path / "aside")).select("status"),
        [["payload_only"]],
    )
    assert_same_rows(
        read_schedules(spark, str(tmp_path / "resumed")).select("release_ms"),
        [[60_005]],
    )
    assert read_store_mirror(spark, str(tmp_path / "mirror")).count() == 2
    assert_same_rows(
        sent(spark, outlets, "out_key").where("emission = 'resumed'"), [["7"]]
    )


@pytest.mark.parametrize(
    "line",
    [
        "requests publish --exports {0}/typed_requests.parquet --output @output",
        "requests backfill --exports {0}/typed_requests.parquet --output @output",
        "resend --sent {0}/sent_records.parquet --payloads {0}/payload_changelog.parquet --output @output",
        "logs --lines {0}/service_logs.parquet --into @output",
    ],
    ids=lambda line: line.partition(" --")[0],
)
def test_jobs_on_stored_tables_write_their_output(spark, run, outlets, data_dirs, line):
    run(line.format(data_dirs["awkward"]))
    assert not outlets.output.read(spark).isEmpty()


def test_serve_prints_metrics_and_separate_process_lists_pending(run, tmp_path, capsys):
    run(
        "serve --source @input --output @output --quarantine @bad --checkpoint @service --wait 9e9 --once"
    )
    assert (
        '"first_copies": 2, "second_copies": 0, "rejects": 1' in capsys.readouterr().out
    )
    command = [
        sys.executable,
        "-m",
        "echopost",
        "pending",
        "--checkpoint",
        str(tmp_path / "service"),
    ]
    env_overrides = {
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"
    }
    stdout = subprocess.check_output(
        command,
        cwd=Path(__file__).parents[1],
        env=os.environ | env_overrides,
        timeout=180,
    )
    assert stdout.count(b'{"inputs":{"second":"Y"}}') == 2


def test_query_prints_preview(run, data_dirs, capsys):
    run(f"query arrival_lag {data_dirs['awkward']}")
    assert "remaining_ms" in capsys.readouterr().out


def test_kafka_connection_options_are_loaded_from_file(tmp_path):
    # Dummy broker address.
    (tmp_path / "client").write_text("bootstrap.servers=broker.invalid:9092")
    line = "serve --source kafka:in --output kafka:out --quarantine hdfs://host/bad --checkpoint c --connection"
    args = build_parser().parse_args([*line.split(), str(tmp_path / "client")])
    connection = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    assert options.source(args) == KafkaTopic("in", connection)
    assert list(options.outlets(args).routes.values()) == [
        KafkaTopic("out", connection),
        Folder("hdfs://host/bad"),
    ]
