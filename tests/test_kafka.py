"""Tests for Kafka record mapping, using rows in the connector's schema and a fake connector."""

import json
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from echopost import KafkaTopic, Outlets
from echopost.functions import timing
from echopost.operators.copies import redeliver
from echopost.plans.backfill import backfill
from echopost.policy import now_ms
from echopost.sources import kafka, schemas
from echopost.streaming.feeds import wall_clock_feed
from echopost.streaming.launch import TRIGGER_ONCE
from echopost.streaming.service import start_service
from tests.brute_force.model import sha256
from tests.helpers import add_file, assert_same_rows, make_record

MESSAGE_SCHEMA = f"key binary, value binary, partition int, offset bigint, timestamp timestamp, headers {schemas.HEADERS}"


def test_connection_options_pass_through_but_writes_force_acks_all(spark, tmp_path):
    # Dummy broker address and credentials.
    config_path = tmp_path / "client.properties"
    config_path.write_text(
        '# test\n\nbootstrap.servers = broker.invalid:9092\nacks=0\nsasl.jaas.config=M pass="a=b";'
    )
    topic = KafkaTopic("input", kafka.read_connection_options(config_path))
    assert topic.writer_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.sasl.jaas.config": 'M pass="a=b";',
        "kafka.acks": "all",
        "topic": "input",
    }
    assert (
        topic.reader_options(spark).items()
        >= {"subscribe": "input", "startingOffsets": "earliest"}.items()
    )
    assert "a=b" not in repr(topic)


def test_kafka_round_trip_preserves_first_copy_timestamp_and_headers(spark):
    created_at = datetime.fromtimestamp(7, UTC)
    broker_ts = datetime.fromtimestamp(99, UTC)
    headers = [("producer", b"web")]
    messages = spark.createDataFrame(
        [
            (b"k", b"{}", 3, 8, created_at, headers),
            (None, b"[]", 0, 9, created_at, None),
        ],
        MESSAGE_SCHEMA,
    )
    published = kafka.to_kafka(redeliver(kafka.from_kafka(messages)))
    consumed = published.withColumns(
        {"partition": lit(0), "offset": lit(0), "timestamp": lit(broker_ts)}
    )
    assert_same_rows(
        kafka.from_kafka(consumed).select(
            length("record_key"), timing.record_ms(), "headers"
        ),
        [
            (1, 7000, headers),
            (64, 99_000, None),
            (None, 7000, [("reject-reason", b"root_not_object")]),
        ],
    )


def test_sort_for_sending_orders_copies_within_partition(spark, tmp_path):
    rows = [
        make_record(offset, created_ms=-offset, partition=offset % 2)
        for offset in range(40)
    ]
    shuffled = redeliver(add_file(tmp_path, rows).read(spark)).repartition(8)
    copies = [
        (copy.emission, copy.log_offset)
        for copy in kafka.sort_for_sending(shuffled).collect()
    ]
    offsets = range(0, 40, 2)
    expected = [("immediate", offset) for offset in offsets] + [
        ("delayed", offset) for offset in reversed(offsets)
    ]
    assert [copy for copy in copies if copy[1] in offsets] == expected


def _make_fake_kafka_source(output_dir, messages):
    """Return a data source that streams ``messages`` and saves each written row's topic, acks and key to a file."""

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(messages[start["next"] :]), {"next": len(messages)}

        def readBetweenOffsets(self, start, end):
            return iter(messages[start["next"] : end["next"]])

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.sent_with = options["topic"], options["kafka.acks"]

        def write(self, rows):
            for row in rows:
                file = Path(output_dir, f"{time.time_ns()}-{uuid.uuid4()}.sent")
                file.write_text(json.dumps([*self.sent_with, row.key.decode()]))
            return WriterCommitMessage()

    class FakeKafkaSource(DataSource):
        def schema(self):
            return MESSAGE_SCHEMA

        def simpleStreamReader(self, schema):
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    return FakeKafkaSource


def test_service_reads_from_and_writes_to_kafka(
    spark, tmp_path, checkpoint, monkeypatch
):
    created_at = datetime.fromtimestamp(7, UTC)
    connector = _make_fake_kafka_source(
        str(tmp_path),
        [
            (b"good", b"{}", 0, 1, created_at, None),
            (b"bad", b"[]", 0, 2, created_at, None),
        ],
    )
    spark.dataSource.register(connector)
    monkeypatch.setattr(kafka, "FORMAT", connector.name())
    outlets = Outlets(KafkaTopic("output"), KafkaTopic("rejects"))
    start_service(
        wall_clock_feed(KafkaTopic("input").stream(spark), TRIGGER_ONCE),
        outlets,
        checkpoint,
    ).awaitTermination()
    assert sorted(json.loads(file.read_text()) for file in tmp_path.glob("*.sent")) == [
        ["output", "all", sha256("{}")],
        ["output", "all", "good"],
        ["rejects", "all", "bad"],
    ]


def test_kafka_sink_sends_copies_in_order_by_default_and_never_early(
    spark, tmp_path, monkeypatch
):
    connector = _make_fake_kafka_source(str(tmp_path), [])
    spark.dataSource.register(connector)
    monkeypatch.setattr(kafka, "FORMAT", connector.name())
    outlets = Outlets(KafkaTopic("output"), KafkaTopic("rejects"))
    with pytest.raises(ValueError, match="not due"):
        backfill(
            add_file(
                tmp_path / "future",
                [make_record(1), make_record(2, created_ms=2 * now_ms())],
            ).read(spark),
            outlets,
        )
    assert not any(tmp_path.glob("*.sent"))

    due_ms = now_ms() + 8000
    rows = [
        make_record(
            offset, created_ms=due_ms - 60_000, arrival_ms=-offset, key=b"%d" % offset
        )
        for offset in range(30)
    ]
    backfill(add_file(tmp_path / "soon", rows).read(spark).repartition(4), outlets)
    files = sorted(tmp_path.glob("*.sent"))
    assert [json.loads(file.read_text())[2] for file in files] == [
        *map(str, range(30)),
        *[sha256("{}")] * 30,
    ]
    assert int(files[30].name.partition("-")[0]) >= due_ms * 10**6
