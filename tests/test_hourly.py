"""Tests for compaction and retention of an hourly partitioned topic, interleaved with writes and reads."""

from datetime import timedelta

from echopost import Folder
from echopost.functions.timing import HOUR_MS
from echopost.sources import schemas
from echopost.sources.hourly import HourlyTopic
from echopost.streaming.launch import TRIGGER_AVAILABLE_NOW, start_append_query
from tests.helpers import add_file, assert_same_rows, crashing_after, make_record

RETENTION = timedelta(hours=1)


def test_maintenance_causes_no_data_loss_or_duplicates_for_writer_or_consumer(
    spark, tmp_path, checkpoint
):
    root = tmp_path / "topic"
    consumer_sink = Folder(str(tmp_path / "consumed"))
    topic = HourlyTopic(spark, str(root))

    def append_batch(batch_id, hours):
        rows = [
            make_record(
                10 * batch_id + hour, created_ms=hour * HOUR_MS, headers={"h": b"\xff"}
            )
            for hour in hours
        ]
        topic.append(
            add_file(tmp_path / f"input/{batch_id}", rows).read(spark), str(batch_id)
        )

    def consume():
        start_append_query(
            topic.stream(schemas.RECORD),
            consumer_sink,
            checkpoint,
            TRIGGER_AVAILABLE_NOW,
        ).awaitTermination()

    append_batch(1, [0, 1])
    append_batch(2, [0, 1, 2])
    consume()
    with crashing_after("/merged="):
        topic.tidy(2 * HOUR_MS, RETENTION)
    assert_same_rows(
        topic.read(schemas.RECORD).select("record_id", "compacted"),
        [(11, True), (21, True), (22, False)],
    )
    topic.tidy(2 * HOUR_MS, RETENTION)
    assert sorted(str(path.relative_to(root)) for path in root.glob("hour=*/*=*")) == [
        f"hour={HOUR_MS}/merged=1",
        f"hour={2 * HOUR_MS}/batch=2",
    ]

    append_batch(2, [0, 1, 2])
    append_batch(3, [1, 2])
    consume()
    assert_same_rows(
        consumer_sink.read(spark).select("record_id"), zip([10, 11, 20, 21, 22, 31, 32])
    )

    reopened_topic = HourlyTopic(spark, str(root))
    reopened_topic.tidy(2 * HOUR_MS, RETENTION)
    retained_records = consumer_sink.read(spark).where("record_id % 10 > 0")
    assert_same_rows(
        reopened_topic.read(schemas.RECORD).select(retained_records.columns),
        retained_records.collect(),
    )
    assert len(list(root.glob("*/merged=2/*.parquet"))) == 1
    assert reopened_topic.leftovers() == [
        f"{root}/hour={HOUR_MS}/{name}" for name in ("batch=3", "merged=1")
    ]
