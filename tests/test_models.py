"""Tests that evaluate models against simple baselines on held-out data, and on traffic with injected faults."""

import json
import random
import string
from collections import Counter
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from echopost import Folder
from echopost.models import anomalies, families, overdue_risk
from echopost.queries import traffic
from tests.brute_force.model import (
    HOUR_MS,
    MINUTE_MS,
    WAIT_MS,
    Tables,
    groups,
    get_header,
)
from tests.helpers import add_file, assert_same_rows, make_record


def _mean_squared_error(pairs):
    return fmean((predicted - actual) ** 2 for predicted, actual in pairs)


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001", "sf0.01"])
def test_overdue_risk_is_no_worse_than_producer_rate_baseline(
    spark, data_dirs, dataset
):
    splits = groups(
        Tables(data_dirs[dataset]).input_records,
        lambda row: row.arrival_ts < traffic.RISK_CUTOFF_MS,
    )
    training = splits[True]
    held_out = {row.record_id: row for row in splits[False]}
    by_producer = groups(training, lambda row: get_header(row, "producer"))
    rates = {
        producer: fmean(row.lag > WAIT_MS for row in rows)
        for producer, rows in by_producer.items()
    }
    overall_rate = fmean(row.lag > WAIT_MS for row in training)
    baseline_mse = _mean_squared_error(
        (rates.get(get_header(row, "producer"), overall_rate), row.lag > WAIT_MS)
        for row in splits[False]
    )

    scored = traffic.overdue_risk_model(spark, data_dirs[dataset]).collect()
    assert sorted(row[:2] for row in scored) == sorted(
        (record_id, row.lag > WAIT_MS) for record_id, row in held_out.items()
    )
    assert all(0 <= row.risk <= 1 for row in scored)
    assert (
        _mean_squared_error((row.risk, row.overdue) for row in scored)
        <= 1.05 * baseline_mse + 0.005
    )


def test_overdue_risk_has_no_leakage_from_arrival_columns(spark, data_dirs):
    records = Folder(f"{data_dirs['awkward']}/input_records.parquet").read(spark)
    model = overdue_risk.fit(records, traffic.RISK_CUTOFF_MS)
    masked_records = records.withColumns(
        {"id": col("record_id"), "record_id": lit(0)}
    ).drop("arrival_ts", "log_offset")
    expected = model.score(records).select("record_id", "risk").collect()
    assert_same_rows(model.score(masked_records).select("id", "risk"), expected)
    assert_same_rows(
        overdue_risk.held_out_risk(records, cutoff_ms=10**6).select("risk").distinct(),
        [[0.5]],
    )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001", "sf0.01"])
def test_forecast_is_no_worse_than_seasonal_median_baseline(spark, data_dirs, dataset):
    records = Tables(data_dirs[dataset]).input_records
    start_ms = traffic.FORECAST_FROM_MS
    counts = Counter(
        (row.partition_no, row.arrival_ts // MINUTE_MS * MINUTE_MS) for row in records
    )
    partitions = sorted(
        {row.partition_no for row in records if row.arrival_ts < start_ms}
    )
    forecast_keys = [
        (partition, minute)
        for partition in partitions
        for minute in range(start_ms, start_ms + HOUR_MS, MINUTE_MS)
    ]
    baseline_mse = _mean_squared_error(
        (
            median(
                counts[partition, minute - hours * HOUR_MS] for hours in range(1, 6)
            ),
            counts[partition, minute],
        )
        for partition, minute in forecast_keys
    )

    rows = sorted(traffic.arrival_forecast(spark, data_dirs[dataset]).collect())
    assert [row[:3] for row in rows] == [(*key, counts[key]) for key in forecast_keys]
    assert all(row.forecast >= 0 for row in rows)
    assert (
        _mean_squared_error((row.forecast, row.actual) for row in rows)
        <= 1.05 * baseline_mse + 0.1
    )


def test_detects_and_classifies_injected_lag_anomalies(spark, tmp_path):
    rng, rows = random.Random(3), []
    for record_id in range(24_000):
        arrival_ms = record_id * 300
        partition = rng.randrange(6)
        minute = arrival_ms // MINUTE_MS
        producer = rng.choice(
            [b"web", b"app", b"kiosk", b"bulk", b"ahead", b"van", None]
        )
        lag_ms = rng.randrange(200) + {
            b"bulk": rng.randrange(200_000),
            b"ahead": -45_000,
        }.get(producer, 0)
        lag_ms += 10_000 * (partition == 5)
        if producer == b"van" and rng.random() < 0.1:
            lag_ms += rng.randrange(HOUR_MS)
        if partition == 2 and 20 <= minute < 23:
            lag_ms += 300_000
        if producer == b"kiosk" and 50 <= minute < 60:
            lag_ms += 30_000
        if producer == b"app" and 80 <= minute < 85:
            lag_ms += rng.randrange(HOUR_MS)
        rows.append(
            make_record(
                record_id,
                None,
                arrival_ms - lag_ms,
                arrival_ms,
                partition=partition,
                headers={"producer": producer},
            )
        )
    detected = anomalies.lag_anomalies(add_file(tmp_path, rows).read(spark))
    minute_cols = (F.round(col(name) / MINUTE_MS) for name in ("start_ms", "end_ms"))
    assert_same_rows(
        detected.select("cause", "partition_no", "producer", *minute_cols),
        [
            ("reader_stall", 2, None, 20, 23),
            ("clock_drift", None, "kiosk", 50, 60),
            ("offline_sender", None, "app", 80, 85),
            ("wrong_clock", None, "ahead", 0, 120),
            ("often_offline", None, "van", 0, 120),
        ],
    )


def test_payloads_from_same_producer_cluster_into_one_family(spark, tmp_path):
    rng = random.Random(4)

    def make_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def make_document(prefix):
        fields = [(f"{prefix}{i}", make_word()) for i in range(10)] + [
            (make_word(), 1)
        ] * (rng.random() < 0.3)
        fields += [(f"optional{i}", 1) for i in range(3) if rng.random() < 0.15]
        return json.dumps(dict(rng.sample(fields, len(fields))))

    payload_factories = {
        "orders": lambda: make_document("order").encode(),
        "refunds": lambda: make_document("refund").encode(),
        "cut short": lambda: make_document("order")[:-2].encode(),
        "proxy": lambda: f"upstream {make_word()} gave up on {make_word()}".encode(),
        "gateway": lambda: f"no route to {make_word()}".encode(),
        "binary": lambda: b"\xff" + make_word().encode(),
    }
    rows = [
        make_record(
            record_id,
            payload_factories[producer](),
            headers={"producer": producer.encode()},
        )
        for record_id, producer in enumerate(list(payload_factories) * 50)
    ]
    records = add_file(tmp_path, rows).read(spark)
    family_summary = families.payload_families(records)
    assert_same_rows(
        family_summary.select(
            "top_producer", "top_producer_share", "records", "rejected"
        ),
        [
            (producer, 1.0, 50, 0 if producer in ("orders", "refunds") else 50)
            for producer in payload_factories
        ],
    )
    member_counts = families.assign_families(records).groupBy("family_id").count()
    assert_same_rows(
        member_counts, family_summary.select("family_id", "records").collect()
    )


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_each_record_is_assigned_to_exactly_one_family(spark, data_dirs, dataset):
    records = Tables(data_dirs[dataset]).input_records
    members = traffic.payload_family_members(spark, data_dirs[dataset])
    assert_same_rows(members.select("record_id"), [[row.record_id] for row in records])


@pytest.mark.parametrize(
    "model",
    [
        traffic.overdue_risk_model,
        traffic.arrival_forecast,
        traffic.lag_anomalies,
        traffic.payload_families,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, model):
    assert model(spark, data_dirs["empty"]).isEmpty()
