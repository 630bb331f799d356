import random

import pytest

from echopost import Folder
from echopost.reports.overtaking import stale_redeliveries
from tests.awkward_tables import write_table
from tests.brute_force import traffic
from tests.brute_force.model import Tables
from tests.helpers import assert_same_rows, make_record


def _assert_matches_brute_force(spark, data_dir, block_rows):
    records = Folder(f"{data_dir}/input_records.parquet").read(spark)
    assert_same_rows(
        stale_redeliveries(records, block_rows=block_rows),
        traffic.stale_redeliveries(Tables(data_dir)),
    )


@pytest.mark.parametrize("block_rows", [1, 100])
def test_splitting_skewed_subscriptions_does_not_change_results(
    spark, data_dirs, block_rows
):
    _assert_matches_brute_force(spark, data_dirs["awkward"], block_rows)


def test_matches_brute_force_on_dense_traffic_near_epoch_with_varied_delays(
    spark, tmp_path, no_broadcast
):
    rng = random.Random(5)
    rows = []
    for record_id in range(1500):
        arrival_ms = rng.randrange(-200, 200) * rng.choice([1, 64, 1024])
        lag_ms = rng.choice(
            [60_000 - 2 ** rng.randrange(20), rng.randrange(-100_000, 100_000)]
        )
        value = b'{"inputs":{"id":%d},"n":%d}' % (
            rng.choice([1, 1, 1, 2, rng.randrange(50)]),
            rng.randrange(3),
        )
        rows.append(make_record(record_id, value, arrival_ms - lag_ms, arrival_ms))
    write_table(tmp_path / "input_records.parquet", "input_records", rows)
    _assert_matches_brute_force(spark, str(tmp_path), block_rows=150)
