import random

import pytest

from echopost import Folder
from echopost.operators.coalesce import coalesce_pending
from echopost.operators.schedule import to_pending, prepare
from echopost.session import overridden
from echopost.sources.scratch import COPARTITIONED_JOIN_CONF
from tests.awkward_tables import write_table
from tests.brute_force import redelivery
from tests.brute_force.model import Tables
from tests.helpers import add_file, assert_same_rows, make_record


def _get_coalesced_entries(records, **options):
    return coalesce_pending(to_pending(prepare(records)), **options).select(
        "record_id", "release_ms", "merged"
    )


def test_duplicate_merges_into_pending_entry_without_delaying_release(spark, tmp_path):
    created_and_arrival_secs_by_case = {
        "overlapping": {1: (0, 0), 2: (10, 10)},
        "apart": {3: (0, 0), 4: (70, 70)},
        "chained": {5: (0, 0), 6: (50, 50), 7: (100, 100)},
        "older one last": {8: (30, 30), 9: (0, 40)},
        "at the release": {10: (0, 0), 11: (60, 60)},
    }
    rows = [
        make_record(
            record_id,
            b'{"case":"%s"}' % case.encode(),
            created_secs * 1000,
            arrival_secs * 1000,
        )
        for case, times_by_id in created_and_arrival_secs_by_case.items()
        for record_id, (created_secs, arrival_secs) in times_by_id.items()
    ]
    expected = [
        (1, 60, 2),
        (3, 60, 1),
        (4, 130, 1),
        (5, 60, 2),
        (7, 160, 1),
        (8, 60, 2),
        (10, 60, 2),
    ]
    assert_same_rows(
        _get_coalesced_entries(add_file(tmp_path, rows).read(spark)),
        [
            (first_record_id, release_secs * 1000, merged)
            for first_record_id, release_secs, merged in expected
        ],
    )


@pytest.mark.parametrize("block_ms", [1, 70, 1000, 600_000])
def test_coalescing_hot_payloads_is_independent_of_block_size(
    spark, tmp_path, block_ms
):
    rng = random.Random(block_ms)
    rows = []
    for record_id in range(3000):
        arrival_ms = rng.randrange(-2000, 2000)
        has_fixed_delay = record_id % 2
        delay_ms = (
            17
            if has_fixed_delay
            else rng.choice([1, 30, 200, 200, 200, 5000, 5000, 100_000])
        )
        rows.append(
            make_record(
                record_id,
                b'{"steady":%d}' % has_fixed_delay,
                arrival_ms + delay_ms - 60_000,
                arrival_ms,
            )
        )
    write_table(tmp_path / "input_records.parquet", "input_records", rows)
    expected_copies = redelivery.redeliver_coalesced_backfill(Tables(tmp_path))
    pending = to_pending(prepare(Folder(str(tmp_path)).read(spark)))
    blockwise_entries = coalesce_pending(pending, block_ms=block_ms)
    assert_same_rows(
        blockwise_entries.select("record_id", "release_ms", "merged"),
        [
            (copy["record_id"], copy["emit_ms"], copy["merged"])
            for copy in expected_copies
            if copy["emission"] == "delayed"
        ],
    )
    assert_same_rows(
        coalesce_pending(pending, walked_copies=3000), blockwise_entries.collect()
    )


def test_payloads_are_not_shuffled_or_sorted(spark, tmp_path, no_broadcast):
    def get_shuffle_and_sort_schemas(plan):
        node_schemas = (
            [plan.schemaString()] if plan.nodeName() in ("Exchange", "Sort") else []
        )
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        return node_schemas + [
            schema
            for child in children
            for schema in get_shuffle_and_sort_schemas(child)
        ]

    records = (
        add_file(tmp_path, [make_record(n, b'{"n":%d}' % (n % 90)) for n in range(100)])
        .read(spark)
        .repartition(3)
    )
    with overridden(
        spark, COPARTITIONED_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        entries = coalesce_pending(to_pending(prepare(records)))
        plan_schemas = get_shuffle_and_sort_schemas(
            entries._jdf.queryExecution().executedPlan()
        )
        assert plan_schemas and not any("value" in schema for schema in plan_schemas)
        assert_same_rows(
            entries.select("record_id", "merged"),
            [(n, 1 + (n < 10)) for n in range(90)],
        )
    assert not spark.catalog.listTables()
