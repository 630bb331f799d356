import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from echopost.llm.components import connected_components
from echopost.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Outbox,
    Routes,
    shuffle_and_apply,
)
from echopost.llm.tasks import map_groups, deduplicate_rows
from echopost.llm.words import hash_windows, hash_words
from echopost.session import overridden
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, find_connected_components

TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"A", b" ", b"\n", b"\x00", b"abcdefgh", b"\xff"])
    ).map(b"".join)
)


def assert_hashes_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_word_and_ngram_hashes_are_one_to_one(texts, width):
    tokenized = [text.lower().split() for text in texts]
    word_hashes = hash_words(texts, lower=True)
    assert word_hashes.counts.tolist() == [len(words) for words in tokenized]
    assert_hashes_one_to_one(
        word_hashes.values.tolist(), [word for words in tokenized for word in words]
    )
    ngrams = [
        tuple(words[i : i + width])
        for words in tokenized
        if words
        for i in range(max(len(words) - width + 1, 1))
    ]
    assert_hashes_one_to_one(hash_windows(word_hashes, width).values.tolist(), ngrams)


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.floats(allow_nan=False, width=32)),
)
def test_message_round_trip_preserves_arrays(integers, floats):
    int_array = np.array(integers, np.int64)
    arrays = {
        "whole": int_array,
        "ascending": np.sort(int_array),
        "flags": int_array > 0,
        "floats": np.array(floats, np.float32),
    }
    outbox = Outbox(sender=3)
    outbox.send(5, "kind", **arrays)
    decoded = Inbox(pa.table(outbox.columns)).open("kind")
    for name, array in arrays.items():
        np.testing.assert_array_equal(getattr(decoded, name), array, strict=True)


@pytest.mark.parametrize("fan_out, hops", [(27, 1), (26, 2), (3, 3)])
def test_shuffle_orders_values_by_sender_for_any_hop_count(spark, fan_out, hops):
    routes, rng, messages, sent = Routes(27, fan_out), np.random.default_rng(0), [], []
    for sender in range(27):
        outbox, receivers, values = (
            Outbox(sender, routes),
            np.sort(rng.integers(27, size=90)),
            rng.permutation(90),
        )
        outbox.deal(receivers, "dealt", values=values)
        outbox.keep("kept", values=np.array([-sender]))
        messages += zip(*outbox.columns.values())
        sent += [
            (receiver, 100 * sender + value)
            for receiver, value in zip(receivers.tolist(), values.tolist())
        ]

    def format_received_values(inbox):
        shuffled = inbox.open("dealt")
        local = inbox.open("kept")
        return {
            "got": [
                str(
                    [
                        *local.values.tolist(),
                        *(100 * shuffled.senders + shuffled.values).tolist(),
                    ]
                )
            ]
        }

    expected = [
        [str([-shard, *(value for receiver, value in sent if receiver == shard)])]
        for shard in range(27)
    ]
    assert routes.hops == hops
    assert_same_rows(
        shuffle_and_apply(
            routes,
            [spark.createDataFrame(messages, MESSAGE_SCHEMA)],
            format_received_values,
            "got string",
        ),
        expected,
    )


def test_routing_million_shards_bounds_message_count_and_relay_skew():
    routes, shards = Routes(10**6), np.arange(10**6)
    outbox = Outbox(7, routes)
    outbox.deal(shards, "kind", values=shards)
    assert len(outbox.columns["body"]) == 1000
    for senders in (shards, shards[::-1], shards << 24):
        assert np.bincount(~routes.stations(1, senders, shards)).max() < 15


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    df = spark.range(100).selectExpr("id % 3 AS one", "id % 5 AS other")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        sizes_df = map_groups(
            df, ["one", "other"], lambda group: {"size": [len(group)]}, "size bigint"
        )
        assert_same_rows(sizes_df, [[7]] * 10 + [[6]] * 5)


def test_deduplicates_rows_by_id_and_content(spark, no_broadcast):
    distinct_rows = [
        (id, text, None, None) for id in (1, None) for text in ("a", "", None)
    ] + [(2, "a", None, None)]
    docs_df = documents(spark, distinct_rows + distinct_rows[:-1] * 50)
    assert_same_rows(
        deduplicate_rows(docs_df, "doc_id", col("text")),
        documents(spark, distinct_rows).collect(),
    )


def test_connected_components_on_path_star_and_random_graphs(spark, no_broadcast):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    random_edges = [
        (rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(50)
    ]
    edges = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in range(1000, 5000)),
        *random_edges,
        (7, 7),
    ]
    expected = find_connected_components({id for edge in edges for id in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
    )
    assert_same_rows(
        result_df,
        [
            (id, component_id)
            for id, component_id in expected.items()
            if id != component_id
        ],
    )
