"""Tests for payload parsing, content key generation and stamping. Malformed payloads are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, collect_list, sort_array
from echopost.functions.documents import MAX_DEPTH, parse_json_pointer
from echopost.operators import payloads
from tests.brute_force import model
from tests.helpers import assert_same_rows

STAMP_PATH = ["inputs", "second"]
FIELD_NAMES = st.sampled_from(
    ["inputs", "second", "a", "", 'a"second', "é", "\U0001f600", "\uffff"]
)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.text(max_size=6)
    | FIELD_NAMES
)
VALUES = st.recursive(
    SCALARS | st.integers(-999, 999).map(lambda eighths: eighths / 8),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(FIELD_NAMES, children, max_size=4),
    max_leaves=8,
)
PAYLOADS = st.fixed_dictionaries(
    {},
    optional={
        "inputs": st.dictionaries(FIELD_NAMES, VALUES),
        "a": VALUES,
        "second": VALUES,
    },
)


def values(spark, *texts):
    rows = [
        (record_id, None if text is None else text.encode())
        for record_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "record_id bigint, record_value binary")


def test_stamp_sets_target_field_and_preserves_other_fields(spark):
    expected_by_payload = {
        '{"inputs":{"second":"N"}}': '{"inputs":{"second":"Y"}}',
        '{"inputs":{"second":"Y"}}': '{"inputs":{"second":"Y"}}',
        '{"inputs":{"id":7}}': '{"inputs":{"id":7,"second":"Y"}}',
        '{"inputs":{"second":{"second":1}}}': '{"inputs":{"second":"Y"}}',
        '{"second":"N"}': '{"inputs":{"second":"Y"},"second":"N"}',
        "{}": '{"inputs":{"second":"Y"}}',
        '{"inputs":null}': '{"inputs":{"second":"Y"}}',
        '{"z":null,"a":[2,1.50],"inputs":{}}': '{"a":[2,1.5],"inputs":{"second":"Y"},"z":null}',
        None: "null_value",
        "": "malformed_json",
        "{bad": "malformed_json",
        "404 not found": "malformed_json",
        "[1]": "root_not_object",
        "null": "root_not_object",
        '{"inputs":5}': "parent_not_object",
        '{"inputs":[]}': "parent_not_object",
    }
    stamped_df = payloads.stamp(values(spark, *expected_by_payload))
    assert_same_rows(
        stamped_df.select("record_id", coalesce("value", "reject_reason")),
        enumerate(expected_by_payload.values()),
    )


def test_content_key_depends_only_on_unstamped_content(spark):
    equivalent_groups = [
        ['{"a":1,"b":"/"}', '{ "b":"\\/", "a":0, "a":1.0 } and more'],
        ['{"a":[1,2]}'],
        ['{"a":[2,1]}'],
        ['{"inputs":{"second":"N"}}'],
        ['{"inputs":{"second":"Y"}}'],
    ]
    stamped_df = payloads.stamp(
        values(spark, *(text for texts in equivalent_groups for text in texts))
    )
    grouped_df = stamped_df.groupBy("content_key").agg(
        sort_array(collect_list(col("record_value").cast("string")))
    )
    assert_same_rows(
        grouped_df.drop("content_key"), [[sorted(texts)] for texts in equivalent_groups]
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(documents=st.lists(PAYLOADS, min_size=1, max_size=30))
def test_stamp_canonicalizes_json_and_is_idempotent(spark, documents):
    texts = [json.dumps(document, indent=1) for document in documents]
    stamped_df = payloads.stamp(values(spark, *texts))
    restamped_df = payloads.stamp(
        stamped_df.withColumn("record_value", col("value")).withColumnRenamed(
            "content_key", "key"
        )
    )
    expected = []
    for document in map(model.parse, texts):
        stamped_json = model.canonical(model.with_field(document, STAMP_PATH, "Y"))
        expected.append(
            (model.sha256(model.canonical(document)), stamped_json, stamped_json)
        )
    assert_same_rows(restamped_df.select("key", "record_value", "value"), expected)


def _generate_random_json(rng, depth=0):
    """Generate JSON with duplicate keys, wide objects, unusual escapes and whitespace, and numbers of varying length."""
    type_selector = rng.random() * (0.4 if depth == 0 else 1) + (depth > 2)
    if type_selector < 0.33:
        keys = [
            "inputs",
            "inputs",
            "second",
            "\\u0073econd",
            "é",
            "\U0001f600",
            "\uffff",
            "",
        ]
        keys += [f"n{index}" for index in range(rng.choice([0, 0, 0, 50]))]
        sampled_keys = rng.choices(keys, k=rng.randrange(len(keys) * 2 - 10))
        colon = rng.choice([":", " : "])
        return (
            "{"
            + ",".join(
                f'"{key}"{colon}{_generate_random_json(rng, depth + 1)}'
                for key in sampled_keys
            )
            + "}"
        )
    if type_selector < 0.37:
        return (
            "["
            + ",\n".join(
                _generate_random_json(rng, depth + 1) for _ in range(rng.randrange(3))
            )
            + "]"
        )
    number = f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.randrange(22))}"
    literals = [
        '"N"',
        '"\\/\\b\\u0000\\u001f\\u00e9"',
        '"\\"second\\":"',
        "true",
        "null",
    ]
    return rng.choice(
        [number, number + rng.choice([".0", ".10", ".000000001"]), *literals]
    )


def test_parsing_matches_strict_parser_on_random_and_corrupted_json(spark):
    rng, texts, expected = random.Random(6), [], []
    for index in range(4000):
        text = _generate_random_json(rng)
        if index % 2:
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"{}[],:\"'\\/ \t\x00\x0c\xa00.-+x"])
                + text[pos + rng.randrange(2) :]
            )
        document = model.parse(text)
        canonical_json = (
            None if document is model.NOT_JSON else model.canonical(document)
        )
        is_valid = model.is_valid(document)
        texts.append(text)
        expected.append(
            (
                text,
                canonical_json,
                (
                    model.canonical(model.with_field(document, STAMP_PATH, "Y"))
                    if is_valid
                    else None
                ),
            )
        )
    actual_df = payloads.stamp(payloads.with_content_key(values(spark, *texts)))
    assert_same_rows(
        actual_df.select(col("record_value").cast("string"), "canonical", "value"),
        expected,
    )


def test_large_payload_is_not_truncated(spark):
    document = {
        "inputs": {"note": 'a "b" ' * 200_000, "second": "N"},
        "list": list(range(50_000)),
    }
    expected = model.canonical(model.with_field(document, STAMP_PATH, "Y"))
    assert (
        payloads.stamp(values(spark, json.dumps(document))).first()["value"] == expected
    )


@pytest.mark.parametrize("pointer", ["", "inputs", "/a~2", "/a~"])
def test_rejects_invalid_json_pointers(pointer):
    with pytest.raises(ValueError, match="JSON pointer"):
        parse_json_pointer(pointer)
