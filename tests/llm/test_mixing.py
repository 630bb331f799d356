from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from echopost.llm.mixing import plan_mix, weights_by_name, round_robin_weights
from echopost.llm.queries import read_table, source_mix
from echopost.llm.splitting import split_quotas
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_sentence,
    split_words,
)

SOURCES = ["hot"] * 6 + ["b", "é", "Z", None]
ROWS = [
    (id, generate_sentence(id, 1 + id * 7 % 400), "en", source)
    for id, source in zip(range(300), cycle(SOURCES))
]
ROWS += [(500, "", "en", "wordless"), *make_edge_case_documents(1000)]


def expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(sampled_df, rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = expected_targets(source_sizes)
    expected = [
        (id, len(split_words(text)), source_sizes[source], targets[source])
        for id, text, _, source in rows
    ]
    assert_same_rows(
        sampled_df.select("doc_id", "size", "source_size", "target"), expected
    )
    for row in sampled_df.collect():
        epochs = row.target / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row["size"] <= row.taken <= np.ceil(epochs) * row["size"]
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def build_mix_plan(docs_df):
    return plan_mix(
        docs_df,
        round_robin_weights([3, 1, 2]),
        total_ratio=1.5,
        max_epochs=2,
        block_words=100,
        shard_blocks=80,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, ROWS))


def test_split_quotas_preserves_totals_and_matches_random_shuffle_covariance(spark):
    quotas = [50_000, 0, 7, 30_000, 20_001]
    num_shards = 601
    quotas_df = spark.createDataFrame(enumerate(quotas), "source_no int, quota bigint")
    ranges_df = split_quotas(quotas_df, sum(quotas), num_shards, seed=1)
    counts = np.zeros((num_shards, len(quotas)), int)
    for shard, source, start, count in sorted(ranges_df.collect()):
        assert start == counts[:, source].sum()
        counts[shard, source] = count
    assert counts.sum(axis=0).tolist() == quotas and set(counts.sum(axis=1)) == {
        166,
        167,
    }
    shares = np.array(quotas) / sum(quotas)
    assert np.cov(counts.T) == pytest.approx(
        166.4 * (np.diag(shares) - np.outer(shares, shares)), rel=0.25, abs=0.2
    )
    assert "Python" not in get_physical_plan(ranges_df)


def test_mix_meets_word_targets_with_edge_case_rows(mix):
    assert_meets_targets(mix.taken(), ROWS)


def test_blocks_are_full_and_disjoint_and_shards_are_balanced(mix):
    blocks_by_position = defaultdict(set)
    word_counts = Counter()
    next_offsets = defaultdict(int)
    for span in mix.spans.sort("first_word").collect():
        blocks_by_position[span.shard, span.position].add((span.source_no, span.block))
        word_counts[span.source_no, span.block] += span.words
        assert span.first_word == next_offsets[span.row_no, span.epoch]
        next_offsets[span.row_no, span.epoch] += span.words
    assert len(blocks_by_position) == len(word_counts) and all(
        len(blocks) == 1 for blocks in blocks_by_position.values()
    )
    assert all(
        count == 100 or (source, block + 1) not in word_counts
        for (source, block), count in word_counts.items()
    )
    shard_sizes = Counter(shard for shard, _ in blocks_by_position).values()
    assert (
        len(shard_sizes) > 16
        and max(shard_sizes) - 1 <= min(shard_sizes) <= max(shard_sizes) <= 80
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    repartitioned_mix = build_mix_plan(documents(spark, ROWS[::-1]).repartition(5))
    assert_same_rows(
        repartitioned_mix.spans.drop("row_no"), mix.spans.drop("row_no").collect()
    )


def test_whole_document_is_emitted_each_time_its_midpoint_is_sampled(mix):
    expected = []
    for row in mix.taken().where("taken > 0").collect():
        full_epochs, remainder = divmod(row.taken, row["size"])
        expected += [(row.doc_id, row["size"], "untouched")] * (
            full_epochs + (remainder > row["size"] // 2)
        )
    result_rows = mix.documents().collect()
    assert Counter(
        (row.doc_id, len(split_words(row.text)), row.key) for row in result_rows
    ) == Counter(expected)


def test_unlisted_sources_are_not_sampled(spark):
    sampled_df = plan_mix(
        documents(spark, ROWS[:20]), weights_by_name({"b": 1})
    ).taken()
    assert sampled_df.where(
        col("taken") != when(col("source") == "b", col("size")).otherwise(0)
    ).isEmpty()


def test_empty_input_returns_empty_mix(spark):
    empty_mix = build_mix_plan(documents(spark, []))
    assert empty_mix.taken().isEmpty() and empty_mix.documents().isEmpty()


def test_mix_meets_word_targets_on_sample_documents(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    assert_meets_targets(
        source_mix(spark, data_dir),
        read_table(spark, data_dir, "documents").drop("n_chars").collect(),
    )
