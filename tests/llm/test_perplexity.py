import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from echopost.llm.perplexity import PitmanYor, score_texts
from echopost.llm.queries import document_perplexities, read_table
from echopost.llm.seating import Restaurant, log_stirling
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_sentence,
    split_words,
)

END_TOKEN = " "
COUNT_COLUMNS = "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"


def tokenize(text):
    return [*split_words(text, lower=True), END_TOKEN]


def assert_exact_base_scores(scored_df, rows):
    """Check token counts and base scores against a smoothed unigram model built from (id, text, is_train) rows."""
    counts = Counter(
        token for _, text, is_train in rows if is_train for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected_counts = []
    expected_scores = []
    for id, text, is_train in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        expected_counts.append(
            (
                id,
                not is_train,
                len(frequencies),
                np.count_nonzero(frequencies),
                counts.total(),
            )
        )
        expected_scores.append(
            sum(math.log10((count + 0.1) / smoothed_total) for count in frequencies)
        )
    assert_same_rows(scored_df.select(*COUNT_COLUMNS), expected_counts)
    assert sorted(row.base_score for row in scored_df.collect()) == pytest.approx(
        sorted(expected_scores), rel=1e-10
    )


class SequentialChineseRestaurantProcess:
    """Reference Chinese restaurant process that tracks each table's size and adds or removes one customer at a time."""

    def __init__(self, level, parent=None, uniform=None):
        self.level = level
        self.parent = parent
        self.uniform = uniform
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def weights(self, token):
        base_prob = self.parent.predict(token) if self.parent else self.uniform
        new_table_weight = (
            self.level.strength + self.level.discount * self.n_tables
        ) * base_prob
        return [
            *(size - self.level.discount for size in self.tables[token]),
            new_table_weight,
        ]

    def predict(self, token):
        return sum(self.weights(token)) / (self.level.strength + self.n_customers)

    def move(self, token, delta, rng):
        tables = self.tables[token]
        weights = self.weights(token) if delta > 0 else tables
        [table_idx] = rng.choices(range(len(weights)), weights)
        self.tables[token] = [
            size
            for size in (
                n + delta * (k == table_idx) for k, n in enumerate([*tables, 0])
            )
            if size
        ]
        self.n_customers += delta
        if len(self.tables[token]) != len(tables):
            self.n_tables += delta
            if self.parent:
                self.parent.move(token, delta, rng)


@pytest.mark.parametrize(
    "eating, weight", [(2, 0.3), (40, 2.0), (1500, 0.05), (1500, 30.0), (1500, 3000.0)]
)
def test_table_counts_follow_conditional_distribution(eating, weight):
    table_counts = np.arange(eating + 1)
    log_weights = log_stirling(0.7, eating)[eating] + table_counts * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    samples = Restaurant(0.7, 1.0).draw_tables(
        np.full(20_000, eating), np.full(20_000, weight), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        mean, abs=0.1 * std
    ) and samples.std() == pytest.approx(std, rel=0.05)


def test_scores_match_sequential_gibbs_sampler(spark):
    rng = random.Random(0)
    texts = [
        " ".join(str(int(rng.paretovariate(0.8))) for _ in range(15)) for _ in range(40)
    ]
    model = PitmanYor(
        Restaurant(0.6, 2.0), Restaurant(0.5, 3.0), sweeps=3, burn_in=1, samples=6
    )
    doc_bigrams = [list(pairwise([END_TOKEN, *tokenize(text)])) for text in texts]
    train_bigrams = [bigram for bigrams in doc_bigrams[8:] for bigram in bigrams]
    root = SequentialChineseRestaurantProcess(
        model.root, uniform=1 / (len({token for _, token in train_bigrams}) + 1)
    )
    crp_by_context = defaultdict(
        lambda: SequentialChineseRestaurantProcess(model.contexts, root)
    )
    probs = 0
    for sweep in range(60):
        for context, token in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                crp_by_context[context].move(token, delta, rng)
        if sweep >= 20:
            probs += (
                np.array(
                    [
                        [
                            crp_by_context[context].predict(token)
                            for context, token in bigrams
                        ]
                        for bigrams in doc_bigrams
                    ]
                )
                / 40
            )

    docs_df = documents(
        spark, [(id, text, None, None) for id, text in enumerate(texts)]
    )
    scored_rows = (
        score_texts(docs_df, col("doc_id") >= 8, model, block_tokens=200)
        .sort("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        np.log10(probs).sum(axis=1), rel=0.02
    )


def test_predictive_probabilities_sum_to_one():
    customer_counts = np.array([5, 1, 0])
    table_counts = np.array([2, 1, 0])
    parent_probs = np.array([0.2, 0.3, 0.5])
    assert Restaurant(0.8, 3.0).predict(
        customer_counts, table_counts, 6, 3, parent_probs
    ).sum() == pytest.approx(1)


def test_scores_are_independent_of_partitioning_and_fan_out(spark):
    docs_df = documents(
        spark, [(id, generate_sentence(id % 9, 20), None, None) for id in range(30)]
    )
    model = PitmanYor(burn_in=0, samples=1)
    baseline_df, repartitioned_df = (
        score_texts(df, lit(True), model, block_tokens=150)
        for df in (docs_df, docs_df.repartition(2))
    )
    assert_same_rows(baseline_df, repartitioned_df.collect())
    assert sorted(
        score_texts(docs_df, lit(True), model, block_tokens=150, fan_out=3).collect()
    ) == sorted(baseline_df.collect())


def test_counts_are_exact_for_edge_case_rows(spark):
    rows = [
        (id, generate_sentence(id % 20, 30), "en", "s") for id in range(30)
    ] + make_edge_case_documents(100)
    scored_df = score_texts(
        documents(spark, rows),
        col("doc_id") % 3 != 1,
        PitmanYor(samples=1),
        block_tokens=9000,
    )
    assert_exact_base_scores(
        scored_df,
        [(id, text, id is not None and math.fmod(id, 3) != 1) for id, text, *_ in rows],
    )
    assert all(
        1 < row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored_df.collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b", None, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    scored_df = score_texts(
        documents(spark, rows), lit(False), PitmanYor(burn_in=0, samples=1)
    )
    assert_same_rows(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dirs):
    docs = read_table(spark, data_dirs["sf0.01"], "documents").collect()
    scored_df = document_perplexities(spark, data_dirs["sf0.01"])
    assert_exact_base_scores(
        scored_df,
        [
            (doc.doc_id, doc.text, zlib.crc32(str(doc.doc_id).encode()) % 10 != 0)
            for doc in docs
        ],
    )
    score, base_score = (
        scored_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
