import random

import pytest

from echopost.llm.jaccard import cluster_similar_documents
from echopost.llm.parcels import FAN_OUT
from echopost.llm.queries import document_duplicates, read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    find_jaccard_components,
    make_edge_case_documents,
    generate_sentence,
)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate exact duplicates, near-duplicates above and below each threshold, and overlapping, nested and reordered texts."""
    rng = random.Random(0)
    texts = [generate_sentence("crowd", 80)] * 40 + [
        apply_random_edits(generate_sentence("crowd", 80), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_sentence(seed, 40 + seed), rng.randint(0, 4), rng)
        for seed in range(30)
        for _ in range(5)
    ]
    words = generate_sentence("stream", 400).split()
    passages = [generate_sentence(f"passage {i}", 12) for i in range(6)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        " ".join(generate_sentence("nested", 300).split()[:length])
        for length in (20, 23, 28, 36, 50, 170, 200, 240)
    ]
    texts += [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(80)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, percent, fan_out", [(4, 85, FAN_OUT), (2, 93, FAN_OUT), (5, 80, 4)]
)
def test_clustering_has_no_false_negatives_or_false_positives(
    spark, no_broadcast, width, percent, fan_out
):
    rows = [
        (id, text, "en", "s") for id, text in enumerate(make_near_duplicate_texts())
    ]
    rows += [
        *make_edge_case_documents(1000),
        (None, rows[0][1], None, None),
        (rows[1][0], rows[2][1], None, None),
    ]
    docs_df = documents(spark, rows)
    result_df = cluster_similar_documents(
        docs_df, width, percent, block_tokens=9000, page_tokens=1500, fan_out=fan_out
    )
    assert_same_rows(result_df, find_jaccard_components(rows, width, percent))


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    expected = find_jaccard_components(
        read_table(spark, data_dir, "documents").collect(), width=4, percent=85
    )
    assert any(id != component_id for id, _, component_id in expected)
    assert_same_rows(document_duplicates(spark, data_dir), expected)
