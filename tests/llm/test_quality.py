"""Tests for document quality filtering. The low-quality text defined here is synthetic."""

from collections import Counter

import numpy as np
import pytest

from echopost.llm.quality import DEFAULT_RULES, clean_lines
from echopost.llm.queries import document_quality, read_table
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_sentence,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.mark.parametrize(
    "line, rule",
    [
        ("It costs $5, or 10% more!", None),
        ('"Yes." ', None),
        ("A sentence. And one that is cut", None),
        ("これは文です。", None),
        ("Stop!", None),
        ("A heading", "punctuation"),
        ("BUY!! NOW!!", "punctuation"),
        ("cheap### pills$$$.", "punctuation"),
        ("News | Sport | Weather.", "navigation"),
        ("Shop > Shoes > Red.", "navigation"),
        ("Read more…", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        (f"{generate_sentence(0, 50)} It cites a privacy policy.", None),
    ],
)
def test_reports_expected_rule_violation(line, rule):
    assert DEFAULT_RULES.broken_by(line.encode()) == rule


def test_rejects_document_only_when_removed_text_exceeds_threshold(spark):
    body = "a b c d e f g h i j k."
    expected_by_text = {
        f"{body}\n\n12345678": (f"{body}\n", 8, True),
        f"Home\n{body}\n12345": (body, 9, False),
    }
    result_df = clean_lines(
        documents(spark, [(1, text, None, None) for text in expected_by_text])
    )
    assert_same_rows(
        result_df.select("clean_text", "lost_chars", "kept"), expected_by_text.values()
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_statistics_are_exact_for_edge_case_rows(spark):
    repeated_ngram = "a b c d e"
    texts = [
        f"{repeated_ngram} {generate_sentence(n, n)} {repeated_ngram}" for n in (39, 40)
    ]
    texts += [repeated_ngram, "x " * 6, "x " * 30, "<é>\n\n \n \n<é>\n<é>\r"]
    rows = make_edge_case_documents(0) + [(20, text, None, None) for text in texts]
    result_df = clean_lines(documents(spark, rows))
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        [compute_base_statistics(id, text) for id, text, *_ in rows],
    )
    assert result_df.where("kept AND base_failed").isEmpty()
    assert clean_lines(documents(spark, [])).isEmpty()


def test_quality_filter_agrees_with_sample_document_labels(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    result_df = document_quality(spark, data_dir)
    docs = read_table(spark, data_dir, "documents").collect()
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        [compute_base_statistics(doc.doc_id, doc.text) for doc in docs],
    )
    labeled_rows = (
        result_df.where("NOT base_failed")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in labeled_rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in labeled_rows if row.quality == 0]) < 0.1
