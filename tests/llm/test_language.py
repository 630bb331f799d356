import zlib

import numpy as np
import pytest

from echopost.llm import gru
from echopost.llm.language import (
    fit_language_model,
    identify_language,
    add_language_spans,
)
from echopost.llm.queries import document_languages, read_table
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_sentence,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (id, generate_sentence(id, 40, lang), lang, "s")
        for id, lang in enumerate([*SYLLABLES] * 20 + ["en"] * 200)
    ]
    return fit_language_model(
        documents(spark, rows + make_edge_case_documents(1000)), examples=30, steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(np.float64) for weights in gru.init_network(3, 2, rng))
    )
    symbols = rng.integers(3, size=(6, 4))
    labels = rng.integers(2, size=(6, 4))
    symbols[4:, 0] = gru.PAD

    def compute_loss():
        label_probs = np.take_along_axis(
            gru.predict_proba(network, symbols), labels[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[symbols != gru.PAD]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, symbols, labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_identify_language_handles_edge_case_rows(spark, model):
    predictions_df = identify_language(
        documents(spark, [*make_edge_case_documents(0), (20, "12 -- 34", None, None)]),
        model,
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    for row in predictions_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.score == max(row.lang_scores.values()) and sum(
                row.lang_scores.values()
            ) == pytest.approx(1)
            assert row.lang_pred == "en" or not row.text.endswith(".")
        else:
            assert (row.lang_pred, row.score, row.lang_scores) == ("und", 0, {})
        assert row.shard == "untouched"


def test_language_scores_and_spans_cover_every_byte(spark, model):
    german_text = generate_sentence(1, 2000, "de")
    greek_text = generate_sentence(2, 5000, "el")
    boundary = len(german_text.encode())
    total_bytes = len(f"{german_text}{greek_text}".encode())
    docs_df = documents(spark, [(1, german_text + greek_text, "en", "s")])
    [row] = add_language_spans(identify_language(docs_df, model), model).collect()
    assert row.lang_pred == "el" and row.lang_scores["de"] == pytest.approx(
        boundary / total_bytes, abs=0.02
    )
    assert sum(span.stop - span.start for span in row.lang_spans) == total_bytes
    assert row.lang_spans[-1].lang == "el" and row.lang_spans[
        -1
    ].start == pytest.approx(boundary, abs=8)


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert identify_language(empty_df, model).isEmpty()
    predictions_df = identify_language(
        documents(spark, [(1, "words", "en", "s")]), model
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_accuracy_on_held_out_documents(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    rows = (
        document_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id", "right")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
