from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from echopost.llm.queries import read_table
from echopost.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    documents,
    find_jaccard_components,
    make_edge_case_documents,
    generate_sentence,
    split_words,
)

MENU_TEXT = generate_sentence("menu", 6)
MULTILINGUAL_TEXT = " ".join(
    generate_sentence("babel", num_words, lang)
    for lang, num_words in (("en", 330), ("de", 250), ("el", 180))
)
ROWS = [
    (id, f"{MENU_TEXT}\n{generate_sentence(id, 120, lang)}", lang, f"s{id % 2}")
    for id, lang in enumerate([*SYLLABLES] * 20)
]
ROWS += [
    (100, f"{generate_sentence(0, 120)} more", "en", "s2"),
    (101, MENU_TEXT, "en", "s0"),
    (102, MULTILINGUAL_TEXT, None, "s0"),
]
ROWS += make_edge_case_documents(1000)


def with_lengths(docs_df):
    return docs_df.withColumn("n_chars", length("text").cast("bigint"))


@pytest.fixture(scope="module")
def tables(spark):
    """Return the input DataFrame followed by the materialized output of each pipeline stage."""
    results = [with_lengths(documents(spark, ROWS))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    return results


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_intermediate_stages_preserve_schema_and_extra_columns(tables):
    for df in tables[1:-1]:
        assert df.dtypes == tables[0].dtypes
        assert df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
            ("untouched",) * len(CONFLICTING_COLUMNS)
        ]
        assert df.where("n_chars != length(text)").isEmpty()


def test_drops_documents_without_dominant_language(tables):
    dropped_ids = set(count_doc_ids(tables[0]) - count_doc_ids(tables[1]))
    assert (
        {102, 1000, 1001, 1002, None} <= dropped_ids <= {102, *range(1000, 1007), None}
    )


def test_removes_boilerplate_and_drops_boilerplate_only_documents(tables):
    expected = Counter(
        row.text.removeprefix(f"{MENU_TEXT}\n")
        for row in tables[1].collect()
        if row.text != MENU_TEXT
    )
    assert Counter(row.text for row in tables[2].collect()) == expected


def test_deduplication_keeps_one_document_per_cluster(tables):
    component_ids = {
        component_id
        for _, _, component_id in find_jaccard_components(tables[2].collect(), 5, 80)
    }
    assert max(count_doc_ids(tables[2]).values()) == 2 and 100 not in component_ids
    assert count_doc_ids(tables[3]) == Counter(component_ids)


def test_heavily_duplicated_document_is_not_treated_as_boilerplate(spark):
    rows = [
        (id, generate_sentence(id if id % 3 else "copied", 60), "en", "s0")
        for id in range(60)
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, with_lengths(documents(spark, rows)), "unused"
    )
    assert (
        sorted(stripped_df.select("doc_id", "text", "lang", "source").collect()) == rows
    )


def test_mix_upsamples_small_sources_to_two_epochs(tables):
    expected = Counter(
        {row.doc_id: 2 for row in tables[3].where("source LIKE 's%'").collect()}
    )
    assert count_doc_ids(tables[4].where("source LIKE 's%'")) == expected


def test_all_mixed_rows_are_tokenized_losslessly(tables):
    assert count_doc_ids(tables[5].where("lossless AND n_tokens > 0")) == count_doc_ids(
        tables[4]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, name, stage):
    assert stage(spark, with_lengths(documents(spark, [])), "unused").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_and_empty_text(spark, name, stage):
    rows = [
        (None, None, None, None),
        (1, "", None, None),
        (1, "", None, None),
        (2, "Word", None, None),
    ]
    actual = count_doc_ids(stage(spark, with_lengths(documents(spark, rows)), "unused"))
    expected = {
        "language_id": {2: 1},
        "jaccard_join": {None: 1, 1: 1, 2: 1},
        "source_mix": {2: 2},
    }
    assert actual == expected.get(name, {None: 1, 1: 2, 2: 1})


def test_pipeline_tokenizes_sample_documents(spark, data_dirs):
    data_dir = data_dirs["sf0.001"]
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    word_counts = {
        doc.doc_id: len(split_words(doc.text))
        for doc in read_table(spark, data_dir, "documents").collect()
    }
    assert (
        all(row.lossless for row in encoded_rows)
        and max(Counter(row.doc_id for row in encoded_rows).values()) == 2
    )
    assert (
        1.2
        < sum(word_counts[row.doc_id] for row in encoded_rows)
        / sum(word_counts.values())
        < 1.6
    )
