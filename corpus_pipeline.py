"""Corpus pipeline: language filtering, boilerplate removal, near-deduplication, source mixing and tokenization.

Every stage processes texts of any length without truncation and returns empty output for empty input.
All stages but the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from echopost.llm import bpe
from echopost.llm.jaccard import drop_near_duplicates
from echopost.llm.language import fit_language_model, identify_language
from echopost.llm.queries import (
    load_multilingual_tokenizer,
    read_table,
    plan_standard_mix,
)
from echopost.llm.site_lines import drop_site_boilerplate
from echopost.llm.words import WORD_PATTERN
from echopost.sources.scratch import materialize, release

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not at least 50% in a single language.

    The model is trained on the documents' own labels. If there are none, the language check is skipped.
    Each row is filtered on its text alone, including duplicates and rows with no id or label.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_select_with_row_struct(docs, "text"), model)
    return scored_df.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents left with no words as a result.

    Duplicate texts count once, so a frequently repeated text still reaches the deduplication stage.
    Rows with a null source form one group. Null, empty and duplicate rows are kept, and ``n_chars`` is recomputed.
    """
    input_df = _select_with_row_struct(docs, "doc_id", "source", "text").withColumn(
        "row", col("row").dropFields("text")
    )
    cleaned_df = drop_site_boilerplate(
        input_df, host=col("source"), copies_count_once=True
    )
    filtered_df = cleaned_df.where(
        (col("n_dropped") == 0) | col("text").rlike(WORD_PATTERN)
    ).select("row.*", "text")
    return filtered_df.withColumn("n_chars", length("text").cast("bigint")).to(
        docs.schema.toNullable()
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each connected component.

    Documents are connected if their five-word shingles have a Jaccard similarity of at least 80%.
    Identical rows are deduplicated. Otherwise, a row with no id or no words is never treated as a duplicate.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard source mix as whole documents in reading order. A document sampled twice has two rows.

    Rows with a null source form one group, duplicate rows count separately, and texts with no words are never sampled.
    """
    input_df = _select_with_row_struct(docs, "doc_id", "source", "text").withColumn(
        "row", col("row").dropFields("text")
    )
    return (
        plan_standard_mix(input_df)
        .documents()
        .select("row.*", "text")
        .to(docs.schema.toNullable())
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` (empty for null text) and flag whether the round trip is lossless.

    Duplicate rows are encoded too. Of the input columns, only ``doc_id``, ``lang`` and ``source`` are kept.
    """
    encoded_df = bpe.round_trip(docs, load_multilingual_tokenizer(spark))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_copy),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input columns from being overwritten by an operator."""
    return docs.select(*columns, struct("*").alias("row"))
