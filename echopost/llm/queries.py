"""Queries that run each operator on a full table, given a Spark session and a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from echopost.llm import bpe, warc
from echopost.llm.embeddings import cluster_similar_vectors
from echopost.llm.extraction import extract_text, fit_weights
from echopost.llm.jaccard import cluster_similar_documents
from echopost.llm.language import fit_language_model, identify_language
from echopost.llm.mixing import MixPlan, plan_mix, round_robin_weights
from echopost.llm.perplexity import score_texts
from echopost.llm.quality import clean_lines
from echopost.llm.site_lines import drop_site_boilerplate
from echopost.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return bpe.Tokenizer.load(spark, f"{folder}/{RANK_FILE}")


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs per source."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), total_ratio=1.5, max_epochs=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, training on the 75% that are not ``held_out``."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove site boilerplate lines from every document, using ``source`` as the host."""
    cleaned = drop_site_boilerplate(
        read_table(spark, folder, "documents"), host=col("source")
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9, keeping the first of each connected component."""
    return cluster_similar_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC, storing duplicate payloads as revisit records, and read the records back."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        warc.extract_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id(col("refers_to")).alias("refers_to"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, using weights fitted on pages with article markup."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_text(pages, fit_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning the SHA-256 of its comma-separated token IDs and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, folder, "documents"), load_multilingual_tokenizer(spark)
    )
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on the 90% that are not ``held_out``."""
    return score_texts(
        read_table(spark, folder, "documents"), training=~_in_fold(0, of=10)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, line removal counts and quality filter result."""
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    removal_cols = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    )
    quality_df = clean_lines(read_table(spark, folder, "documents"))
    return quality_df.select("doc_id", *stat_cols, "base_failed", "kept", *removal_cols)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return plan_standard_mix(read_table(spark, folder, "documents")).taken()


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with at least 85% Jaccard similarity on four-word shingles."""
    return cluster_similar_documents(
        read_table(spark, folder, "documents"), width=4, percent=85
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
