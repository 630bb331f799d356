"""Language identification using a byte-level recurrent network, with predictions pooled per text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from echopost.llm import gru
from echopost.llm.tasks import (
    Columns,
    with_computed_columns,
    ragged_indices,
    iter_key_runs,
)
from echopost.operators.skew import skew_join
from echopost.sources.scratch import materialize, temporary_tables

UNDETERMINED = "und"

# Texts are split into chunks for batched inference. Each chunk overlaps its neighbours to provide context.
_CHUNK_BYTES = 256
_CONTEXT_BYTES = 12
_INFERENCE_BATCH_SIZE = 1024

_EXCERPT_BYTES = 512
_TRAINING_SEQUENCE_LENGTH = 48
_TRAINING_BATCH_SIZE = 128
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A network and its languages, ordered by label index. Model size is independent of corpus size."""

    languages: tuple[str, ...]
    network: gru.Network


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    id_col: str = "doc_id",
    examples: int = 2000,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on labelled documents that contain at least one letter. Training is deterministic.

    If no documents qualify, the returned model has no languages.

    Args:
        id_col: Document ID column, used only for sampling.
        examples: Maximum number of documents to sample per language. Each contributes an excerpt of
            up to 512 bytes from a random offset.
        hidden_size: Hidden state size per direction. Eight is enough for a few languages; dozens need 32 or more.
        steps: Number of training batches.
    """
    sample = _sample_training_examples(
        docs, text_col, label_col, id_col, examples, seed
    )
    languages = tuple(sorted({language for language, _ in sample}))
    rng = np.random.default_rng(seed)
    network = gru.init_network(hidden_size, len(languages), rng)
    if sample:
        labels = np.array([languages.index(language) for language, _ in sample])
        batches = _training_batches([excerpt for _, excerpt in sample], labels, rng)
        gru.train(
            network,
            batches,
            np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist(),
        )
    return LanguageModel(languages, network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score``, and the per-language ``lang_scores``.

    A language's score is its mean probability over all bytes. Ties go to the first language in code point
    order. The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Texts are never truncated, rows are scored independently, and existing columns with the
    output names are overwritten.
    """
    schema = "lang_pred string, score double, lang_scores map<string,double>"
    return with_computed_columns(
        docs,
        _to_model_input(model, text_col),
        partial(_mean_pool_scores, model),
        schema,
    )


def add_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_spans``, the ``[start, stop)`` byte ranges that share a predicted language. Empty for ``und``."""
    schema = "lang_spans array<struct<start:int,stop:int,lang:string>>"
    return with_computed_columns(
        docs, _to_model_input(model, text_col), partial(_spans, model), schema
    )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _to_model_input(model: LanguageModel, text_col: str) -> Column:
    return (
        when(lit(bool(model.languages)) & _has_letter(text_col), col(text_col))
        .otherwise("")
        .cast("binary")
    )


def _sample_training_examples(
    docs: DataFrame,
    text_col: str,
    label_col: str,
    id_col: str,
    examples: int,
    seed: int,
) -> list[tuple[str, bytes]]:
    text_bytes = col(text_col).cast("binary")
    id_hash = xxhash64(id_col, lit(seed))
    start = (
        pmod(
            xxhash64(id_hash),
            greatest(F.length(text_bytes) - _EXCERPT_BYTES + 1, lit(1)),
        )
        + 1
    )
    labelled_df = docs.where(col(label_col).isNotNull() & _has_letter(text_col)).select(
        col(label_col).cast("string").alias("language"),
        (pmod(id_hash, lit(2**53)) / 2**53).alias("draw"),
        substring(text_bytes, start.cast("int"), _EXCERPT_BYTES).alias("excerpt"),
    )
    with temporary_tables():
        counts_df = materialize(labelled_df.groupBy("language").count())
        # Downsample first so the window ranks about twice the sample size instead of every row in a language.
        candidates_df = skew_join(labelled_df, counts_df, ["language"], "draw").where(
            col("draw") * col("count") < 2 * examples
        )
        rank = row_number().over(
            Window.partitionBy("language").orderBy("draw", "excerpt")
        )
        sample_df = candidates_df.withColumn("rank", rank).where(
            col("rank") <= examples
        )
        return sorted(
            (row.language, bytes(row.excerpt))
            for row in sample_df.select("language", "excerpt").collect()
        )


class _PackedTexts:
    """Texts concatenated into one buffer for slicing into padded, fixed-length sequences."""

    def __init__(self, texts: Sequence[bytes]):
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._symbols = np.append(
            np.frombuffer(b"".join(texts), np.uint8), np.int16(gru.PAD)
        )

    def lanes(
        self, text_indices: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        offsets = starts + np.arange(length)[:, None]
        return self._symbols[
            np.where(
                (offsets >= 0) & (offsets < self.sizes[text_indices]),
                self._starts[text_indices] + offsets,
                -1,
            )
        ]


def _training_batches(
    excerpts: Sequence[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield training batches, sampling languages uniformly.

    About half of the sequences splice two texts together so the network learns to predict from local context.
    """
    texts = _PackedTexts(excerpts)
    counts = np.bincount(labels)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        languages = rng.integers(len(counts), size=_TRAINING_BATCH_SIZE)
        text_indices = np.searchsorted(labels, languages) + rng.integers(
            counts[languages]
        )
        starts = rng.integers(
            np.maximum(texts.sizes[text_indices] - _TRAINING_SEQUENCE_LENGTH, 0) + 1
        )
        return texts.lanes(text_indices, starts, _TRAINING_SEQUENCE_LENGTH), languages

    while True:
        before_splice = np.arange(_TRAINING_SEQUENCE_LENGTH)[:, None] < rng.integers(
            2 * _TRAINING_SEQUENCE_LENGTH, size=_TRAINING_BATCH_SIZE
        )
        (first, first_labels), (second, second_labels) = sample_batch(), sample_batch()
        yield np.where(before_splice, first, second), np.where(
            before_splice, first_labels, second_labels
        )


def _predict_chunks(
    model: LanguageModel, texts: _PackedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, probabilities and non-padding mask for each batch of chunks, in order."""
    text_indices, chunk_indices = ragged_indices(-(-texts.sizes // _CHUNK_BYTES))
    n_batches = -(-len(text_indices) // _INFERENCE_BATCH_SIZE)
    for batch_slice in iter_key_runs(
        np.arange(len(text_indices)) * n_batches // max(len(text_indices), 1)
    ):
        symbols = texts.lanes(
            text_indices[batch_slice],
            chunk_indices[batch_slice] * _CHUNK_BYTES - _CONTEXT_BYTES,
            _CHUNK_BYTES + 2 * _CONTEXT_BYTES,
        )
        chunk_slice = slice(_CONTEXT_BYTES, -_CONTEXT_BYTES)
        yield text_indices[batch_slice], gru.predict_proba(model.network, symbols)[
            chunk_slice
        ], symbols[chunk_slice] != gru.PAD


def _mean_pool_scores(model: LanguageModel, values: pa.Array) -> Columns:
    texts = _PackedTexts(values.to_pylist())
    sums = np.zeros((len(values), len(model.languages)))
    for text_indices, probabilities, valid_mask in _predict_chunks(model, texts):
        probabilities *= valid_mask[:, None]
        np.add.at(sums, text_indices, probabilities.sum(axis=0).T)
    scores = [
        dict(zip(model.languages, (row / row.sum()).tolist())) if row.any() else {}
        for row in sums
    ]
    return {
        "lang_pred": [
            max(score, key=score.get, default=UNDETERMINED) for score in scores
        ],
        "score": [max(score.values(), default=0.0) for score in scores],
        "lang_scores": [list(score.items()) for score in scores],
    }


def _spans(model: LanguageModel, values: pa.Array) -> Columns:
    texts = _PackedTexts(values.to_pylist())
    batch_labels = [
        probabilities.argmax(axis=1).T[valid_mask.T]
        for _, probabilities, valid_mask in _predict_chunks(model, texts)
    ]
    labels_by_text = np.split(
        np.concatenate([np.empty(0, np.int64), *batch_labels]),
        np.cumsum(texts.sizes)[:-1],
    )
    spans = [
        [
            (run.start, run.stop, model.languages[labels[run.start]])
            for run in iter_key_runs(labels)
        ]
        for labels in labels_by_text
    ]
    return {"lang_spans": spans}
