"""Byte-level BPE encoding and decoding for DataFrames, without a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from echopost.llm.tasks import (
    SLICE_BYTES,
    Columns,
    with_computed_columns,
    cut,
    from_list_array,
    iter_key_runs,
    to_utf8_bytes,
)
from echopost.llm.transducer import Decoder, Encoder, Vocabulary
from echopost.sources.files import Location

# GPT-2's pre-tokenization pattern. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_RANK_FILE_BYTES = 32 * 2**20

# Each distinct pre-token is encoded once per slice, so larger slices are more efficient.
_split_large_slices = partial(cut, budget=2 * SLICE_BYTES)


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast vocabulary and the pattern that splits text into independently encoded pre-tokens."""

    vocabulary: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file of at most 32 MiB from any file system that Spark supports."""
        rank_file = Location(spark, path)
        if rank_file.size() > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        return cls(
            spark.sparkContext.broadcast(Vocabulary.parse(rank_file.read_text())),
            pattern,
        )


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Tokenize the text without truncation, adding or replacing the ``token_ids`` column.

    Null or empty text yields no tokens, and invalid UTF-8 bytes are read as U+FFFD. Special tokens are
    not recognized and are encoded as ordinary text. Each row's encoding depends only on its text.
    """
    return with_computed_columns(
        docs,
        to_utf8_bytes(text_col),
        partial(_encode_batch, tokenizer),
        "token_ids array<int>",
        _split_large_slices,
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids to text, adding or replacing the ``decoded`` column.

    A null list is treated as empty, and a null or unknown id decodes to U+FFFD.
    """
    return with_computed_columns(
        df,
        col(token_ids_col),
        partial(_decode_batch, tokenizer),
        "decoded string",
        _slice_token_ids,
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through the Python worker."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = _encode_batch(tokenizer, texts)
        return {**encoded, **_decode_batch(tokenizer, encoded["token_ids"])}

    return with_computed_columns(
        docs,
        to_utf8_bytes(text_col),
        encode_and_decode,
        "token_ids array<int>, decoded string",
        _split_large_slices,
    )


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Broadcast) -> tuple[Encoder, Decoder]:
    """Return the encoder and decoder, cached per worker so that computed transitions are reused across tasks."""
    return Encoder(vocabulary.value), Decoder(vocabulary.value)


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> Columns:
    encoder, _ = _get_codec(tokenizer.vocabulary)
    # Releasing the GIL around every match would double the pre-tokenization time.
    pretokenize = partial(regex.compile(tokenizer.pattern).findall, concurrent=False)
    pretokens_by_text = [
        pa.array(pretokenize(text.decode(errors="replace")), pa.binary())
        for text in texts.to_pylist()
    ]
    pretokens = pa.concat_arrays(pretokens_by_text).dictionary_encode()
    ids_by_pretoken = encoder.encode(pretokens.dictionary).take(pretokens.indices)
    text_offsets = ids_by_pretoken.offsets.take(
        np.cumsum([0, *map(len, pretokens_by_text)])
    )
    return {"token_ids": pa.ListArray.from_arrays(text_offsets, ids_by_pretoken.values)}


def _decode_batch(tokenizer: Tokenizer, lists: pa.Array) -> Columns:
    _, decoder = _get_codec(tokenizer.vocabulary)
    ids, lengths = from_list_array(lists)
    spans = pairwise([0, *np.cumsum(lengths).tolist()])
    return {
        "decoded": [
            decoder.feed(ids[start:stop].tolist()) + decoder.finish()
            for start, stop in spans
        ]
    }


def _slice_token_ids(lists: pa.Array) -> Iterator[slice]:
    return iter_key_runs(np.cumsum(from_list_array(lists)[1]) // SLICE_BYTES)
