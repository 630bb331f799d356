import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from echopost.llm import bpe
from echopost.llm.queries import (
    RANK_FILE,
    load_multilingual_tokenizer,
    read_table,
    token_digests,
)
from echopost.llm.transducer import Decoder, Encoder, Vocabulary
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_documents

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_text())


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: id for id, token in vocabulary.tokens.items()}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def forgetful_encoder(vocabulary):
    return Encoder(vocabulary, capacity=50)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_multilingual_tokenizer(spark)


@settings(deadline=None, max_examples=1000)
@given(
    st.one_of(
        st.text(min_size=1),
        st.text("aehnst ", min_size=1),
        st.text(".-=0о", min_size=1),
    ),
    st.integers(1, 9),
)
def test_transducer_matches_tiktoken_bpe(library, forgetful_encoder, piece, repeats):
    pieces = [piece * repeats, piece[::-1]]
    encoded = forgetful_encoder.encode(pa.array(pieces, pa.binary()))
    assert encoded.to_pylist() == [
        library._encode_single_piece(piece) for piece in pieces
    ]


def test_long_periodic_input_uses_few_states(vocabulary, library):
    encoder = Encoder(vocabulary)
    assert encoder.encode(pa.array([b"ha" * 5000])).to_pylist() == [
        library.encode_ordinary("ha" * 5000)
    ]
    assert len(encoder._states) < 40


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.one_of(st.binary(max_size=3), st.text(max_size=2).map(str.encode))).map(
        b"".join
    )
)
def test_incremental_decoding_matches_one_shot_decoding(raw):
    decoder = Decoder(Vocabulary.from_ranks(BYTE_VOCAB))
    assert "".join(
        decoder.feed([byte]) for byte in raw
    ) + decoder.finish() == raw.decode(errors="replace")


def test_decoder_emits_multibyte_character_on_last_byte():
    decoder = Decoder(Vocabulary.from_ranks(BYTE_VOCAB))
    assert [decoder.feed([byte]) for byte in "a€".encode()] == ["a", "", "", "€"]


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, BYTE_VOCAB | {b"abc": 256}, BYTE_VOCAB | {b"abc": 256, b"ab": 257}],
)
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        Vocabulary.from_ranks(ranks)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, library):
    texts = [
        "it's I'LL  \n\n x \x85\x1c y ",
        "<|endoftext|> 12³ 日本語 🏳️‍🌈",
        "﻿" + " " * 3000 + "a",
    ]
    rows = make_edge_case_documents(0) + [(20, text, None, None) for text in texts]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), tokenizer), tokenizer)
    expected = [
        (id, library.encode_ordinary(text or ""), text or "", "untouched")
        for id, text, *_ in rows
    ]
    assert_same_rows(
        decoded_df.select("doc_id", "token_ids", "decoded", "size"), expected
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_invalid_input_decodes_to_replacement_characters(spark, tokenizer, library):
    [letter_id], [lead_byte_id] = library.encode_ordinary(
        "a"
    ), library._encode_single_piece(b"\xe2")
    tokens_df = spark.createDataFrame(
        [[None], [[lead_byte_id]], [[letter_id, None, -1, 10**6, letter_id]]],
        "token_ids array<int>",
    )
    assert_same_rows(
        bpe.decode(tokens_df.coalesce(1), tokenizer).select("decoded"),
        [[""], ["�"], ["a���a"]],
    )
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert_same_rows(
        bpe.round_trip(invalid_utf8_df, tokenizer).select("decoded"), [["a�"]]
    )
    assert bpe.round_trip(documents(spark, []), tokenizer).isEmpty()


def test_sample_document_encoding_matches_tiktoken(spark, data_dirs, library):
    def compute_digests(doc_id, text):
        token_ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, token_ids)), text)
            ),
        )

    docs = (
        read_table(spark, data_dirs["sf0.01"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        token_digests(spark, data_dirs["sf0.01"]),
        [compute_digests(*doc) for doc in docs],
    )
