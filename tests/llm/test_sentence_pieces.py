"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_data_dir,
    documents,
    read_table_tuples,
)
from tunerank.llm import queries, sentence_pieces
from tunerank.llm.piece_model import DEFAULT_MODEL, PieceModel
from tunerank.llm.sentence_pieces import Decoder, Encoder
from tunerank.operators.relational import create_small_df

EDGE_CASE_FRAGMENTS = [
    *"the ainr.-=*\n\t\r\x00é字😀▁�\U0010ffff",
    " " * 5,
    " " * 16,
    "<s>",
    "<unk>",
    "<0x41>",
    "ing",
    "----",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=8,
    )
)
def test_encode_matches_library(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text or "") for text in texts
    ]


def test_encodes_all_pieces_concatenations_and_repeated_characters(
    encoder, library, model
):
    rng, pieces = random.Random(1), list(model.ids)
    concatenated = [
        "".join(rng.choices(pieces, k=4)).replace(" ", "") for _ in range(10_000)
    ]
    texts = [
        *pieces,
        *concatenated,
        *(
            char * count + suffix
            for char in " =a"
            for count in range(70)
            for suffix in ("", "the")
        ),
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoder_backtracks_from_longest_match(encoder, library, model):
    num_backtracks = 0
    for word in (" theing", " inher", " theres", " anding"):
        pieces = encoder.split(word)
        assert [model.ids[piece] for piece in pieces] == library.encode(word[1:])
        num_backtracks += any(
            word[:end] in model.ids for end in range(len(pieces[0]) + 1, len(word) + 1)
        )
    assert num_backtracks


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300)
            | st.integers(0, 31_999)
            | st.sampled_from([1, 132, 153, 229, 28705])
        )
    )
)
def test_decode_matches_library(decoder, library, id_lists):
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_column_functions_round_trip_edge_case_and_long_texts(spark, library, model):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 100_003,
        "".join(random.Random(2).choices("etaoinshr", k=200_000)),
    ]
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", sentence_pieces.encode("text", model)
    )
    rows = (
        encoded_df.withColumn("back", sentence_pieces.decode("ids", model))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.back for row in rows] == [text or "" for text in texts]


def test_decode_skips_null_and_out_of_range_ids(spark, library, model):
    ids = library.encode("a b")
    ids_df = create_small_df(
        spark, [(None,), ([],), ([None, -1, *ids, 32_000],)], "ids array<int>"
    )
    assert [
        text
        for (text,) in ids_df.select(sentence_pieces.decode("ids", model)).collect()
    ] == ["", "", "a b"]


def test_piece_digests_match_library_for_full_table(
    spark, library, small_dir, tmp_path
):
    def compute_digests(text):
        ids = library.encode(text or "")
        payloads = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_table_tuples(small_dir, "documents", "doc_id", "text")
    ]
    assert sorted(queries.piece_digests(spark, small_dir).collect()) == sorted(expected)
    assert (
        queries.piece_digests(
            spark, create_data_dir(tmp_path, documents=documents(spark, []))
        ).collect()
        == []
    )


def test_rejects_non_bpe_model(model_file, tmp_path):
    type_and_size = b"\x18\x02\x20\x80\xfa\x01"
    # Patch the model type field from BPE to unigram for this test.
    patched_bytes = model_file.read_bytes().replace(
        type_and_size, b"\x18\x01" + type_and_size[2:]
    )
    (tmp_path / "other.model").write_bytes(patched_bytes)
    with pytest.raises(ValueError, match="only BPE"):
        PieceModel(str(tmp_path / "other.model"))
