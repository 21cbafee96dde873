"""Tests comparing token counts with the SentencePiece and Hugging Face unigram tokenizers."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tallyroll.llm import queries
from tallyroll.llm.token_counts import UnigramCounter
from tallyroll.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_tokenizer_file
from tests.comparison import get_sample_folder
from tests.llm.corpora import collect_by_id, read_sample_column


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The tag and length must each fit in a one-byte varint."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


# Appending this to a serialized model sets its model type to unigram.
UNIGRAM_TRAINER_SPEC = encode_proto_field(2, b"\x18\x01")


def serialize_model(scores: dict[str, float]) -> bytes:
    unk_piece = encode_proto_field(1, encode_proto_field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_proto_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    )
    return (
        unk_piece
        + b"".join(encode_proto_field(1, piece) for piece in pieces)
        + UNIGRAM_TRAINER_SPEC
    )


# This vocabulary yields many segmentations with equal scores but different token counts.
TIED_SCORES = {
    "▁": -1,
    "a": -1,
    "b": -1,
    "c": -2,
    "ab": -2,
    "bc": -3,
    "abc": -4,
    "aab": -3,
    "▁a": -2,
    "bbb": -3,
    "xa": -20,
}


@pytest.fixture(scope="module", params=["tied", "across words", "published"])
def encoders(request, tokenizer_folder):
    synthetic_models = {
        "tied": serialize_model(TIED_SCORES),
        "across words": serialize_model(TIED_SCORES | {"a▁b": -2}),
    }
    model_proto = (
        synthetic_models.get(request.param)
        or read_tokenizer_file(SENTENCEPIECE_MODEL_FILE, tokenizer_folder)
        + UNIGRAM_TRAINER_SPEC
    )
    return UnigramCounter(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aaabbbc  x\n\x00é🚲▁", max_size=25), min_size=1, max_size=4))
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(encoders, texts):
    counter, reference = encoders
    assert counter.count(pa.array(texts)).tolist() == [
        len(reference.encode(text)) for text in texts
    ]


def test_query_counts_match_double_precision_encoder_on_full_documents(
    spark, tokenizer_folder
):
    model = SentencePieceProcessor(
        model_proto=read_tokenizer_file(SENTENCEPIECE_MODEL_FILE, tokenizer_folder)
    )
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(len(model))
    ]
    encoder = Tokenizer(Unigram(pieces, model.unk_id(), byte_fallback=True))
    texts = read_sample_column("documents", "text")
    expected = {
        doc_id: len(encoder.encode(model.normalize(text)))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(
            queries.unigram_token_counts(spark, get_sample_folder("sf0.001")),
            "n_tokens",
        )
        == expected
    )
