"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyroll.llm import prefix_tables, queries, segments
from tallyroll.llm.byte_pairs import (
    BytePairCodec,
    decoded,
    reencode_after_edit,
    encode,
    decode_to_bytes,
)
from tallyroll.llm.pieces import build_character_classes, pretokenize
from tallyroll.llm.vocabularies import (
    MULTILINGUAL_BPE_VOCAB_FILE,
    SPLIT_PATTERN,
    read_ranks,
)
from tests.comparison import get_sample_folder
from tests.llm.corpora import collect_by_id, make_documents, read_sample_column
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　\x00aeé1٣.!'漢🚲",
    "  ",
    "the",
    "'s",
    "'ll",
    "aaa",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks) -> BytePairCodec:
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoder(ranks)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [expected(text) for text in texts]
    assert decode_to_bytes(token_ids, codec.spellings).to_pylist() == [
        text.encode() for text in texts
    ]


def test_long_pieces_with_tied_merges_match_tiktoken(codec, expected):
    letters = "".join(random.Random(1).choices("etaoin", k=5000))
    texts = ["a" * 5001, "=" * 999, "ab" * 2000, "\n" * 777, "0" * 1001, letters]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_multilingual_vocabulary_matches_tiktoken_under_cache_eviction(
    tokenizer_folder, monkeypatch
):
    monkeypatch.setattr(segments, "_MEMO_BYTES", 10_000)
    ranks = read_ranks(MULTILINGUAL_BPE_VOCAB_FILE, tokenizer_folder)
    texts = [*read_sample_column("documents", "text").values()]
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == [
        *map(make_tiktoken_encoder(ranks), texts)
    ]


def test_unique_words_are_batch_encoded(codec, expected, monkeypatch):
    rng = random.Random(2)
    unbatched_pieces = []
    original_extend = codec.extend
    monkeypatch.setattr(
        codec,
        "extend",
        lambda table, piece: unbatched_pieces.append(piece)
        or original_extend(table, piece),
    )
    word_specs = ("etaoinsré漢", 9), ("etaoinsr", 80)
    texts = [
        " ".join("".join(rng.choices(alphabet, k=length)) for _ in range(1000))
        for alphabet, length in word_specs
    ]
    texts.append("ab" * 3000)
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]
    assert unbatched_pieces == [b"ab" * 3000]


def test_batch_pretokenization_matches_per_text_regex_split():
    rng = random.Random(3)
    fragments = [*FRAGMENTS, *"'''   strevmldS", "re", "ve", "ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(20_000)]
    pieces = pretokenize(pa.array(texts)[1:], build_character_classes())
    actual = pa.LargeListArray.from_arrays(
        pieces.bounds, pieces.distinct.take(pieces.codes).cast(pa.large_string())
    )
    assert actual.to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts[1:]
    ]


def test_cache_slot_collisions_do_not_change_encoding(ranks, expected, monkeypatch):
    monkeypatch.setattr(prefix_tables, "_SLOT_BITS", 3)
    texts = [
        "".join(random.Random(seed).choices("etaoin ", k=2000)) for seed in range(5)
    ]
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = BYTE_RANKS | {b"abc": 256, b"cd": 257}
    texts = ["abc", "abcd", "xabc", "ab", ""]
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == [
        *map(make_tiktoken_encoder(ranks), texts)
    ]


def test_prefix_table_is_append_only(codec, expected):
    piece = "thequickbrownfoxjumpsoverthelazydog" * 5
    prefix_table = []
    for length in range(1, len(piece), 3):
        snapshot = list(prefix_table)
        assert codec.read_off(
            codec.extend(prefix_table, piece[:length].encode())
        ) == expected(piece[:length])
        assert prefix_table[: len(snapshot)] == snapshot


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_splice_matches_encoding_of_edited_text(
    codec, expected, prefix, removed, suffix, inserted
):
    spliced_ids = codec.splice(
        expected(prefix + removed + suffix),
        len(prefix),
        len(prefix + removed),
        inserted,
    )
    assert spliced_ids == expected(prefix + inserted + suffix)


def test_reencoding_supports_edits_and_appends(spark, codec, expected):
    encoded_df = encode(make_documents(spark, ["héllo wide wor", None]), codec)
    null_offset = F.lit(None)
    edited_df = reencode_after_edit(
        reencode_after_edit(encoded_df, codec, F.lit(6), F.lit(10), F.lit("narrow")),
        codec,
        null_offset,
        null_offset,
        F.lit("ld"),
    )
    assert collect_by_id(edited_df, "token_ids") == {
        0: expected("héllo narrow world"),
        1: expected("narrowld"),
    }


def test_null_and_unknown_ids_decode_to_replacement_character(spark, codec):
    df = spark.sql(
        "VALUES (0, array(64, NULL, -1, 999999)), (1, NULL) AS rows(id, token_ids)"
    )
    assert dict(df.select("id", decoded(spark, codec)).collect()) == {
        0: "a���".encode(),
        1: b"",
    }


@pytest.mark.parametrize(
    "unusable", [{b"a": 0}, BYTE_RANKS | {b"abc": 256, b"ab": 257}]
)
def test_rejects_invalid_merge_ranks(unusable):
    with pytest.raises(ValueError):
        BytePairCodec(unusable)


def test_verify_fails_job_on_round_trip_mismatch(spark):
    ambiguous_codec = BytePairCodec(BYTE_RANKS | {b"ab": 256, b"cd": 256})
    with pytest.raises(PySparkException, match="do not decode"):
        encode(make_documents(spark, ["ab"]), ambiguous_codec, verify=True).collect()


def test_query_hashes_match_tiktoken_ids_and_original_text(spark, expected):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = expected(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        return doc_id, len(token_ids), *digests

    actual = collect_sorted_rows(
        queries.byte_pair_round_trip(spark, get_sample_folder("sf0.001"))
    )
    assert actual == sorted(
        build_expected_row(*document)
        for document in read_sample_column("documents", "text").items()
    )
