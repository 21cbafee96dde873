"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair. So of all
tokens that end a prefix, exactly one is compatible with the last token of the preceding prefix. A table of these
last tokens is filled left to right without revising any entry, and the encoding is recovered by backtracking.
"""

import re
from array import array
from bisect import bisect_left
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.pieces import build_character_classes, pretokenize
from tallyroll.llm.prefix_tables import PrefixTables
from tallyroll.llm.segments import (
    BoundedCache,
    Segments,
    lengths_to_bounds,
    from_binary_array,
)
from tallyroll.llm.tasks import (
    CHUNK_BYTES,
    BroadcastModel,
    make_chunked_udf,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)
from tallyroll.llm.vocabularies import SPLIT_PATTERN, Ranks

# Possible leading bytes of a UTF-8 whitespace character. The split pattern always starts a new pre-token at a space
# followed by any other byte, so the text on either side can be encoded independently.
_SPACE_LEADS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_WORD_START = re.compile(b" [^" + _SPACE_LEADS + b"]")
_PRETOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
_ENCODING_SCHEMA = "token_ids array<int>, n_tokens long"
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
# Each vectorized step has a fixed overhead, so beyond a short length it only pays off while enough pre-tokens remain.
_SHORT_PIECE_BYTES, _FEWEST_TOGETHER = 64, 128


def _find_last_merge(token: bytes, ranks: Ranks) -> tuple[int, int] | None:
    """Return the pair of ids whose merge produces `token`, or None if BPE merges never reach it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merges = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not merges:
            return None
        rank, i = min(merges)
        if rank > ranks[token]:
            raise ValueError(
                f"The ranks are no order of merges: {token!r} comes before one of its parts."
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class BytePairCodec:
    """A BPE tokenizer that matches tiktoken's `encode_ordinary` for a given vocabulary.

    Results can differ around newer Unicode characters that `regex` treats as letters or digits but tiktoken does not.
    """

    def __init__(self, ranks: Ranks):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._ranks = ranks
        # The extra trailing entry represents all out-of-vocabulary ids.
        self._tokens = [_UNKNOWN_TOKEN] * (max(ranks.values()) + 2)
        self._halves = {}
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._tokens[rank] = token
            if len(token) > 1 and (merge_pair := _find_last_merge(token, ranks)):
                self._halves[rank] = merge_pair
            if len(token) == 1 or rank in self._halves:
                self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._longest = max(map(len, ranks))
        self.spellings = pa.array(self._tokens, pa.large_binary())
        self._kinds, self._tables = build_character_classes(), PrefixTables(
            ranks, self._halves
        )
        self._stay_apart = BoundedCache(self._never_merge, weigh=len)
        self._encoded = BoundedCache(
            self._encode_word, weigh=lambda word: 5 * len(word)
        )

    def _never_merge(self, pair: tuple[int, int]) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes their merges in reverse order, checking at each step that the parts adjacent to the boundary would
        not have merged with each other first. Rank ties go to the leftmost merge.
        """
        left, right = pair
        rank_limit = len(self._tokens)
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], rank_limit)
            >= rank_limit
        ):
            if right in self._halves and (right >= left or left not in self._halves):
                rank_limit = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                rank_limit, left = left, self._halves[left][1]
            else:
                return True
        return False

    def extend(self, last_tokens: list[int], pretoken: bytes) -> list[int]:
        """Extend `last_tokens` in place with the last token of each prefix of `pretoken` it does not yet cover.

        After appending to a pre-token, reuse its table. After editing one, first truncate the table at the edit.
        """
        n_filled = len(last_tokens)
        is_compatible = self._stay_apart
        resume_at = n_filled - self._longest if n_filled > self._longest else 0
        for end, (token, length) in (
            self._endings.iter(pretoken.decode("latin-1"), resume_at)
            if pretoken
            else ()
        ):
            if end == n_filled and (
                length > end or is_compatible[last_tokens[end - length], token]
            ):
                last_tokens.append(token)
                n_filled += 1
        return last_tokens

    def read_off(self, last_tokens: list[int]) -> list[int]:
        """Backtrack through `last_tokens` and return the token ids of the longest prefix it covers."""
        ids = []
        end = len(last_tokens)
        tokens = self._tokens
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= len(tokens[token])
        return ids[::-1]

    def _encode_word(self, word: bytes) -> bytes:
        pretokens = _PRETOKEN_PATTERN.findall(word.decode())
        if len(pretokens) != 1:
            return b"".join(
                [self._encoded[pretoken.encode()] for pretoken in pretokens]
            )
        ids = (
            [self._ranks[word]]
            if word in self._ranks
            else self.read_off(self.extend([], word))
        )
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Distinct pre-tokens are encoded in one batch, except for a few long ones."""
        pretokens = pretokenize(texts, self._kinds)
        lengths = pc.binary_length(pretokens.distinct).to_numpy()
        order = np.argsort(-lengths, kind="stable")
        max_batched_length = lengths[order[_FEWEST_TOGETHER:]].max(
            initial=_SHORT_PIECE_BYTES
        )
        longest_first = pretokens.distinct.take(order)
        n_long = np.count_nonzero(lengths > max_batched_length)
        packed_long = pa.array(
            [self._encoded[word] for word in longest_first[:n_long].to_pylist()],
            pa.large_binary(),
        )
        packed = pa.concat_arrays(
            [packed_long, self._tables.encode(longest_first[n_long:])]
        )
        ids, id_bounds = from_binary_array(
            pretokens.joined(packed.take(np.argsort(order))), np.int32
        )
        return pa.ListArray.from_arrays(id_bounds, ids)

    def splice(
        self, ids: list[int], start: int | None, end: int | None, replacement: str
    ) -> list[int]:
        """Return the token ids after replacing characters `start` to `end`, re-encoding only the affected words."""
        tokens = [self._tokens[token] for token in ids]
        old = b"".join(tokens)
        token_offsets = [0, *accumulate(map(len, tokens))]
        text = old.decode()
        edit_start = len(text[:start].encode())
        edit_end = max(edit_start, len(text[:end].encode()))
        span_start = max(
            (match.start() for match in _WORD_START.finditer(old, 0, edit_start)),
            default=0,
        )
        span_end = (
            match.start() if (match := _WORD_START.search(old, edit_end)) else len(old)
        )
        new_ids = array(
            "i",
            self._encoded[
                old[span_start:edit_start]
                + replacement.encode()
                + old[edit_end:span_end]
            ],
        )
        return [
            *ids[: bisect_left(token_offsets, span_start)],
            *new_ids,
            *ids[bisect_left(token_offsets, span_end) :],
        ]


def encode(
    docs: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize texts of any length, adding `token_ids` and `n_tokens` columns.

    Null or empty texts yield no tokens, and special token strings are treated as ordinary text. Rank ties go to the
    leftmost merge. With `verify`, the job fails unless all ids decode back to their original text.
    """
    broadcast_codec = BroadcastModel(docs.sparkSession, codec)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        if verify and not decode_to_bytes(ids, broadcast_codec.value.spellings).equals(
            texts.cast(pa.binary())
        ):
            raise ValueError(
                "Some token ids do not decode to their text. Two tokens may share an id."
            )
        return make_struct_array(
            token_ids=ids, n_tokens=ids.value_lengths().cast(pa.int64())
        )

    return with_struct_fields(
        docs,
        make_chunked_udf(encode_chunk, _ENCODING_SCHEMA, CHUNK_BYTES // 2)(
            sanitize_text(text_column)
        ),
    )


def decode_to_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes. `token_bytes` is the codec's `spellings` lookup table."""
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    bounds = lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    return Segments(token_bytes, ids, bounds).joined(token_bytes).cast(pa.binary())


def decoded(
    spark: SparkSession, codec: BytePairCodec, ids_column: str = "token_ids"
) -> Column:
    """Decode a column of token ids to binary. Null lists become empty bytes; null or unknown ids become U+FFFD."""
    token_bytes = BroadcastModel(spark, codec.spellings)
    decode_udf = make_chunked_udf(
        lambda ids: decode_to_bytes(ids, token_bytes.value),
        "binary",
        CHUNK_BYTES // 8,
        shares_worker=True,
    )
    return decode_udf(F.col(ids_column).cast("array<int>"))


def reencode_after_edit(
    df: DataFrame, codec: BytePairCodec, start: Column, end: Column, replacement: Column
) -> DataFrame:
    """Apply a text edit to the `token_ids` produced by `encode`, re-encoding only the affected words.

    Code points in [`start`, `end`) are replaced with `replacement`. A null position means the end of the text, so
    the edit is an append when both are null. Null ids and a null `replacement` are treated as empty.
    """
    broadcast_codec = BroadcastModel(df.sparkSession, codec)

    def edit_chunk(*columns: pa.Array) -> pa.Array:
        edits = zip(*(column.to_pylist() for column in columns))
        spliced = [
            broadcast_codec.value.splice(ids or [], lo, hi, text or "")
            for ids, lo, hi, text in edits
        ]
        ids = pa.array(spliced, pa.list_(pa.int32()))
        return make_struct_array(
            token_ids=ids, n_tokens=ids.value_lengths().cast(pa.int64())
        )

    edit_udf = make_chunked_udf(edit_chunk, _ENCODING_SCHEMA, CHUNK_BYTES // 16)
    return with_struct_fields(
        df,
        edit_udf(
            "token_ids",
            start.cast("long"),
            end.cast("long"),
            replacement.cast("string"),
        ),
    )
