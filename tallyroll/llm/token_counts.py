"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recursion tracks each
prefix's best score and token count, so no lattice or backtracking is needed.
"""

import re
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyroll.llm.segments import BoundedCache, split_segments, flatten_bytes
from tallyroll.llm.tasks import (
    BroadcastModel,
    make_chunked_udf,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts tokens by applying a SentencePiece model's pieces, scores and normalization as a unigram model.

    Scores are summed in double precision, and ties go to the path with the longest last piece. An unknown character
    counts as one token per byte if the model uses byte fallback; otherwise consecutive unknowns count as one
    token. BPE models also have scores, but their own encoder does not segment by maximizing the total score.
    """

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        self._falls_back_on_bytes = any(model.is_byte(i) for i in ids)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._spans_words = any(
            re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in scores
        )
        self._matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matches.add_word(piece, (len(piece), score, 1))
        self._matches.make_automaton()
        self._counts = BoundedCache(self._count_word)

    def _with_unknowns(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return matches and unknown characters by end position, unknowns last. Zero tokens marks a mergeable unknown."""
        unknowns = [
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._falls_back_on_bytes else 0,
                ),
            )
            for index, character in enumerate(word)
            if character not in self._characters
        ]
        return sorted(
            [*self._matches.iter(word), *unknowns], key=lambda match: match[0]
        )

    def _count_word(self, word_bytes: bytes) -> int:
        word = word_bytes.decode()
        # Index i holds the state for the prefix ending at character i. The empty prefix is at index -1.
        best_scores = [-inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = None
        matches = (
            self._matches.iter(word)
            if self._characters.issuperset(word)
            else self._with_unknowns(word)
        )
        # Matches with the same end arrive longest first, so the strict comparison breaks ties in favor of the longest.
        for end, (length, score, num_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not num_tokens:
                    num_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                best_scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[len(word) - 1]

    def count(self, texts: pa.Array) -> np.ndarray:
        data, bounds = flatten_bytes(
            pa.array(
                [self._model.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        )
        is_start = np.zeros(len(data), bool)
        if not self._spans_words:
            first, second, third = _SPACE.encode()
            is_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_start[3:] &= ~is_start[:-3]
        segments = split_segments(data, bounds, is_start)
        return segments.totals(
            np.array(
                [self._counts[word] for word in segments.distinct.to_numpy(False)],
                np.int64,
            )
        )


def count_tokens(
    docs_df: DataFrame, counter: UnigramCounter, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens` for texts of any length, excluding BOS and EOS tokens. Null or empty texts have zero tokens."""
    broadcast_counter = BroadcastModel(docs_df.sparkSession, counter)
    count_udf = make_chunked_udf(
        lambda texts: make_struct_array(n_tokens=broadcast_counter.value.count(texts)),
        "n_tokens long",
    )
    return with_struct_fields(docs_df, count_udf(sanitize_text(text_column)))
