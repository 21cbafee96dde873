"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit is predicted by a logistic classifier over hashed character n-grams.
Decoding follows Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes"
(2010): the distance from a text to a codeword is the sum of the per-bit losses, each weighted by that classifier's
accuracy on the language.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.rows import bounded_sample
from tallyroll.llm.segments import (
    to_binary_array,
    lengths_to_bounds,
    from_binary_array,
    concat_ranges,
    run_bounds,
    run_sums,
)
from tallyroll.llm.tasks import (
    BroadcastModel,
    make_chunked_udf,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Small enough to pack a row index and a feature index into 32 bits, and to keep the working set in the CPU cache.
_CHUNK_BYTES = 1 << 18

_STEPS = 150
_ROWS_PER_STEP = 64
_LEARNING_RATE = 0.5


class _Features(NamedTuple):
    """Sparse (CSR) feature matrix with one L2-normalized row per text. Texts without letters have empty rows."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "_Features":
        lengths = np.diff(self.bounds)[rows]
        entry_indices = concat_ranges(self.bounds[rows], lengths)
        return _Features(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_bounds(lengths),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        columns = self.columns.astype(np.intp)
        return np.stack(
            [
                run_sums(bit_weights.take(columns) * self.values, self.bounds)
                for bit_weights in weights
            ],
            axis=1,
        )


def _extract_features(texts: pa.Array) -> _Features:
    """Return relative n-gram frequencies, square-root scaled so that one repeated word does not dominate."""
    lowercased = pc.utf8_lower(texts).to_pylist()
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        "".join(f" {text}{padding}" for text in lowercased).encode("utf-32-le"),
        np.uint32,
    )
    lengths = np.array([1 + len(text) + len(padding) for text in lowercased])
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    category_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    category_lookup[unique_code_points] = [
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in unique_code_points
    ]
    is_letter = (categories := category_lookup.take(code_points)) == ord("L")
    has_letter = np.logical_or.reduceat(is_letter, lengths_to_bounds(lengths)[:-1])
    letters = code_points * (
        is_letter | (categories == ord("M")) & np.repeat(has_letter, lengths)
    )
    row_keys = np.repeat(
        np.arange(len(lowercased), dtype=np.uint32) << _FEATURE_BITS, lengths
    )

    keys = []
    hashes = np.ones(len(letters), np.uint32)
    is_valid = np.zeros(len(letters), bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        last_chars = letters[offset:]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_FACTOR
        # Require a letter in one of the first two positions, so that no n-gram extends into the next text.
        is_valid = is_valid[: len(last_chars)] | ((last_chars > 0) & (offset < 2))
        keys.append(
            (row_keys[: len(last_chars)] | hashes >> (32 - _FEATURE_BITS))[is_valid]
        )
    keys = np.sort(np.concatenate(keys))
    key_bounds = run_bounds(keys)
    keys = keys[key_bounds[:-1]]
    counts = np.diff(key_bounds).astype(np.float32)
    bounds = np.searchsorted(keys >> _FEATURE_BITS, np.arange(len(lowercased) + 1))
    frequencies = counts / np.repeat(run_sums(counts, bounds), np.diff(bounds))
    return _Features(keys.astype(np.uint16), np.sqrt(frequencies), bounds)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword for each language. Any two codewords differ in at least half of their positions.

    Up to five languages use an exhaustive code, with one bit per two-way split. Larger sets use the rows of a
    Hadamard matrix.
    """
    if num_languages <= 5:
        rows = (1 << np.arange(num_languages)) >> 1
        bits = np.arange(1, 1 << max(num_languages - 1, 1))
    else:
        rows = np.arange(num_languages)
        bits = np.arange(1, 1 << (num_languages - 1).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & bits) % 2, -1, 1).astype(
        np.float32
    )


class LanguageModel(NamedTuple):
    """A fitted ECOC language classifier.

    `weights` has one row per bit. `code` (the codewords) and `trust` (the decoding weights) have one row per
    language, and each row of `trust` sums to 1.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        features = _extract_features(texts)
        is_classifiable = (np.diff(features.bounds) > 0) & bool(self.languages)
        # Pad with two columns so that the top two scores exist even with fewer than two languages.
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        if is_classifiable.any():
            margins = features.margins(self.weights)[is_classifiable].astype(float)
            distances = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
            distances += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
            exp_scores = np.exp(
                len(self.weights) * (distances.min(axis=1, keepdims=True) - distances)
            )
            probabilities[is_classifiable, :-2] = exp_scores / exp_scores.sum(
                axis=1, keepdims=True
            )
        second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
        label_indices = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return make_struct_array(
            lang_pred=labels,
            score=top_score,
            is_ambiguous=~is_classifiable | (top_score - second_score < min_score_gap),
        )


def _fit_bit_classifiers(features: _Features, targets: np.ndarray) -> np.ndarray:
    """Fit the logistic regression classifiers for all codeword bits together, using AdaGrad."""
    weights = np.zeros((targets.shape[1], 1 << _FEATURE_BITS), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-2)
    rng = np.random.default_rng(0)
    for _ in range(_STEPS):
        rows = rng.integers(len(targets), size=_ROWS_PER_STEP)
        batch = features.take(rows)
        residuals = targets[rows] * np.exp(
            -np.logaddexp(0, targets[rows] * batch.margins(weights))
        )
        active_columns, inverse_indices = np.unique(batch.columns, return_inverse=True)
        for bit, bit_residuals in enumerate(residuals.T):
            negative_grad = np.bincount(
                inverse_indices,
                np.repeat(bit_residuals, np.diff(batch.bounds)) * batch.values,
            )
            squared_grad_sums[bit, active_columns] += negative_grad**2
            weights[bit, active_columns] += (
                _LEARNING_RATE
                * negative_grad
                / np.sqrt(squared_grad_sums[bit, active_columns])
            )
    return weights


def _extract_packed_features(texts: pa.Array) -> pa.StructArray:
    columns, values, bounds = _extract_features(texts)
    packed = (
        to_binary_array(entries, bounds).cast(pa.binary())
        for entries in (columns, values)
    )
    return make_struct_array(**dict(zip(("columns", "values"), packed)))


def fit_languages(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 4000,
) -> LanguageModel:
    """Fit a classifier on at most `sample_rows` distinct, untruncated texts, with an equal quota per language.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    features_udf = make_chunked_udf(
        _extract_packed_features, "columns binary, values binary", _CHUNK_BYTES
    )
    sample = with_struct_fields(
        bounded_sample(labelled, sample_rows, "text", ["lang"]), features_udf("text")
    )
    sample = sample.filter("length(columns) > 0").drop("text").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    codewords = build_codewords(len(languages))
    if not len(languages):
        return LanguageModel([], codewords, np.zeros((0, 0)), codewords)
    columns, bounds = from_binary_array(sample["columns"].combine_chunks(), np.uint16)
    features = _Features(
        columns,
        from_binary_array(sample["values"].combine_chunks(), np.float32)[0],
        bounds,
    )
    weights = _fit_bit_classifiers(features, codewords[labels])
    correct_counts = 1 + run_sums(
        (features.margins(weights) * codewords[labels] > 0).astype(float),
        run_bounds(labels),
    )
    return LanguageModel(
        languages.tolist(),
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score_gap: float = 0.1,
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `is_ambiguous` columns, using the full text as the only input.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Ties go to the language
    that sorts first. Texts that are null or have no letters are labelled `und`, scored 0 and marked ambiguous,
    as are all texts if the model has no languages.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    schema = "lang_pred string, score double, is_ambiguous boolean"
    predict_udf = make_chunked_udf(
        lambda texts: broadcast_model.value.predict(texts, min_score_gap),
        schema,
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, predict_udf(sanitize_text(text_column)))
