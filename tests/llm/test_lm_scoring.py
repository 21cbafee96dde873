"""Tests for the attention model (probability invariants, gradient checks) and the unigram baseline (word counts)."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyroll.llm import queries
from tallyroll.llm.attention import AttentionModel, ModelConfig
from tallyroll.llm.lm_scoring import score_documents
from tests.comparison import get_sample_folder
from tests.llm.corpora import (
    DOCUMENTS,
    make_documents,
    reference_tokenize,
    generate_words,
    read_sample_column,
)
from tests.support import collect_sorted_rows, table

VOCABULARY_SIZE = 23
BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def as_single_sequence(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tokens, np.array([0, len(tokens)])


def compute_token_log_probs(model: AttentionModel, tokens: np.ndarray) -> np.ndarray:
    windows, _ = model.windows(*as_single_sequence(tokens))
    return model.token_log_probabilities(windows)[windows.is_real]


@pytest.fixture
def model() -> AttentionModel:
    small_model = AttentionModel(
        np.arange(VOCABULARY_SIZE) ** 2,
        ModelConfig(width=6, context=3, stride=4, branches=3),
    )
    small_model.state = small_model.state.astype(float)
    small_model["tree"][:] += np.random.default_rng(1).normal(
        0, 0.5, small_model["tree"].shape
    )
    return small_model


@pytest.fixture
def tokens() -> np.ndarray:
    return np.random.default_rng(2).integers(VOCABULARY_SIZE, size=30)


@pytest.mark.parametrize("length", [0, 3, 4, 9])
def test_next_token_probabilities_sum_to_one(model, tokens, length):
    probabilities = [
        np.exp(
            compute_token_log_probs(model, np.append(tokens[:length], next_token))[-1]
        )
        for next_token in range(VOCABULARY_SIZE)
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_each_token_is_scored_once_with_causal_context(model, tokens):
    windows, _ = model.windows(*as_single_sequence(tokens))
    assert windows.targets[windows.is_real].tolist() == tokens.tolist()
    perturbed_tokens = tokens.copy()
    perturbed_tokens[10] = (perturbed_tokens[10] + 1) % VOCABULARY_SIZE
    affected_positions = np.flatnonzero(
        ~np.isclose(
            compute_token_log_probs(model, tokens),
            compute_token_log_probs(model, perturbed_tokens),
            rtol=1e-12,
        )
    )
    assert affected_positions.tolist() == [*range(10, 16)]


def test_batched_sequences_are_scored_independently(model, tokens):
    batch_log_probs = model.log_probabilities(tokens, np.array([0, 7, 7, 30]))
    assert batch_log_probs == pytest.approx(
        [
            compute_token_log_probs(model, tokens[:7]).sum(),
            0,
            compute_token_log_probs(model, tokens[7:]).sum(),
        ]
    )


@pytest.mark.parametrize("name", ["embedding", "query", "value", "distance", "tree"])
def test_gradients_match_finite_differences(model, tokens, name):
    row_indices, gradient = model.gradients(
        model.windows(*as_single_sequence(tokens))[0]
    )[name]
    direction = np.random.default_rng(3).normal(size=model[name].shape)
    initial_log_prob = compute_token_log_probs(model, tokens).sum()
    model[name][:] += 1e-7 * direction
    finite_difference = (
        initial_log_prob - compute_token_log_probs(model, tokens).sum()
    ) / 1e-7
    assert finite_difference == pytest.approx(
        (gradient * direction[row_indices]).sum(), rel=1e-3
    )


def test_training_learns_dependency_that_requires_attention():
    def generate_copy_task(seed: int, num_triples: int) -> np.ndarray:
        """Generate triples of a random token, a separator and the first token offset by 8."""
        source_tokens = np.random.default_rng(seed).integers(8, size=num_triples)
        return np.stack(
            [source_tokens, np.full(num_triples, 16), source_tokens + 8], axis=1
        ).ravel()

    attention_model = AttentionModel(np.bincount(generate_copy_task(0, 1000)))
    attention_model.train(
        *as_single_sequence(generate_copy_task(1, 200_000)), learning_rate=0.2
    )
    assert (
        np.exp(
            compute_token_log_probs(attention_model, generate_copy_task(2, 500))[
                2::3
            ].mean()
        )
        > 0.8
    )


def compute_expected_baseline(rows: list[tuple], is_held_out) -> list[tuple]:
    train_counts = Counter(
        word
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for word in [*reference_tokenize(text), None]
    )
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        frequencies = [train_counts[word] for word in [*reference_tokenize(text), None]]
        score = sum(
            log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(frequencies),
                sum(map(bool, frequencies)),
                train_counts.total(),
                pytest.approx(score),
            )
        )
    return expected


def test_baseline_matches_reference_on_edge_cases_for_common_and_rare_words(
    spark, ranks
):
    texts = [
        None,
        "",
        " \t\n",
        "Ka KA ka É é",
        "a\xa0b\x0bc <|endoftext|>",
        "x" * 200_000,
        " ".join(generate_words(1, 30_000)),
    ]
    rows = [*enumerate(texts * 2), (3, texts[3]), (None, "no id")]
    docs_df = table(spark, DOCUMENTS, rows).withColumns(
        {name: F.lit(0) for name in ("score", "row", "pass", "tokens")}
    )
    scored_df = score_documents(
        docs_df, ranks, F.col("doc_id") % 3 == 0, common_words=5
    ).cache()
    assert collect_sorted_rows(
        scored_df, *BASELINE_COLUMNS
    ) == compute_expected_baseline(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )
    assert scored_df.filter("score < 0 AND score > double('-inf')").count() == len(rows)


def test_token_distribution_is_uniform_without_training_rows(spark, ranks):
    (row,) = score_documents(
        make_documents(spark, ["the cat"]), ranks, F.lit(True)
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.n_subwords) == (
        0,
        0,
        0,
        3,
    )
    assert row.score == pytest.approx(-3 * log10(len(ranks) + 1))
    assert (
        score_documents(make_documents(spark, []), ranks, F.lit(False)).collect() == []
    )


def test_training_excludes_held_out_text_and_learns_word_order(spark, ranks):
    sentence = "the cat sat on a mat and then it ran far away from home "
    probes = [sentence, " ".join(reversed(sentence.split()))]

    def score_probes(held_out_text: str) -> list[float]:
        docs_df = make_documents(
            spark, [*probes, held_out_text, *[sentence * 300] * 20]
        ).coalesce(1)
        scored_df = score_documents(docs_df, ranks, F.expr("doc_id < 3"))
        return [
            score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")[:2]
        ]

    forward_score, reversed_score = score_probes("")
    assert forward_score > reversed_score + 10
    assert score_probes(probes[1] * 5000) == pytest.approx(
        [forward_score, reversed_score]
    )


def test_query_scores_every_document(spark, ranks):
    rows = [*read_sample_column("documents", "text").items()]
    scored_rows = collect_sorted_rows(
        queries.language_model_scores(spark, get_sample_folder("sf0.001")),
        *BASELINE_COLUMNS,
        "score",
        "n_subwords",
    )
    assert [row[:-2] for row in scored_rows] == compute_expected_baseline(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    total_score, total_subwords = np.sum(
        [row[-2:] for row in scored_rows if row[1]], axis=0
    )
    assert 10 ** (-total_score / total_subwords) < 500
