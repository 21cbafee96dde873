"""Tests for language identification, evaluated by accuracy on held-out rows."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyroll.llm import queries
from tallyroll.llm.language_id import build_codewords, fit_languages, identify_languages
from tallyroll.llm.rows import bounded_sample
from tallyroll.schemas import TEXT, schema
from tests.comparison import get_sample_folder
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    generate_words,
    read_sample_column,
)
from tests.support import collect_sorted_rows, table

LABELLED = schema(text=TEXT, lang=TEXT)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (" ".join(generate_words(seed, 60, language)), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    return fit_languages(
        table(
            spark, LABELLED, [*rows, *rows, (None, "dd"), ("123", "ee"), ("kata", None)]
        )
    )


def predict_languages(model, *texts: str, min_margin: float = 0.1) -> list[tuple]:
    return [
        tuple(row.values())
        for row in model.predict(pa.array(texts), min_margin).to_pylist()
    ]


def test_predicts_language_of_held_out_documents(spark):
    predictions_pdf = queries.predicted_languages(
        spark, get_sample_folder("sf0.01")
    ).toPandas()
    labels = read_sample_column("documents", "lang", "sf0.01")
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == len(labels)
        and 0.15 < len(held_out_pdf) / len(predictions_pdf) < 0.25
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.doc_id.map(labels)).mean() >= 0.98
    assert (
        predictions_pdf.score.between(0, 1).all()
        and predictions_pdf.is_ambiguous.mean() < 0.01
    )


@pytest.mark.parametrize("languages", [2, 3, 5, 6, 16, 37])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codewords = build_codewords(languages)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) >= 0.5
    assert (np.ptp(codewords, axis=0) > 0).all()


def test_decoding_tolerates_one_zeroed_classifier(model):
    degraded_model = model._replace(
        weights=model.weights * np.array([[0], [1], [1]], np.float32)
    )
    texts = (" ".join(generate_words(99, 30, language)) for language in SYLLABLES)
    assert (
        [language for language, _, _ in predict_languages(degraded_model, *texts)]
        == model.languages
        == [*SYLLABLES]
    )


def test_prediction_uses_full_text_and_ignores_adjacent_rows(model):
    text = " ".join(generate_words(1, 100, "aa") + generate_words(2, 5000, "cc"))
    assert predict_languages(model, text)[0][0] == "cc"
    assert (
        predict_languages(model, "schung", "ka", "дани")[1]
        == predict_languages(model, "ka")[0]
    )


def test_texts_without_letters_and_ties_are_ambiguous(model):
    assert predict_languages(model, "", "12 + 3 🚲", "́") == [("und", 0.0, True)] * 3
    assert predict_languages(model._replace(weights=0 * model.weights), "kata") == [
        ("aa", pytest.approx(1 / 3), True)
    ]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_languages(table(spark, LABELLED, [("kata", None)]))
    assert collect_sorted_rows(
        identify_languages(make_documents(spark, ["kata"]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    skewed_df = spark.range(3000).selectExpr(
        "string(id % 1500) AS text", "IF(id % 1500 < 4, 'rare', 'hot') AS lang"
    )
    sampled_rows = collect_sorted_rows(bounded_sample(skewed_df, 20, "text", ["lang"]))
    assert [lang for _, lang in sampled_rows].count("hot") == 10 and len(
        set(sampled_rows)
    ) == len(sampled_rows) == 14
    assert (
        collect_sorted_rows(
            bounded_sample(skewed_df.repartition(7), 20, "text", ["lang"])
        )
        == sampled_rows
    )
