"""Contract tests for operators that add columns: nulls, duplicates, long texts, name collisions and empty input."""

import pytest
from pyspark.sql import functions as F

from tallyroll.llm import byte_pairs
from tallyroll.llm.decontamination import Benchmark
from tallyroll.llm.html_extraction import extract_main_text, fit_content_model
from tallyroll.llm.language_id import fit_languages, identify_languages
from tallyroll.llm.personal_data import find_personal_data
from tallyroll.llm.secret_scan import SecretScanner, find_secrets
from tallyroll.llm.token_counts import UnigramCounter, count_tokens
from tallyroll.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_tokenizer_file
from tallyroll.schemas import LONG, TEXT, schema
from tallyroll.scratch import materialize
from tests.support import table

# The password and email address are fake test data.
SENSITIVE_TEXT = (
    "the tests say that password=hunter2hunter2 belongs to ana@example.org alone"
)
LONG_TEXT = "- " * 2_200_000 + SENSITIVE_TEXT

# Maps each operator to an output column and its expected value for empty text.
EXPECTED_WHEN_EMPTY = {
    "encode": ("n_tokens", 0),
    "count": ("n_tokens", 0),
    "secrets": ("spans", []),
    "personal_data": ("spans", []),
    "language": ("lang_pred", "und"),
    "html": ("text", ""),
    "benchmark": ("is_contaminated", False),
}


@pytest.fixture(scope="module")
def operators(spark, ranks):
    reference_df = table(
        spark, schema(item_id=LONG, text=TEXT, lang=TEXT), [(1, SENSITIVE_TEXT, "en")]
    )
    return {
        "encode": lambda df: byte_pairs.encode(
            df, byte_pairs.BytePairCodec(ranks), "body"
        ),
        "count": lambda df: count_tokens(
            df, UnigramCounter(read_tokenizer_file(SENTENCEPIECE_MODEL_FILE)), "body"
        ),
        "secrets": lambda df: find_secrets(df, SecretScanner(ranks), "body"),
        "personal_data": lambda df: find_personal_data(df, "body"),
        "language": lambda df: identify_languages(
            df, fit_languages(reference_df), "body"
        ),
        "html": lambda df: extract_main_text(
            df, fit_content_model(reference_df, "text"), "body"
        ),
        "benchmark": lambda df: Benchmark(reference_df).mark(df, "id", "body"),
    }


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, SENSITIVE_TEXT),
        (3, SENSITIVE_TEXT),
        (None, SENSITIVE_TEXT),
        (4, LONG_TEXT),
    ]
    invalid_utf8_df = spark.sql("SELECT 5L, string(X'61FF62')")
    return materialize(
        table(spark, schema(id=LONG, body=TEXT), rows)
        .union(invalid_utf8_df)
        .coalesce(1)
    )


@pytest.mark.parametrize("name", EXPECTED_WHEN_EMPTY)
def test_returns_one_result_per_row_and_preserves_other_columns(
    operators, awkward, name
):
    column, empty_value = EXPECTED_WHEN_EMPTY[name]
    extra_columns = {
        column: F.lit(-7),
        "words": F.lit(None).cast("int"),
        "seed": F.lit("kept"),
        "a.b": F.lit(1),
    }
    result_df = operators[name](awkward.withColumns(extra_columns))
    assert result_df.columns.count(column) == 1
    rows = result_df.select("id", column, "words", "seed", "`a.b`").collect()
    assert sorted(row.id or 0 for row in rows) == [0, 1, 2, 3, 3, 4, 5]
    assert {row[2:] for row in rows} == {(None, "kept", 1)}
    value_by_id = {row.id: row[column] for row in rows}
    assert value_by_id[1] == value_by_id[2] == empty_value
    assert [row[column] for row in rows if row.id == 3] == [value_by_id[None]] * 2
    assert value_by_id[3] != empty_value and value_by_id[4] != empty_value


@pytest.mark.parametrize("name", EXPECTED_WHEN_EMPTY)
def test_empty_input_returns_no_rows(operators, awkward, name):
    assert (
        operators[name](awkward.filter("id < 0"))
        .select(EXPECTED_WHEN_EMPTY[name][0])
        .collect()
        == []
    )
