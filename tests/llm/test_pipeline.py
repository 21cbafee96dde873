"""Tests for the corpus pipeline using injected edge cases. The password is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyroll.llm.byte_pairs import BytePairCodec, decoded
from tallyroll.llm.queries import TABLE_SCHEMAS, read_table
from tallyroll.scratch import materialize
from tests.llm.corpora import generate_words, substitute_words
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_words(500, 30)
CLEAN_DOCS = {
    doc_id: " ".join(generate_words(doc_id, 150, "aa" if doc_id % 2 else "bb"))
    for doc_id in range(20)
}
INJECTED_DOCS = {
    101: None,
    103: "12 34 !!",
    105: CLEAN_DOCS[1].upper(),
    107: " ".join(substitute_words(CLEAN_DOCS[3].split(), [70])),
    109: " ".join(
        generate_words(109, 80) + substitute_words(BENCHMARK_ITEM, [7, 15, 23])
    ),
    111: f"{' '.join(generate_words(111, 80))} password: 'correct-horse' end",
}


@pytest.fixture(scope="module")
def folder(spark, ranks, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb", None, text and len(text))
        for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    for name, table_rows in {
        "documents": [*rows, rows[0]],
        "benchmark": [(1, " ".join(BENCHMARK_ITEM))],
    }.items():
        spark.createDataFrame(table_rows, TABLE_SCHEMAS[name]).coalesce(
            1
        ).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, folder):
    conflicting_columns = {
        name: F.lit("kept")
        for name in ("row", "score", "spans", "is_ambiguous", "id", "doc")
    }
    docs, removed_ids = (
        read_table(spark, folder, "documents").withColumns(conflicting_columns),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        removed_ids[name], docs = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ], output_df
    assert [*removed_ids.values()] == [[101, 103], [0, 105, 107], [109], []]
    assert set(collect_sorted_rows(docs, *conflicting_columns)) == {
        ("kept",) * len(conflicting_columns)
    }
    assert docs.filter("n_chars <> length(text)").isEmpty()


def test_tokens_decode_to_cleaned_documents(spark, folder, ranks):
    decoded_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", decoded(spark, BytePairCodec(ranks))
    )
    expected = CLEAN_DOCS | {
        111: INJECTED_DOCS[111].replace("password: 'correct-horse", "[REDACTED]")
    }
    assert dict(decoded_df.collect()) == {
        doc_id: text.encode() for doc_id, text in expected.items()
    }


def test_language_filter_on_unlabelled_corpus_drops_only_documents_without_letters(
    spark, folder
):
    docs = read_table(spark, folder, "documents").withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert (
        corpus_pipeline.keep_clear_languages(spark, docs, folder).count()
        == docs.count() - 2
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert (
        stage(
            spark, read_table(spark, folder, "documents").filter("doc_id < 0"), folder
        ).collect()
        == []
    )
