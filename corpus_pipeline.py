"""Pipeline that converts raw documents into training-ready token IDs.

Each stage consumes the full output of the previous one. Intermediate results are written as Parquet to the shared
directory set by `spark.checkpoint.dir` and read back by the next stage. All stages but the last preserve the schema.
To limit executor memory usage, the stages lower `spark.sql.execution.arrow.maxBytesPerBatch` unless it is already set.

    spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.byte_pairs import BytePairCodec, encode
from tallyroll.llm.decontamination import Benchmark
from tallyroll.llm.jaccard_join import JaccardJoin
from tallyroll.llm.language_id import fit_languages, identify_languages
from tallyroll.llm.queries import read_table
from tallyroll.llm.secret_scan import SecretScanner, find_secrets
from tallyroll.llm.tasks import use_small_batches
from tallyroll.llm.vocabularies import read_ranks
from tallyroll.scratch import create_scratch_folder, scratch_scope, write_new
from tallyroll.session import build_session


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Select `text` and pack the full row into a struct to avoid name collisions with operator output columns."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or an ambiguous language. Duplicate rows get the same result.

    The model is trained on documents with a `lang` label. If there are none, all documents with a letter are kept.
    """
    use_small_batches(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(_pack_row_with_text(docs), model)
        .filter("NOT is_ambiguous")
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest `doc_id` per group.

    Rows with no words or no ID are always kept.
    """
    use_small_batches(spark)
    return JaccardJoin().keep_one_per_group(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_from(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`. No rows are dropped, and rows without secrets are unchanged."""
    use_small_batches(spark)
    scanned = find_secrets(_pack_row_with_text(docs), SecretScanner(read_ranks()))
    length = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("redacted")).withField("n_chars", length)
    return scanned.select(row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with round-trip-verified `token_ids` and add `n_tokens`. Null text yields no tokens."""
    use_small_batches(spark)
    return encode(docs, BytePairCodec(read_ranks()), verify=True).drop("text")


STAGES = [
    ("language_id", keep_clear_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_overlaps),
    ("secret_scan", redact_secrets),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, deleting each stage's scratch tables once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = f"{create_scratch_folder(spark, name)}/documents"
        with scratch_scope():
            docs = write_new(stage(spark, docs, sf_dir), location)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and tokenize documents."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where to write the result; must not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
