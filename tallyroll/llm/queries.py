"""Queries that run each corpus operator on a directory of `documents`, `benchmark`, `pages` and `embeddings`."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm import byte_pairs, personal_data, secret_scan
from tallyroll.llm.decontamination import Benchmark
from tallyroll.llm.html_extraction import extract_main_text, fit_content_model
from tallyroll.llm.jaccard_join import JaccardJoin
from tallyroll.llm.language_id import fit_languages, identify_languages
from tallyroll.llm.lm_scoring import score_documents
from tallyroll.llm.tasks import make_chunked_udf, use_small_batches
from tallyroll.llm.token_counts import UnigramCounter, count_tokens
from tallyroll.llm.vector_search import VectorIndex
from tallyroll.llm.vocabularies import (
    MULTILINGUAL_BPE_VOCAB_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_tokenizer_file,
    read_ranks,
)

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _summarise_spans(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each document's plain span counts by kind, a SHA-256 of its plain spans, and all spans as a string."""
    spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    count_exprs = (
        f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    return scanned.withColumn(
        "plain", F.expr("filter(spans, span -> span.is_plain)")
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({spans_sql('plain')}, 256) AS base_sha256",
        f"{spans_sql('spans')} AS spans",
    )


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(np.asarray(ids.values).astype("<u4")).hexdigest()
            for ids in id_lists
        ],
        pa.string(),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus with one of seven folds held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, read_ranks(MULTILINGUAL_BPE_VOCAB_FILE), _in_fold(2, 7)
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the overlap size and the matching item ids."""
    marked = Benchmark(read_table(spark, data_dir, "benchmark")).mark(
        read_table(spark, data_dir, "documents")
    )
    return marked.select(
        "doc_id", "is_contaminated", "overlap_words", "first_word", "item_ids"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        UnigramCounter(read_tokenizer_file(SENTENCEPIECE_MODEL_FILE)),
    )
    return token_counts.select("doc_id", "n_tokens")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credential spans in each document."""
    docs = read_table(spark, data_dir, "documents")
    scanner = secret_scan.SecretScanner(read_ranks())
    return _summarise_spans(
        secret_scan.find_secrets(docs, scanner), secret_scan.PLAIN_KINDS
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    use_small_batches(spark)
    codec = byte_pairs.BytePairCodec(read_ranks())
    return byte_pairs.encode(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        "n_tokens",
        make_chunked_udf(_hash_token_ids, "string", shares_worker=True)(
            "token_ids"
        ).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(spark, codec), 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_content_model(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plain and obfuscated PII spans in each document."""
    docs = read_table(spark, data_dir, "documents")
    return _summarise_spans(personal_data.find_personal_data(docs), personal_data.KINDS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "is_ambiguous"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0")
    )
    return neighbours.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    use_small_batches(spark)
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))
