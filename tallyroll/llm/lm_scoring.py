"""Document scoring with a causal self-attention model trained on the input corpus.

Training runs for one epoch over all training tokens and is data-parallel: in each of a few passes, every task
starts from the same weights and trains on its own partition, and Spark averages the updates. Documents are also
scored with a word-level unigram baseline built from exact counts.
"""

from collections.abc import Iterator, Sequence
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.attention import AttentionModel, ModelConfig
from tallyroll.llm.rows import collect_most_frequent
from tallyroll.llm.segments import (
    Segments,
    to_binary_array,
    flatten_bytes,
    from_binary_array,
    words,
)
from tallyroll.llm.tasks import (
    CHUNK_BYTES,
    BroadcastModel,
    make_chunked_udf,
    iter_chunks,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)
from tallyroll.llm.vocabularies import Ranks
from tallyroll.scratch import materialize

# Split long words to limit the quadratic cost of BPE merging.
_WORD_PIECES = " ?[^ ]{1,64}"
_TOKEN_DTYPE = np.uint16
# Larger chunks contain more repeated words, and each distinct word is counted and encoded only once per chunk.
_WORD_CHUNK_BYTES = 4 * CHUNK_BYTES
_MAX_COMMON_WORD_LENGTH = 32


class SubwordTokenizer:
    """Encodes space-prefixed words with a BPE vocabulary, adding one extra id for the end-of-text token."""

    def __init__(self, ranks: Ranks):
        self.end = max(ranks.values()) + 1
        if self.end > np.iinfo(_TOKEN_DTYPE).max:
            raise ValueError(
                f"The vocabulary may have {np.iinfo(_TOKEN_DTYPE).max} ids at most."
            )
        # With no special tokens, tiktoken would check for one at every byte. Newline is safe: no word contains it.
        special_tokens = {"\n": self.end}
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_WORD_PIECES,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._begins_word = np.zeros(self.end, bool)
        self._begins_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def of_words(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(distinct_words)
        joined_text = np.insert(data, bounds[:-1], ord(" ")).tobytes().decode()
        tokens = (
            self._encoding.encode_to_numpy(joined_text, disallowed_special=())
            if joined_text
            else np.zeros(0, int)
        )
        return tokens.astype(_TOKEN_DTYPE), np.append(
            np.flatnonzero(self._begins_word[tokens]), len(tokens)
        )

    def of_texts(self, texts: Segments) -> pa.Array:
        tokens, bounds = from_binary_array(
            texts.joined(to_binary_array(*self.of_words(texts.distinct))), _TOKEN_DTYPE
        )
        return to_binary_array(
            np.insert(tokens, bounds[1:], self.end), bounds + np.arange(len(bounds))
        )


def _count_words(train_docs: DataFrame) -> DataFrame:
    """Return the `count` of each `word`. End-of-text tokens are counted under the empty string."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _WORD_CHUNK_BYTES):
            segments = words(chunk["text"])
            yield pa.record_batch(
                {"word": segments.distinct, "count": np.bincount(segments.codes)}
            )
            yield pa.record_batch(
                {"word": pa.array([""], segments.distinct.type), "count": [len(chunk)]}
            )

    partial_counts = train_docs.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _count_subwords(
    word_counts: DataFrame, tokenizer: BroadcastModel[SubwordTokenizer]
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tokenizer.value.end + 1, np.int64)
        for batch in batches:
            word_rows = batch.filter(pc.not_equal(batch["word"], ""))
            tokens, bounds = tokenizer.value.of_words(word_rows["word"])
            np.add.at(
                counts,
                tokens,
                np.repeat(word_rows["count"].to_numpy(), np.diff(bounds)),
            )
            counts[-1] += (
                batch["count"].to_numpy().sum() - word_rows["count"].to_numpy().sum()
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        word_counts.mapInArrow(count_partition, "token long, count long")
        .groupBy("token")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), tokenizer.value.end + 1
    )


def _encoded(
    docs: DataFrame,
    word_counts: DataFrame,
    tokenizer: BroadcastModel[SubwordTokenizer],
    common_words: int,
) -> DataFrame:
    """Return each text's `tokens`, the baseline statistics of its common words, and the `rare_words` to join later."""
    short_word_counts = word_counts.filter(
        f"octet_length(word) <= {_MAX_COMMON_WORD_LENGTH}"
    )
    common_counts = BroadcastModel(
        docs.sparkSession, collect_most_frequent(short_word_counts, common_words)
    )

    def encode(texts: pa.Array) -> pa.Array:
        segments = words(texts)
        lookup_indices = pc.index_in(segments.distinct, common_counts.value["word"])
        counts = (
            common_counts.value["count"].take(lookup_indices).fill_null(0).to_numpy()
        )
        rare_indices = np.flatnonzero((counts == 0).take(segments.codes))
        rare_bounds = np.searchsorted(rare_indices, segments.bounds)
        return make_struct_array(
            tokens=tokenizer.value.of_texts(segments).cast(pa.binary()),
            n_tokens=np.diff(segments.bounds) + 1,
            n_common=np.diff(segments.bounds - rare_bounds),
            common_weight=segments.totals(np.log10(counts + 1.0)),
            rare_words=pa.ListArray.from_arrays(
                rare_bounds, segments.distinct.take(segments.codes[rare_indices])
            ),
        )

    schema = "tokens binary, n_tokens long, n_common long, common_weight double, rare_words array<string>"
    return with_struct_fields(
        docs, make_chunked_udf(encode, schema, _WORD_CHUNK_BYTES)("text")
    ).drop("text")


def _train_pass(
    model: AttentionModel, encoded_docs: DataFrame, learning_rate: float
) -> None:
    """Update the model with the token-weighted mean of the per-task deltas. Only the aggregate is collected."""
    broadcast_model = BroadcastModel(encoded_docs.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        initial_state = broadcast_model.value.state.copy()
        initial_token_count = broadcast_model.value.tokens_learned
        for chunk in iter_chunks(batches, "tokens"):
            local_model.train(
                *from_binary_array(chunk["tokens"], _TOKEN_DTYPE), learning_rate
            )
        # The extra trailing element sums to the total token count across tasks.
        delta = np.append(local_model.state - initial_state, 1.0) * (
            local_model.tokens_learned - initial_token_count
        )
        yield pa.record_batch(
            {"index": np.flatnonzero(delta), "change": delta[delta != 0]}
        )

    deltas = encoded_docs.select("tokens").mapInArrow(
        train_partition, "index long, change double"
    )
    totals = deltas.groupBy("index").sum("change").toArrow()
    total_delta = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(model.state) + 1
    )
    model.state += total_delta[:-1] / max(total_delta[-1], 1)
    model.tokens_learned += int(total_delta[-1])


def score_documents(
    docs: DataFrame,
    ranks: Ranks,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    config: ModelConfig = ModelConfig(),
    pass_boundaries: Sequence[float] = (1 / 16, 1 / 4),
    learning_rate: float = 0.2,
    common_words: int = 500_000,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score the full text of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and an end-of-text token is appended. A null or empty
    text consists of that token only. Each input row produces one output row, including duplicates and rows with
    a null id. The id is the only input column retained, and the other output columns are:

    - `held_out`: whether the row was excluded from training.
    - `score`: the model's log10 probability of the text's `n_subwords` token ids.
    - `n_tokens`: the number of words plus the end-of-text token, of which `n_known` were seen in training.
    - `train_tokens`: the total of `n_tokens` over all training texts.
    - `base_score`: the log10 probability under a unigram model with add-one smoothing. With no training rows,
      this is 0 and the attention model predicts a uniform distribution.

    Weights are averaged after each cumulative fraction of the documents in `pass_boundaries`, and at the end.
    Counts for up to `common_words` of the most frequent words are broadcast and the rest are joined, so no counts
    are dropped.
    """
    tokenizer = BroadcastModel(docs.sparkSession, SubwordTokenizer(ranks))
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    docs = docs.select(
        F.col(id_column).alias("id"),
        is_held_out,
        sanitize_text(text_column).alias("text"),
    )
    word_counts = _count_words(docs.filter("NOT held_out"))
    totals = word_counts.selectExpr(
        "sum(count)", "count(*)", "sum(count) FILTER (WHERE word = '')"
    ).first()
    train_tokens, vocab_size, end_token_count = (total or 0 for total in totals)

    hash_fraction = F.pmod(F.xxhash64("id", "text"), 1 << 20) / (1 << 20)
    assigned_pass = F.when(F.col("held_out"), -1).otherwise(
        sum(
            ((hash_fraction >= boundary).cast("int") for boundary in pass_boundaries),
            F.lit(0),
        )
    )
    encoded_docs = _encoded(
        docs.withColumn("pass", assigned_pass), word_counts, tokenizer, common_words
    )
    encoded_docs = materialize(
        encoded_docs.withColumn("row", F.monotonically_increasing_id()),
        partition_by=["pass"],
    )
    model = AttentionModel(_count_subwords(word_counts, tokenizer), config)
    for pass_index in range(len(pass_boundaries) + 1):
        _train_pass(model, encoded_docs.filter(f"pass = {pass_index}"), learning_rate)

    broadcast_model = BroadcastModel(docs.sparkSession, model)
    log_probability_udf = make_chunked_udf(
        lambda tokens: pa.array(
            broadcast_model.value.log_probabilities(
                *from_binary_array(tokens, _TOKEN_DTYPE)
            )
        ),
        "double",
    )
    # Join skew is limited: only very long words can be more frequent than the broadcast ones, and adaptive query
    # execution splits their partitions.
    rare_df = encoded_docs.select("row", F.explode("rare_words").alias("word")).join(
        word_counts, "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        F.expr("count(*) AS n_rare"), F.expr("sum(log10(count + 1)) AS rare_weight")
    )
    scored_docs = encoded_docs.withColumns(
        {
            "score": log_probability_udf("tokens") / log(10),
            "n_subwords": F.expr(f"length(tokens) DIV {_TOKEN_DTYPE().itemsize}"),
        }
    )
    log_count_sum = F.expr("common_weight + coalesce(rare_weight, 0)") + log10(
        end_token_count + 1
    )
    return scored_docs.join(rare_df, "row", "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        F.expr(
            f"n_common + coalesce(n_rare, 0) + {min(end_token_count, 1)} AS n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum - F.col("n_tokens") * log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
        "n_subwords",
    )
