"""Filtering, deduplication and sampling helpers that avoid shuffling large text columns."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.tasks import temp_column_name
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.ranking import top_k
from tallyroll.scratch import materialize

# A hash table with this many rows of a few numeric columns takes about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
_SAMPLE_HASH_RANGE = 1 << 53
_BINS_PER_DOUBLING = 8


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `max_rows` rows. Assumes a few fixed-width columns."""
    return F.broadcast(df) if df.count() <= max_rows else df


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    how: str,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Run a `left_semi` or `left_anti` join against one column of fixed-width keys, broadcasting it if small."""
    (key_column,), join_key = keys_df.columns, temp_column_name()
    return df.join(
        broadcast_if_small(keys_df.toDF(join_key), broadcast_keys),
        F.col(key_column) == F.col(join_key),
        how,
    )


def deduplicate_by_id(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deduplicate on non-null ids, keeping the row whose text sorts last. Only duplicate rows are shuffled."""
    ids_df = df.select(F.col(id_column).alias("id")).filter("id IS NOT NULL")
    duplicate_ids_df = materialize(
        ids_df.groupBy("id")
        .count()
        .filter("count > 1")
        .select(F.col("id").alias(id_column))
    )
    if duplicate_ids_df.isEmpty():
        return df
    # Break ties on the row's JSON, which is orderable regardless of the other columns' types.
    max_row = F.max_by(F.struct("*"), F.struct(text_column, F.to_json(F.struct("*"))))
    deduplicated_df = (
        filter_by_keys(df, duplicate_ids_df, "left_semi")
        .groupBy(id_column)
        .agg(max_row.alias("row"))
    )
    return filter_by_keys(df, duplicate_ids_df, "left_anti").union(
        deduplicated_df.select("row.*")
    )


def collect_most_frequent(counts_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` rows with the highest `count`. The input should be cheap to scan twice.

    The cutoff comes from a histogram, since a sort with a limit would send `max_rows` rows from every task to one task.
    """
    count_bin = F.floor(_BINS_PER_DOUBLING * F.log2("count"))
    histogram = sorted(counts_df.groupBy(count_bin).count().collect(), reverse=True)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, accumulate(n for _, n in histogram))
        if total <= max_rows
    ]
    return counts_df.filter(count_bin.isin(top_bins)).toArrow().combine_chunks()


def bounded_sample(
    df: DataFrame, max_rows: int, hash_column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Sample up to `max_rows` rows, stratified equally by `group_columns`, but always at least one per group.

    Rows are selected by a hash of `hash_column`, so the sample is stable across partitionings and retries,
    and duplicates count once. Tasks emit only the rows whose hash is within their group's cutoff.
    """
    hashed_df = df.withColumns(
        {
            "_group": F.xxhash64(F.lit(0), *group_columns),
            "_lot": F.pmod(F.xxhash64(hash_column), _SAMPLE_HASH_RANGE),
        }
    )
    distinct_hashes_df = materialize(hashed_df.select("_group", "_lot").distinct())
    group_counts_df = materialize(distinct_hashes_df.groupBy("_group").count())
    quota = max(1, max_rows // max(1, group_counts_df.count()))
    # Prefilter to about twice each group's quota before ranking. This almost certainly retains its lowest hashes.
    candidates_df = lookup_join(distinct_hashes_df, group_counts_df, "_group").filter(
        f"_lot / {_SAMPLE_HASH_RANGE} * count <= {2 * quota + 50}"
    )
    cutoffs_df = (
        top_k(candidates_df, ["_lot"], quota, ["_group"])
        .groupBy("_group")
        .agg(F.max("_lot").alias("_cut_off"))
    )
    sampled_df = lookup_join(
        hashed_df, materialize(cutoffs_df), "_group", spread_by=["_lot"]
    ).filter("_lot <= _cut_off")
    return (
        sampled_df.groupBy("_group", "_lot")
        .agg(F.min(F.struct(*df.columns)).alias("_row"))
        .select("_row.*")
    )
