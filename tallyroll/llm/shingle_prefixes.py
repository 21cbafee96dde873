"""Prefix filtering to determine which blocks of the incidence matrix need to be multiplied.

Shingles are ordered globally, rarest first. A document with `n` shingles shares at least `threshold * n` with any
similar document, so the two must have a common shingle in their prefixes: the first `n - ceil(threshold * n) + 1`
shingles of each. A document whose prefix contains only shingles unique to it has no similar documents.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyroll.llm.rows import collect_most_frequent
from tallyroll.llm.segments import (
    to_binary_array,
    from_binary_array,
    concat_ranges,
    run_bounds,
    run_sums,
)
from tallyroll.llm.shingles import build_shingle_sets
from tallyroll.llm.tasks import BroadcastModel, iter_chunks
from tallyroll.operators.sizing import get_shuffle_parallelism
from tallyroll.scratch import materialize

_ENTRIES_PER_BUCKET = 1_500_000
# A non-hot shingle occurs in fewer than one in several hundred documents, or is rarer than `_HOT_SHINGLES` others.
_HOT_SHINGLES, _HOT_IN_CHUNK = 65_536, 4

# Entries are shuffled as packed arrays, one row per chunk and bucket. Within a bucket, a shingle's key (`name`) is a
# 31-bit hash. Colliding shingles act as one more frequent shingle, which can add candidates but never drop any.
_ENTRY_DTYPES = {"id": np.int64, "size": np.int32, "name": np.int32}
_COUNTED_ENTRY_DTYPES = {**_ENTRY_DTYPES, "origin": np.int32, "frequency": np.int32}
_INT32_MAX = np.iinfo(np.int32).max


def _packed_schema(dtypes: dict) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])


def _pack(
    hashes: np.ndarray, num_buckets: int, dtypes: dict, *arrays: np.ndarray
) -> pa.RecordBatch:
    """Bucket entries by the upper 32 bits of `hashes` and pack their fields into one row per non-empty bucket."""
    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    packed = {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32)}
    for (name, dtype), values in zip(dtypes.items(), arrays):
        packed[name] = to_binary_array(
            values.astype(dtype, copy=False)[order], bounds
        ).cast(pa.binary())
    return pa.record_batch(packed)


def _unpack(table: pa.Table, dtypes: dict) -> list[np.ndarray]:
    return [
        from_binary_array(table[name].combine_chunks(), dtype)[0]
        for name, dtype in dtypes.items()
    ]


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _find_hot_shingles(docs_df: DataFrame, shingle_length: int) -> pa.Array:
    """Return the shingles that occur in many documents of at least one chunk, most frequent first."""

    def count_hot_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            shingles = np.sort(
                build_shingle_sets(chunk["text"], shingle_length).columns
            )
            bounds = run_bounds(shingles)
            hot_runs = np.flatnonzero(np.diff(bounds) >= _HOT_IN_CHUNK)
            yield pa.record_batch(
                {
                    "shingle": shingles[bounds[hot_runs]].view(np.int64),
                    "count": np.diff(bounds)[hot_runs],
                }
            )

    counts_df = (
        docs_df.select("text")
        .mapInArrow(count_hot_shingles, "shingle long, count long")
        .groupBy("shingle")
        .sum("count")
    )
    top_shingles = collect_most_frequent(
        materialize(counts_df.toDF("shingle", "count")), _HOT_SHINGLES
    )
    return top_shingles.sort_by([("count", "descending"), ("shingle", "ascending")])[
        "shingle"
    ].combine_chunks()


def _partition_by_shingle(
    chunk: pa.RecordBatch, shingle_length: int, hot_shingles: pa.Array, num_buckets: int
) -> pa.RecordBatch:
    """Bucket entries by shingle. Hot shingles need no count, so key them by negative rank and salt by document id."""
    matrix = build_shingle_sets(chunk["text"], shingle_length)
    ids, sizes = (
        np.repeat(values, matrix.sizes())
        for values in (chunk["id"].to_numpy(), matrix.sizes())
    )
    ranks = (
        pc.index_in(matrix.columns.view(np.int64), hot_shingles)
        .fill_null(-1)
        .to_numpy()
    )
    keys = (matrix.columns & _INT32_MAX).astype(np.int32)
    hashes = matrix.columns
    hot_indices = np.flatnonzero(ranks >= 0)
    keys[hot_indices], hashes[hot_indices] = -1 - ranks[hot_indices], _hash_ids(
        ids[hot_indices]
    )
    return _pack(hashes, num_buckets, _ENTRY_DTYPES, ids, sizes, keys)


def _partition_by_document(bucket: pa.Table, num_buckets: int) -> pa.Table:
    """Count one bucket's shingles, then rebucket the entries of shared or hot shingles by document id."""
    ids, sizes, keys = _unpack(bucket, _ENTRY_DTYPES)
    # Sorting keys packed with their indices is several times faster than an argsort.
    sorted_entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    bounds = run_bounds(sorted_entries >> 32)
    shared_runs = np.flatnonzero(
        (np.diff(bounds) > 1) | (sorted_entries[bounds[:-1]] < 0)
    )
    counts, frequencies = bounds[shared_runs + 1] - bounds[shared_runs], np.zeros(
        len(keys), np.int32
    )
    frequencies[
        sorted_entries[concat_ranges(bounds[shared_runs], counts)] & _INT32_MAX
    ] = np.repeat(counts, counts)
    ids, sizes, keys, frequencies = (
        values[frequencies > 0] for values in (ids, sizes, keys, frequencies)
    )
    frequencies[keys < 0] = _INT32_MAX + keys[keys < 0]
    source_buckets = np.where(keys < 0, 0, bucket["bucket"][0].as_py())
    return pa.table(
        _pack(
            _hash_ids(ids),
            num_buckets,
            _COUNTED_ENTRY_DTYPES,
            ids,
            sizes,
            keys,
            source_buckets,
            frequencies,
        )
    )


def _extract_prefixes(bucket: pa.Table, threshold: Fraction) -> pa.Table:
    ids, sizes, keys, source_buckets, frequencies = _unpack(
        bucket, _COUNTED_ENTRY_DTYPES
    )
    shingles = keys.astype(np.int64) << 32 | source_buckets
    order = np.lexsort([shingles, frequencies, ids])
    bounds = run_bounds(ids[order])
    sizes = sizes[order[bounds[:-1]]].astype(np.int64)
    unshared_counts = sizes - np.diff(bounds)
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.maximum(max_unmatched + 1 - unshared_counts, 0)
    doc_stats = {
        "size": sizes,
        "own": unshared_counts,
        "rarity": (unshared_counts + run_sums(1 / frequencies[order], bounds)) / sizes,
    }
    prefix_indices = order[concat_ranges(bounds[:-1], prefix_lengths)]
    entries = {"id": ids[prefix_indices], "shingle": shingles[prefix_indices]}
    return pa.table(
        entries
        | {name: values.repeat(prefix_lengths) for name, values in doc_stats.items()}
    )


def find_shared_prefixes(
    docs_df: DataFrame, num_entries: int, shingle_length: int, threshold: Fraction
) -> DataFrame:
    """Return each potentially shared prefix `shingle`, given `id` and `text` rows with `num_entries` total shingles.

    Each row also has the document's `id`, its shingle count (`size`), the number of shingles unique to it (`own`)
    and the mean inverse frequency of its shingles (`rarity`).
    """
    hot_shingles = BroadcastModel(
        docs_df.sparkSession, _find_hot_shingles(docs_df, shingle_length)
    )
    num_buckets = max(
        get_shuffle_parallelism(docs_df.sparkSession),
        -(-num_entries // _ENTRIES_PER_BUCKET),
    )

    def partition_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_by_shingle(
                chunk, shingle_length, hot_shingles.value, num_buckets
            )
            for chunk in iter_chunks(batches, "text")
        )

    def apply_per_bucket(
        packed_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            packed_df.repartitionById(num_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    bucketed_df = docs_df.mapInArrow(partition_chunks, _packed_schema(_ENTRY_DTYPES))
    counted_df = apply_per_bucket(
        bucketed_df,
        lambda bucket: _partition_by_document(bucket, num_buckets),
        _packed_schema(_COUNTED_ENTRY_DTYPES),
    )
    schema = "id long, shingle long, size long, own long, rarity double"
    return materialize(
        apply_per_bucket(
            counted_df, lambda bucket: _extract_prefixes(bucket, threshold), schema
        )
    )
