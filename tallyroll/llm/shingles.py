"""Sparse incidence matrices of documents by word n-grams (shingles), and their block products."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyroll.llm.segments import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    run_sums,
    words,
)

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CELLS_AT_ONCE = 1 << 21
# If a column contributes to more than this fraction of the product, a dense multiply is cheaper than expanding pairs.
_DENSE_SHARE = 1 / 256


class IncidenceMatrix(NamedTuple):
    """CSR layout: row `i` has the sorted, distinct 64-bit shingle hashes `columns[bounds[i]:bounds[i + 1]]`."""

    columns: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def transposed(self) -> "_Postings":
        order = np.argsort(self.columns)
        height = len(self.bounds) - 1
        bounds = run_bounds(self.columns[order])
        rows = np.repeat(np.arange(height), self.sizes())[order]
        return _Postings(
            height, self.columns[order[bounds[:-1]]], bounds[:-1], np.diff(bounds), rows
        )


class _Postings(NamedTuple):
    """Inverted index of a block of `height` rows. Column `i` occurs in `rows[starts[i]:starts[i] + counts[i]]`."""

    height: int
    columns: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    def take(self, indices: np.ndarray) -> "_Postings":
        return self._replace(
            columns=self.columns[indices],
            starts=self.starts[indices],
            counts=self.counts[indices],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the column and row indices of the nonzero entries."""
        return (
            np.repeat(np.arange(len(self.counts)), self.counts),
            self.rows[concat_ranges(self.starts, self.counts)],
        )

    def densified(self) -> np.ndarray:
        matrix = np.zeros((len(self.counts), self.height), np.float32)
        matrix[self.entries()] = 1
        return matrix


def build_shingle_sets(texts: pa.Array, shingle_length: int) -> IncidenceMatrix:
    """Hash each text's n-grams of `shingle_length` words. A shorter text has one shingle, or none if it has no words."""
    segments = words(texts)
    distinct_words = segments.distinct.cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    word_counts = np.diff(segments.bounds)
    padded = np.insert(
        word_hashes[segments.codes], np.repeat(segments.bounds[1:], shingle_length), 0
    )
    hashes = np.zeros(len(padded) - shingle_length + 1, np.uint64)
    for offset in range(shingle_length):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_FACTOR
    hashes ^= hashes >> 32
    counts = np.maximum(word_counts - shingle_length + 1, np.minimum(word_counts, 1))
    hashes = hashes[
        concat_ranges(
            segments.bounds[:-1] + shingle_length * np.arange(len(texts)), counts
        )
    ]
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    return IncidenceMatrix(
        hashes[is_new[:-1]],
        lengths_to_bounds(run_sums(is_new[:-1].astype(np.int32), bounds)),
    )


def _slice_by_cost(costs: np.ndarray) -> Iterator[slice]:
    return (
        slice(*run)
        for run in pairwise(run_bounds(np.cumsum(costs) // _CELLS_AT_ONCE).tolist())
    )


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Count shared shingles per row pair as `left @ right.T`, accumulated over batches of common columns."""
    left_postings = left.transposed()
    right_postings = right.transposed()
    _, left_indices, right_indices = np.intersect1d(
        left_postings.columns,
        right_postings.columns,
        assume_unique=True,
        return_indices=True,
    )
    left_postings = left_postings.take(left_indices)
    right_postings = right_postings.take(right_indices)
    product = np.zeros((left_postings.height, right_postings.height), np.int64)
    pair_counts = left_postings.counts * right_postings.counts
    is_dense = pair_counts > _DENSE_SHARE * product.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense)
    for batch in _slice_by_cost(np.full(len(dense_columns), max(product.shape))):
        product += (
            left_postings.take(dense_columns[batch]).densified().T
            @ right_postings.take(dense_columns[batch]).densified()
        ).astype(int)
    for batch in _slice_by_cost(pair_counts[sparse_columns]):
        columns, left_rows = left_postings.take(sparse_columns[batch]).entries()
        left_entries, right_rows = right_postings.take(
            sparse_columns[batch][columns]
        ).entries()
        np.add.at(
            product.ravel(),
            left_rows[left_entries] * right_postings.height + right_rows,
            1,
        )
    return product
