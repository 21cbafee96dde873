"""Split a chunk of texts into dictionary-encoded segments so that each distinct word is processed only once."""

from collections.abc import Callable
from typing import NamedTuple
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MEMO_BYTES = 64 << 20
_ENTRY_BYTES = 120


class Segments(NamedTuple):
    """Dictionary-encoded texts. Text `i` consists of the `distinct` values at `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's segments, given one value per distinct segment."""
        return run_sums(values[self.codes], self.bounds)

    def joined(self, values: pa.Array) -> pa.Array:
        """Concatenate over each text's segments, given one `large_binary` value per distinct segment."""
        data, offsets = flatten_bytes(values.take(self.codes))
        return to_binary_array(data, offsets[self.bounds])


class BoundedCache(dict):
    """Memoizes a bound method, clearing all entries whenever they exceed a fixed memory budget.

    The method's instance is weakly referenced, so both it and the cache are freed as soon as their task ends.
    """

    def __init__(self, method: Callable, weigh: Callable[..., int] = len):
        super().__init__()
        self._method = WeakMethod(method)
        self._weigh = weigh
        self._bytes = 0

    def __reduce__(self):
        return BoundedCache, (self._method(), self._weigh)

    def __missing__(self, key):
        if self._bytes > _MEMO_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += _ENTRY_BYTES + self._weigh(key)
        value = self[key] = self._method()(key)
        return value


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_bound = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_bound[1:-1])
    return np.flatnonzero(is_bound)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive bounds. Empty runs sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as a flat byte array, along with its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each run of `data` into one `large_binary` value."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(
    values: pa.Array, kind: type[np.number]
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of dtype `kind` and its run bounds. Inverse of `to_binary_array`."""
    data, bounds = flatten_bytes(values)
    return (
        np.require(data.view(kind), requirements="A"),
        bounds // np.dtype(kind).itemsize,
    )


def split_segments(
    data: np.ndarray, bounds: np.ndarray, is_start: np.ndarray
) -> Segments:
    """Split the output of `flatten_bytes` before each byte flagged in `is_start`. No bytes are dropped."""
    is_bound = np.append(is_start, True)
    is_bound[bounds] = True
    segment_bounds = np.flatnonzero(is_bound)
    encoded = to_binary_array(data, segment_bounds).dictionary_encode()
    return Segments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(segment_bounds, bounds),
    )


def words(texts: pa.Array) -> Segments:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    return Segments(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_bounds(lengths)
    )
