"""Arithmetic on tall, skinny matrices, where per-row overhead dominates NumPy's general-purpose routines."""

from math import gcd

import numpy as np

from tallyroll.llm.segments import run_bounds

# BLAS multiplies matrices of up to this many short rows without first repacking them.
BLOCK_ROWS = 512


def row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis and return a 1-D array."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )


def scale_rows(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor, in place."""
    values *= factors.reshape(*values.shape[:-1], 1)
    return values


def _split_row_blocks(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, gcd(len(rows), BLOCK_ROWS), rows.shape[1])


def blocked_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `rows @ weights` in row blocks."""
    return (_split_row_blocks(rows) @ np.ascontiguousarray(weights)).reshape(
        len(rows), -1
    )


def outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in row blocks."""
    return (_split_row_blocks(left).mT @ _split_row_blocks(right)).sum(axis=0)


def add_rows(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Apply `table[indices] += updates` for unique indices, copying each row as one element. Overwrites `updates`."""
    updates += table.take(indices, axis=0)
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(indices, updates.view(row_dtype))


def group_indices_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort `keys`, the group bounds in that order, and each group's key.

    Keys are downcast first because NumPy uses radix sort for narrow integer types.
    """
    downcast_keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    bounds = run_bounds(downcast_keys.take(order))
    return order, bounds, keys.take(order.take(bounds[:-1]))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and the sum of each key's rows in `values`. Rows must have an even length."""
    order, bounds, unique_keys = group_indices_by_key(keys)
    # The reduction has overhead per group and column. Viewing the values as complex halves the column count.
    paired = (
        values.reshape(len(keys), -1)
        .take(order, axis=0)
        .view(np.result_type(values, np.complex64))
    )
    return unique_keys, np.add.reduceat(paired, bounds[:-1]).view(values.dtype)
