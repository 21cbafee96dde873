"""Deterministic deduplication: keep one row per key according to an explicit ordering.

These use aggregates instead of window functions to benefit from map-side partial aggregation: even a key
with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [
        column for column in df.columns if column not in {*key_cols, *order_cols}
    ]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*order_cols, *value_cols)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(column if column in key_cols else f"_row.{column}" for column in df.columns)
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols` with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_cols` with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.max)
