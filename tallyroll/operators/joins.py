"""Joins that handle skewed keys.

A table whose files are within the broadcast threshold is broadcast. Otherwise, hot keys are detected and
salted so that no task receives all the rows of one key. The strategy is chosen explicitly because Spark may
replace a broadcast with an unsalted shuffle at runtime.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.sizing import is_small, get_shuffle_parallelism
from tallyroll.scratch import materialize

Keys = str | Sequence[str]

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# Use more salt buckets than tasks, because several buckets can hash to the same task.
_SALT_BUCKETS_PER_TASK = 4


class _Salt:
    """An extra join key that splits one side's hot keys into buckets, with the other side replicated per bucket."""

    def __init__(
        self, name: str, df: DataFrame, keys: Sequence[str], weight: str = "1"
    ):
        """Detect the hot keys in `df`. If `df` is pre-aggregated, `weight` names its row count column."""
        self.name = name
        self._keys = keys
        num_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
        counts = df.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
            F.expr(f"sum({weight}) AS count")
        )
        buckets_per_key = F.ceil(
            F.try_divide(
                F.col("count").cast("double") * num_buckets,
                counts.agg(F.sum("count")).scalar(),
            )
        )
        # Safe to broadcast at any input size: fewer than `num_buckets` keys can need more than one bucket.
        hot_keys = counts.select("_key_hash", buckets_per_key.alias("_pieces")).filter(
            "_pieces > 1"
        )
        self._hot_keys = F.broadcast(materialize(hot_keys))

    def _add(self, df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.withColumn("_key_hash", F.xxhash64(*self._keys)).join(
            self._hot_keys, "_key_hash", "left"
        )
        return joined.withColumn(self.name, F.expr(salt_expr)).drop(
            "_key_hash", "_pieces"
        )

    def split(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a deterministic salt hashed from `spread_by`, so a retried task sends each row to the same partition."""
        return self._add(
            df, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_pieces, 1))"
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        return self._add(df, "explode(sequence(0L, coalesce(_pieces, 1) - 1))")


def _align_key_types(
    left: DataFrame, right: DataFrame, on: Keys
) -> tuple[DataFrame, list[str]]:
    """Cast the join keys of `right` to their types in `left` so they hash equally. Return it and the key names."""
    keys = [on] if isinstance(on, str) else list(on)
    return (
        right.withColumns(
            {key: F.col(key).cast(left.schema[key].dataType) for key in keys}
        ),
        keys,
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "inner",
    spread_by: Sequence[str] = (),
    can_broadcast: Callable[[DataFrame], bool] = is_small,
) -> DataFrame:
    """Equi-join `df`, which may have hot keys, to a `lookup` table with only a few rows per key.

    `spread_by` names the columns of `df` hashed into the salt (default: all); they should distinguish rows that
    share a key. `can_broadcast` decides whether `lookup` is broadcast.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if can_broadcast(lookup):
        return df.join(
            F.broadcast(lookup), on if isinstance(on, str) else list(on), how
        )
    lookup, keys = _align_key_types(df, lookup, on)
    salt = _Salt("_salt", df, keys)
    salted = salt.split(df, spread_by or df.columns)
    return salted.join(salt.repeat(lookup).hint("merge"), [*keys, salt.name], how).drop(
        salt.name
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread_by: Sequence[str] = (),
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join two DataFrames, either or both of which may have hot keys.

    Pass `row_counts`, an aggregate of `left` with the key and a `row_count`, to avoid scanning `left` for hot keys.
    """
    if is_small(right):
        return left.join(F.broadcast(right), on)
    right, keys = _align_key_types(left, right, on)
    left_salt = (
        _Salt("_own_salt", left, keys)
        if row_counts is None
        else _Salt("_own_salt", row_counts, keys, "row_count")
    )
    right_salt = _Salt("_their_salt", right, keys)
    salted_left = right_salt.repeat(left_salt.split(left, spread_by or left.columns))
    salted_right = left_salt.repeat(right_salt.split(right, right.columns))
    return salted_left.join(salted_right, [on, left_salt.name, right_salt.name]).drop(
        left_salt.name, right_salt.name
    )
