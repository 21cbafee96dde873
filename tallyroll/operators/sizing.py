"""Size checks that decide when to broadcast, materialize or repartition a DataFrame."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyroll.files import get_input_bytes
from tallyroll.scratch import materialize

_BYTES_PER_VALUE = 8
_MAX_SMALL_INPUT_TASKS = 32


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative where broadcasting is turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks: the larger of shuffle partitions and default parallelism."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(setting) if setting.isdigit() else 0, spark.sparkContext.defaultParallelism
    )


def is_small(table: DataFrame) -> bool:
    """Return whether the total size of the input files of `table` is within the broadcast threshold.

    Input size is an upper bound for scans, filters and aggregates, but not for operations that multiply rows: see
    `has_few_rows`. A DataFrame that is not backed by files has no known size and is never considered small.
    """
    input_bytes = get_input_bytes(table)
    return input_bytes is not None and input_bytes <= get_broadcast_threshold(
        table.sparkSession
    )


def has_few_rows(table: DataFrame) -> bool:
    """Return whether `table` is small by both file size and row count, since exploded rows can compress very well."""
    row_bytes = _BYTES_PER_VALUE * len(table.columns)
    return is_small(table) and table.count() * row_bytes <= get_broadcast_threshold(
        table.sparkSession
    )


def materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` unless its input is small, so that its size is known and it is cheap to reread.

    Spark estimates the size of an aggregate from its input, and would otherwise shuffle an entire fact table to
    join it with a few thousand rows.
    """
    return df if is_small(df) else materialize(df)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input before CPU-heavy work. A large input already has many splits and is left unchanged."""
    if not is_small(df):
        return df
    return df.repartition(
        min(df.sparkSession.sparkContext.defaultParallelism, _MAX_SMALL_INPUT_TASKS),
        *keys
    )


def repartition_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance a large input into well-sized output partitions, colocating the rows of a key where they fit.

    A selective scan of a large table would otherwise write one small file per input split.
    """
    return df if is_small(df) else df.hint("rebalance", *keys)
