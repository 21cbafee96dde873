"""Row numbering and ranking that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.operators.sizing import (
    is_small,
    get_shuffle_parallelism,
    materialize_for_stats,
)
from tallyroll.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in its lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33
# Up to this size, sorting a group in one task is faster than range-partitioning it.
_SMALL_GROUP = 100_000


def _row_number(order_by: Order, within: Sequence[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def top_k(
    rows: DataFrame, order_by: Order, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group with their `position`. Each task applies the limit before the shuffle."""
    return rows.withColumn("position", _row_number(order_by, within)).filter(
        f"position <= {int(k)}"
    )


def number_by_ranges(
    rows: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `position` within each group, distributing large groups across all tasks.

    A single range-partitioned sort splits a large group into slices and numbers the rows in each. Cumulative
    slice sizes then give each slice its offset. End `order_by` with a unique column so that a large number
    of tied rows can still be split across partitions.
    """
    # Range boundaries are sampled and may change on recomputation, so materialize before reading the rows twice.
    numbered = materialize(
        rows.orderBy(*within, *order_by).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    numbered = numbered.withColumn(
        "_slice", F.struct(*within, F.shiftright("_serial", _ROW_BITS).alias("_range"))
    )
    slices = numbered.groupBy("_slice").agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_size")
    )
    cumulative_window = Window.partitionBy(
        *(f"_slice.{key}" for key in within)
    ).orderBy("_first")
    offsets = slices.select(
        "_slice",
        (F.sum("_size").over(cumulative_window) - F.expr("_size + _first")).alias(
            "_offset"
        ),
    )
    position = F.expr("_offset + _serial + 1").alias("position")
    return numbered.join(materialize_for_stats(offsets), "_slice").select(
        *rows.columns, position
    )


def number_rows(
    rows: DataFrame,
    order_by: Order,
    within: Sequence[str] = (),
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based `position` within each group, for groups of any size.

    Group sizes are computed first, from `row_counts` (an aggregate of `rows` with a `row_count`) if given. If
    every group is small or within half a task's share of the rows, a window numbers them in a single shuffle.
    """
    counts = (
        rows.withColumn("row_count", F.lit(1)) if row_counts is None else row_counts
    )
    group_sizes = counts.groupBy(*within).agg(F.expr("sum(row_count) AS count"))
    max_group_size, total_rows = group_sizes.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    if max_group_size > max(
        _SMALL_GROUP, total_rows / (2 * get_shuffle_parallelism(rows.sparkSession))
    ):
        return number_by_ranges(rows, order_by, within)
    return rows.withColumn("position", _row_number(order_by, within).cast("bigint"))


def rank_groups(
    aggregate: DataFrame, order_by: Order, within: Sequence[str] = (), kind: str = "int"
) -> DataFrame:
    """Add `position`, cast to the type `kind`, to the rows of an aggregate such as totals per party.

    A small aggregate uses a plain window; a larger one is passed to `number_rows`.
    """
    aggregate = materialize_for_stats(aggregate)
    if is_small(aggregate):
        return aggregate.withColumn(
            "position", _row_number(order_by, within).cast(kind)
        )
    return number_rows(aggregate, order_by, within).withColumn(
        "position", F.col("position").cast(kind)
    )
