"""Approximate aggregations using fixed-size sketches, to avoid shuffling or sorting every expense."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.literals import array_literal
from tallyroll.functions.money import as_fraction
from tallyroll.reports.requests import Periods
from tallyroll.reports.scope import Scope

# 2^14 HyperLogLog registers: at most 16 KB per month, and a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error of about 0.02%, and is exact for up to this many rows.
_QUANTILE_SKETCH_SIZE = 16384
# Merge sketches in two stages, first per 256 input partitions, so no task receives one from every partition.
_MERGE_GROUP = "spark_partition_id() DIV 256 AS merge_group"


def build_monthly_member_sketches(scope: Scope) -> DataFrame:
    """Return each month's exact expense count and an HLL sketch of the names of members with expenses."""
    # Hash names first because the sketch ignores empty strings, which count as valid names here.
    sketch_expr = f"hll_sketch_agg(IF(name IS NULL, NULL, xxhash64(name)), {_REGISTER_BITS}) AS names"
    return (
        scope.spending("month")
        .groupBy("month")
        .agg(F.expr("sum(row_count) AS expense_count"), F.expr(sketch_expr))
    )


def estimate_members_per_request(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's expense count and approximate member count, using only the monthly sketches."""
    periods = Periods(requests, sketches)
    period_counts = (
        periods.rows()
        .groupBy("period")
        .agg(
            F.expr("sum(expense_count) AS expense_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(names)) AS approx_members"),
        )
    )
    return periods.to_requests(period_counts, "left").fillna(
        0, ["expense_count", "approx_members"]
    )


def estimate_amount_quantiles(
    scope: Scope, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles per category. Each is an observed amount and, unlike a mean, is robust to outliers."""
    valid_expenses = scope.known_expenses().filter(
        "category IS NOT NULL AND amount IS NOT NULL"
    )
    # Use integer cents so that even the largest amounts lose no precision.
    sketches = valid_expenses.selectExpr(
        "category", "CAST(amount * 100 AS BIGINT) AS cents", _MERGE_GROUP
    )
    sketches = sketches.groupBy("category", "merge_group").agg(
        F.expr("count(*) AS amount_count"),
        F.expr(f"kll_sketch_agg_bigint(cents, {_QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    merge_expr = f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE})"
    ranks = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = sketches.groupBy("category").agg(
        F.expr("sum(amount_count) AS amount_count"),
        F.expr(
            f"kll_sketch_get_quantile_bigint({merge_expr}, array({ranks})) AS cents"
        ),
    )
    return (
        quantiles.withColumn("percentile", array_literal(percentiles, "int"))
        .selectExpr("category", "amount_count", "inline(arrays_zip(percentile, cents))")
        .selectExpr(
            "category",
            "percentile",
            "amount_count",
            "CAST(cents * 0.01 AS DECIMAL(18,2)) AS amount",
        )
    )


def find_frequent_amounts(expenses: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find (category, amount) pairs in at least `min_share` of rows, such as fixed fees or suspiciously round sums.

    The frequent-items sketch drops the long tail before the shuffle. It never undercounts, and overcounts by
    at most 0.3 * `min_share` of all rows. The result therefore includes every frequent pair and excludes any
    pair that occurs in fewer than 0.7 * `min_share` of the rows.
    """
    max_items_tracked = math.ceil(10 / min_share)
    valid_expenses = expenses.filter("category IS NOT NULL AND amount IS NOT NULL")
    sketches = valid_expenses.selectExpr(
        "concat(string(amount), ' ', category) AS pair", _MERGE_GROUP
    ).groupBy("merge_group")
    sketches = sketches.agg(
        F.expr("count(*) AS size"),
        F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
    )
    # Group by a constant so that empty input, which has no sketch to query, produces no rows.
    merged_sketch = sketches.groupBy(F.lit(True)).agg(
        F.expr("sum(size) AS size"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    share = as_fraction(min_share)
    return (
        merged_sketch.selectExpr(
            "size", f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))"
        )
        .filter(f"count * {share.denominator} >= size * {share.numerator}")
        .selectExpr("split(item, ' ', 2) AS pair", "count AS approx_count")
        .selectExpr(
            "pair[1] AS category",
            "CAST(pair[0] AS DECIMAL(18,2)) AS amount",
            "approx_count",
        )
    )
