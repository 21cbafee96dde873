"""Determine where pagination stops, for all listings at once.

A listing is the set of pages that one run fetched for one chamber or member. It is read from page 1 up to the
first missing or invalid page; anything after that may be incomplete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.sizing import materialize_for_stats

LISTING_KEY = ("run_id", "source_id")
OK = "ok"

_PAGES_PER_BLOCK = 16


def find_stop_pages(pages: DataFrame) -> DataFrame:
    """Return each listing's `stop_page` and its `stop_state`, which is null if that page is missing.

    Page 1 is always expected, as is the page after each valid one. The stop page is the lowest page that is
    expected but missing, or present but invalid. It takes two aggregations, which scale to any listing length.
    """
    actual_and_expected_expr = f"""stack(3,
        CAST(page AS BIGINT), page_state,
        IF(page_state = '{OK}', page + 1L, NULL), NULL,
        1L, NULL) AS (page, page_state)"""
    page_states = (
        pages.selectExpr(*LISTING_KEY, actual_and_expected_expr)
        .filter("page >= 1")
        .groupBy(*LISTING_KEY, "page")
        .agg(F.max("page_state").alias("page_state"))
    )
    return (
        page_states.filter(f"page_state IS DISTINCT FROM '{OK}'")
        .groupBy(*LISTING_KEY)
        .agg(
            F.expr("CAST(min(page) AS INT) AS stop_page"),
            F.expr("min_by(page_state, page) AS stop_state"),
        )
    )


def with_stop_page(df: DataFrame, stop_pages: DataFrame) -> DataFrame:
    """Add `stop_page` to the rows from page 1 through the stop page. It is null for all other pages.

    The join key includes a page block, so a very long listing is distributed across many tasks.
    """
    blocks = materialize_for_stats(
        stop_pages.select(*LISTING_KEY, "stop_page")
    ).withColumn(
        "_block", F.expr(f"explode(sequence(0L, stop_page DIV {_PAGES_PER_BLOCK}))")
    )
    df = df.withColumn("_block", F.expr(f"page DIV {_PAGES_PER_BLOCK}"))
    joined = df.join(blocks, [*LISTING_KEY, "_block"], "left")
    return joined.withColumn(
        "stop_page", F.expr("IF(page BETWEEN 1 AND stop_page, stop_page, NULL)")
    ).drop("_block")
