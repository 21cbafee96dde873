"""Completeness checks for collector runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.paging import LISTING_KEY, find_stop_pages, with_stop_page
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.sources.pages import EXPENSES, ROSTER, classify_pages, read_pages


def count_roster_members(roster_pages: DataFrame) -> DataFrame:
    """Count pages read, member records and distinct members per run and chamber."""
    records = read_pages(roster_pages, ROSTER).entries
    entries = records.selectExpr(
        *LISTING_KEY, "pos", "IF(reason IS NULL, member_id, NULL) AS member_id"
    )
    requested = roster_pages.selectExpr("run_id", f"{ROSTER.owner} AS source_id")
    counts = entries.unionByName(requested, allowMissingColumns=True).groupBy(
        *LISTING_KEY
    )
    counts = counts.agg(
        F.expr("count_if(pos = 0) AS page_count"),
        F.expr("count(member_id) AS member_count"),
        F.expr("count(DISTINCT member_id) AS distinct_members"),
    )
    return counts.withColumnRenamed("source_id", ROSTER.owner)


def check_page_coverage(expense_pages: DataFrame, members: DataFrame) -> DataFrame:
    """Report whether pagination completed for each run and member and, if not, which page to resume from."""
    pages = classify_pages(expense_pages, EXPENSES)
    stop_pages = materialize_for_stats(find_stop_pages(pages))
    outcome = """CASE WHEN stop_state IS NULL THEN 'missing_page'
                      WHEN stop_state = 'no_records' THEN 'complete'
                      ELSE 'failed' END AS outcome"""
    valid_pages = (
        with_stop_page(pages, stop_pages)
        .filter("page < stop_page")
        .select(*LISTING_KEY, "record_count")
    )
    run_ids = pages.agg(F.collect_set("run_id")).scalar()
    expected = members.withColumn("runs", run_ids).selectExpr(
        "explode(runs) AS run_id", "member_id AS source_id"
    )
    coverage = (
        stop_pages.selectExpr(*LISTING_KEY, outcome, "stop_page")
        .unionByName(valid_pages, True)
        .unionByName(expected, True)
    )
    return coverage.groupBy("run_id", F.col("source_id").alias("member_id")).agg(
        F.expr("coalesce(max(outcome), 'not_fetched') AS outcome"),
        F.expr("coalesce(max(stop_page), 1) AS stop_page"),
        F.expr("coalesce(sum(record_count), 0) AS record_count"),
    )
