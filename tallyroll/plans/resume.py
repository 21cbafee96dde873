"""Resume runs whose pagination was interrupted, without refetching pages that landed successfully."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.joins import lookup_join
from tallyroll.operators.paging import LISTING_KEY, OK, find_stop_pages, with_stop_page
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.scratch import scratch_scope
from tallyroll.sources.fetch import fetch_remaining_pages
from tallyroll.sources.landing import PAGE_KEY, Landing
from tallyroll.sources.pages import EXPENSES, classify_pages
from tallyroll.sources.service import Manners, PageSource

_EMPTY = "no_records"


def _find_resume_points(page_states: DataFrame, members: DataFrame) -> DataFrame:
    """Return the page to resume each incomplete listing from, plus any valid pages already landed after it."""
    run_ids = page_states.agg(F.collect_set("run_id")).scalar()
    expected = members.withColumn("runs", run_ids).selectExpr(
        "explode(runs) AS run_id", "member_id AS source_id"
    )
    stop_pages = find_stop_pages(
        page_states.unionByName(expected, allowMissingColumns=True)
    )
    incomplete = materialize_for_stats(
        stop_pages.filter(f"stop_state IS DISTINCT FROM '{_EMPTY}'").drop("stop_state")
    )
    later_pages = lookup_join(
        page_states.filter(F.col("page_state").isin(OK, _EMPTY)),
        incomplete,
        LISTING_KEY,
    ).filter("page > stop_page")
    key_exprs = ("source_id AS member_id", "run_id")
    landed_pages = later_pages.selectExpr(
        *key_exprs, "page", "record_count > 0 AS has_records"
    )
    return landed_pages.union(incomplete.selectExpr(*key_exprs, "stop_page", "NULL"))


def resume_listings(
    landing: Landing,
    members: DataFrame,
    source: PageSource,
    policy: Manners = Manners(),
) -> DataFrame:
    """Fetch and return each landed run's missing pages, for `members` and any member the run started fetching.

    A page with status 200 and valid JSON is never refetched, even if it follows a gap. Later loads of these runs
    read the new responses in place of the failed ones, and resuming again retries only pages that still failed.
    """
    with scratch_scope():
        page_states = classify_pages(landing.read("expense_pages"), EXPENSES)
        return landing.amend(
            fetch_remaining_pages(
                _find_resume_points(page_states, members), source, policy
            )
        )


def get_traversed_pages(landing: Landing, requested_pages: DataFrame) -> DataFrame:
    """Return each listing's pages from 1 through its stop page, flagging those in `requested_pages`."""
    page_states = classify_pages(landing.read("expense_pages"), EXPENSES, "status")
    traversed = with_stop_page(page_states, find_stop_pages(page_states)).filter(
        "stop_page IS NOT NULL"
    )
    flagged = traversed.withColumnRenamed("source_id", "member_id").join(
        requested_pages.selectExpr(*PAGE_KEY, "true AS is_new"), list(PAGE_KEY), "left"
    )
    return flagged.selectExpr(
        *PAGE_KEY, "is_new IS NOT NULL AS was_requested", "status", "record_count"
    )
