"""Incremental load with strict stop conditions, for sources that must not be read further than needed.

Pages are accepted or rejected as a whole, and the first rejected page ends the member's run. This minimizes
reads but can lose data: if a member's first page is already stored, the second is never reached.
`plans.ingest` evaluates each record individually instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.incremental import is_after_watermark
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.paging import LISTING_KEY, OK, find_stop_pages
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.plans.delivery import filter_by_runs, collect_run_ids
from tallyroll.plans.ingest import ExpenseAppender
from tallyroll.scratch import scratch_scope
from tallyroll.sources.pages import EXPENSES, decode_pages
from tallyroll.sources.store import Store
from tallyroll.sources.tables import run_label


def _find_early_stops(watermarked: DataFrame) -> DataFrame:
    """Return each listing's stop page and reason, given one run's entries joined to their member watermarks."""
    state_expr = f"""CASE WHEN bool_or(page_state <> '{OK}') THEN 'no_data'
                     WHEN bool_or(reason = 'bad_date' OR (reason = 'bad_amount' AND is_new)) THEN 'bad_record'
                     WHEN bool_or(last_date IS NOT NULL) AND NOT bool_or(is_new) THEN 'nothing_new'
                     ELSE '{OK}' END AS page_state"""
    stop_pages = find_stop_pages(
        watermarked.groupBy(*LISTING_KEY, "page").agg(F.expr(state_expr))
    )
    reason_expr = "coalesce(stop_state, 'no_data') AS stop_reason"
    return stop_pages.selectExpr(
        "run_id", "source_id AS member_id", "stop_page", reason_expr
    )


def _load_run(
    store: Store, appender: ExpenseAppender, run_id: int, entries: DataFrame
) -> None:
    watermarked = lookup_join(
        entries,
        materialize_for_stats(appender.marks),
        "member_id",
        "left",
        spread_by=["response_id"],
    )
    watermarked = watermarked.withColumn("is_new", is_after_watermark())
    stop_pages = store.stop_log.append_once(
        run_label(run_id), _find_early_stops(watermarked)
    ).select("member_id", "stop_page")
    candidates = lookup_join(
        watermarked.filter("is_new"), stop_pages, "member_id", spread_by=["response_id"]
    ).filter("page < stop_page")
    appender.stage(run_id, candidates.filter("page >= 1"))
    appender.commit()


def ingest_until_stop(store: Store, expense_pages: DataFrame) -> DataFrame:
    """Load each member's pages, stopping before the first with no data, a malformed record or no new records.

    Returns the `stop_page`, `stop_reason` and `added_rows` count for each run and member.
    """
    if pending_runs := sorted(
        set(collect_run_ids(expense_pages)) - store.loaded_runs()
    ):
        with scratch_scope():
            entries = decode_pages(
                filter_by_runs(expense_pages, pending_runs), EXPENSES
            )
            entries = entries.withColumn("member_id", F.col("source_id"))
            appender = ExpenseAppender(store, entries)
            for run_id in pending_runs:
                _load_run(store, appender, run_id, filter_by_runs(entries, [run_id]))

    added = store.expenses.read().filter(
        F.col("added_run").isin(collect_run_ids(store.stop_log.read()))
    )
    counts = added.groupBy(F.col("added_run").alias("run_id"), "member_id").agg(
        F.expr("count(*) AS added_rows")
    )
    return (
        store.stop_log.read()
        .join(counts, ["run_id", "member_id"], "left")
        .fillna(0, ["added_rows"])
    )
