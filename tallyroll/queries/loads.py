"""Queries that load pages and feeds into a store or database and read back the persisted results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.money import sum_or_zero
from tallyroll.operators import incremental
from tallyroll.operators.joins import lookup_join
from tallyroll.plans import corrections, ingest
from tallyroll.plans.accounting import LoadedRuns
from tallyroll.plans.delivery import Delivery
from tallyroll.plans.early_stop import ingest_until_stop
from tallyroll.plans.publish import load_and_rank_parties
from tallyroll.plans.summary import refresh_summary
from tallyroll.plans.sync import SyncedTables
from tallyroll.queries.inputs import (
    create_empty_store,
    create_seeded_store,
    read_inputs,
)
from tallyroll.reports.scope import spending
from tallyroll.schemas import EXPENSES, MEMBERS
from tallyroll.scratch import materialize, create_scratch_folder
from tallyroll.sources.database import Database
from tallyroll.sources.store import Store
from tallyroll.sources.tables import read_input


def _read_stored_expenses(store: Store) -> DataFrame:
    """Read all stored expenses with the run that inserted them and a flag for a matching member."""
    expenses, members = store.read_both()
    member_lookup = members.selectExpr("member_id", "true AS has_member")
    joined = lookup_join(
        expenses, member_lookup, "member_id", "left", spread_by=["doc_code"]
    )
    return joined.select(
        *EXPENSES.names, "added_run", F.isnotnull("has_member").alias("has_member")
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest stored expense date, used as the watermark for the next run."""
    return incremental.compute_watermarks(read_input(spark, data_dir, "expenses"))


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct feed records dated after their member's watermark."""
    feed = read_input(spark, data_dir, "expense_feed")
    return incremental.filter_after_watermark(
        feed, high_water_marks(spark, data_dir)
    ).distinct()


def member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the member feed and classify each member as inserted, updated or unchanged."""
    existing_members, feed = read_inputs(spark, data_dir, "members", "member_feed")
    return incremental.classify_upsert_actions(
        existing_members,
        create_seeded_store(spark, data_dir).upsert_members("feed", feed),
    )


def expense_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert feed expenses whose `doc_code` is not yet stored and return the inserted rows."""
    inserted = ingest.insert_new_expenses(
        create_seeded_store(spark, data_dir),
        read_input(spark, data_dir, "expense_feed"),
    )
    return inserted.select(*EXPENSES.names)


def store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write members and expenses to a store and compute monthly control totals from the stored copy."""
    expenses, members = (
        create_empty_store(spark)
        .fill(*read_inputs(spark, data_dir, "members", "expenses"))
        .read_both()
    )
    member_lookup = members.selectExpr("member_id", "true AS has_member")
    by_month = (
        spending(expenses, "month", "category")
        .join(member_lookup, "member_id", "left")
        .groupBy("month")
    )
    return by_month.agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(IF(has_member, row_count, 0)) AS matched_rows"),
        F.expr("count(DISTINCT category) AS category_count"),
        sum_or_zero("total").alias("total"),
    )


def roster_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert members from the roster pages. Members missing from the roster are not deleted."""
    store = create_seeded_store(spark, data_dir)
    ingest.ingest_roster(store, read_input(spark, data_dir, "roster_pages"))
    return store.members.read().select(*MEMBERS.names, "last_run")


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the landed pages in run order and return the final expenses table."""
    return _read_stored_expenses(
        ingest.ingest_landing(
            spark, data_dir, create_seeded_store(spark, data_dir).location
        )
    )


def ingest_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the landed pages only, including late-arriving records, and return the expenses."""
    store = create_empty_store(spark)
    ingest.rebuild_store(
        store, *read_inputs(spark, data_dir, "roster_pages", "expense_pages")
    )
    return _read_stored_expenses(store)


def ingest_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load expense pages with strict early-stop rules and return the stop page and reason per run and member."""
    return ingest_until_stop(
        create_seeded_store(spark, data_dir),
        read_input(spark, data_dir, "expense_pages"),
    )


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expense feed in run order and return the run log, which reconciles the record counts."""
    store = create_seeded_store(spark, data_dir)
    ingest.ingest(store, Delivery.of_feeds(read_input(spark, data_dir, "expense_feed")))
    return store.run_log.read()


def ingest_lookback(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Load the expense feed with a lookback window and return the inserted rows, flagging late arrivals."""
    store = create_seeded_store(spark, data_dir)
    delivery = Delivery.of_feeds(read_input(spark, data_dir, "expense_feed"))
    ingest.load_runs(store, delivery, lookback_days)
    loaded_runs = LoadedRuns(store, delivery.expense_runs)
    was_late_expr = "coalesce(expense_date <= last_date, false) AS was_late"
    return loaded_runs.with_marks_met(loaded_runs.added).selectExpr(
        *EXPENSES.names, "run_id AS added_run", was_late_expr
    )


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expense summary by member and month, refresh it incrementally after each run, and return it."""
    store = create_seeded_store(spark, data_dir)
    delivery = Delivery.of_feeds(read_input(spark, data_dir, "expense_feed"))
    refresh_summary(store)
    ingest.load_runs(store, delivery, after_each_run=refresh_summary)
    return store.summary.read()


def collect_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expense and member feeds, then publish the party ranking with the pre-load totals."""
    delivery = Delivery.of_feeds(
        *read_inputs(spark, data_dir, "expense_feed", "member_feed")
    )
    return load_and_rank_parties(
        create_seeded_store(spark, data_dir),
        delivery,
        f"{create_scratch_folder(spark, 'report')}/ranking",
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all but the last expense run, compact the store, load that run and the member feed, and return expenses."""
    delivery = Delivery.of_feeds(
        *read_inputs(spark, data_dir, "expense_feed", "member_feed")
    )
    source_store = create_seeded_store(spark, data_dir)
    ingest.load_runs(
        source_store,
        replace(delivery, expense_runs=delivery.expense_runs[:-1], roster_runs=[]),
    )
    compacted_store = source_store.compact_into(create_scratch_folder(spark, "store"))
    ingest.load_runs(compacted_store, delivery)
    expenses, members = compacted_store.read_both()
    expenses = expenses.select(*EXPENSES.names, "added_run")
    members = members.select(*MEMBERS.names)
    enriched = lookup_join(
        expenses, members, "member_id", "left", spread_by=["doc_code"]
    )
    return enriched.select(*expenses.columns, "name", "party", "state")


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored expenses to the latest version of each document in the feed and return the table."""
    store = create_seeded_store(spark, data_dir)
    corrections.apply_corrections(store, read_input(spark, data_dir, "expense_feed"))
    return store.expenses.read().select(*EXPENSES.names, "corrected_run")


def database_sync(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load members and expenses into a database, apply both feeds, and read back per-member aggregates.

    If `database` is omitted, use the one configured in the environment, or else a temporary in-process database.
    """
    with Database.given_or_temporary(spark, database) as database:
        tables = SyncedTables(database)
        tables.create_if_absent(*read_inputs(spark, data_dir, "members", "expenses"))
        tables.upsert_members(read_input(spark, data_dir, "member_feed"))
        tables.insert_new_expenses(read_input(spark, data_dir, "expense_feed"))
        return materialize(tables.member_figures().drop("state"))
