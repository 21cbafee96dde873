"""Audits of the stored tables and the feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyroll.audits import categories, documents, integrity, members, requests
from tallyroll.operators.incremental import select_unstored_expenses
from tallyroll.plans.delivery import Delivery
from tallyroll.plans.ingest import load_runs
from tallyroll.queries.inputs import load_full_scope, create_seeded_store, read_inputs
from tallyroll.scratch import create_scratch_folder, write_new
from tallyroll.sources.tables import read_input

GRACE_PERIODS = (0, 7, 14, 30, 60, 90)


def late_expense_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load on a scratch store and return the late-arriving documents it permanently drops."""
    store = create_seeded_store(spark, data_dir)
    delivery = Delivery.of_feeds(read_input(spark, data_dir, "expense_feed"))
    load_runs(store, delivery)
    return documents.find_dropped_late_documents(store, delivery)


def lookback_advice(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = GRACE_PERIODS
) -> DataFrame:
    """Return the count and total amount of new feed documents that would be loaded with each lookback period."""
    return documents.simulate_lookback_periods(
        *read_inputs(spark, data_dir, "expenses", "expense_feed"), periods
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored documents whose amount the service has since corrected."""
    return documents.find_ignored_corrections(
        *read_inputs(spark, data_dir, "expenses", "expense_feed")
    )


def request_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each member label in each report request appears in the report, and the reason if not."""
    return requests.classify_request_labels(
        load_full_scope(spark, data_dir), read_input(spark, data_dir, "report_requests")
    )


def code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document codes whose records have conflicting values."""
    return documents.find_code_conflicts(
        *read_inputs(spark, data_dir, "expenses", "expense_feed")
    )


def contested_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of members whose loads affect each other through shared document codes."""
    return documents.group_members_by_shared_codes(
        *read_inputs(spark, data_dir, "expenses", "expense_feed")
    )


def repeated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate claims filed under different document codes."""
    return documents.find_duplicate_claims(read_input(spark, data_dir, "expenses"))


def category_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories that differ from a more common one only in case, accents, punctuation or spacing."""
    return categories.find_category_variants(read_input(spark, data_dir, "expenses"))


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of the names, parties and states that the upsert overwrites."""
    history = members.build_member_history(
        *read_inputs(spark, data_dir, "members", "member_feed")
    )
    return write_new(history, f"{create_scratch_folder(spark, 'audit')}/member_history")


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who joined, left or switched party between consecutive runs."""
    return members.detect_roster_changes(read_input(spark, data_dir, "member_feed"))


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct members that reports merge because they share a name."""
    return members.find_duplicate_member_names(
        *read_inputs(spark, data_dir, "members", "expenses")
    )


def party_at_expense_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals of stored and new feed expenses by party as of the expense date and by current party."""
    stored, feed = read_inputs(spark, data_dir, "expenses", "expense_feed")
    expenses = stored.union(
        select_unstored_expenses(feed, stored).select(*stored.columns)
    )
    return members.compare_historical_party_totals(
        expenses, *read_inputs(spark, data_dir, "members", "member_feed")
    )


def store_integrity(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01"
) -> DataFrame:
    """Count the stored rows that reports silently drop and those that block later loads."""
    return integrity.check_store_integrity(
        *read_inputs(spark, data_dir, "expenses", "members"), date.fromisoformat(as_of)
    )
