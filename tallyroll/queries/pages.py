"""Queries that parse and audit the landed API pages."""

from pyspark.sql import DataFrame, SparkSession

from tallyroll.audits import collection
from tallyroll.plans.ingest import quarantine_pages
from tallyroll.queries.inputs import create_empty_store, read_inputs
from tallyroll.sources import pages
from tallyroll.sources.tables import read_input


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each landed expense page and whether sequential pagination uses it."""
    return pages.get_page_status(
        read_input(spark, data_dir, "expense_pages"), pages.EXPENSES
    )


def roster_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the roster pages into typed member records."""
    return pages.read_pages(
        read_input(spark, data_dir, "roster_pages"), pages.ROSTER
    ).records()


def expenses_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the expense pages into typed expense records."""
    return pages.read_pages(
        read_input(spark, data_dir, "expense_pages"), pages.EXPENSES
    ).records()


def roster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roster members per run and chamber."""
    return collection.count_roster_members(read_input(spark, data_dir, "roster_pages"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expense fetch completeness per run and member, with the page to resume from if incomplete."""
    return collection.check_page_coverage(
        *read_inputs(spark, data_dir, "expense_pages", "members")
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed pages and invalid records with a rejection reason and return the quarantine table."""
    store = create_empty_store(spark)
    quarantine_pages(
        store, *read_inputs(spark, data_dir, "roster_pages", "expense_pages")
    )
    return store.quarantine.read()
