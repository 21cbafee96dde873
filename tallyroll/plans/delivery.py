"""Decoded records from complete collector runs, ready to be loaded."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.session import run_concurrently
from tallyroll.sources.pages import EXPENSES, ROSTER, read_pages


def collect_run_ids(*dfs: DataFrame) -> list[int]:
    """Collect the sorted, distinct run IDs in `dfs`. Their count depends on the schedule, not the data volume."""
    runs = reduce(DataFrame.union, (df.select("run_id") for df in dfs))
    return sorted(row.run_id for row in runs.distinct().collect())


def filter_by_runs(df: DataFrame, run_ids: Collection[int]) -> DataFrame:
    return df.filter(F.col("run_id").isin(list(run_ids)))


def to_quarantine_rows(records: DataFrame, reason: str) -> DataFrame:
    """Convert decoded expense records to the quarantine schema."""
    payload = "to_json(struct(expense_date, amount, category, doc_code)) AS payload"
    lineage_cols = ("run_id", "member_id AS source_id", "page", "pos")
    return records.selectExpr(
        f"'{EXPENSES.source}' AS source",
        *lineage_cols,
        f"'{reason}' AS reason",
        payload,
    )


@dataclass(frozen=True)
class Delivery:
    """Expenses, roster records and rejects for a set of runs. Undated expenses are in both `expenses` and `rejects`."""

    expenses: DataFrame
    members: DataFrame | None
    rejects: DataFrame
    expense_runs: list[int]
    roster_runs: list[int]
    may_repeat_records: bool

    @property
    def runs(self) -> set[int]:
        return {*self.expense_runs, *self.roster_runs}

    @classmethod
    def of_feeds(
        cls, expense_feed: DataFrame, member_feed: DataFrame | None = None
    ) -> "Delivery":
        undated = to_quarantine_rows(
            expense_feed.filter("expense_date IS NULL"), "missing_date"
        ).distinct()
        roster_runs = [] if member_feed is None else collect_run_ids(member_feed)
        return cls(
            expense_feed,
            member_feed,
            undated,
            collect_run_ids(expense_feed),
            roster_runs,
            may_repeat_records=True,
        )

    @classmethod
    def of_pages(
        cls, spark: SparkSession, roster_pages: DataFrame, expense_pages: DataFrame
    ) -> "Delivery":
        """Build a delivery from raw pages. Each input is read only once, so it can be a streaming micro-batch."""
        parsed_roster, parsed_expenses = run_concurrently(
            spark,
            partial(read_pages, roster_pages, ROSTER, spark),
            partial(read_pages, expense_pages, EXPENSES, spark),
        )
        expenses = parsed_expenses.records(also="missing_date")
        rejects = parsed_roster.rejects().union(parsed_expenses.rejects())
        return cls(
            expenses,
            parsed_roster.records(),
            rejects,
            parsed_expenses.runs,
            parsed_roster.runs,
            may_repeat_records=False,
        )
