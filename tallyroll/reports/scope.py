"""Filtering and aggregation of the expenses included in a report."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.labels import member_label
from tallyroll.functions.money import sum_or_zero
from tallyroll.functions.months import first_day, last_day, month_of
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import (
    repartition_for_write,
    is_small,
    materialize_for_stats,
)

_EXPENSE_COLUMNS = ("doc_code", "member_id", "expense_date", "amount", "category")
_GRAINS = {"month": "trunc(expense_date, 'month')", "year": "year(expense_date)"}


def in_period(expenses: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Filter expenses to the months from `start` to `end`, inclusive.

    Filtering on the date lets Parquet skip row groups. The store's `month` column is also filtered, if present,
    to enable partition pruning.
    """
    for month, comparison, get_boundary_date in (
        (start, ">=", first_day),
        (end, "<=", last_day),
    ):
        if month is not None:
            expenses = expenses.filter(
                f"expense_date {comparison} DATE '{get_boundary_date(month)}'"
            )
            if "month" in expenses.columns:
                expenses = expenses.filter(f"month {comparison} '{month}'")
    return expenses


def with_member_label(members: DataFrame) -> DataFrame:
    return members.select(
        "member_id", "name", "party", "state", member_label().alias("member_label")
    )


def _aggregate_expenses(expenses: DataFrame, *grain: str) -> DataFrame:
    totals = expenses.groupBy(
        *(F.expr(f"{_GRAINS.get(name, name)} AS {name}") for name in grain)
    ).agg(
        sum_or_zero().alias("total"),
        F.expr("count(*) AS row_count"),
        F.expr("count(amount) AS amount_count"),
    )
    # Date formatting is expensive, so do it once per group instead of once per expense.
    return totals.withColumn("month", month_of("month")) if "month" in grain else totals


def spending(expenses: DataFrame, *grain: str) -> DataFrame:
    """Compute `total`, `row_count` and `amount_count` by member and any of `month`, `year` and `category`."""
    return _aggregate_expenses(expenses, "member_id", *grain)


def roll_up_totals(totals: DataFrame, *grain: str) -> DataFrame:
    """Roll up the output of `spending` to a coarser grain."""
    counts = (F.sum(name).alias(name) for name in ("row_count", "amount_count"))
    return totals.groupBy(*grain).agg(sum_or_zero("total").alias("total"), *counts)


@dataclass(frozen=True)
class Scope:
    """Expenses of known members, filtered by period, party or member.

    The join is deferred as long as possible. Filters are pushed down to the relevant table and expenses are
    pre-aggregated by member, so most reports never join or shuffle individual expense rows.
    """

    expenses: DataFrame
    members: DataFrame

    def in_period(self, start: str | None = None, end: str | None = None) -> "Scope":
        """Filter to the months `start` through `end`. An omitted bound is open-ended; a reversed range is empty."""
        return replace(self, expenses=in_period(self.expenses, start, end))

    def _narrowed(
        self, column: Column, allowed_values: Iterable[str] | None
    ) -> "Scope":
        if allowed_values is None:
            return self
        return replace(
            self,
            members=materialize_for_stats(
                repartition_for_write(
                    self.members.filter(column.isin(list(allowed_values)))
                )
            ),
        )

    def in_parties(self, parties: Iterable[str] | None) -> "Scope":
        """Filter members by party. `None` matches all members and an empty list matches none."""
        return self._narrowed(F.col("party"), parties)

    def of_members(self, labels: Iterable[str] | None) -> "Scope":
        """Filter members by label. `None` matches all members and an empty list matches none."""
        return self._narrowed(member_label(), labels)

    def known_expenses(self) -> DataFrame:
        """Return the expenses of in-scope members, for reports that need no member attributes.

        If there are too many members to broadcast, anti-join on the unmatched member IDs, which are usually few.
        """
        member_ids = materialize_for_stats(self.members.select("member_id"))
        if is_small(member_ids):
            return self.expenses.join(member_ids, "member_id", "left_semi")
        unmatched_ids = (
            self.expenses.select("member_id")
            .distinct()
            .join(member_ids, "member_id", "left_anti")
        )
        return lookup_join(
            self.expenses,
            materialize_for_stats(unmatched_ids),
            "member_id",
            "left_anti",
            spread_by=["doc_code"],
        )

    def rows(self) -> DataFrame:
        """Return each expense enriched with its month and the member's name, party and label."""
        members = with_member_label(self.members).drop("state")
        joined = lookup_join(
            self.expenses.select(*_EXPENSE_COLUMNS),
            members,
            "member_id",
            spread_by=["doc_code"],
        )
        columns = (
            "doc_code",
            "member_id",
            "name",
            "party",
            "expense_date",
            "amount",
            "category",
            "member_label",
        )
        return joined.select(*columns, month_of().alias("month"))

    def spending(self, *grain: str) -> DataFrame:
        """Return totals by member and `grain`, with the member's name, party, state and label."""
        return spending(self.expenses, *grain).join(
            with_member_label(self.members), "member_id"
        )

    def totals(self, *grain: str) -> DataFrame:
        """Return the `spending` metrics by `grain` only, which is cheaper than a per-member breakdown."""
        return _aggregate_expenses(self.known_expenses(), *grain)
