"""Sorted filter options for reports, limited to values that match at least one expense."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyroll.operators.ranking import rank_groups
from tallyroll.reports.scope import Scope


def choices(
    spending: DataFrame, column: str, group_by: Sequence[str] = (), kind: str = "int"
) -> DataFrame:
    """Return the distinct non-null values of a column, with their `position` in code point order."""
    values = (
        spending.filter(f"{column} IS NOT NULL").select(*group_by, column).distinct()
    )
    return rank_groups(values, [column], group_by, kind)


def get_month_options(scope: Scope) -> DataFrame:
    """Return the months that have expenses. The first and last define the default period."""
    return choices(scope.totals("month"), "month")


def get_party_options(scope: Scope) -> DataFrame:
    return choices(scope.spending(), "party")


def member_choices(scope: Scope) -> DataFrame:
    return choices(scope.spending(), "member_label", kind="bigint")
