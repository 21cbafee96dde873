"""Integrity checks for stored rows that reports silently drop or that block later expenses from loading."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL expression for each member's contribution to a check, including members missing from the members table.
_INTEGRITY_CHECKS = {
    "orphan_expense": "IF(is_labelled IS NULL, expenses, 0)",
    "unlabelled_expense": "IF(NOT is_labelled, expenses, 0)",
    "null_amount": "null_amounts",
    "null_category": "null_categories",
    "future_date": "future_dates",
    "idle_member": "IF(expenses IS NULL, 1, 0)",
    "blocked_member": "IF(is_labelled IS NOT NULL AND future_dates > 0, 1, 0)",
}


def check_store_integrity(
    expenses: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Count the rows flagged by each integrity check, scanning each table once.

    A member is blocked if they have an expense dated after `as_of`: their watermark is in the future and filters
    out all valid expenses until that date.
    """
    member_stats = expenses.groupBy("member_id").agg(
        F.expr("count(*) AS expenses"),
        F.expr("count_if(amount IS NULL) AS null_amounts"),
        F.expr("count_if(category IS NULL) AS null_categories"),
        F.expr(f"count_if(expense_date > DATE '{as_of.isoformat()}') AS future_dates"),
    )
    known_members = members.selectExpr(
        "member_id", "name IS NOT NULL AND party IS NOT NULL AS is_labelled"
    )
    aggregations = (
        F.expr(f"coalesce(sum({count_expr}), 0) AS {check_name}")
        for check_name, count_expr in _INTEGRITY_CHECKS.items()
    )
    return (
        member_stats.join(known_members, "member_id", "full")
        .agg(*aggregations)
        .unpivot([], list(_INTEGRITY_CHECKS), "finding", "row_count")
    )
