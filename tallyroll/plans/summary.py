"""Incrementally maintained totals per member and month, so reports do not have to rescan the expenses.

The summary tracks the last expense table part that it includes. A refresh reads only the parts
added since, and is idempotent.
"""

from pyspark.sql import functions as F

from tallyroll.functions.money import sum_or_zero
from tallyroll.functions.months import month_of
from tallyroll.sources.store import Store
from tallyroll.sources.tables import REPLACED_MONTHS

# Project one expense to the summary schema. Months stay dates here, because formatting one per expense is costly.
_SUMMARY_EXPRS = (
    "member_id",
    "trunc(expense_date, 'month') AS month",
    "1L AS row_count",
    "IF(amount IS NULL, 0L, 1L) AS amount_count",
    "amount AS total",
    "added_run AS last_run",
)


def refresh_summary(store: Store) -> None:
    """Merge newly stored expenses into `store.summary`, rewriting only the affected month partitions."""
    unmerged_parts = store.expenses.parts_beyond(store.summary)
    if not unmerged_parts:
        return
    df = store.expenses.read_parts(unmerged_parts).selectExpr(*_SUMMARY_EXPRS)
    revised_months = store.expenses.revised_months(unmerged_parts)
    if (
        appended_months := {
            month for part in unmerged_parts for month in store.expenses.months_of(part)
        }
        - revised_months
    ):
        df = df.unionByName(
            store.summary.read(appended_months).withColumn(
                "month", F.col("month").cast("date")
            )
        )
    merged = df.groupBy("member_id", "month").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(amount_count) AS amount_count"),
        sum_or_zero("total").alias("total"),
        F.expr("max(last_run) AS last_run"),
    )
    part = store.summary.stage(
        str(unmerged_parts[-1].number), merged.withColumn("month", month_of("month"))
    )
    store.summary.commit(
        store.summary.note(part, REPLACED_MONTHS, revised_months)
        if revised_months
        else part
    )
