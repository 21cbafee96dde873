"""Diagnose why a requested member is missing from a report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.reports.requests import PARTY_IS_CHOSEN
from tallyroll.reports.scope import Scope, with_member_label, spending

# Possible outcomes for a label, in the order the report filters are applied.
OUTCOMES = ("unknown_label", "outside_parties", "nothing_in_period", "shown")


def classify_request_labels(scope: Scope, requests: DataFrame) -> DataFrame:
    """Assign one of `OUTCOMES` to each distinct label per request. Reports silently drop all but `shown` labels."""
    active_months = spending(scope.expenses, "month").select("member_id", "month")
    # The collected set is bounded by the number of calendar months, regardless of how many members share a label.
    activity = (
        with_member_label(scope.members)
        .filter("member_label IS NOT NULL")
        .join(active_months, "member_id", "left")
    )
    activity = activity.groupBy("member_label", "party").agg(
        F.expr("collect_set(month) AS months")
    )

    requested_labels = requests.selectExpr(
        "*", "explode(array_distinct(array_compact(member_labels))) AS member_label"
    )
    spent_in_period = "exists(months, m -> m >= coalesce(start_month, m) AND m <= coalesce(end_month, m))"
    outcome_index = f"CASE WHEN months IS NULL THEN 0 WHEN {PARTY_IS_CHOSEN} THEN IF({spent_in_period}, 3, 2) ELSE 1 END"
    joined = lookup_join(
        requested_labels.drop("member_labels"),
        materialize_for_stats(activity),
        "member_label",
        "left",
        spread_by=["request_id"],
    )
    outcome = F.get(F.lit(list(OUTCOMES)), F.expr(f"max({outcome_index})"))
    return joined.groupBy("request_id", "member_label").agg(outcome.alias("outcome"))
