"""Audit member history, roster changes and name collisions that the upsert-only members table does not expose."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.money import sum_or_zero
from tallyroll.functions.months import utc_day
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.operators.survivors import last_per_key
from tallyroll.reports.scope import spending

_TRACKED_COLUMNS = ("name", "party", "state")


def _deduplicate_rosters(records: DataFrame, *value_columns: str) -> DataFrame:
    """Keep the last listed record for each run and member."""
    entries = records.select("member_id", "run_id", "page", "pos", *value_columns)
    return last_per_key(entries, ["member_id", "run_id"], ["page", "pos"]).drop(
        "page", "pos"
    )


def build_member_history(members: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each member's name, party and state, with validity ranges given as run IDs.

    The stored row is the first version and has a null `from_run`. Reverting to earlier values creates a new version.
    """
    snapshots = _deduplicate_rosters(records, *_TRACKED_COLUMNS).unionByName(
        members.select("member_id", *_TRACKED_COLUMNS), allowMissingColumns=True
    )
    window = Window.partitionBy("member_id").orderBy("run_id")
    attributes = F.struct(*_TRACKED_COLUMNS)
    changes = snapshots.withColumn(
        "is_change", ~attributes.eqNullSafe(F.lag(attributes).over(window))
    ).filter("is_change")
    return changes.select(
        "member_id",
        F.row_number().over(window).alias("version"),
        *_TRACKED_COLUMNS,
        F.col("run_id").alias("from_run"),
        F.lead("run_id").over(window).alias("to_run"),
    )


def detect_roster_changes(records: DataFrame) -> DataFrame:
    """Return members who joined, left or switched party between consecutive runs."""
    run_ids = records.agg(F.expr("sort_array(collect_set(run_id))")).scalar()
    # Emit each roster entry twice: as the new value for its own run and as the old value for the next run.
    stack_expr = """stack(2,
        IF(run_id > runs[0], run_id, NULL), true,
        get(runs, int(array_position(runs, run_id))), false) AS (run_id, is_new)"""
    entries = (
        _deduplicate_rosters(records, "party")
        .withColumn("runs", run_ids)
        .selectExpr("member_id", "party", stack_expr)
    )
    changes = entries.filter("run_id IS NOT NULL").groupBy("run_id", "member_id")
    changes = changes.agg(
        F.expr(
            "IF(bool_and(is_new), 'joined', IF(bool_or(is_new), 'switched', 'left')) AS change"
        ),
        F.expr("max(IF(is_new, NULL, party)) AS old_party"),
        F.expr("max(IF(is_new, party, NULL)) AS new_party"),
    )
    return changes.filter(
        "change <> 'switched' OR old_party IS DISTINCT FROM new_party"
    )


def find_duplicate_member_names(members: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return members who share a name, and are therefore merged in reports, with their individual totals."""
    # Wrapping the columns in a struct makes the join key null-safe.
    named_members = members.filter("name IS NOT NULL").selectExpr(
        "member_id", "name", "party", "struct(name, party) AS both"
    )
    name_counts = (
        named_members.groupBy("name")
        .agg(F.expr("count(*) AS same_name"))
        .filter("same_name > 1")
    )
    name_party_counts = named_members.groupBy("both").agg(
        F.expr("count(*) AS same_name_party")
    )
    duplicates = lookup_join(
        lookup_join(named_members, materialize_for_stats(name_counts), "name"),
        materialize_for_stats(name_party_counts),
        "both",
    )
    return duplicates.join(spending(expenses), "member_id", "left").selectExpr(
        "member_id",
        "name",
        "party",
        "same_name",
        "same_name_party",
        "coalesce(total, 0) AS total",
    )


def compare_historical_party_totals(
    expenses: DataFrame, members: DataFrame, records: DataFrame
) -> DataFrame:
    """Compare each party's total by affiliation as of the expense date with its total by current affiliation.

    Roster `records` take effect on the UTC date they were fetched. The stored party applies before a member's
    first roster record.
    """
    order_by = ["fetched_at", "run_id", "page", "pos"]
    dated = records.select(
        "member_id", utc_day("fetched_at").alias("day"), *order_by, "party"
    )
    affiliations = last_per_key(dated, ["member_id", "day"], order_by).selectExpr(
        "member_id", "day", "struct(party) AS seat"
    )
    affiliations = affiliations.unionByName(
        members.selectExpr("member_id", "struct(party) AS seat"),
        allowMissingColumns=True,
    )

    # Null out dates before the first roster so that years of expenses aggregate into one row per member.
    first_roster_date = dated.agg(F.min("day")).scalar()
    with_day = expenses.withColumn(
        "day", F.when(F.col("expense_date") >= first_roster_date, F.col("expense_date"))
    )
    daily_totals = with_day.groupBy("member_id", "day").agg(
        sum_or_zero().alias("total")
    )

    # Each member's window partition has at most two rows per day. Null dates sort first.
    running_window = Window.partitionBy("member_id").orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_affiliation = F.last("seat", ignorenulls=True)
    timeline = affiliations.unionByName(daily_totals, allowMissingColumns=True).select(
        "total",
        latest_affiliation.over(running_window).alias("seat_then"),
        latest_affiliation.over(full_window).alias("seat_now"),
    )
    stack_expr = "stack(2, seat_then.party, total, NULL, seat_now.party, NULL, total) AS (party, earlier, later)"
    by_party = (
        timeline.filter("total IS NOT NULL")
        .selectExpr(stack_expr)
        .filter("party IS NOT NULL")
        .groupBy("party")
    )
    return by_party.agg(
        sum_or_zero("earlier").alias("total_then"),
        sum_or_zero("later").alias("total_now"),
    )
