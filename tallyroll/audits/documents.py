"""Audit how first-write-wins deduplication and watermark filtering affect documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.labels import PLACEHOLDER_CODES, normalized_doc_code
from tallyroll.functions.literals import array_literal
from tallyroll.functions.money import sum_or_zero
from tallyroll.operators.components import connected_components
from tallyroll.operators.incremental import (
    ARRIVAL_ORDER,
    compute_watermarks,
    get_latest_versions,
    find_redelivered_rows,
    select_unstored_expenses,
)
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.operators.survivors import first_per_key
from tallyroll.plans.accounting import LoadedRuns
from tallyroll.plans.delivery import Delivery, filter_by_runs, collect_run_ids
from tallyroll.schemas import EXPENSES
from tallyroll.scratch import materialize
from tallyroll.sources.store import Store


def find_dropped_late_documents(store: Store, delivery: Delivery) -> DataFrame:
    """Return a loaded delivery's dated documents that were never stored, with their watermark lag on first arrival.

    They were published after a later-dated document for the same member, so the watermark always filters them out.
    """
    missing = select_unstored_expenses(
        delivery.expenses, store.codes()
    ).withColumnRenamed("added_run", "run_id")
    with_watermarks = LoadedRuns(store, delivery.expense_runs).with_marks_met(
        materialize_for_stats(missing)
    )
    return with_watermarks.selectExpr(
        "doc_code",
        "member_id",
        "expense_date",
        "amount",
        "run_id AS first_run",
        "datediff(last_date, expense_date) AS days_behind",
    )


def simulate_lookback_periods(
    stored: DataFrame, records: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Simulate loading `records` run by run under each lookback period, to help tune `lookback_days`.

    Returns, per period, the count and total of accepted documents and the count of new dated documents dropped.
    The load rules are applied to all periods at once. Each period has its own watermarks, updated after every run.
    """
    dated = records.filter("expense_date IS NOT NULL").withColumn(
        "doc_code", normalized_doc_code()
    )
    existing_codes = materialize(
        find_redelivered_rows(stored, dated).select("doc_code")
    )
    incoming = dated.select(
        *ARRIVAL_ORDER, "expense_date", "amount", "doc_code"
    ).distinct()
    new_records = lookup_join(incoming, existing_codes, "doc_code", "left_anti")
    new_records = materialize(
        lookup_join(
            new_records,
            materialize_for_stats(compute_watermarks(stored)),
            "member_id",
            "left",
            ARRIVAL_ORDER,
        )
    )

    lookback_days = F.explode(array_literal(sorted(set(periods)), "int")).alias(
        "lookback_days"
    )
    member_key = ["lookback_days", "member_id"]
    document_key = ["lookback_days", "doc_code"]
    accepted = new_records.select("*", lookback_days).limit(0)
    for run_id in collect_run_ids(new_records):
        watermarks = materialize_for_stats(
            accepted.groupBy(*member_key).agg(F.max("expense_date").alias("moved_to"))
        )
        with_watermarks = lookup_join(
            filter_by_runs(new_records, [run_id]).select("*", lookback_days),
            watermarks,
            member_key,
            "left",
            ARRIVAL_ORDER,
        )
        eligible = with_watermarks.filter(
            "coalesce(datediff(greatest(last_date, moved_to), expense_date) < lookback_days, true)"
        )
        deduplicated = first_per_key(
            eligible.drop("moved_to"), document_key, ARRIVAL_ORDER
        )
        accepted = accepted.unionByName(
            materialize(deduplicated.join(accepted, document_key, "left_anti"))
        )

    all_periods = stored.sparkSession.range(1).select(lookback_days)
    new_document_count = new_records.agg(F.count_distinct("doc_code")).scalar()
    metrics = accepted.unionByName(all_periods, allowMissingColumns=True).groupBy(
        "lookback_days"
    )
    metrics = metrics.agg(
        F.count("doc_code").alias("admitted_count"),
        sum_or_zero().alias("admitted_total"),
    )
    return metrics.withColumn(
        "lost_count", new_document_count - F.col("admitted_count")
    )


def find_ignored_corrections(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return stored documents whose latest version for the same member has a different amount, with the difference.

    Loads are first-write-wins, so they never update `stored_amount`. A null amount counts as 0 in the difference.
    """
    document_key = ["doc_code", "member_id"]
    latest = get_latest_versions(records).withColumnRenamed("amount", "sent_amount")
    existing = find_redelivered_rows(stored, records).selectExpr(
        *document_key, "amount AS stored_amount"
    )
    changed = existing.join(latest, document_key).filter(
        "stored_amount IS DISTINCT FROM sent_amount"
    )
    difference = "CAST(coalesce(sent_amount, 0) - coalesce(stored_amount, 0) AS DECIMAL(38,2)) AS difference"
    return changed.selectExpr(
        *document_key, "run_id", "stored_amount", "sent_amount", difference
    )


def find_code_conflicts(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return document codes with conflicting versions (corrections or key collisions). Loads keep only the first."""
    incoming = records.filter("expense_date IS NOT NULL").withColumn(
        "doc_code", normalized_doc_code()
    )
    # Stored codes are unique, so only redelivered ones can conflict.
    existing = find_redelivered_rows(stored, incoming).selectExpr(
        *EXPENSES.names, "true AS is_stored"
    )
    combined = existing.union(
        incoming.selectExpr(*EXPENSES.names, "false AS is_stored")
    )
    versions = combined.groupBy(*EXPENSES.names).agg(
        F.expr("bool_or(is_stored) AS is_stored")
    )
    code_stats = versions.groupBy("doc_code").agg(
        F.expr("count(*) AS version_count"),
        F.expr("count(DISTINCT member_id) AS member_count"),
        F.expr("bool_or(is_stored) AS is_stored"),
        F.expr("min(amount) AS min_amount"),
        F.expr("max(amount) AS max_amount"),
    )
    return code_stats.filter("version_count > 1")


def group_members_by_shared_codes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Group members into connected components linked by shared document codes.

    Loading one member's document can block another's, so each group must be reviewed as a whole. Each member is
    linked only to the lowest member ID with the same code, which yields the same components as linking all pairs.
    """
    incoming = records.select("doc_code", "member_id").filter(
        ~F.col("doc_code").isin(*PLACEHOLDER_CODES)
    )
    claims = materialize(
        find_redelivered_rows(stored, incoming)
        .select("doc_code", "member_id")
        .union(incoming)
        .distinct()
    )
    code_stats = claims.groupBy("doc_code").agg(
        F.expr("min(member_id) AS least"), F.expr("count(*) AS holders")
    )
    shared_codes = materialize_for_stats(
        code_stats.filter("holders > 1").drop("holders")
    )
    edges = (
        lookup_join(claims, shared_codes, "doc_code")
        .filter("member_id <> least")
        .select("member_id", "least")
    )
    members = connected_components(edges).toDF("member_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    return lookup_join(members, materialize_for_stats(group_sizes), "group_id").select(
        "member_id", "group_id", "group_size"
    )


def find_duplicate_claims(expenses: DataFrame) -> DataFrame:
    """Return identical claims filed under multiple codes, with the potential overpayment as `excess`."""
    claim_key = ("member_id", "expense_date", "amount", "category")
    groups = expenses.filter("amount > 0").groupBy(*claim_key)
    groups = groups.agg(
        F.expr("min(doc_code) AS first_code"), F.expr("count(*) AS claim_count")
    )
    excess = "CAST(amount * (claim_count - 1) AS DECIMAL(38,2)) AS excess"
    return groups.filter("claim_count > 1").selectExpr(
        "first_code", *claim_key, "claim_count", excess
    )
