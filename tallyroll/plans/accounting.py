"""Load reconciliation: account for every record in the run log and the quarantine table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions.labels import normalized_doc_code
from tallyroll.operators import incremental
from tallyroll.operators.incremental import ARRIVAL_ORDER, EXPENSE_RECORD_COLUMNS
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.plans.delivery import Delivery, to_quarantine_rows
from tallyroll.session import run_concurrently
from tallyroll.sources.store import Store
from tallyroll.sources.tables import run_label


def apply_date_rule(
    records: DataFrame, watermarks: DataFrame, lookback_days: int | None
) -> DataFrame:
    """Return each record's `run_id`, `is_dated` flag and `candidate` struct (null if it fails the watermark check)."""
    watermarked = lookup_join(
        records.withColumn("doc_code", normalized_doc_code()),
        materialize_for_stats(watermarks),
        "member_id",
        "left",
        ARRIVAL_ORDER,
    )
    candidate = F.when(
        incremental.is_after_watermark(lookback_days), F.struct(*EXPENSE_RECORD_COLUMNS)
    )
    return watermarked.select(
        "run_id",
        F.isnotnull("expense_date").alias("is_dated"),
        candidate.alias("candidate"),
    )


def select_candidates(classified: DataFrame) -> DataFrame:
    return classified.filter("candidate IS NOT NULL").select("candidate.*")


def _build_load_log(
    classified: DataFrame, added: DataFrame, initial_totals: DataFrame
) -> DataFrame:
    """Return each run's record counts by outcome and the expense table's row count after that run."""
    stored = added.selectExpr("run_id", "1L AS row_count").union(
        initial_totals.selectExpr("NULL", "row_count")
    )
    outcomes = classified.selectExpr(
        "run_id", "is_dated", "candidate.run_id IS NOT NULL AS is_candidate"
    )
    counts = outcomes.unionByName(stored, allowMissingColumns=True).groupBy("run_id")
    counts = counts.agg(
        F.expr("count(is_dated) AS received"),
        F.expr("count_if(NOT is_dated) AS missing_date"),
        F.expr("count_if(is_dated AND NOT is_candidate) AS not_newer"),
        F.expr("count_if(is_candidate) - count(row_count) AS duplicate_code"),
        F.expr("coalesce(sum(row_count), 0) AS added"),
    )
    # This unpartitioned window sees only one row per run. Pre-existing rows have a null run_id and sort first.
    return counts.withColumn(
        "stored_rows", F.sum("added").over(Window.orderBy("run_id"))
    ).filter("received > 0")


def log_and_quarantine_load(
    store: Store, classified: DataFrame, added: DataFrame, delivery: Delivery
) -> None:
    """Write the run log and quarantine entries for a load whose `added` rows are staged but not yet committed.

    A candidate that was not added is a duplicate of another record with the same document code. Entries written
    by an earlier attempt at the same runs are skipped.
    """
    added = added.withColumnRenamed("added_run", "run_id")
    duplicates = to_quarantine_rows(
        select_candidates(classified).join(added, list(ARRIVAL_ORDER), "left_anti"),
        "duplicate_code",
    )
    log_rows = _build_load_log(classified, added, store.member_totals()).join(
        store.run_log.read(), "run_id", "left_anti"
    )
    run_concurrently(
        store.spark,
        lambda: store.run_log.add_part("load", log_rows),
        lambda: store.set_aside(
            delivery.rejects.unionByName(duplicates), delivery.runs
        ),
    )


class LoadedRuns:
    """A view of the latest loaded runs: the store's state before the first of them, and the rows `added` since."""

    def __init__(self, store: Store, run_ids: Sequence[int]):
        labels = set(map(run_label, run_ids))
        parts = store.expenses.parts()
        first_index = next(
            (index for index, part in enumerate(parts) if part.label in labels),
            len(parts),
        )
        self._opening = store.member_totals(parts[:first_index])
        self.added = store.expenses.read_parts(parts[first_index:]).withColumnRenamed(
            "added_run", "run_id"
        )

    def with_marks_met(self, records: DataFrame) -> DataFrame:
        """Add `last_date`, the member's watermark as of the start of each record's run."""
        return incremental.with_run_watermarks(records, self._opening, self.added)
