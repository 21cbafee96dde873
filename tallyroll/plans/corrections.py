"""Update stored expenses to the service's latest version of each document. Regular loads are append-only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.months import month_of
from tallyroll.operators.incremental import get_latest_versions, find_redelivered_rows
from tallyroll.scratch import materialize, scratch_scope
from tallyroll.sources.store import Store

_CONTENT_COLUMNS = ("expense_date", "amount", "category")


def _find_corrections(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return each outdated document's latest `version` and its old and new month partitions (`months`)."""
    content = F.struct(*_CONTENT_COLUMNS)
    versions = get_latest_versions(records).select(
        "doc_code", "member_id", "run_id", content.alias("version")
    )
    outdated = (
        find_redelivered_rows(stored, records)
        .join(versions, ["doc_code", "member_id"])
        .filter(F.col("version") != content)
    )
    months = F.array("month", month_of("version.expense_date")).alias("months")
    return outdated.select("doc_code", "run_id", "version", months)


def apply_corrections(store: Store, records: DataFrame) -> None:
    """Update each stored expense's date, amount and category from the latest record with the same code and member.

    The update is idempotent and never inserts or deletes rows. Only the old and new month partitions of
    corrected rows are rewritten, and they are replaced atomically.
    """
    with scratch_scope():
        stored = store.expenses.read()
        corrections = materialize(_find_corrections(stored, records))
        months = [
            month
            for (month,) in corrections.select(F.explode("months")).distinct().collect()
        ]
        if months:
            update_exprs = {
                name: F.expr(f"IF(run_id IS NULL, {name}, version.{name})")
                for name in _CONTENT_COLUMNS
            }
            updated = (
                stored.filter(F.col("month").isin(months))
                .join(corrections, "doc_code", "left")
                .withColumns(update_exprs)
            )
            store.expenses.revise(
                months,
                updated.withColumn(
                    "corrected_run", F.coalesce("run_id", "corrected_run")
                ),
            )
