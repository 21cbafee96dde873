"""Watermark, deduplication and upsert logic for incremental loads.

Members are upserted from their latest record. Expenses are deduplicated by document code and appended only
if they are newer than the member's watermark: the latest expense date stored for that member.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.labels import PLACEHOLDER_CODES, normalized_doc_code
from tallyroll.functions.money import sum_or_zero
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import is_small, materialize_for_stats
from tallyroll.operators.survivors import first_per_key, last_per_key
from tallyroll.schemas import STORED_MEMBERS

# These columns define the arrival order of expense records and uniquely identify a record.
ARRIVAL_ORDER = ("run_id", "member_id", "page", "pos")
EXPENSE_RECORD_COLUMNS = (
    *ARRIVAL_ORDER,
    "expense_date",
    "amount",
    "category",
    "doc_code",
)


def compute_watermarks(
    expenses: DataFrame, previous_watermarks: DataFrame | None = None
) -> DataFrame:
    """Return each member's latest expense date as `last_date`, merged with `previous_watermarks` if given."""
    dates = expenses.selectExpr("member_id", "expense_date AS last_date")
    if previous_watermarks is not None:
        dates = dates.unionByName(previous_watermarks)
    return dates.groupBy("member_id").agg(F.max("last_date").alias("last_date"))


def member_totals(
    expenses: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Return each member's `row_count`, `total` and watermark, merged with `previous_totals` if given."""
    rows = expenses.selectExpr(
        "member_id", "1L AS row_count", "amount AS total", "expense_date AS last_date"
    )
    if previous_totals is not None:
        rows = rows.unionByName(previous_totals)
    return rows.groupBy("member_id").agg(
        F.expr("sum(row_count) AS row_count"),
        sum_or_zero("total").alias("total"),
        F.expr("max(last_date) AS last_date"),
    )


def with_run_watermarks(
    records: DataFrame, initial_watermarks: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Add `last_date`, the watermark in effect when each record's run was loaded.

    `initial_watermarks` is the state before the first of these runs; `inserted` holds the records they stored.
    """
    updates = inserted.groupBy("member_id", "run_id").agg(
        F.expr("max(expense_date) AS last_date")
    )
    updates = updates.unionByName(
        initial_watermarks.select("member_id", "last_date"), allowMissingColumns=True
    )
    # The collected list is bounded: a watermark advances at most once per run.
    history = updates.groupBy("member_id").agg(
        F.expr("collect_list(struct(run_id, last_date)) AS moves")
    )
    run_watermark = F.expr(
        "array_max(filter(moves, move -> move.run_id IS NULL OR move.run_id < run_id).last_date)"
    )
    joined = lookup_join(
        records,
        materialize_for_stats(history),
        "member_id",
        "left",
        spread_by=ARRIVAL_ORDER,
    )
    return joined.withColumn("last_date", run_watermark).drop("moves")


def is_after_watermark(lookback_days: int | None = 0) -> Column:
    """Return a predicate for records dated after `last_date` minus `lookback_days`. `None` accepts any non-null date."""
    if lookback_days is None:
        return F.expr("expense_date IS NOT NULL")
    if lookback_days < 0:
        raise ValueError("lookback_days cannot be negative")
    within_lookback = f"datediff(last_date, expense_date) < {int(lookback_days)}"
    return F.expr(
        f"expense_date IS NOT NULL AND (last_date IS NULL OR {within_lookback})"
    )


def filter_after_watermark(
    records: DataFrame, watermarks: DataFrame, lookback_days: int | None = 0
) -> DataFrame:
    """Return the records that pass the watermark check. Redelivered records may still appear as duplicates."""
    dated = records.selectExpr(*EXPENSE_RECORD_COLUMNS).filter(
        "expense_date IS NOT NULL"
    )
    if lookback_days is None:
        return dated
    watermarks = materialize_for_stats(watermarks)
    # Duplicates of a record all get the same salt, so deduplicate first if the join has to shuffle.
    joined = lookup_join(
        dated if is_small(watermarks) else dated.distinct(),
        watermarks,
        "member_id",
        "left",
        spread_by=ARRIVAL_ORDER,
    )
    return joined.filter(is_after_watermark(lookback_days)).selectExpr(
        *EXPENSE_RECORD_COLUMNS
    )


def deduplicate_by_code(records: DataFrame) -> DataFrame:
    """Keep the first dated record per document code in arrival order. Later corrections are ignored."""
    normalized = records.filter("expense_date IS NOT NULL").withColumn(
        "doc_code", normalized_doc_code()
    )
    return first_per_key(normalized, ["doc_code"], ARRIVAL_ORDER)


def find_redelivered_rows(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the stored rows whose document code also appears in `records`.

    `stored` is neither shuffled nor sorted if the incoming codes are within the broadcast threshold. Above it,
    `stored` still avoids a shuffle if it is bucketed by code, as `Store.codes()` is.
    """
    incoming_codes = records.select(normalized_doc_code().alias("doc_code")).distinct()
    return stored.join(
        F.broadcast(incoming_codes) if is_small(incoming_codes) else incoming_codes,
        "doc_code",
        "left_semi",
    )


def select_new_expenses(records: DataFrame, existing_codes: DataFrame) -> DataFrame:
    """Return the rows to append: the first record for each document code not in `existing_codes`."""
    deduplicated = deduplicate_by_code(records.selectExpr(*EXPENSE_RECORD_COLUMNS))
    return deduplicated.join(
        existing_codes.select("doc_code"), "doc_code", "left_anti"
    ).withColumnRenamed("run_id", "added_run")


def select_unstored_expenses(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Apply `select_new_expenses` against a full store, first filtering the store to the incoming codes."""
    return select_new_expenses(records, find_redelivered_rows(stored, records))


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the last dated record to arrive per member and document code, excluding placeholder codes."""
    valid_records = records.filter("expense_date IS NOT NULL").filter(
        ~F.col("doc_code").isin(*PLACEHOLDER_CODES)
    )
    return last_per_key(
        valid_records.selectExpr(*EXPENSE_RECORD_COLUMNS),
        ["doc_code", "member_id"],
        ["run_id", "page", "pos"],
    )


def upsert_members(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert each member with all values, including nulls, from its latest roster record.

    Each row keeps its source record's arrival position, so merging stale or duplicate records is a no-op.
    """
    combined = stored.unionByName(
        records.withColumnRenamed("run_id", "last_run"), allowMissingColumns=True
    )
    columns = [name for name in STORED_MEMBERS.names if name in combined.columns]
    order_cols = [
        name for name in ("last_run", "chamber_id", "page", "pos") if name in columns
    ]
    return last_per_key(combined.select(*columns), ["member_id"], order_cols)


def classify_upsert_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each member in `after` with its upsert `action`: inserted, updated or unchanged."""
    previous = before.selectExpr("member_id", "struct(name, party, state) AS earlier")
    action = """CASE WHEN earlier IS NULL THEN 'inserted'
                     WHEN earlier = struct(name, party, state) THEN 'unchanged'
                     ELSE 'updated' END AS action"""
    return after.join(previous, "member_id", "left").selectExpr(
        "member_id", "name", "party", "state", action
    )
