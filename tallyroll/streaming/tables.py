"""Streaming queries that keep the store and its reports up to date.

State lives in the stored tables. Document codes must stay unique indefinitely and each member has its own
high-water mark, neither of which a streaming watermark can express. Every step is an idempotent merge, so a
replayed micro-batch is not counted twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyroll.plans.ingest import ingest_pages, insert_new_expenses
from tallyroll.plans.summary import refresh_summary
from tallyroll.reports.overview import parties_by_total
from tallyroll.schemas import INPUT_TABLES, INT, LONG, TEXT, TOTAL, schema
from tallyroll.scratch import materialize
from tallyroll.session import run_concurrently
from tallyroll.sources.landing import Landing
from tallyroll.sources.store import Store
from tallyroll.sources.tables import SnapshotTable
from tallyroll.streaming.batches import Progress, union_streams


def _filter_by_origin(table_name: str, batch_df: DataFrame) -> DataFrame:
    """Return one source table's rows from a `union_streams` micro-batch."""
    return batch_df.filter(f"origin = '{table_name}'").selectExpr(
        *INPUT_TABLES[table_name].names
    )


def stream_pages(
    store: Store, landing: Landing, progress: Progress, lookback_days: int | None = 0
) -> StreamingQuery:
    """Ingest roster and expense pages as their runs land. Runs within a micro-batch are applied sequentially.

    Expense pages are decoded directly from the micro-batch. Each action rescans the whole batch, so the few
    roster pages in it serve only as a trigger and are read from the landing folder instead.
    """

    def process_batch(batch_df: DataFrame) -> None:
        rosters_df = landing.read("roster_pages", except_runs=store.finished_runs())
        ingest_pages(
            store,
            rosters_df,
            _filter_by_origin("expense_pages", batch_df),
            lookback_days,
        )

    return progress.start(
        union_streams(landing, "roster_pages", "expense_pages"), process_batch
    )


def stream_members(
    store: Store, landing: Landing, progress: Progress
) -> StreamingQuery:
    """Upsert roster records, which may arrive out of order. An older record never overwrites a newer one."""
    return progress.start(
        landing.stream("member_feed"),
        lambda batch_df: store.upsert_members("batch", batch_df),
    )


def stream_monthly_totals(
    store: Store, landing: Landing, progress: Progress
) -> StreamingQuery:
    """Insert the first occurrence of each expense document and merge it into the store's monthly summary."""

    def process_batch(batch_df: DataFrame) -> None:
        insert_new_expenses(store, materialize(batch_df, reader=store.spark))
        refresh_summary(store)

    return progress.start(landing.stream("expense_feed"), process_batch)


class PartyRanking:
    """The published party ranking. Built from per-member totals, so all spending follows a member to a new party."""

    def __init__(self, store: Store):
        ranking_schema = schema(
            party=TEXT, position=INT, total=TOTAL, member_count=LONG
        )
        self._store = store
        self._table = SnapshotTable(
            store.spark, f"{store.location}/party_ranking", ranking_schema
        )

    def publish(self) -> DataFrame:
        spending_df = self._store.member_totals().join(
            self._store.members.read(), "member_id"
        )
        return self._table.replace("ranking", parties_by_total(spending_df))

    def _apply(self, batch_df: DataFrame) -> None:
        materialized_df = materialize(batch_df, ["origin"], self._store.spark)
        run_concurrently(
            self._store.spark,
            lambda: self._store.upsert_members(
                "batch", _filter_by_origin("member_feed", materialized_df)
            ),
            lambda: insert_new_expenses(
                self._store, _filter_by_origin("expense_feed", materialized_df)
            ),
        )
        self.publish()

    def watch(self, landing: Landing, progress: Progress) -> StreamingQuery:
        """Apply the roster and expense feeds to the store, and publish the ranking after every micro-batch."""
        return progress.start(
            union_streams(landing, "member_feed", "expense_feed"), self._apply
        )

    def read(self) -> DataFrame:
        """Return the latest ranking, publishing one from the current store if none exists yet."""
        return self._table.read() if self._table.parts() else self.publish()
