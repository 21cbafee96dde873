"""Incremental load: apply numbered collector runs to the store, appending only new records.

Runs are applied in ascending order, because each one advances the watermarks used to filter the next. A run's
expenses are committed atomically, and that commit marks the run as loaded. Every job here can
therefore be interrupted at any point and safely restarted.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyroll.operators import incremental
from tallyroll.operators.sizing import repartition_for_write
from tallyroll.plans.accounting import (
    log_and_quarantine_load,
    select_candidates,
    apply_date_rule,
)
from tallyroll.plans.delivery import Delivery, filter_by_runs
from tallyroll.scratch import materialize, scratch_scope
from tallyroll.session import run_concurrently
from tallyroll.sources.landing import Landing
from tallyroll.sources.pages import EXPENSES, ROSTER, read_pages
from tallyroll.sources.store import Store
from tallyroll.sources.tables import Part, run_label


class ExpenseAppender:
    """Appends several runs to the expense table while reading the table itself only once.

    The watermarks and the stored document codes that reappear in `records` are looked up on initialization.
    After that, both are updated incrementally from the rows that each run adds.
    """

    def __init__(self, store: Store, records: DataFrame):
        self._table = store.expenses
        self._staged: list[Part] = []
        self._committed = 0
        self._opening_marks, self._opening_codes = run_concurrently(
            store.spark,
            store.marks,
            lambda: materialize(
                repartition_for_write(
                    incremental.find_redelivered_rows(store.codes(), records)
                )
            ),
        )
        self.added = self._table.read_parts([])

    @property
    def marks(self) -> DataFrame:
        return (
            incremental.compute_watermarks(self.added, self._opening_marks)
            if self._staged
            else self._opening_marks
        )

    def stage(self, run_id: int, records: DataFrame) -> None:
        """Stage the first record for each new code. Staged rows affect later runs but are not yet visible to readers."""
        existing_codes = self._opening_codes.union(self.added.select("doc_code"))
        self._staged.append(
            self._table.stage(
                run_label(run_id),
                incremental.select_new_expenses(records, existing_codes),
            )
        )
        self.added = self._table.read_parts(self._staged)

    def commit(self) -> None:
        """Commit the staged runs in order, making them visible to readers."""
        for part in self._staged[self._committed :]:
            self._table.commit(part)
        self._committed = len(self._staged)


def _merge_rosters(store: Store, delivery: Delivery) -> None:
    """Upsert the rosters of all new runs. One step suffices because only each member's latest record is kept."""
    if pending_runs := set(delivery.roster_runs) - store.merged_runs():
        store.upsert_members(
            "rosters", filter_by_runs(delivery.members, pending_runs), pending_runs
        )


def _prepare_load(
    store: Store, delivery: Delivery
) -> tuple[list[int], ExpenseAppender | None]:
    """Merge new rosters and return the pending expense run IDs with an appender (`None` if no runs are pending)."""
    pending_runs = sorted(set(delivery.expense_runs) - store.loaded_runs())
    appender, _ = run_concurrently(
        store.spark,
        lambda: (
            ExpenseAppender(store, filter_by_runs(delivery.expenses, pending_runs))
            if pending_runs
            else None
        ),
        lambda: _merge_rosters(store, delivery),
    )
    return pending_runs, appender


def load_runs(
    store: Store,
    delivery: Delivery,
    lookback_days: int | None = 0,
    after_each_run: Callable[[Store], object] = lambda store: None,
) -> None:
    """Load and commit pending runs one at a time. Members are stored before expenses.

    An expense must be dated after its member's watermark minus `lookback_days`. A lookback window accepts
    late-arriving documents; `None` disables the watermark and relies only on deduplication by document code.
    """
    with scratch_scope():
        pending_runs, appender = _prepare_load(store, delivery)
        for run_id in pending_runs:
            records = filter_by_runs(delivery.expenses, [run_id])
            appender.stage(
                run_id,
                incremental.filter_after_watermark(
                    records, appender.marks, lookback_days
                ),
            )
            appender.commit()
            after_each_run(store)


def ingest(store: Store, delivery: Delivery, lookback_days: int | None = 0) -> None:
    """Load a delivery's new runs using the same rules as `load_runs`, and write the run log and quarantine.

    Each record is classified once, and the result drives the append, the quarantine and the log. Expenses are
    committed last, so a loaded run always has its log and quarantine entries.
    """
    with scratch_scope():
        (pending_runs, appender), classified_dfs = _prepare_load(store, delivery), []
        if not pending_runs:
            store.set_aside(delivery.rejects, delivery.runs)
            return
        for run_id in pending_runs:
            records = filter_by_runs(delivery.expenses, [run_id]).select(
                *incremental.EXPENSE_RECORD_COLUMNS
            )
            records = records.distinct() if delivery.may_repeat_records else records
            classified_dfs.append(
                materialize(apply_date_rule(records, appender.marks, lookback_days))
            )
            appender.stage(run_id, select_candidates(classified_dfs[-1]))
        log_and_quarantine_load(
            store, reduce(DataFrame.union, classified_dfs), appender.added, delivery
        )
        appender.commit()


def ingest_pages(
    store: Store,
    roster_pages: DataFrame,
    expense_pages: DataFrame,
    lookback_days: int | None = 0,
) -> None:
    """Decode and ingest landed pages. Pages from previously ingested runs have no effect."""
    with scratch_scope():
        decode = partial(Delivery.of_pages, store.spark, roster_pages, expense_pages)
        # Refresh the store's watermarks and document codes while the pages are decoded.
        delivery, *_ = run_concurrently(store.spark, decode, store.marks, store.codes)
        ingest(store, delivery, lookback_days)


def ingest_landed(
    store: Store, landing: Landing, lookback_days: int | None = 0
) -> None:
    """Ingest pages from the landing zone. Completed runs are not read, so runtime does not grow with the archive."""
    roster_pages = landing.read("roster_pages", except_runs=store.finished_runs())
    ingest_pages(
        store,
        roster_pages,
        landing.read("expense_pages", except_runs=store.loaded_runs()),
        lookback_days,
    )


def ingest_landing(
    spark: SparkSession, landing_path: str, store: str, lookback_days: int | None = 0
) -> Store:
    """Run the periodic job that ingests new pages from `landing_path` into the store at path `store`."""
    target = Store(spark, store)
    ingest_landed(target, Landing(spark, landing_path), lookback_days)
    return target


def ingest_roster(store: Store, roster_pages: DataFrame) -> None:
    """Upsert members from landed roster pages. Only the latest record is kept, so all runs are merged in one step."""
    with scratch_scope():
        roster = read_pages(roster_pages, ROSTER)
        run_concurrently(
            store.spark,
            lambda: store.upsert_members("roster", roster.records()),
            lambda: store.set_aside(roster.rejects(), roster.runs),
        )


def quarantine_pages(
    store: Store, roster_pages: DataFrame, expense_pages: DataFrame
) -> None:
    """Validate landed pages without loading them, and quarantine failed pages and invalid records."""
    with scratch_scope():
        read_tasks = partial(read_pages, roster_pages, ROSTER), partial(
            read_pages, expense_pages, EXPENSES
        )
        roster, expenses = run_concurrently(store.spark, *read_tasks)
        store.set_aside(
            roster.rejects().union(expenses.rejects()), roster.runs + expenses.runs
        )


def insert_new_expenses(store: Store, records: DataFrame) -> DataFrame:
    """Append records whose document code is not yet stored, ignoring watermarks, and return the added rows."""
    if records.isEmpty():
        return store.expenses.read_parts([])
    with scratch_scope():
        return store.expenses.append(
            "batch", incremental.select_unstored_expenses(records, store.codes())
        )


def rebuild_store(
    store: Store, roster_pages: DataFrame, expense_pages: DataFrame
) -> None:
    """Backfill an empty store from the full archive of landed pages.

    No watermark is applied, so late-arriving documents are kept and all runs are loaded in one step.
    """
    store.require_empty()
    with scratch_scope():
        delivery = Delivery.of_pages(store.spark, roster_pages, expense_pages)
        # Quarantine rejects first, because the rebuild cannot be retried once the store is populated.
        store.set_aside(delivery.rejects, delivery.runs)
        members = incremental.upsert_members(store.members.read(), delivery.members)
        expenses = incremental.select_new_expenses(
            delivery.expenses, store.expenses.read()
        )
        store.fill(members, expenses, delivery.roster_runs, delivery.expense_runs)
