"""Tests for streaming queries: checkpoint recovery, out-of-order data and micro-batch replay."""

import shutil
from datetime import timedelta

import pytest

from tallyroll.plans.ingest import insert_new_expenses
from tallyroll.reports.scope import Scope
from tallyroll.schemas import EXPENSES, MEMBERS
from tallyroll.sources.landing import Landing
from tallyroll.sources.store import Store
from tallyroll.streaming import tables
from tallyroll.streaming.batches import Progress
from tallyroll.streaming.monitors import FetchHealth, Freshness, OutlierAlerts
from tests.support import (
    FETCHED_AT,
    body,
    make_expense_record,
    expense_feed,
    expense_pages,
    member_feed,
    page,
    roster_pages,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    members_df = table(spark, MEMBERS, [(1, "Ana", "PA", "SP")])
    expenses_df = table(spark, EXPENSES, [("old", 1, "2024-01-10", 10, "FUEL")])
    return Store(spark, tmp_path / "store").fill(members_df, expenses_df)


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path / "landing")


@pytest.fixture
def progress(tmp_path) -> Progress:
    return Progress(str(tmp_path / "progress"))


def simulate_crash_before_commit(config: Progress) -> Progress:
    """Copy the checkpoint without the first batch's commit, so a stream using the returned config replays that batch."""

    def ignore_first_commit(folder: str, _names: list[str]) -> list[str]:
        return ["0", ".0.crc"] if folder.endswith("commits") else []

    return Progress(
        shutil.copytree(
            config.checkpoint,
            f"{config.checkpoint}-crashed",
            ignore=ignore_first_commit,
        )
    )


def count_input_rows(query) -> int:
    query.awaitTermination()
    return sum(batch.numInputRows for batch in query.recentProgress)


def test_late_stale_record_does_not_overwrite_member(spark, store, landing, progress):
    for run_id, party in ((5, "NEW"), (4, "STALE")):
        landing.land(
            "member_feed", run_id, member_feed(spark, (run_id, 1, "Ana", party))
        )
        assert count_input_rows(tables.stream_members(store, landing, progress)) == 1
    assert collect_sorted_rows(store.members.read(), "party", "last_run") == [
        ("NEW", 5)
    ]


def test_page_replay_is_idempotent_and_late_roster_is_merged(
    spark, store, landing, progress
):
    response_body = body(
        make_expense_record("2024-02-01", "new"), make_expense_record("", 2)
    )
    landing.land("expense_pages", 1, expense_pages(spark, page(1, 1, 1, response_body)))
    assert count_input_rows(tables.stream_pages(store, landing, progress)) == 1
    landing.land(
        "roster_pages",
        1,
        roster_pages(spark, page(0, 1, 1, body({"id": 1, "nome": "Ana Maria"}))),
    )
    assert (
        count_input_rows(
            tables.stream_pages(store, landing, simulate_crash_before_commit(progress))
        )
        == 2
    )
    assert collect_sorted_rows(store.expenses.read(), "doc_code") == [
        ("new",),
        ("old",),
    ]
    assert collect_sorted_rows(store.members.read(), "name") == [("Ana Maria",)]
    assert store.quarantine.read().count() == store.run_log.read().count() == 1


def test_monthly_totals_deduplicate_redelivered_and_replayed_documents(
    spark, store, landing, progress
):
    landing.land(
        "expense_feed",
        1,
        expense_feed(
            spark, (1, 1, "2024-01-02", 5, "a"), (1, 1, "2024-01-11", 9, "old")
        ),
    )
    tables.stream_monthly_totals(store, landing, progress).awaitTermination()
    landing.land(
        "expense_feed",
        2,
        expense_feed(spark, (2, 1, "2024-02-02", 6, "a"), (2, 1, "2024-02-03", 7, "b")),
    )
    assert (
        count_input_rows(
            tables.stream_monthly_totals(
                store, landing, simulate_crash_before_commit(progress)
            )
        )
        == 4
    )
    assert collect_sorted_rows(store.summary.read(), "month", "row_count", "total") == [
        ("2024-01", 2, 15),
        ("2024-02", 1, 7),
    ]


def test_party_change_reassigns_all_spending_and_replay_is_idempotent(
    spark, store, landing, progress
):
    ranking = tables.PartyRanking(store)
    landing.land(
        "expense_feed",
        1,
        expense_feed(
            spark, (1, 1, "2024-01-11", 5, "a"), (1, 2, "2024-01-11", 70, "b")
        ),
    )
    ranking.watch(landing, progress).awaitTermination()
    assert collect_sorted_rows(ranking.read()) == [("PA", 1, 15, 1)]

    landing.land(
        "member_feed",
        2,
        member_feed(spark, (2, 1, "Ana", "PB"), (2, 2, "Latecomer", "PC")),
    )
    assert (
        count_input_rows(ranking.watch(landing, simulate_crash_before_commit(progress)))
        == 4
    )
    assert collect_sorted_rows(ranking.read()) == [("PB", 2, 15, 1), ("PC", 1, 70, 1)]


def test_outlier_alert_fires_once_per_document_with_fixed_threshold(
    spark, store, landing, progress, tmp_path
):
    def run_alert_stream(config: Progress) -> OutlierAlerts:
        alerts = OutlierAlerts(Scope(*store.read_both()), str(tmp_path / "alerts"))
        alerts.watch(landing, config).awaitTermination()
        return alerts

    doc_date = "2024-02-01"
    feed_df = expense_feed(
        spark,
        (1, 1, doc_date, 100, "a"),
        (1, 9, doc_date, 500, "b"),
        (1, 1, doc_date, 500, "old"),
    )
    landing.land("expense_feed", 1, feed_df)
    run_alert_stream(progress)
    insert_new_expenses(
        store, expense_feed(spark, (1, 1, doc_date, 9000, "raises the mean"))
    )
    landing.land(
        "expense_feed",
        2,
        expense_feed(
            spark, (2, 1, doc_date, "100.01", "a"), (2, 9, doc_date, 600, "b")
        ),
    )
    actual = collect_sorted_rows(
        run_alert_stream(simulate_crash_before_commit(progress)).read(),
        "doc_code",
        "run_id",
        "name",
        "threshold",
    )
    assert actual == [("a", 2, "Ana", 100.0), ("b", 1, None, 100.0)]


def test_freshness_does_not_regress_on_replay_or_late_data(
    spark, store, landing, progress, tmp_path
):
    freshness = Freshness(spark, str(tmp_path / "freshness"))
    landing.land("expense_feed", 2, expense_feed(spark, (2, 1, "2024-01-20", 5, "a")))
    freshness.watch(landing, progress).awaitTermination()
    late_df = expense_feed(spark, (1, 1, "2024-01-15", 5, "b"), (1, 2, None, 5, "c"))
    landing.land(
        "expense_feed",
        1,
        late_df.withColumn("fetched_at", late_df.fetched_at - timedelta(days=30)),
    )
    assert (
        count_input_rows(
            freshness.watch(landing, simulate_crash_before_commit(progress))
        )
        == 3
    )

    days_ago_expr = (
        f"int(({FETCHED_AT.timestamp()} - unix_seconds(last_fetched_at)) / 86400)"
    )
    actual_df = freshness.ahead_of(store.marks()).selectExpr(
        "member_id", days_ago_expr, "days_ahead"
    )
    assert collect_sorted_rows(actual_df) == [(1, 0, 10), (2, 30, None)]


def test_late_and_duplicate_pages_count_once_in_their_event_time_window(
    spark, landing, progress, tmp_path
):
    def make_page_row(
        member_id: int,
        offset_minutes: int,
        status: int | None,
        response_body: str | None,
    ) -> tuple:
        return (
            member_id,
            1,
            1,
            FETCHED_AT + timedelta(minutes=offset_minutes),
            status,
            response_body,
            None,
        )

    health = FetchHealth(spark, str(tmp_path / "health"))
    landing.land(
        "expense_pages",
        1,
        expense_pages(
            spark, make_page_row(1, 0, 429, ""), make_page_row(2, 10, 200, " ")
        ),
    )
    health.watch(landing, progress).awaitTermination()
    landing.land(
        "expense_pages",
        2,
        expense_pages(
            spark, make_page_row(1, 0, 429, ""), make_page_row(3, 9, None, None)
        ),
    )
    health.watch(landing, progress).awaitTermination()

    windows_df = health.read().selectExpr(
        f"unix_seconds(window_start) - {FETCHED_AT.timestamp()}",
        "* EXCEPT (window_start)",
    )
    assert collect_sorted_rows(windows_df) == [(0, 2, 2, 1, 0), (600, 1, 0, 0, 1)]
