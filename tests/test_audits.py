"""Tests for document audits, with hand-computed expected results."""

from tallyroll.audits.documents import (
    simulate_lookback_periods,
    find_ignored_corrections,
)
from tallyroll.queries import audits, loads
from tallyroll.schemas import EXPENSES
from tests.comparison import get_sample_folder
from tests.support import expense_feed, collect_sorted_rows, table


def test_lookback_simulation_advances_watermark_after_each_run(spark):
    stored_df = table(spark, EXPENSES, [("old", 1, "2024-01-10", 1, "FUEL")])
    feed_df = expense_feed(
        spark,
        (1, 1, "2024-02-20", 100, "moves the mark"),
        (1, 1, "2042-01-01", 5000, "old"),
        (2, 1, "2024-02-15", 20, "five days behind"),
        (2, 1, "2024-01-25", 3, "newer than the opening mark only"),
        (2, 1, None, 7000, "undated"),
    )
    assert collect_sorted_rows(
        simulate_lookback_periods(stored_df, feed_df, [0, 7, 30])
    ) == [(0, 1, 100, 2), (7, 2, 120, 1), (30, 3, 123, 0)]
    assert collect_sorted_rows(
        simulate_lookback_periods(stored_df, feed_df.limit(0), [7])
    ) == [(7, 0, 0, 0)]


def test_lookback_simulation_matches_actual_loads(spark):
    folder = get_sample_folder("sf0.001")
    for lookback_days, *simulated_totals, _ in collect_sorted_rows(
        audits.lookback_advice(spark, folder, [0, 7, 30])
    ):
        assert [
            *loads.ingest_lookback(spark, folder, lookback_days)
            .selectExpr("count(*)", "sum(amount)")
            .first()
        ] == simulated_totals


def test_correction_is_reported_only_when_latest_amount_from_same_member_differs(spark):
    doc_codes = ("raised", "restored", "emptied", "foreign", "0")
    stored_df = table(
        spark,
        EXPENSES,
        [(doc_code, 1, "2024-01-10", 10, "FUEL") for doc_code in doc_codes],
    )
    expense_date = "2024-01-10"
    feed_df = expense_feed(
        spark,
        (2, 1, expense_date, 25, "raised"),
        (1, 1, expense_date, 15, "raised"),
        (3, 1, None, 99, "raised"),
        (1, 1, expense_date, 11, "restored"),
        (2, 1, expense_date, 10, "restored"),
        (1, 1, expense_date, None, "emptied"),
        (1, 2, expense_date, 12, "foreign"),
        (1, 1, expense_date, 13, "0"),
    )
    corrections = collect_sorted_rows(find_ignored_corrections(stored_df, feed_df))
    assert corrections == [
        ("emptied", 1, 1, 10, None, -10),
        ("raised", 1, 2, 10, 25, 15),
    ]
