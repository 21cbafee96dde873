"""Tests for reports on a small dataset with hand-computed expected results."""

import pytest

from tallyroll import scratch
from tallyroll.audits.categories import find_category_variants
from tallyroll.audits.requests import classify_request_labels
from tallyroll.functions.money import grouped_currency, rounded_mean
from tallyroll.queries.requests import expense_listing
from tallyroll.reports import options
from tallyroll.reports.dashboard import build_dashboard
from tallyroll.reports.scope import Scope
from tallyroll.schemas import (
    EXPENSES,
    LONG,
    MEMBERS,
    REPORT_REQUESTS,
    TEXT,
    TOTAL,
    schema,
)
from tallyroll.sources.store import Store
from tests.support import collect_sorted_rows, settings, table

MEMBER_ROWS = [
    (1, "Ana", "PA", "SP"),
    (2, "Bruno", "PA", "RJ"),
    (3, "Carla", "PB", "MG"),
    (4, "Ana", "PB", "BA"),
    (5, "Davi", None, "??"),
    (6, "Eva", "PC", "RS"),
]
EXPENSE_ROWS = [
    ("d01", 1, "2024-01-10", 960, "TRAVEL"),
    ("d02", 1, "2024-01-31", 20, "FUEL"),
    ("d03", 1, "2024-03-01", 12, "POST"),
    ("d04", 1, "2024-03-31", 8, "TAXI"),
    ("d05", 2, "2024-02-29", 500, "TRAVEL"),
    ("d06", 2, "2024-02-29", -100, "REFUND"),
    ("d07", 3, "2024-01-15", 400, "FUEL"),
    ("d08", 3, "2024-02-15", None, "FUEL"),
    ("d09", 4, "2024-02-01", 50, "FUEL"),
    ("d10", 4, "2024-02-02", -50, "REFUND"),
    ("d11", 5, "2024-03-05", 200, None),
    ("d12", 99, "2024-01-20", 777, "FUEL"),
    ("d13", 3, "2024-04-01", 90000, "TRAVEL"),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    empty_store = Store(spark, tmp_path_factory.mktemp("store"))
    return empty_store.fill(
        table(spark, MEMBERS, MEMBER_ROWS), table(spark, EXPENSES, EXPENSE_ROWS)
    )


@pytest.fixture(scope="module")
def everything(store) -> Scope:
    return Scope(*store.read_both())


@pytest.fixture(scope="module")
def quarter(everything) -> Scope:
    return everything.in_period("2024-01", "2024-03")


@pytest.fixture(scope="module")
def requests(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("requests") / "table")
    rows = [
        (1, "2024-01", "2024-03", None, ["Ana (PA)", "Ana (PA)", "Nobody (PA)"]),
        (2, None, None, ["PB"], ["Carla (PB)", "Bruno (PA)"]),
        (3, "2024-03", "2024-01", None, ["Ana (PA)"]),
    ]
    table(spark, REPORT_REQUESTS, rows).write.parquet(path)
    return path


def test_none_filter_matches_all_rows_and_empty_filter_matches_no_rows(quarter):
    assert quarter.in_parties(None).of_members(None).rows().count() == 11
    assert quarter.in_parties([]).rows().isEmpty()
    assert quarter.of_members([]).rows().isEmpty()
    assert collect_sorted_rows(options.get_party_options(quarter)) == [
        ("PA", 1),
        ("PB", 2),
    ]
    assert collect_sorted_rows(
        options.member_choices(quarter.in_parties(["PB", "PC"]))
    ) == [("Ana (PB)", 1), ("Carla (PB)", 2)]


def test_category_variants_map_to_most_frequent_spelling(spark, nothing_is_small):
    spellings = ["CAF\u00c9"] * 3 + [
        "CAFE\u0301",
        "cafe ",
        "cafe ",
        "\uff23AFE.",
        "CAFES",
        "",
        "?",
        None,
        "b",
        "B",
    ]
    expenses = table(
        spark,
        EXPENSES,
        [(str(code), 1, "2024-01-01", 2, name) for code, name in enumerate(spellings)],
    )
    assert collect_sorted_rows(find_category_variants(expenses)) == [
        ("CAFE\u0301", "CAF\u00c9", 1, 2),
        ("b", "B", 1, 2),
        ("cafe ", "CAF\u00c9", 2, 4),
        ("\uff23AFE.", "CAF\u00c9", 1, 2),
    ]


def test_dashboard_party_filter_applies_to_member_options_but_not_headline_metrics(
    everything,
):
    assert "listing" not in build_dashboard(everything)
    sections = build_dashboard(
        everything, "2024-01", "2024-04", ["PB"], ["Carla (PB)", "Bruno (PA)"]
    )
    assert collect_sorted_rows(sections["headline"]) == [
        (92000, 4, 23000.0, "R$ 92,000.00", "R$ 23,000.00")
    ]
    assert collect_sorted_rows(sections["member_choices"], "member_label") == [
        ("Ana (PB)",),
        ("Carla (PB)",),
    ]
    assert collect_sorted_rows(sections["comparison"]) == [("Carla (PB)", 90400)]
    assert collect_sorted_rows(sections["outlier_count"]) == [(1, True)]
    assert collect_sorted_rows(sections["listing"], "position", "amount") == [
        (1, 90000),
        (2, None),
        (3, 400),
    ]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_each_request_label_is_classified_by_filter_outcome(spark, everything):
    labels = [
        "Ana (PA)",
        "Ana (PA)",
        "Ana (PB)",
        "Bruno (PA)",
        "Eva (PC)",
        "Nobody (PA)",
    ]
    requests_df = table(
        spark, REPORT_REQUESTS, [(1, "2024-03", None, ["PA", "PC"], labels)]
    )
    assert collect_sorted_rows(
        classify_request_labels(everything, requests_df), "member_label", "outcome"
    ) == [
        ("Ana (PA)", "shown"),
        ("Ana (PB)", "outside_parties"),
        ("Bruno (PA)", "nothing_in_period"),
        ("Eva (PC)", "nothing_in_period"),
        ("Nobody (PA)", "unknown_label"),
    ]


def test_expense_listing_scans_large_expenses_table_only_twice(
    spark, odd_folder, nothing_is_small, monkeypatch, capsys
):
    write_new = scratch.write_new
    monkeypatch.setattr(
        scratch, "write_new", lambda df, *args: df.explain() or write_new(df, *args)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        expense_listing(spark, odd_folder).explain()
    assert capsys.readouterr().out.count("/expenses.parquet") == 2


def test_means_use_exact_half_even_rounding(spark):
    cases = {
        ("0.01", 2): "R$ 0.00",
        ("0.03", 2): "R$ 0.02",
        ("-0.01", 2): "R$ 0.00",
        ("-0.03", 2): "R$ -0.02",
        ("0.04", 3): "R$ 0.01",
        ("0.05", 3): "R$ 0.02",
        ("19999999999999999.99", 2): "R$ 10,000,000,000,000,000.00",
        ("1", 0): None,
    }
    sums = table(spark, schema(total=TOTAL, count=LONG), cases)
    means = sums.select(grouped_currency(rounded_mean("total", "count")))
    assert [text for (text,) in means.collect()] == [*cases.values()]
