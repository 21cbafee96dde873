"""End-to-end CLI tests, from pages in the landing zone to a published report."""

import pytest

from tallyroll import cli
from tallyroll.cli import main
from tallyroll.plans.ingest import insert_new_expenses
from tallyroll.schemas import REPORT_REQUESTS
from tallyroll.sources.landing import Landing
from tallyroll.sources.store import Store
from tests.support import (
    body,
    make_expense_record,
    expense_pages,
    page,
    roster_pages,
    collect_sorted_rows,
    table,
)


def run(job: str, *args: str, **options) -> None:
    main(
        [
            job,
            *args,
            *(
                f"--{option.replace('_', '-')}={value}"
                for option, value in options.items()
            ),
        ]
    )


def test_landed_pages_are_ingested_compacted_summarised_and_reported(spark, tmp_path):
    landing = Landing(spark, tmp_path / "landing")
    store_path = tmp_path / "store"
    compacted_path = tmp_path / "compacted"
    landing.land(
        "roster_pages",
        1,
        roster_pages(spark, page(0, 1, 1, body({"id": 1, "nome": "Ana"}))),
    )
    landing.land(
        "expense_pages",
        1,
        expense_pages(
            spark, page(1, 1, 1, body(make_expense_record("2024-02-01", "a", 5)))
        ),
    )
    run("ingest", landing=landing.location, store=store_path)
    run("compact", store=store_path, output=compacted_path)

    late_response = body(
        make_expense_record("2024-01-31", "late", 7),
        make_expense_record("2024-02-01", "a", 5),
    )
    landing.land("expense_pages", 2, expense_pages(spark, page(1, 2, 1, late_response)))
    run("ingest", landing=landing.location, store=compacted_path, lookback_days="all")
    run("summarise", store=compacted_path)
    assert collect_sorted_rows(
        Store(spark, compacted_path).summary.read(), "month", "total"
    ) == [("2024-01", 7), ("2024-02", 5)]
    assert collect_sorted_rows(
        Store(spark, compacted_path).run_log.read(), "run_id", "added", "stored_rows"
    ) == [(1, 1, 1), (2, 1, 2)]

    table(spark, REPORT_REQUESTS, [(1, None, None, None, [])]).write.parquet(
        str(tmp_path / "requests")
    )
    run(
        "overview",
        store=compacted_path,
        requests=tmp_path / "requests",
        output=tmp_path / "report",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report" / "top"))
    ) == [(1, 1, "Ana", "S/P", 12)]


def test_interrupted_run_resumes_and_report_reflects_later_correction(
    spark, tmp_path, monkeypatch
):
    landing = Landing(spark, tmp_path / "landing")
    store_path = tmp_path / "store"
    requests_path = tmp_path / "requests"
    landing.land(
        "roster_pages",
        1,
        roster_pages(spark, page(0, 1, 1, body({"id": 1, "nome": "Ana"}))),
    )
    landing.land("expense_pages", 1, expense_pages(spark, page(1, 1, 1, None, None)))
    responses = [body(make_expense_record("2024-02-01", "a", 5)), body()]
    monkeypatch.setattr(
        cli,
        "HttpSource",
        lambda *_: lambda _member_id, page_number: (200, responses[page_number - 1]),
    )
    run(
        "resume",
        landing=landing.location,
        store=store_path,
        expenses_url="https://example.invalid/{id}",
        pause_seconds=0,
    )
    run("ingest", landing=landing.location, store=store_path)

    landing.land(
        "expense_pages",
        2,
        expense_pages(
            spark, page(1, 2, 1, body(make_expense_record("2024-02-01", "a", 5000)))
        ),
    )
    run("correct", landing=landing.location, store=store_path)
    table(spark, REPORT_REQUESTS, [(1, None, None, None, [])]).write.parquet(
        str(requests_path)
    )
    run("report", source=store_path, requests=requests_path, output=tmp_path / "report")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report" / "top")), "total_text"
    ) == [("R$ 5,000.00",)]


def test_query_command_prints_or_writes_results(spark, odd_folder, tmp_path, capsys):
    run("query", "top_spenders", data=odd_folder)
    assert "position" in capsys.readouterr().out
    run("query", "top_spenders", data=odd_folder, into=tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


def test_unknown_query_exits_and_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        run("query", "no_such_report", data="anywhere")
    assert "top_spenders" in capsys.readouterr().err
