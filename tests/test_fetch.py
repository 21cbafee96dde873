"""Tests for fetching. All services are stubbed, so no test opens a network connection."""

import gzip
import io
import urllib.error
import urllib.request
import urllib.response
from datetime import date
from email.message import Message

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyroll.plans.collect import Service, collect, land_expenses
from tallyroll.plans.ingest import ingest_landed
from tallyroll.plans.resume import resume_listings
from tallyroll.sources import service
from tallyroll.sources.fetch import fetch_listings
from tallyroll.sources.landing import Landing
from tallyroll.sources.service import Manners, request_listing, request_page
from tallyroll.sources.store import Store
from tests.support import (
    body,
    make_expense_record,
    expense_pages,
    page,
    collect_sorted_rows,
)

NO_DELAY_POLICY = Manners(pause_seconds=0, backoff_seconds=0)
FULL = body(make_expense_record("2024-01-01", 1))
EMPTY = body()


def make_stub_source(*responses):
    remaining = iter(responses)

    def source(_key, _page):
        response = next(remaining)
        if isinstance(response, Exception):
            raise response
        return response

    return source


def test_retries_transient_errors_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(service.time, "sleep", delays.append)
    response = request_page(
        make_stub_source((429, ""), TimeoutError(), (503, ""), (200, FULL)),
        1,
        1,
        Manners(),
    )
    assert (response.status, response.attempts, response.error) == (200, 4, None)
    assert delays == [5, 10, 20, 1]


def test_limits_retries_and_does_not_retry_permanent_errors():
    exhausted = request_page(
        make_stub_source(*[ConnectionError("reset")] * 6), 1, 1, NO_DELAY_POLICY
    )
    assert (exhausted.status, exhausted.attempts, exhausted.error) == (
        None,
        6,
        "ConnectionError: reset",
    )
    assert (
        request_page(make_stub_source((404, "")), 1, 1, NO_DELAY_POLICY).attempts == 1
    )


@pytest.mark.parametrize(
    "last", [(200, EMPTY), (200, None), (200, "<html>"), (200, "[1]"), (206, FULL)]
)
def test_pagination_stops_at_first_page_without_usable_records(last):
    assert [
        response.page
        for response in request_listing(
            make_stub_source((200, FULL), last), 1, NO_DELAY_POLICY
        )
    ] == [1, 2]


def test_http_source_paginates_decodes_and_returns_error_responses(monkeypatch):
    requests, headers = [], Message()
    headers["Content-Encoding"] = "gzip"

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, timeout))
        if len(requests) > 1:
            raise urllib.error.HTTPError(
                request.full_url, 429, "", Message(), io.BytesIO(b"Slow down")
            )
        return urllib.response.addinfourl(
            io.BytesIO(gzip.compress("é".encode())), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    members_url = "https://example.invalid/members"
    http_service = Service.over_http(
        members_url + "?term=5", members_url + "/{id}/claims"
    )
    assert http_service.expenses(7, 2) == (200, "é")
    assert http_service.roster(0, 1) == (429, "Slow down")
    assert requests == [
        (
            "https://example.invalid/members/7/claims?pagina=2&itens=100&ordem=ASC&ordenarPor=dataDocumento",
            30,
        ),
        (
            "https://example.invalid/members?term=5&pagina=1&itens=100&ordem=ASC&ordenarPor=nome",
            60,
        ),
    ]


def test_fetch_listings_deduplicates_keys_limits_concurrency_and_isolates_failures(
    spark,
):
    def source(key, page_number):
        if key == 13:
            raise ConnectionError("reset")
        return 200, FULL if page_number <= (600 if key == 0 else 1) else EMPTY

    keys_df = spark.range(0, 80, numPartitions=16).selectExpr("id % 40 AS member_id")
    pages_pdf = (
        fetch_listings(keys_df, source, 1, NO_DELAY_POLICY)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert pages_pdf.task.nunique() <= NO_DELAY_POLICY.concurrency
    assert pages_pdf.groupby("member_id").size().to_dict() == {
        **dict.fromkeys(range(40), 2),
        0: 601,
        13: 1,
    }
    assert pages_pdf[pages_pdf.error.notna()].member_id.tolist() == [13]


def test_collect_stores_roster_members_and_does_not_refetch_same_run(spark, tmp_path):
    roster_body = body({"id": 1, "nome": "Ana"}, {"id": 2, "nome": "Bruno"})

    def fetch_roster(_chamber, page_number):
        return 200, roster_body if page_number == 1 else EMPTY

    def fetch_expenses(member_id, page_number, after):
        return (
            (500, "") if member_id == 2 else (200, FULL if page_number == 1 else EMPTY)
        )

    landing = Landing(spark, tmp_path / "landing")
    store = Store(spark, tmp_path / "store")
    collect(
        Service(
            fetch_roster,
            fetch_expenses,
            manners=NO_DELAY_POLICY,
            listings_per_instalment=1,
        ),
        landing,
        store,
        run_id=1,
    )
    landed_rows = collect_sorted_rows(landing.read("expense_pages"))
    collect(
        Service(fetch_roster, fetch_expenses, manners=NO_DELAY_POLICY),
        landing,
        store,
        run_id=1,
    )

    assert collect_sorted_rows(landing.read("expense_pages")) == landed_rows
    assert collect_sorted_rows(store.members.read(), "name") == [("Ana",), ("Bruno",)]
    assert collect_sorted_rows(store.expenses.read(), "member_id", "doc_code") == [
        (1, "1")
    ]
    assert collect_sorted_rows(store.quarantine.read(), "source_id", "reason") == [
        (2, "http_error")
    ]


def test_scheduled_collect_uses_next_run_id_and_ingests_backlog_first(spark, tmp_path):
    roster_body = body({"id": 1, "nome": "Ana"})
    newer_body = body(make_expense_record("2024-06-01", "newer"))
    stub_service = Service(
        lambda _chamber, page_number: (200, roster_body if page_number == 1 else EMPTY),
        lambda _member_id, page_number, after: (
            200,
            newer_body if page_number == 1 else EMPTY,
        ),
        manners=NO_DELAY_POLICY,
    )
    landing = Landing(spark, tmp_path / "landing")
    store = Store(spark, tmp_path / "store")
    landing.land("expense_pages", 4, expense_pages(spark, page(1, 4, 1, FULL)))
    collect(stub_service, landing, store)
    assert collect_sorted_rows(store.expenses.read(), "doc_code", "added_run") == [
        ("1", 4),
        ("newer", 5),
    ]


def test_interrupted_landing_hides_partial_data_and_resumes_missing_batches(
    spark, tmp_path
):
    def make_batch(member_id: int, page_body: str):
        return expense_pages(spark, page(member_id, 1, 1, page_body))

    landing = Landing(spark, tmp_path)
    failing_df = make_batch(2, "lost").withColumn(
        "error", F.raise_error("executor lost").cast("string")
    )
    with pytest.raises(PySparkException, match="executor lost"):
        landing.land("expense_pages", 1, make_batch(1, "first try"), failing_df)
    assert landing.read("expense_pages").isEmpty()

    landing.land(
        "expense_pages", 1, make_batch(1, "second try"), make_batch(2, "second try")
    )
    assert collect_sorted_rows(landing.read("expense_pages"), "member_id", "body") == [
        (1, "first try"),
        (2, "second try"),
    ]


def test_fast_batches_share_writes_and_each_page_is_requested_once(spark, tmp_path):
    request_log_path = tmp_path / "requests"

    def fetch_expenses(member_id, page_number, after):
        with request_log_path.open("a") as log:
            log.write(f"{member_id}/{page_number}\n")
        return 200, FULL if page_number == 1 else EMPTY

    members_df = spark.range(40).selectExpr("id AS member_id", "date(NULL) AS after")
    stub_service = Service(
        None, fetch_expenses, manners=NO_DELAY_POLICY, listings_per_instalment=2
    )
    landed_df = land_expenses(stub_service, Landing(spark, tmp_path), 1, members_df)
    expected = [
        (member_id, page_number) for member_id in range(40) for page_number in (1, 2)
    ]
    assert collect_sorted_rows(landed_df, "member_id", "page") == expected
    assert sorted(request_log_path.read_text().split()) == sorted(
        f"{member_id}/{page_number}" for member_id, page_number in expected
    )
    assert len(list(tmp_path.glob("expense_pages.parquet/run-1/piece-*"))) <= 10


@pytest.mark.parametrize(
    ("seconds_each", "widths"),
    [(1, [1, 4, 7]), (10, [1, 3, 3, 3, 2]), (1800, [1] * 12)],
)
def test_batches_per_write_adapt_to_checkpoint_interval(
    spark, tmp_path, monkeypatch, seconds_each, widths
):
    batches_per_write = []
    monkeypatch.setattr(
        "tallyroll.sources.landing.perf_counter",
        lambda: seconds_each * sum(batches_per_write),
    )

    def make_pages(batch_range: range):
        batches_per_write.append(len(batch_range))
        return expense_pages(
            spark, *(page(member_id, 1, 1, EMPTY) for member_id in batch_range)
        )

    landed_df = Landing(spark, tmp_path).land_instalments(
        "expense_pages", 1, 12, make_pages, seconds_at_risk=30
    )
    assert collect_sorted_rows(landed_df, "member_id") == [
        (member_id,) for member_id in range(12)
    ]
    assert batches_per_write == widths


def test_interrupted_landing_resumes_after_last_multi_batch_write(spark, tmp_path):
    def land(page_body: str, failing: int | None = None):
        def make_pages(batch_range: range):
            if failing in batch_range:
                raise InterruptedError
            return expense_pages(
                spark, *(page(member_id, 1, 1, page_body) for member_id in batch_range)
            )

        return Landing(spark, tmp_path).land_instalments(
            "expense_pages", 1, 30, make_pages, float("inf")
        )

    with pytest.raises(InterruptedError):
        land("first try", failing=25)
    assert Landing(spark, tmp_path).read("expense_pages").isEmpty()
    expected = [
        (member_id, "first try" if member_id < 21 else "second try")
        for member_id in range(30)
    ]
    assert collect_sorted_rows(land("second try"), "member_id", "body") == expected


def test_http_source_requests_from_day_after_watermark():
    source = Service.over_http(
        "", "https://example.invalid/{id}", since_parameter="from"
    ).expenses
    assert source.address(7, 1, after=date(2024, 2, 29)).endswith("&from=2024-03-01")
    assert "from" not in source.address(7, 1)


@pytest.mark.parametrize(("lookback_days", "requests"), [(0, 3), (4, 5), (None, 8)])
def test_incremental_run_reduces_requests_without_losing_records(
    spark, tmp_path, lookback_days, requests
):
    roster_body = body({"id": 1, "nome": "Ana"})

    def make_service(num_days: int) -> Service:
        days = [date(2024, 1, offset + 1) for offset in range(num_days)]
        pages = {
            day: body(
                *(
                    make_expense_record(str(doc_date), str(doc_date))
                    for doc_date in days[i : i + 2]
                )
            )
            for i, day in enumerate(days)
        }

        def fetch_expenses(_member_id, page_number, after):
            page_start_dates = [day for day in days if after is None or day > after][
                ::2
            ]
            return 200, (
                pages[page_start_dates[page_number - 1]]
                if page_number <= len(page_start_dates)
                else EMPTY
            )

        return Service(
            lambda _chamber, page_number: (
                200,
                roster_body if page_number == 1 else EMPTY,
            ),
            fetch_expenses,
            manners=NO_DELAY_POLICY,
        )

    landing = Landing(spark, tmp_path / "landing")
    store = Store(spark, tmp_path / "store")
    for num_days in (10, 13):
        collect(make_service(num_days), landing, store, lookback_days=lookback_days)
    assert collect_sorted_rows(
        landing.read("expense_pages").groupBy("run_id").count()
    ) == [(1, 6), (2, requests)]
    assert collect_sorted_rows(store.expenses.read().groupBy("added_run").count()) == [
        (1, 10),
        (2, 3),
    ]


def test_resume_fills_gaps_reuses_successful_pages_and_retries_only_failures(
    spark, tmp_path
):
    refetched_body = body(make_expense_record("2024-01-02", "refetched"))
    after_gap_body = body(make_expense_record("2024-01-03", "beyond the gap"))

    def source(member_id, page_number):
        return (
            (404, "")
            if member_id == 3
            else (200, refetched_body if (member_id, page_number) == (1, 2) else EMPTY)
        )

    landing = Landing(spark, tmp_path / "landing")
    members_df = spark.range(2, 5).toDF("member_id")
    incomplete_listing = [
        page(1, 7, 1, FULL),
        page(1, 7, 2, FULL, 500),
        page(1, 7, 2, FULL, 500),
        page(1, 7, 3, after_gap_body),
    ]
    landing.land(
        "expense_pages",
        7,
        expense_pages(spark, *incomplete_listing, page(2, 7, 1, EMPTY)),
    )
    requested_pages = [
        collect_sorted_rows(
            resume_listings(landing, members_df, source, NO_DELAY_POLICY),
            "member_id",
            "page",
        )
        for _ in range(2)
    ]
    assert requested_pages == [[(1, 2), (1, 4), (3, 1), (4, 1)], [(3, 1)]]

    store = Store(spark, tmp_path / "store")
    ingest_landed(store, landing)
    assert collect_sorted_rows(store.expenses.read(), "doc_code") == [
        ("1",),
        ("beyond the gap",),
        ("refetched",),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "source_id", "reason") == [
        (3, "http_error")
    ]
