"""Compare every query that has a SQL equivalent against DuckDB, on edge-case tables and sample data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyroll.cli import get_named_queries
from tallyroll.queries import (
    audits_sql,
    loads_sql,
    pages,
    pages_sql,
    reports_sql,
    requests_sql,
    streams_sql,
)
from tests.comparison import assert_matches_sql, get_sample_folder
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        streams_sql,
        loads_sql,
        requests_sql,
        pages_sql,
        audits_sql,
        reports_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
APPROXIMATE_QUERIES = {
    name
    for name in QUERIES
    if name.startswith("approx_") or QUERIES[name].__module__.endswith("models")
}


def make_session(spark, settings: dict[str, str]):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_folder, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    extreme_folder = tmp_path_factory.mktemp("extreme")
    write_edge_case_tables(extreme_folder, seed=3, extreme=True)
    scenarios = {
        "odd": (spark, odd_folder),
        "odd_as_if_large": (make_session(spark, LARGE_DATA_SETTINGS), odd_folder),
        # At this threshold, only some of the tables are small enough to broadcast.
        "extreme": (
            make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}),
            str(extreme_folder),
        ),
    }

    def compare(name: str, tables: str) -> None:
        session, folder = (
            (spark, get_sample_folder("sf0.001"))
            if tables == "sample"
            else scenarios[tables]
        )
        assert_matches_sql(QUERIES[name](session, folder), SQL_STATEMENTS[name], folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "odd_as_if_large", "extreme", "sample"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_ingest_rejects_match_sql_and_include_payload(spark, odd_folder):
    rejects_df = pages.ingest_rejects(spark, odd_folder)
    assert_matches_sql(
        rejects_df.drop("payload"), pages_sql.REJECTS_WITHOUT_PAYLOAD, odd_folder
    )
    assert rejects_df.filter("payload IS NULL").isEmpty()


def test_only_approximate_free_text_and_collation_queries_lack_sql():
    assert set(QUERIES) - set(SQL_STATEMENTS) == APPROXIMATE_QUERIES | {
        "ingest_rejects",
        "category_lookalikes",
    }
