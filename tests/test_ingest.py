"""Tests for ingestion rules, failure recovery and idempotency, with hand-computed expected results."""

import pytest

from tallyroll.plans import ingest
from tallyroll.plans.delivery import Delivery
from tallyroll.plans.early_stop import ingest_until_stop
from tallyroll.schemas import EXPENSES, MEMBERS
from tallyroll.scratch import materialize
from tallyroll.sources.landing import Landing
from tallyroll.sources.store import Store
from tallyroll.sources.tables import Table
from tests.support import (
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


@pytest.fixture(scope="module")
def opening(spark, tmp_path_factory) -> tuple[str, str]:
    members_path, expenses_path = (
        str(tmp_path_factory.mktemp("opening") / name)
        for name in ("members", "expenses")
    )
    table(
        spark, MEMBERS, [(1, "Ana", "PA", "SP"), (3, "Carla", "PB", "MG")]
    ).write.parquet(members_path)
    table(spark, EXPENSES, [("100", 1, "2024-01-10", 1, "FUEL")]).write.parquet(
        expenses_path
    )
    return members_path, expenses_path


@pytest.fixture
def store(spark, opening, tmp_path) -> Store:
    return Store(spark, tmp_path / "store").adopt(*opening)


@pytest.fixture(scope="module")
def landed(spark):
    roster = roster_pages(
        spark,
        page(
            0,
            1,
            1,
            body({"id": 1, "nome": "Ana", "siglaPartido": "PZ"}, {"nome": "Jair"}),
        ),
    )
    records_without_code = [
        make_expense_record("2023-05-02", None),
        make_expense_record("2023-05-03", None),
    ]
    expenses = expense_pages(
        spark,
        page(
            1,
            1,
            1,
            body(
                make_expense_record("2024-01-09", 99),
                make_expense_record("2024-01-10T23:00:00", 101),
            ),
        ),
        page(
            1,
            1,
            2,
            body(
                make_expense_record("2024-01-11T00:00:00", "A7"),
                make_expense_record("2024-01-12", "A7"),
            ),
        ),
        page(
            2,
            1,
            1,
            body(
                make_expense_record("2023-05-01", 100),
                *records_without_code,
                make_expense_record("", 200),
            ),
        ),
        page(
            2,
            1,
            2,
            body(
                make_expense_record("2023-06-01", 203),
                make_expense_record("2024-13-01", 201),
            ),
        ),
        page(2, 1, 3, "Not found", 404),
        page(2, 1, 4, body(make_expense_record("2024-02-01", 202))),
    )
    return materialize(roster), materialize(expenses)


def get_added_codes(store: Store) -> list[str]:
    return [
        code
        for (code,) in collect_sorted_rows(
            store.expenses.read().filter("added_run IS NOT NULL"), "doc_code"
        )
    ]


def test_ingest_loads_logs_and_quarantines_idempotently(store, landed):
    for _attempt in range(2):
        ingest.ingest_pages(store, *landed)
        assert get_added_codes(store) == ["203", "A7", "None"]
        assert collect_sorted_rows(store.members.read(), *MEMBERS.names) == [
            (1, "Ana", "PZ", "??"),
            (3, "Carla", "PB", "MG"),
        ]
        assert collect_sorted_rows(store.run_log.read()) == [(1, 9, 1, 2, 3, 3, 4)]
        assert collect_sorted_rows(
            store.quarantine.read(), "source_id", "page", "pos", "reason"
        ) == [
            (0, 1, 1, "missing_field"),
            (1, 2, 1, "duplicate_code"),
            (2, 1, 0, "duplicate_code"),
            (2, 1, 2, "duplicate_code"),
            (2, 1, 3, "missing_date"),
            (2, 2, 1, "bad_date"),
            (2, 3, -1, "http_error"),
        ]


def test_scheduled_ingest_does_not_read_completed_runs(spark, store, landed, tmp_path):
    landing = Landing(spark, tmp_path / "landing")
    for name, pages in zip(("roster_pages", "expense_pages"), landed):
        landing.land(name, 1, pages)
    ingest.ingest_landing(spark, landing.location, store.location)

    # Inject corrupt Parquet files, which would fail the job if it opened them.
    for run_dir in (tmp_path / "landing").glob("*/run-1"):
        (run_dir / "torn.parquet").write_text("PAR1 and nothing else")
    ingest.ingest_landing(spark, landing.location, store.location)
    assert get_added_codes(store) == ["203", "A7", "None"]


def test_strict_ingest_stops_at_page_with_no_new_records_or_an_invalid_record(
    store, landed
):
    for _attempt in range(2):
        assert collect_sorted_rows(ingest_until_stop(store, landed[1])) == [
            (1, 1, 1, "nothing_new", 0),
            (1, 2, 2, "bad_record", 1),
        ]
    assert get_added_codes(store) == ["None"]


def test_rebuild_keeps_late_arriving_documents_and_requires_empty_store(
    spark, store, landed, tmp_path
):
    rebuilt = Store(spark, tmp_path / "rebuilt")
    ingest.rebuild_store(rebuilt, *landed)
    assert get_added_codes(rebuilt) == ["100", "101", "203", "99", "A7", "None"]
    with pytest.raises(FileExistsError):
        ingest.rebuild_store(store, *landed)


@pytest.mark.parametrize("fatal", ["quarantine", "expenses"])
def test_failed_rebuild_can_be_retried(spark, landed, tmp_path, monkeypatch, fatal):
    write_files = Table.write_files
    rebuilt = Store(spark, tmp_path)

    def fail_after_writing(self, part, df):
        write_files(self, part, df)
        if self.folder.location.endswith(fatal):
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "write_files", fail_after_writing)
        ingest.rebuild_store(rebuilt, *landed)

    ingest.rebuild_store(rebuilt, *landed)
    assert get_added_codes(rebuilt) == ["100", "101", "203", "99", "A7", "None"]
    assert collect_sorted_rows(rebuilt.quarantine.read(), "reason") == [
        ("bad_date",),
        ("http_error",),
        ("missing_date",),
        ("missing_field",),
    ]


def test_rebuilt_or_compacted_runs_are_not_reloaded(spark, landed, tmp_path):
    rebuilt = Store(spark, tmp_path / "rebuilt")
    ingest.rebuild_store(rebuilt, *landed)
    compacted = rebuilt.compact_into(tmp_path / "compacted")
    ingest.ingest_pages(compacted, *landed)
    assert len(compacted.expenses.parts()) == len(compacted.members.parts()) == 1
    assert collect_sorted_rows(compacted.quarantine.read()) == collect_sorted_rows(
        rebuilt.quarantine.read()
    )


@pytest.mark.parametrize(
    ("days", "expected"), [(0, []), (1, ["same"]), (None, ["old", "same"])]
)
def test_grace_period_moves_watermark_back(spark, store, days, expected):
    dates_by_code = {"same": "2024-01-10", "old": "2024-01-09", "undated": None}
    feed = expense_feed(
        spark, *((1, 1, day, 1, code) for code, day in dates_by_code.items())
    )
    ingest.load_runs(store, Delivery.of_feeds(materialize(feed)), days)
    assert get_added_codes(store) == expected


@pytest.fixture(scope="module")
def two_runs(spark) -> Delivery:
    expenses = expense_feed(
        spark,
        (1, 1, "2024-02-01", 1, "a"),
        (1, 1, "2042-01-01", 1, "100"),
        (2, 1, "2024-01-20", 1, "behind the mark of run 1"),
        (2, 1, "2024-03-01", 1, "b"),
        (2, 1, "2024-04-01", 1, "c"),
    )
    members = member_feed(spark, (1, 1, "Ana", "PB"), (2, 1, "Ana", None))
    return Delivery.of_feeds(materialize(expenses), materialize(members))


@pytest.mark.parametrize(
    "fatal", ["expenses/run-2", "run_log/load", "quarantine/rejects"]
)
def test_restart_after_partial_write_matches_uninterrupted_job(
    spark, store, two_runs, monkeypatch, fatal
):
    write_files = Table.write_files

    def interrupt_mid_write(self, part, df):
        if not f"{self.folder.location}/{part.label}".endswith(fatal):
            return write_files(self, part, df)
        # Write the latest expense first. If it advanced the watermark, the earlier one would never be loaded.
        write_files(
            self,
            part,
            df.filter("doc_code = 'c'" if "doc_code" in df.columns else "run_id = 2"),
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "write_files", interrupt_mid_write)
        ingest.ingest(store, two_runs)

    restarted = Store(spark, store.location)
    ingest.ingest(restarted, two_runs)
    assert get_added_codes(restarted) == ["a", "b", "c"]
    assert collect_sorted_rows(restarted.members.read(), "member_id", "party") == [
        (1, None),
        (3, "PB"),
    ]
    assert collect_sorted_rows(restarted.run_log.read()) == [
        (1, 2, 0, 0, 1, 1, 2),
        (2, 3, 0, 1, 0, 2, 4),
    ]
    assert collect_sorted_rows(restarted.quarantine.read(), "run_id", "reason") == [
        (1, "duplicate_code")
    ]


def test_restart_between_logging_and_commit_does_not_duplicate_logs(
    spark, store, two_runs, monkeypatch
):
    commit = Table.commit

    def interrupt_last_run_commit(self, part):
        if part.label == "run-2":
            raise KeyboardInterrupt
        return commit(self, part)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "commit", interrupt_last_run_commit)
        ingest.ingest(store, two_runs)

    ingest.ingest(store, two_runs)
    assert get_added_codes(store) == ["a", "b", "c"]
    assert collect_sorted_rows(store.run_log.read()) == [
        (1, 2, 0, 0, 1, 1, 2),
        (2, 3, 0, 1, 0, 2, 4),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "run_id", "reason") == [
        (1, "duplicate_code")
    ]


def test_compaction_preserves_stop_log_and_does_not_affect_late_rosters_or_later_loads(
    spark, store, landed, two_runs, tmp_path
):
    stop_log_rows = collect_sorted_rows(ingest_until_stop(store, landed[1]))
    compacted = store.compact_into(tmp_path / "compacted")
    assert collect_sorted_rows(ingest_until_stop(compacted, landed[1])) == stop_log_rows

    for target in (store, compacted):
        ingest.ingest_pages(target, landed[0], expense_pages(spark))
        assert collect_sorted_rows(target.members.read(), "party") == [("PB",), ("PZ",)]
        ingest.ingest(target, two_runs)
    for name in ("members", "expenses", "run_log", "quarantine", "stop_log"):
        assert collect_sorted_rows(
            getattr(compacted, name).read()
        ) == collect_sorted_rows(getattr(store, name).read())
