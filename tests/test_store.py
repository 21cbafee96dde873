"""Tests for stored tables and scratch folders: failure recovery, idempotent writes and file immutability."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyroll.files import Folder
from tallyroll.operators.incremental import find_redelivered_rows
from tallyroll.plans.corrections import apply_corrections
from tallyroll.plans.delivery import Delivery
from tallyroll.plans.ingest import ingest, insert_new_expenses
from tallyroll.plans.summary import refresh_summary
from tallyroll.schemas import EXPENSES, MEMBERS
from tallyroll.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
)
from tallyroll.sources.store import ExpenseTable, Store
from tallyroll.sources.tables import Table, input_location, read_input
from tests.support import expense_feed, member_feed, collect_sorted_rows


def get_file_mtimes(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


@pytest.fixture
def store(spark, odd_folder, tmp_path) -> Store:
    members_path, expenses_path = (
        input_location(odd_folder, name) for name in ("members", "expenses")
    )
    return Store(spark, tmp_path / "store").adopt(members_path, expenses_path)


def test_external_tables_are_read_in_place_and_not_modified(spark, odd_folder, store):
    mtimes_before = get_file_mtimes(odd_folder)
    insert_new_expenses(store, expense_feed(spark, (1, 1, "2025-01-01", 5, "fresh")))
    store.upsert_members("feed", member_feed(spark, (1, 1, "Ana", "NEW")))
    reopened = Store(spark, store.location)
    assert (
        reopened.expenses.read().count()
        == read_input(spark, odd_folder, "expenses").count() + 1
    )
    assert collect_sorted_rows(
        reopened.members.read().filter("member_id = 1"), "party"
    ) == [("NEW",)]
    assert get_file_mtimes(odd_folder) == mtimes_before


def test_failed_write_leaves_previous_table_readable(spark, store):
    rows_before = collect_sorted_rows(store.members.read())
    failing_col = F.raise_error("disk full").cast("string")
    with pytest.raises(PySparkException, match="disk full"):
        store.members.replace(
            "doomed", store.members.read().withColumn("name", failing_col)
        )
    assert collect_sorted_rows(store.members.read()) == rows_before
    assert (
        store.upsert_members("next", member_feed(spark, (1, 500, "New", "PA"))).count()
        == len(rows_before) + 1
    )


def test_empty_or_replayed_batch_inserts_no_rows(spark, store):
    mtimes_before = get_file_mtimes(store.location)
    assert insert_new_expenses(store, expense_feed(spark)).isEmpty()
    assert get_file_mtimes(store.location) == mtimes_before

    batch_df = expense_feed(
        spark, (1, 1, "1999-01-01", 5, "TK7 "), (1, 1, "1999-01-01", 5, "TK7")
    )
    assert collect_sorted_rows(insert_new_expenses(store, batch_df), "doc_code") == [
        ("TK7 ",)
    ]
    assert insert_new_expenses(store, batch_df).isEmpty()


def test_inserts_keep_doc_codes_bucketed_without_shuffle_or_rewrite(
    spark, store, nothing_is_small, capsys
):
    batch_df = expense_feed(
        spark, *((1, 1, "2025-01-01", 5, code) for code in ("TK7", "first", "second"))
    )
    assert collect_sorted_rows(
        insert_new_expenses(store, batch_df.filter("pos < 2")), "doc_code"
    ) == [("first",)]
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(f"{store.location}/codes").items()
        if path.suffix == ".parquet"
    }
    for catalog_table in spark.catalog.listTables(pattern="tallyroll_keys_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    reopened = Store(spark, store.location)

    find_redelivered_rows(reopened.codes(), batch_df).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1

    assert collect_sorted_rows(insert_new_expenses(reopened, batch_df), "doc_code") == [
        ("second",)
    ]
    assert collect_sorted_rows(reopened.codes()) == collect_sorted_rows(
        reopened.expenses.read(), "doc_code"
    )
    assert mtimes_before.items() <= get_file_mtimes(f"{store.location}/codes").items()


def test_compaction_preserves_all_rows(spark, store, tmp_path):
    insert_new_expenses(
        store,
        expense_feed(spark, (1, 1, "0001-01-01", "9999999999999999.99", "ancient")),
    )
    compacted = store.compact_into(tmp_path / "copy")
    assert len(compacted.expenses.parts()) == 1
    assert collect_sorted_rows(compacted.expenses.read()) == collect_sorted_rows(
        store.expenses.read()
    )
    assert collect_sorted_rows(
        compacted.members.read(), *MEMBERS.names
    ) == collect_sorted_rows(store.members.read(), *MEMBERS.names)
    for file in (tmp_path / "copy" / "expenses").rglob("*.parquet"):
        member_ids = pq.read_table(file, columns=["member_id"], partitioning=None)[
            "member_id"
        ].to_pylist()
        assert member_ids == sorted(member_ids)
    assert compacted.expenses.read().columns[: len(EXPENSES)] == EXPENSES.names
    with pytest.raises(FileExistsError):
        store.compact_into(compacted.location)


def test_failed_compaction_preserves_data_and_can_be_retried(
    spark, store, tmp_path, monkeypatch
):
    ingest(store, Delivery.of_feeds(expense_feed(spark, (1, 1, None, 5, "undated"))))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ExpenseTable, "write_files", lambda *_: 1 / 0)
        store.compact_into(tmp_path / "copy")
    compacted = store.compact_into(tmp_path / "copy")
    for name in ("expenses", "run_log", "quarantine"):
        assert (
            collect_sorted_rows(getattr(compacted, name).read())
            == collect_sorted_rows(getattr(store, name).read())
            != []
        )


def test_summary_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    insert_new_expenses(
        store,
        expense_feed(spark, (1, 1, "2024-01-05", 1, "a"), (1, 1, "2024-02-05", 2, "b")),
    )
    refresh_summary(store)
    insert_new_expenses(store, expense_feed(spark, (2, 1, "2024-02-06", None, "c")))
    refresh_summary(store)
    refresh_summary(store)
    assert collect_sorted_rows(store.summary.read()) == [
        (1, "2024-01", 1, 1, 1, 1),
        (1, "2024-02", 2, 1, 2, 2),
    ]
    assert len(store.summary.folder.matching("part=*/month=2024-01")) == 1
    assert len(store.summary.folder.matching("part=*/month=2024-02")) == 2


def test_correction_moves_document_to_new_month_in_all_tables(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path / "store")
    initial_rows = [
        (1, 1, "2042-01-05", 1, "a"),
        (1, 1, "2024-02-05", 2, "b"),
        (1, 1, "2023-07-01", 4, "c"),
    ]
    insert_new_expenses(store, expense_feed(spark, *initial_rows))
    refresh_summary(store)
    rows_before = collect_sorted_rows(store.expenses.read())
    watermarks_before = collect_sorted_rows(store.marks())
    corrections_df = expense_feed(
        spark,
        (2, 1, "2024-02-06", None, "a"),
        (2, 9, "2024-02-07", 5, "b"),
        *initial_rows[2:],
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "commit", lambda *_: 1 / 0)
        apply_corrections(store, corrections_df)
    assert (
        collect_sorted_rows(store.expenses.read()),
        collect_sorted_rows(store.marks()),
    ) == (rows_before, watermarks_before)

    for _attempt in range(2):
        apply_corrections(store, corrections_df)
    assert [store.expenses.months_of(part) for part in store.expenses.parts()[1:]] == [
        ["2024-02"]
    ]
    insert_new_expenses(
        store, expense_feed(spark, (3, 1, "2024-02-01", 8, "d"), *initial_rows)
    )
    refresh_summary(store)
    for target in (store, store.compact_into(tmp_path / "copy")):
        actual = collect_sorted_rows(
            target.expenses.read(), "doc_code", "month", "corrected_run"
        )
        assert actual == [
            ("a", "2024-02", 2),
            ("b", "2024-02", None),
            ("c", "2023-07", None),
            ("d", "2024-02", None),
        ]
        assert collect_sorted_rows(
            target.summary.read(), "month", "row_count", "total"
        ) == [("2023-07", 1, 4), ("2024-02", 3, 10)]
        assert collect_sorted_rows(
            target.member_totals().selectExpr("row_count", "string(last_date)")
        ) == [(4, "2024-02-06")]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "kept"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "freed"))
        assert all(
            spark.conf.get("spark.checkpoint.dir") in file
            for file in materialize(spark.range(3)).inputFiles()
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_non_temporary_folder_cannot_be_deleted(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).create_temporary()
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).discard_temporary()
    assert tmp_path.exists()
