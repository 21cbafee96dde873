"""The store: one directory holding the members and expenses tables, their derived tables and the job logs."""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll import schemas
from tallyroll.functions.months import month_of
from tallyroll.operators import incremental
from tallyroll.operators.sizing import repartition_for_write
from tallyroll.session import run_concurrently
from tallyroll.sources.tables import (
    REPLACED_MONTHS,
    RUNS,
    AppendTable,
    BucketedKeys,
    MonthlyTable,
    Part,
    SnapshotTable,
    Table,
    create_empty_df,
)

_REVISION = "revision"


class UnreadableStore(Exception):
    """A table that a job depends on is missing from the store, or cannot be read."""


@contextmanager
def failing_clearly() -> Iterator[None]:
    """Raise `UnreadableStore` with the file name when a task fails on a corrupt or missing file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if error_match := re.search(r"\[FAILED_READ_FILE[A-Z_.]*\] (.*)", str(error)):
            raise UnreadableStore(error_match[1]) from error
        raise


class ExpenseTable(AppendTable):
    """The expenses table, partitioned by expense month so that reads of a period can prune partitions."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark,
            location,
            schemas.schema(schemas.STORED_EXPENSES, month=schemas.TEXT),
            by_month=True,
        )

    def stage(self, label: str, df: DataFrame, sort_cols: Sequence[str] = ()) -> Part:
        return super().stage(label, df.withColumn("month", month_of()), sort_cols)

    def read_adopted(self, location: str) -> DataFrame:
        return super().read_adopted(location).withColumn("month", month_of())

    def revise(self, months: Collection[str], df: DataFrame) -> None:
        """Atomically replace all expenses in `months` with `df`, which must have the same document codes."""
        self.commit(self.note(self.stage(_REVISION, df), REPLACED_MONTHS, months))

    def revised_months(self, parts: Sequence[Part]) -> set[str]:
        """Return the months whose earlier rows are replaced by a revision in `parts`."""
        revisions = [part for part in parts if part.label == _REVISION]
        months_by_part = self.notes(REPLACED_MONTHS) if revisions else {}
        return {month for part in revisions for month in months_by_part[part]}

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read `parts`, excluding rows superseded by a later revision among them."""
        revision_index = max(
            (index for index, part in enumerate(parts) if part.label == _REVISION),
            default=0,
        )
        if not revision_index:
            return super().read_parts(parts)
        earlier_df = self.read_parts(parts[:revision_index]).filter(
            ~F.col("month").isin(*self.revised_months(parts[revision_index:]))
        )
        return earlier_df.union(super().read_parts(parts[revision_index:]))


def _opening(
    table: Table,
    df: DataFrame,
    run_ids: Collection[int] = (),
    sort_cols: Sequence[str] = (),
) -> tuple[Table, Callable[[], Part]]:
    """Return the table and a callable that stages its initial part."""
    return table, lambda: table.note(
        table.stage("opening", df, sort_cols), RUNS, run_ids
    )


class Store:
    """The tables under one location. A location with no data yet is an empty store."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    @cached_property
    def members(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.location}/members", schemas.STORED_MEMBERS
        )

    @cached_property
    def expenses(self) -> ExpenseTable:
        return ExpenseTable(self.spark, f"{self.location}/expenses")

    @cached_property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.location}/quarantine", schemas.REJECTS)

    @cached_property
    def run_log(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.location}/run_log", schemas.RUN_LOG)

    @cached_property
    def summary(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.location}/summary", schemas.MONTHLY_SUMMARY
        )

    @cached_property
    def stop_log(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.location}/stop_log", schemas.STOP_LOG)

    @cached_property
    def _totals(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.location}/member_totals", schemas.MEMBER_TOTALS
        )

    @cached_property
    def _codes(self) -> BucketedKeys:
        return BucketedKeys(
            self.spark, f"{self.location}/codes", schemas.schema(doc_code=schemas.TEXT)
        )

    def adopt(self, members: str | None = None, expenses: str | None = None) -> "Store":
        """Initialize an empty store from existing Parquet tables without copying them. They are never modified."""
        self.require_empty()
        for table, location in ((self.members, members), (self.expenses, expenses)):
            if location is not None:
                table.adopt(location)
        return self

    def _open_with(self, *writes: tuple[Table, Callable[[], Part]]) -> "Store":
        """Stage a part for every table before committing any, so a failed initial load leaves the store empty."""
        self.require_empty()
        for (table, _), part in zip(
            writes, run_concurrently(self.spark, *(stage for _, stage in writes))
        ):
            table.commit(part)
        return self

    def fill(
        self,
        members: DataFrame,
        expenses: DataFrame,
        merged_runs: Collection[int] = (),
        loaded_runs: Collection[int] = (),
    ) -> "Store":
        """Write the initial data to an empty store. Later loads skip the runs already included in each table."""
        return self._open_with(
            _opening(self.members, members, merged_runs),
            _opening(self.expenses, expenses, loaded_runs),
        )

    def compact_into(self, location: str) -> "Store":
        """Copy this store, including logs and progress, compacting each table to one part. The source is unchanged.

        Expenses are clustered by member within each month, so map-side aggregation of member totals stays
        effective for any number of members. A failed compaction can be retried.
        """
        target = Store(self.spark, location)
        log_pairs = [
            (self.quarantine, target.quarantine),
            (self.run_log, target.run_log),
            (self.stop_log, target.stop_log),
        ]
        target._open_with(
            _opening(target.members, self.members.read(), self.merged_runs()),
            *(
                _opening(target_log, log.read().hint("rebalance"))
                for log, target_log in log_pairs
                if log.parts()
            ),
            _opening(
                target.expenses,
                self.expenses.read(),
                self.loaded_runs(),
                ("month", "member_id", "doc_code"),
            ),
        )
        if self.summary.parts() and not self.expenses.parts_beyond(self.summary):
            target.summary.add_part(
                str(target.expenses.parts()[-1].number), self.summary.read()
            )
        return target

    def loaded_runs(self) -> set[int]:
        """Return the IDs of runs whose expenses are stored."""
        return self.expenses.runs()

    def merged_runs(self) -> set[int]:
        """Return the IDs of runs whose rosters are stored."""
        return self.members.runs()

    def finished_runs(self) -> set[int]:
        """Return the IDs of runs with nothing left to store or quarantine."""
        return self.loaded_runs() & self.merged_runs()

    def require_empty(self) -> None:
        if self.members.parts() or self.expenses.parts():
            raise FileExistsError(f"The store at {self.location} is not empty")

    def read_both(self) -> tuple[DataFrame, DataFrame]:
        """Return `(expenses, members)`. Raise if a table is missing, so that it is not mistaken for zero spending."""
        dfs = []
        for table in (self.expenses, self.members):
            if not table.parts():
                raise UnreadableStore(f"No complete table at {table.folder.location}")
            try:
                dfs.append(table.read())
            except AnalysisException as error:
                raise UnreadableStore(
                    f"Cannot read the table at {table.folder.location}"
                ) from error
        return dfs[0], dfs[1]

    def upsert_members(
        self, label: str, records: DataFrame, run_ids: Collection[int] = ()
    ) -> DataFrame:
        """Upsert roster records into the members table and return the new snapshot.

        The runs in `run_ids` are marked as merged.
        """
        part = self.members.stage(
            label, incremental.upsert_members(self.members.read(), records)
        )
        self.members.commit(self.members.note(part, RUNS, run_ids) if run_ids else part)
        return self.members.read_parts([part])

    def member_totals(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Return each member's `row_count`, `total` and `last_date` over all expenses, or the table's first `parts`.

        Results are saved under the last part's number, so the next call reads only the parts added since.
        """
        parts = self.expenses.parts() if parts is None else parts
        if not parts:
            return create_empty_df(self.spark, schemas.MEMBER_TOTALS)
        snapshots = {
            int(part.label): part
            for part in self._totals.parts()
            if int(part.label) <= parts[-1].number
        }
        last_processed = max(snapshots, default=0)
        previous_totals = (
            self._totals.read_parts([snapshots[last_processed]]) if snapshots else None
        )
        pending_parts = [part for part in parts if part.number > last_processed]
        if not pending_parts:
            return previous_totals
        if self.expenses.revised_months(pending_parts):
            previous_totals, pending_parts = None, parts
        totals = incremental.member_totals(
            self.expenses.read_parts(pending_parts), previous_totals
        )
        return self._totals.replace(str(parts[-1].number), totals)

    def marks(self) -> DataFrame:
        """Return each member's high-water mark: the latest stored expense date."""
        return self.member_totals().select("member_id", "last_date")

    def codes(self) -> DataFrame:
        """Return all stored document codes, possibly with duplicates, bucketed so that joins do not shuffle the store.

        Codes from parts added since the last call are bucketed first. Existing codes are not rewritten.
        """
        pending_parts = [
            part
            for part in self.expenses.parts_beyond(self._codes)
            if part.label != _REVISION
        ]
        if pending_parts:
            self._codes.add_part(
                str(pending_parts[-1].number), self.expenses.read_parts(pending_parts)
            )
        return self._codes.read()

    def set_aside(self, rejects: DataFrame, run_ids: Collection[int]) -> None:
        """Append the rejects of the given runs to the quarantine table, skipping those already there."""
        if self.quarantine.parts():
            existing_rejects = self.quarantine.read().filter(
                F.col("run_id").isin(list(run_ids))
            )
            rejects = rejects.join(
                existing_rejects,
                ["source", "run_id", "source_id", "page", "pos"],
                "left_anti",
            )
        self.quarantine.add_part("rejects", repartition_for_write(rejects))
