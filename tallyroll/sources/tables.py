"""Parquet tables with atomic commits, so that a job can be safely interrupted mid-write.

Plain Parquet has no atomic append or merge, so every write goes to a new numbered subdirectory (a part) that is
visible only once its commit marker exists. Nothing is overwritten or deleted: a failed write leaves the table
unchanged, and a DataFrame keeps reading the parts it started with. A table supports one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyroll.files import Folder
from tallyroll.operators.sizing import repartition_for_write, get_shuffle_parallelism
from tallyroll.operators.survivors import last_per_key
from tallyroll.schemas import INPUT_TABLES

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"
_LOCATION_POINTER = "_LOCATION"
_BUCKETS = "_BUCKETS"
_ADOPTED = "adopted"
_RUN_LABEL_PREFIX = "run-"

# Optional metadata files of a part: the runs it includes, and the months whose earlier rows it replaces.
RUNS = "_RUNS"
REPLACED_MONTHS = "_REPLACED_MONTHS"


def input_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `INPUT_TABLES` from `<data_dir>/<name>.parquet`."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_location(data_dir, name))


def require_columns(spark: SparkSession, location: str, schema: StructType) -> None:
    """Raise if the Parquet data lacks a column of `schema`, which Spark would silently read as nulls."""
    actual_cols = {name.lower() for name in spark.read.parquet(location).columns}
    if missing := [name for name in schema.names if name not in actual_cols]:
        raise ValueError(f"{location} lacks the columns {', '.join(missing)}")


def _typed_null_expr(field: StructField) -> str:
    return f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return spark.sql(f"SELECT {', '.join(map(_typed_null_expr, schema))} LIMIT 0")


def run_label(run_id: int) -> str:
    """Return the label of the part written by a run."""
    return f"{_RUN_LABEL_PREFIX}{run_id}"


class Part(NamedTuple):
    """A single write to a table, with its sequence number and a label describing its purpose."""

    number: int
    label: str

    @classmethod
    def of(cls, path: str) -> "Part":
        number, label = re.match(r"part=(\d+)-([^/]+)", path).groups()
        return cls(int(number), label)

    @property
    def folder(self) -> str:
        return f"part={self.number:06d}-{self.label}"


class Table:
    """A directory of parts. With `by_month`, each part is partitioned by its `month` column."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        by_month: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.by_month = by_month
        self.folder = Folder(spark, location)

    def parts(self) -> list[Part]:
        """Return the committed parts, oldest first."""
        return sorted(map(Part.of, self.folder.matching(f"part=*/{_COMMIT_MARKER}")))

    def labels(self) -> set[str]:
        return {part.label for part in self.parts()}

    def note(self, part: Part, name: str, values: Iterable) -> Part:
        """Write a short list of values to a part's metadata file `name`, before the part is committed."""
        self.folder.write_text(
            f"{part.folder}/{name}", " ".join(map(str, sorted(values)))
        )
        return part

    def notes(self, name: str) -> dict[Part, list[str]]:
        """Return the values in the metadata file `name` for each committed part that has one."""
        matching_parts = [
            Part.of(path) for path in self.folder.matching(f"part=*/{name}")
        ]
        committed_parts = (
            part
            for part in matching_parts
            if self.folder.exists(f"{part.folder}/{_COMMIT_MARKER}")
        )
        return {
            part: self.folder.read_text(f"{part.folder}/{name}").split()
            for part in committed_parts
        }

    def runs(self) -> set[int]:
        """Return the IDs of the ingested runs, based on part labels and metadata."""
        label_run_ids = (
            label.removeprefix(_RUN_LABEL_PREFIX)
            for label in self.labels()
            if label.startswith(_RUN_LABEL_PREFIX)
        )
        return set(map(int, set(label_run_ids).union(*self.notes(RUNS).values())))

    def months_of(self, part: Part) -> list[str]:
        """Return the months in a written part, based on its partition directories."""
        return [
            path.rpartition("=")[2]
            for path in self.folder.matching(f"{part.folder}/month=*")
        ]

    def stage(self, label: str, df: DataFrame, sort_cols: Sequence[str] = ()) -> Part:
        """Write a part that is invisible to readers until committed. Columns missing from `df` are null."""
        columns = (
            field.name if field.name in df.columns else _typed_null_expr(field)
            for field in self.schema
        )
        part, df = self._next_part(label), df.selectExpr(*columns)
        if sort_cols:
            df = df.orderBy(*sort_cols)
        elif self.by_month:
            df = repartition_for_write(df, "month")
        self.write_files(part, df)
        return part

    def commit(self, part: Part) -> Part:
        self.folder.write_text(f"{part.folder}/{_COMMIT_MARKER}", "")
        log.info("Wrote %s/%s", self.folder.location, part.folder)
        return part

    def add_part(self, label: str, df: DataFrame) -> Part:
        return self.commit(self.stage(label, df))

    def write_files(self, part: Part, df: DataFrame) -> None:
        df.write.partitionBy(["month"] if self.by_month else []).parquet(
            f"{self.folder.location}/{part.folder}"
        )

    def adopt(self, location: str) -> None:
        """Register existing Parquet data as a part without copying it. The data must not change afterwards."""
        part = self._next_part(_ADOPTED)
        self.folder.write_text(
            f"{part.folder}/{_LOCATION_POINTER}", Folder(self.spark, location).uri()
        )
        self.commit(part)

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        pointers = (
            f"{part.folder}/{_LOCATION_POINTER}"
            for part in parts
            if part.label == _ADOPTED
        )
        dfs = [
            self.read_adopted(self.folder.read_text(pointer)) for pointer in pointers
        ]
        managed_folders = [part.folder for part in parts if part.label != _ADOPTED]
        if managed_folders or not dfs:
            dfs.append(self._read_folders(managed_folders))
        return reduce(DataFrame.union, dfs)

    def read_adopted(self, location: str) -> DataFrame:
        """Read external data registered by `adopt`, filling missing columns with nulls."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(location)
            .selectExpr(*self.schema.names)
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.location
        )
        return reader.parquet(
            *(f"{self.folder.location}/{name}" for name in folders)
        ).selectExpr(*self.schema.names)

    def _next_part(self, label: str) -> Part:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"A label holds letters, digits, hyphens and underscores, unlike {label!r}"
            )
        used_numbers = [Part.of(path).number for path in self.folder.matching("part=*")]
        return Part(max(used_numbers, default=0) + 1, label)


class AppendTable(Table):
    """A table read as the union of all its parts."""

    def read(self) -> DataFrame:
        return self.read_parts(self.parts())

    def parts_beyond(self, derived_table: Table) -> list[Part]:
        """Return the parts not yet in `derived_table`, whose labels must be the last part number each one covers."""
        last_processed = max(map(int, derived_table.labels()), default=0)
        return [part for part in self.parts() if part.number > last_processed]

    def added_since(self, previous_parts: Sequence[Part]) -> DataFrame:
        """Read the parts that are not in `previous_parts`."""
        return self.read_parts(sorted(set(self.parts()) - set(previous_parts)))

    def append(self, label: str, df: DataFrame) -> DataFrame:
        """Append `df` and return its rows as stored."""
        return self.read_parts([self.add_part(label, df)])

    def append_once(self, label: str, df: DataFrame) -> DataFrame:
        """Append `df` idempotently, skipping the write if `label` is committed. Return the label's stored rows."""
        existing_parts = [part for part in self.parts() if part.label == label]
        return (
            self.read_parts(existing_parts)
            if existing_parts
            else self.append(label, df)
        )


class SnapshotTable(Table):
    """A table in which each part is a full snapshot and reads return the latest one."""

    def read(self) -> DataFrame:
        return self.read_parts(self.parts()[-1:])

    def replace(self, label: str, df: DataFrame) -> DataFrame:
        """Write `df` as the new snapshot and return its rows as stored."""
        return self.read_parts([self.add_part(label, df)])

    def upsert(self, label: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Update the rows that match `df` on `key_cols` and insert the rest. `df` is evaluated once."""
        combined = (
            self.read()
            .withColumn("_is_new", F.lit(False))
            .unionByName(df.withColumn("_is_new", F.lit(True)))
        )
        return self.replace(label, last_per_key(combined, key_cols, ["_is_new"]))


class MonthlyTable(Table):
    """A table that reads each month from the latest part containing it, so updates rewrite only affected months."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        super().__init__(spark, location, schema, by_month=True)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the given months, or all months by default."""
        folders, replaced_months = {}, self.notes(REPLACED_MONTHS)
        for part in reversed(self.parts()):
            if months is not None and folders.keys() >= set(months):
                break
            part_folders = {
                month: f"{part.folder}/month={month}" for month in self.months_of(part)
            }
            folders = (
                dict.fromkeys(replaced_months.get(part, ())) | part_folders | folders
            )
        selected_months = folders.keys() if months is None else folders.keys() & months
        return self._read_folders(
            [folders[month] for month in sorted(selected_months) if folders[month]]
        )


class BucketedKeys(Table):
    """An append-only table of keys, bucketed so that a join on them shuffles only the other side.

    All parts append to one directory, registered in Spark's catalog as a bucketed table. Part directories hold only
    the commit marker. A failed write may therefore leave some keys behind, and a retry may duplicate them.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        super().__init__(spark, location, schema)
        (self._key,) = schema.names

    def _registered(self) -> tuple[str, int]:
        """Register the table if needed. Return its name and bucket count (the shuffle partition count at first use)."""
        if not self.folder.exists(f"keys/{_BUCKETS}"):
            self.folder.write_text(
                f"keys/{_BUCKETS}", str(get_shuffle_parallelism(self.spark))
            )
        location = f"{self.folder.uri()}/keys"
        num_buckets = int(self.folder.read_text(f"keys/{_BUCKETS}"))
        table_name = f"tallyroll_keys_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}) USING parquet
                CLUSTERED BY ({self._key}) INTO {num_buckets} BUCKETS LOCATION {{location}}""",
            location=location,
        )
        return table_name, num_buckets

    def write_files(self, part: Part, df: DataFrame) -> None:
        table_name, num_buckets = self._registered()
        df.repartition(num_buckets, self._key).write.insertInto(table_name)

    def read(self) -> DataFrame:
        table_name, _ = self._registered()
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)
