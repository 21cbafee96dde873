"""The landing area, which stores raw responses before they are parsed."""

import uuid
from collections.abc import Callable, Collection
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.files import Folder
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.operators.survivors import last_per_key
from tallyroll.schemas import EXPENSE_PAGES, INPUT_TABLES, INT, TEXT, schema
from tallyroll.scratch import materialize, write_new
from tallyroll.sources.tables import AppendTable, input_location

PAGE_KEY = ("run_id", "member_id", "page")

_CORRUPT_RECORD_COLUMN = "damaged_line"
# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Limit extrapolation from one write's throughput: the batch size grows by at most this factor per write.
_MAX_GROWTH_FACTOR = 4


class Landing:
    """A folder of Parquet input tables, each named `<name>.parquet`, with one subfolder per run.

    Refetched expense pages are stored alongside the tables, or at `amendments_location`, and override the originals on read.
    """

    def __init__(
        self, spark: SparkSession, location: str, amendments_location: str | None = None
    ):
        self.spark = spark
        self.location = str(location)
        amendment_schema = schema(EXPENSE_PAGES, amendment=INT)
        self._amendments = AppendTable(
            spark,
            amendments_location or f"{location}/expense_page_amendments",
            amendment_schema,
        )

    def _folder(self, table: str) -> Folder:
        return Folder(self.spark, input_location(self.location, table))

    def runs(self, table: str) -> set[int]:
        """Return the IDs of the runs that have a subfolder in the table."""
        return {
            int(name.removeprefix("run-"))
            for name in self._folder(table).matching("run-*")
        }

    def land(self, table: str, run_id: int, *chunks: DataFrame) -> DataFrame:
        """Write a run's rows unless the run has already landed, and return its stored rows.

        Files are written to a hidden staging folder and committed with a single rename, so batch and streaming
        readers never see a partial run. Chunks are computed sequentially. A retry after a failure computes
        only the missing chunks, provided the run is split the same way.
        """
        return self.land_instalments(
            table,
            run_id,
            len(chunks),
            lambda chunk_range: chunks[chunk_range.start],
            seconds_at_risk=0,
        )

    def land_instalments(
        self,
        table: str,
        run_id: int,
        num_chunks: int,
        get_rows: Callable[[range], DataFrame],
        seconds_at_risk: float,
    ) -> DataFrame:
        """Like `land`, for a run split into `num_chunks` chunks. `get_rows` returns the rows for a range of chunks.

        The fixed overhead of a write would dominate for fast chunks, so they are batched to take about
        `seconds_at_risk` per write, based on the previous write's throughput. Slow chunks are written individually.
        """
        folder = self._folder(table)
        staging_dir = f"_arriving-{run_id}-in-{num_chunks}"
        if not folder.exists(f"run-{run_id}"):
            # Each `piece-*` folder is named after the index of its last chunk.
            written_indices = [
                int(name.rpartition("-")[2])
                for name in folder.matching(f"{staging_dir}/piece-*")
            ]
            pending_chunks = range(max(written_indices, default=-1) + 1, num_chunks)
            batch_size = 1
            while chunk_range := pending_chunks[:batch_size]:
                attempt_dir = f"{staging_dir}/_attempt-{uuid.uuid4().hex}"
                start_time = perf_counter()
                get_rows(chunk_range).selectExpr(
                    *INPUT_TABLES[table].names
                ).write.parquet(f"{folder.location}/{attempt_dir}")
                folder.rename(attempt_dir, f"{staging_dir}/piece-{chunk_range[-1]}")
                growth_factor = min(
                    seconds_at_risk / (perf_counter() - start_time), _MAX_GROWTH_FACTOR
                )
                pending_chunks = pending_chunks[batch_size:]
                batch_size = max(int(batch_size * growth_factor), 1)
            folder.rename(staging_dir, f"run-{run_id}")
        return self._read(table, f"{folder.location}/run-{run_id}")

    def _read(self, table: str, *locations: str) -> DataFrame:
        return (
            self.spark.read.schema(INPUT_TABLES[table])
            .option("recursiveFileLookup", "true")
            .parquet(*locations)
        )

    def read(self, table: str, except_runs: Collection[int] = ()) -> DataFrame:
        """Read a landed table, excluding `except_runs` and skipping file listing for their subfolders."""
        folder = self._folder(table)
        # A missing table is read as empty, but a missing landing root is an error.
        locations = (
            [folder.location] if folder.exists() or not folder.exists("..") else []
        )
        if excluded_dirs := {
            f"run-{run}" for run in self.runs(table).intersection(except_runs)
        }:
            locations = [
                f"{folder.location}/{name}"
                for name in folder.matching("[^_.]*")
                if name not in excluded_dirs
            ]
        rows = self._read(table, *locations)
        if table == "expense_pages" and self._amendments.parts():
            amendments = self._amendments.read()
            unchanged_rows = lookup_join(
                rows,
                materialize_for_stats(amendments.select(*PAGE_KEY).distinct()),
                PAGE_KEY,
                "left_anti",
            )
            rows = unchanged_rows.unionByName(
                last_per_key(amendments, PAGE_KEY, ["amendment"]).drop("amendment")
            ).select(rows.columns)
        return rows.filter(~F.col("run_id").isin(list(except_runs)))

    def amend(self, expense_pages: DataFrame) -> DataFrame:
        """Atomically append pages that supersede earlier responses with the same key, and return the stored rows."""
        amendment_number = F.lit(len(self._amendments.parts()))
        return self._amendments.append(
            "resumed", expense_pages.withColumn("amendment", amendment_number)
        ).drop("amendment")

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream. Micro-batch size is not limited, since a limit could split a run."""
        folder = self._folder(table)
        folder.create()
        reader = self.spark.readStream.schema(INPUT_TABLES[table]).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(folder.location)


def write_json_lines(pages: DataFrame, location: str) -> None:
    """Append responses to a JSON Lines landing folder, one line each, partitioned by `run_id`."""
    pages.write.mode("append").partitionBy("run_id").options(**_JSON_OPTIONS).json(
        location
    )


def read_json_lines(
    spark: SparkSession,
    location: str,
    page_schema: StructType,
    quarantine_location: str,
) -> DataFrame:
    """Read responses from a JSON Lines landing folder, writing corrupt records to `quarantine_location`.

    A record is corrupt if it cannot be parsed with `page_schema`, or if its listing ID or page number is null.
    """
    reader = spark.read.schema(
        schema(page_schema, **{_CORRUPT_RECORD_COLUMN: TEXT})
    ).option("columnNameOfCorruptRecord", _CORRUPT_RECORD_COLUMN)
    records = reader.option("timeZone", "UTC").json(location)
    has_null_key = F.isnull(page_schema.names[0]) | F.isnull("page")
    corrupt_record = F.coalesce(
        _CORRUPT_RECORD_COLUMN,
        F.when(has_null_key, F.to_json(F.struct(*page_schema.names))),
    )
    # Spark parses only the fields a query uses, so materialize here to validate each record once against all fields.
    flagged_records = materialize(
        records.select(
            *page_schema.names,
            corrupt_record.alias(_CORRUPT_RECORD_COLUMN),
            F.expr("_metadata.file_path AS file"),
        )
    )
    write_new(
        flagged_records.filter(f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL").select(
            "run_id", "file", _CORRUPT_RECORD_COLUMN
        ),
        quarantine_location,
    )
    return flagged_records.filter(f"{_CORRUPT_RECORD_COLUMN} IS NULL").select(
        *page_schema.names
    )


def build_page_inventory(pages: DataFrame, id_column: str) -> DataFrame:
    """Return one row per distinct landed page, with its number of `copies` and a checksum instead of its body."""
    metadata_columns = ("fetched_at", "status", "error")
    page_counts = pages.groupBy(
        "run_id",
        id_column,
        "page",
        *metadata_columns,
        F.sha2("body", 256).alias("body_sha256"),
    ).count()
    return page_counts.selectExpr(
        "run_id", id_column, "page", "count AS copies", *metadata_columns, "body_sha256"
    )
