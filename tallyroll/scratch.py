"""Intermediate tables, kept in the shared folder named by `spark.checkpoint.dir`.

A written table cuts lineage, outlives any executor and has a size that Spark can plan joins with.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyroll.files import Folder

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_folder = Folder(spark, f"{tempfile.gettempdir()}/tallyroll-{uuid.uuid4().hex}")
    temp_folder.create_temporary()
    context.setCheckpointDir(temp_folder.location)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder, deleted when the enclosing `scratch_scope` or, failing that, the application exits."""
    folder = Folder(
        spark, f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created inside the block, so they do not accumulate in long-running jobs."""
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard_temporary()


def write_new(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write `rows` as Parquet to a location that must not exist yet, and read them back with the `reader` session.

    `reader` defaults to the DataFrame's own session. A streaming micro-batch's session has AQE disabled.
    """
    rows.write.partitionBy(list(partition_by)).parquet(location)
    written_rows = (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(location)
    )
    return written_rows.select(*rows.columns) if partition_by else written_rows


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write `rows` to a scratch table to avoid recomputation, and return that table."""
    return write_new(
        rows,
        f"{create_scratch_folder(reader or rows.sparkSession, 'table')}/rows",
        partition_by,
        reader,
    )
