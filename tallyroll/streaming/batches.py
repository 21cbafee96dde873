"""Run streaming queries in micro-batches and replay archived runs through them."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyroll.plans.delivery import filter_by_runs, collect_run_ids
from tallyroll.scratch import scratch_scope
from tallyroll.session import run_concurrently
from tallyroll.sources.landing import Landing


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval. Without `every`, the query processes available data and stops."""

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. It must be idempotent, as a failure can replay the last batch.

        Spark rereads a batch, with all its columns, each time it is used. A consumer that needs it more
        than once should materialize it first.
        """

        def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(on_batch).trigger(**trigger).start()


def union_streams(landing: Landing, left_table: str, right_table: str) -> DataFrame:
    """Union two landing tables into one stream with one checkpoint. The `origin` column names each row's table."""
    left_df, right_df = (
        landing.stream(table).withColumn("origin", F.lit(table))
        for table in (left_table, right_table)
    )
    return left_df.unionByName(right_df, allowMissingColumns=True)


def replay(
    archive: Mapping[str, DataFrame],
    landing: Landing,
    start_query: Callable[[], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Backfill a stream from archived tables.

    Runs land in ascending order, in up to `num_chunks` chunks. After each chunk, the query resumes from its
    checkpoint, processes the available data and stops.
    """
    run_ids = collect_run_ids(*archive.values())
    chunk_size = max(math.ceil(len(run_ids) / num_chunks), 1)
    for offset in range(0, max(len(run_ids), 1), chunk_size):
        writes = [
            partial(landing.land, table, run_id, filter_by_runs(df, [run_id]))
            for table, df in archive.items()
            for run_id in run_ids[offset : offset + chunk_size]
        ]
        run_concurrently(landing.spark, *writes)
        start_query().awaitTermination()
