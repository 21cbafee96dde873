"""Fetch paginated listings in parallel on the executors.

`policy.concurrency` tasks each make one request at a time, which caps concurrency across the cluster. Pages are
yielded in small batches, so a listing may be of any length. Every action on a returned DataFrame repeats the
requests, so write it once and use the written copy.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyroll.schemas import INT, LONG, RESPONSE_FIELDS, schema
from tallyroll.sources import service
from tallyroll.sources.service import Manners, PageSource, Response, request_listing

# Serialize the request code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(service)

_PAGES_PER_BATCH = 256


def _fetch(
    requests: DataFrame,
    fetch_listing: Callable[[int, Iterator[dict]], Iterator[Response]],
    num_partitions: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Call `fetch_listing` on each listing's rows, sorted on the `by` columns. The first column is the listing ID."""
    id_column = requests.columns[0]
    output_schema = schema(**{id_column: LONG}, **RESPONSE_FIELDS, attempts=INT)
    arrow_schema = to_arrow_schema(output_schema)

    def fetch_partition(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        responses = (
            {id_column: key, "run_id": run_id, **response._asdict()}
            for (key, run_id), listing_rows in itertools.groupby(
                rows, itemgetter(id_column, "run_id")
            )
            for response in fetch_listing(key, listing_rows)
        )
        while chunk := list(itertools.islice(responses, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    partitioned_requests = requests.repartition(
        num_partitions, id_column, "run_id"
    ).sortWithinPartitions(id_column, "run_id", *by)
    return partitioned_requests.mapInArrow(fetch_partition, output_schema)


def fetch_listings(
    keys: DataFrame, source: PageSource, run_id: int, policy: Manners = Manners()
) -> DataFrame:
    """Fetch the listing for each ID in the first column of `keys`, returning one row per requested page.

    If `keys` has an `after` column, its value for each ID is passed to the source.
    """
    has_watermark = "after" in keys.columns

    def fetch_listing(key: int, rows: Iterator[dict]) -> Iterator[Response]:
        return request_listing(
            partial(source, after=next(rows)["after"]) if has_watermark else source,
            key,
            policy,
        )

    requests = (
        keys.dropna(subset=keys.columns[:1])
        .distinct()
        .withColumn("run_id", F.lit(run_id).cast(LONG))
    )
    return _fetch(requests, fetch_listing, policy.concurrency)


def fetch_remaining_pages(
    resume_state: DataFrame, source: PageSource, policy: Manners = Manners()
) -> DataFrame:
    """Resume incomplete listings, given rows of listing ID, `run_id`, `page` and `has_records`.

    Each listing resumes at its lowest page number. Its other rows describe pages that were already fetched.
    """

    def fetch_listing(key: int, rows: Iterator[dict]) -> Iterator[Response]:
        return request_listing(
            source,
            key,
            policy,
            next(rows)["page"],
            map(itemgetter("page", "has_records"), rows),
        )

    return _fetch(resume_state, fetch_listing, policy.concurrency, by=["page"])
