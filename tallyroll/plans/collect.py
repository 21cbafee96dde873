"""Scheduled collection job: fetch one run from the service, land the raw pages and load them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.literals import array_literal
from tallyroll.plans.ingest import ingest_landed
from tallyroll.scratch import materialize, scratch_scope
from tallyroll.sources.fetch import fetch_listings
from tallyroll.sources.landing import Landing
from tallyroll.sources.pages import DATE_KEY, NAME_KEY, ROSTER, read_pages
from tallyroll.sources.service import HttpSource, Manners, PageSource
from tallyroll.sources.store import Store


@dataclass(frozen=True)
class Service:
    """Service configuration: roster and expense sources, the chambers to fetch rosters for, and the request policy."""

    roster: PageSource | None
    expenses: PageSource
    chambers: Sequence[int] = (0,)
    manners: Manners = Manners()
    # Batch size: about half an hour of requests at the default request rate.
    listings_per_instalment: int = 3000
    # Batches that together take about this long are landed in one write. Use 0 to write each batch separately.
    seconds_at_risk: float = 30.0

    @classmethod
    def over_http(
        cls,
        roster_url: str,
        expenses_url: str,
        chambers: Sequence[int] = (0,),
        policy: Manners = Manners(),
        since_parameter: str | None = None,
    ) -> "Service":
        """Create an HTTP service that lists rosters by name and expenses oldest first.

        See `HttpSource` for the URLs and `since_parameter`.
        """
        roster = HttpSource(roster_url, NAME_KEY, timeout_seconds=60.0)
        return cls(
            roster,
            HttpSource(expenses_url, DATE_KEY, since_parameter=since_parameter),
            chambers,
            policy,
        )


def _land_rosters(service: Service, landing: Landing, run_id: int) -> DataFrame:
    chambers = landing.spark.range(1).select(
        F.explode(array_literal(service.chambers, "bigint")).alias(ROSTER.owner)
    )
    return landing.land(
        "roster_pages",
        run_id,
        fetch_listings(chambers, service.roster, run_id, service.manners),
    )


def with_watermarks(
    members: DataFrame, store: Store, lookback_days: int | None = 0
) -> DataFrame:
    """Return each `member_id` with `after`, the exclusive lower bound on dates to load (null if unbounded)."""
    cutoff = F.date_sub("last_date", F.lit(lookback_days).cast("int"))
    watermarked = (
        members.select("member_id").distinct().join(store.marks(), "member_id", "left")
    )
    return watermarked.select(
        "member_id", F.when(F.year(cutoff) >= date.min.year, cutoff).alias("after")
    )


def land_expenses(
    service: Service, landing: Landing, run_id: int, watermarks: DataFrame
) -> DataFrame:
    """Fetch and land expense pages for the members returned by `with_watermarks`.

    Pages are landed in batches, so an interrupted job loses only its last write.
    """
    num_batches = max(
        math.ceil(watermarks.count() / service.listings_per_instalment), 1
    )
    batched = watermarks.withColumn(
        "instalment", F.pmod(F.xxhash64("member_id"), num_batches)
    )
    # Repartition to avoid small files: otherwise every task would write a file for every batch.
    partitioned = materialize(batched.repartition("instalment"), ["instalment"])

    def fetch_batches(batch_range: range) -> DataFrame:
        listings = partitioned.filter(
            F.col("instalment").between(batch_range[0], batch_range[-1])
        )
        return fetch_listings(listings, service.expenses, run_id, service.manners)

    return landing.land_instalments(
        "expense_pages", run_id, num_batches, fetch_batches, service.seconds_at_risk
    )


def collect(
    service: Service,
    landing: Landing,
    store: Store,
    run_id: int | None = None,
    lookback_days: int | None = 0,
) -> None:
    """Fetch the rosters, incrementally fetch each listed member's expenses, and store the new records.

    Responses are landed before they are parsed, and landed pages are never requested again.
    `run_id` defaults to the run after the last fully landed one, so an incomplete fetch is resumed.
    Earlier runs that landed but were not loaded are loaded first.
    """
    if run_id is None:
        run_id = max(landing.runs("expense_pages") | store.loaded_runs(), default=0) + 1
    with scratch_scope():
        members = read_pages(_land_rosters(service, landing, run_id), ROSTER).records()
        land_expenses(
            service, landing, run_id, with_watermarks(members, store, lookback_days)
        )
    ingest_landed(store, landing, lookback_days)


def collect_for_stored_members(
    service: Service, landing: Landing, store: Store, run_id: int
) -> DataFrame:
    """Collect expenses for the stored members without fetching rosters, and return the run's metrics.

    Each member's row has its starting watermark (`mark`), `request_count`, `added_rows` and final `stored_rows`.
    """
    watermarks = materialize(with_watermarks(store.members.read(), store))
    initial_parts = store.expenses.parts()
    with scratch_scope():
        pages = land_expenses(service, landing, run_id, watermarks)
    ingest_landed(store, landing)
    metrics = (
        pages.groupBy("member_id").agg(F.count("*").alias("request_count")),
        store.expenses.added_since(initial_parts)
        .groupBy("member_id")
        .agg(F.count("*").alias("added_rows")),
        store.member_totals().selectExpr("member_id", "row_count AS stored_rows"),
    )
    report = watermarks.selectExpr(f"{run_id}L AS run_id", "member_id", "after AS mark")
    return reduce(
        lambda acc, metric: acc.join(metric, "member_id", "left"), metrics, report
    ).select(
        *report.columns,
        *(
            F.coalesce(metric.columns[-1], F.lit(0)).alias(metric.columns[-1])
            for metric in metrics
        ),
    )
