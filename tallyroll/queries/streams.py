"""Streaming queries, backfilled from the data directory with a restart halfway. Each returns its final table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyroll.operators.incremental import compute_watermarks
from tallyroll.plans.summary import refresh_summary
from tallyroll.queries.inputs import load_full_scope, create_seeded_store
from tallyroll.reports.members import monthly_totals
from tallyroll.reports.scope import with_member_label
from tallyroll.schemas import MEMBERS
from tallyroll.scratch import create_scratch_folder
from tallyroll.sources.landing import Landing
from tallyroll.sources.tables import read_input
from tallyroll.streaming import tables
from tallyroll.streaming.batches import Progress, replay
from tallyroll.streaming.monitors import FetchHealth, Freshness, OutlierAlerts


def _backfill(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[Landing, Progress], StreamingQuery],
    *table_names: str
) -> None:
    landing = Landing(spark, create_scratch_folder(spark, "landing"))
    config = Progress(create_scratch_folder(spark, "progress"))
    replay(
        {name: read_input(spark, data_dir, name) for name in table_names},
        landing,
        lambda: start(landing, config),
    )


def streaming_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed pages into the store and return each member's row count, total and latest expense date."""
    store = create_seeded_store(spark, data_dir)
    _backfill(
        spark,
        data_dir,
        partial(tables.stream_pages, store),
        "roster_pages",
        "expense_pages",
    )
    return store.member_totals()


def stream_member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert members from a stream of roster records."""
    store = create_seeded_store(spark, data_dir)
    _backfill(spark, data_dir, partial(tables.stream_members, store), "member_feed")
    return store.members.read().select(*MEMBERS.names, "last_run")


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each member's monthly totals, deduplicating resent documents."""
    store = create_seeded_store(spark, data_dir)
    _backfill(
        spark, data_dir, partial(tables.stream_monthly_totals, store), "expense_feed"
    )
    refresh_summary(store)
    return monthly_totals(
        store.summary.read().join(with_member_label(store.members.read()), "member_id")
    )


def stream_party_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the party ranking from the roster and expense streams."""
    ranking = tables.PartyRanking(create_seeded_store(spark, data_dir))
    _backfill(spark, data_dir, ranking.watch, "member_feed", "expense_feed")
    return ranking.read()


def stream_member_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's last fetch time and how far the store lags behind the service."""
    freshness = Freshness(spark, create_scratch_folder(spark, "freshness"))
    _backfill(spark, data_dir, freshness.watch, "expense_feed")
    return freshness.ahead_of(
        compute_watermarks(read_input(spark, data_dir, "expenses"))
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per new document whose amount exceeds ten times the stored mean."""
    alerts = OutlierAlerts(
        load_full_scope(spark, data_dir), create_scratch_folder(spark, "alerts")
    )
    _backfill(spark, data_dir, alerts.watch, "expense_feed")
    return alerts.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and throttled requests in ten-minute windows."""
    health = FetchHealth(spark, create_scratch_folder(spark, "health"))
    _backfill(spark, data_dir, health.watch, "expense_pages")
    return health.read()
