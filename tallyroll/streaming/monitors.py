"""Streaming queries that monitor landed data without modifying the members or expenses tables."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyroll.functions.money import Factor
from tallyroll.operators.incremental import deduplicate_by_code, find_redelivered_rows
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.reports.outliers import FACTOR, alert_limits
from tallyroll.reports.scope import Scope
from tallyroll.schemas import (
    DATE,
    DOUBLE,
    EXPENSES,
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    TOTAL,
    schema,
)
from tallyroll.scratch import materialize
from tallyroll.sources.landing import Landing
from tallyroll.sources.pages import BODY_IS_BLANK, REQUEST_FAILED
from tallyroll.sources.tables import AppendTable, SnapshotTable
from tallyroll.streaming.batches import Progress


class Freshness:
    """Tracks each member's last fetch time and the latest expense date returned by the API."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = SnapshotTable(
            spark,
            location,
            schema(member_id=LONG, last_fetched_at=TIMESTAMP, last_seen_date=DATE),
        )

    def watch(self, landing: Landing, config: Progress) -> StreamingQuery:
        """Start a running aggregation with one state row per member. It has no watermark, so late rows always count."""
        latest = landing.stream("expense_feed").groupBy("member_id")
        latest = latest.agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.max("expense_date").alias("last_seen_date"),
        )
        return config.start(
            latest,
            lambda updates: self._table.upsert("batch", updates, ["member_id"]),
            "update",
        )

    def ahead_of(self, high_water_marks: DataFrame) -> DataFrame:
        """Return each tracked member with the number of days the API is ahead of its high-water mark."""
        stored_dates = high_water_marks.withColumnRenamed("last_date", "stored_date")
        joined = self._table.read().join(stored_dates, "member_id", "left")
        return joined.withColumn(
            "days_ahead", F.datediff("last_seen_date", "stored_date")
        )


class OutlierAlerts:
    """Emits one alert per new document whose amount exceeds `factor` times the mean stored expense."""

    def __init__(self, baseline: Scope, location: str, factor: Factor = FACTOR):
        spark = baseline.expenses.sparkSession
        alerts_schema = schema(EXPENSES, run_id=LONG, name=TEXT, threshold=DOUBLE)
        self._stored = baseline
        self._factor = factor
        self._limit = SnapshotTable(
            spark, f"{location}/limit", schema(threshold=DOUBLE, cutoff=TOTAL)
        )
        self._alerts = AppendTable(spark, f"{location}/alerts", alerts_schema)

    def _fixed_limit(self) -> Row:
        """Return the alert limit computed on first start. It is persisted so that restarts use the same threshold."""
        if not self._limit.parts():
            self._limit.replace(
                "first-start",
                alert_limits(self._stored.spending(), factor=self._factor),
            )
        return self._limit.read().first()

    def watch(self, landing: Landing, config: Progress) -> StreamingQuery:
        limit = self._fixed_limit()

        def write_alerts(batch_df: DataFrame) -> None:
            outliers = materialize(batch_df, reader=landing.spark)
            known_codes = (
                find_redelivered_rows(self._stored.expenses, outliers)
                .select("doc_code")
                .union(self.read().select("doc_code"))
            )
            new_outliers = deduplicate_by_code(outliers).join(
                known_codes, "doc_code", "left_anti"
            )
            enriched = lookup_join(
                new_outliers,
                self._stored.members.select("member_id", "name"),
                "member_id",
                "left",
            )
            self._alerts.append(
                "batch",
                enriched.withColumn("threshold", F.lit(limit.threshold).cast(DOUBLE)),
            )

        return config.start(
            landing.stream("expense_feed").filter(
                F.col("amount") > F.lit(limit.cutoff)
            ),
            write_alerts,
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class FetchHealth:
    """Counts failed, throttled and blank responses in tumbling windows of request time."""

    def __init__(
        self, spark: SparkSession, location: str, window_duration: str = "10 minutes"
    ):
        # Store window starts as epoch seconds so that Parquet min/max statistics can be used to skip files.
        pages_schema = schema(
            second=LONG,
            run_id=LONG,
            member_id=LONG,
            page=INT,
            status=INT,
            is_blank=BOOLEAN,
        )
        windows_schema = schema(
            window_start=TIMESTAMP,
            page_count=LONG,
            failed_count=LONG,
            throttled_count=LONG,
            blank_count=LONG,
        )
        self._window = window_duration
        self._pages = AppendTable(spark, f"{location}/pages", pages_schema)
        self._windows = SnapshotTable(spark, f"{location}/windows", windows_schema)

    def _recount(self, batch_df: DataFrame) -> None:
        """Recompute the windows affected by a batch, so late or duplicate pages are counted exactly once."""
        windows = materialize_for_stats(
            self._pages.append("batch", batch_df).select("second").distinct()
        )
        min_start, max_start = windows.selectExpr("min(second)", "max(second)").first()
        pages_in_range = self._pages.read().filter(
            F.col("second").between(F.lit(min_start), F.lit(max_start))
        )
        affected_pages = lookup_join(pages_in_range, windows, "second", "left_semi")
        counts = affected_pages.distinct().groupBy(
            F.timestamp_seconds("second").alias("window_start")
        )
        counts = counts.agg(
            F.expr("count(*) AS page_count"),
            F.expr(f"count_if({REQUEST_FAILED}) AS failed_count"),
            F.expr("count_if(status = 429) AS throttled_count"),
            F.expr("count_if(status = 200 AND is_blank) AS blank_count"),
        )
        self._windows.upsert("batch", counts, ["window_start"])

    def watch(self, landing: Landing, config: Progress) -> StreamingQuery:
        window_start = F.unix_seconds(F.window("fetched_at", self._window).start).alias(
            "second"
        )
        is_blank = F.expr(BODY_IS_BLANK).alias("is_blank")
        pages = landing.stream("expense_pages").select(
            window_start, "run_id", "member_id", "page", "status", is_blank
        )
        return config.start(pages, self._recount)

    def read(self) -> DataFrame:
        return self._windows.read()
