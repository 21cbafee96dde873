"""Report queries evaluated for each row of `report_requests`."""

from pyspark.sql import DataFrame, SparkSession

from tallyroll.plans import publish, whole_report
from tallyroll.queries.inputs import load_full_scope, create_seeded_store
from tallyroll.reports import sketches
from tallyroll.reports.categories import category_slices
from tallyroll.reports.members import monthly_totals, newest_first
from tallyroll.reports.outliers import largest_first
from tallyroll.reports.requests import Selections, party_choices_per_request
from tallyroll.scratch import materialize, create_scratch_folder
from tallyroll.sources.tables import input_location, read_input


def _load_selections(spark: SparkSession, data_dir: str, *grain: str) -> Selections:
    return Selections(
        load_full_scope(spark, data_dir),
        read_input(spark, data_dir, "report_requests"),
        grain=grain,
    )


def _prepare_report_locations(
    spark: SparkSession, data_dir: str
) -> tuple[str, str, str]:
    store_location = create_seeded_store(spark, data_dir).location
    return (
        store_location,
        input_location(data_dir, "report_requests"),
        create_scratch_folder(spark, "report"),
    )


def party_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parties with expenses in each request's period."""
    return party_choices_per_request(
        load_full_scope(spark, data_dir), read_input(spark, data_dir, "report_requests")
    )


def expense_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expenses of each request's selected members, newest first."""
    selections = _load_selections(spark, data_dir)
    return newest_first(selections.rows(), ["request_id"], selections.spending())


def outlier_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selected members' expenses above ten times the period mean, largest first."""
    return largest_first(_load_selections(spark, data_dir).outliers(), ["request_id"])


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlier expenses for each request's selected members and flag requests that have any."""
    return _load_selections(spark, data_dir).outlier_counts()


def request_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category pie chart slices for each selected member over the request's period."""
    return category_slices(
        _load_selections(spark, data_dir, "category").spending(), ["request_id"]
    )


def request_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals for each selected member over the request's period."""
    return monthly_totals(_load_selections(spark, data_dir).spending(), ["request_id"])


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request's KPIs, party ranking and top spenders, and return them as one table."""
    return publish.overview_as_one_table(
        publish.publish_overview(spark, *_prepare_report_locations(spark, data_dir))
    )


def drilldown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the drilldown for each request's selected members and return the comparison table."""
    return publish.publish_drilldown(
        spark, *_prepare_report_locations(spark, data_dir)
    )["comparison"]


def reader_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request's full report with currency formatting and return its summary metrics."""
    return whole_report.front_page(
        whole_report.publish_report(spark, *_prepare_report_locations(spark, data_dir))
    )


def approx_period_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one sketch per month and estimate each request's distinct member count from the sketches only."""
    monthly_sketches = materialize(
        sketches.build_monthly_member_sketches(load_full_scope(spark, data_dir))
    )
    return sketches.estimate_members_per_request(
        monthly_sketches, read_input(spark, data_dir, "report_requests")
    )
