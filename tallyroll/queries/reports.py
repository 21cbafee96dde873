"""Report queries over the stored members and expenses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.queries.inputs import load_full_scope
from tallyroll.reports import categories, members, options, outliers, overview, sketches
from tallyroll.reports.scope import Scope
from tallyroll.sources.tables import read_input


def enriched_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join expenses to members, adding the member's name, party and label and the expense month."""
    return load_full_scope(spark, data_dir).rows()


def period_filter(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2023-03",
    end: str | None = "2024-02",
) -> DataFrame:
    """Filter the enriched expenses to an inclusive range of months."""
    return load_full_scope(spark, data_dir).in_period(start, end).rows()


def period_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month filter options in chronological order."""
    return options.get_month_options(load_full_scope(spark, data_dir))


def member_options(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2024-01",
    end: str | None = "2024-12",
    parties: Sequence[str] | None = ("PQZ", "MZQ", "VEREDAL", "S/P"),
) -> DataFrame:
    """List the member labels available as filter options for the given period and parties."""
    return options.member_choices(
        load_full_scope(spark, data_dir).in_period(start, end).in_parties(parties)
    )


def overview_kpis(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Compute total spending, the number of members with expenses, and the average per member."""
    return overview.headline(
        load_full_scope(spark, data_dir).in_period(start, end).spending()
    )


def party_ranking_total(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Rank parties by total spending."""
    return overview.parties_by_total(
        load_full_scope(spark, data_dir).in_period(start, end).spending()
    )


def party_ranking_average(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Rank parties by average spending per member to normalize for party size."""
    return overview.parties_by_average(
        materialize_for_stats(
            load_full_scope(spark, data_dir).in_period(start, end).spending()
        )
    )


def top_spenders(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return the top three members by total spending."""
    return overview.top_spenders(
        load_full_scope(spark, data_dir).in_period(start, end).spending()
    )


def monthly_party_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parties within each month and include their rank for the previous month."""
    return overview.monthly_party_moves(
        load_full_scope(spark, data_dir).spending("month")
    )


def top_spenders_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three spenders per party and year, with the party average."""
    return overview.top_spenders_per_party(
        load_full_scope(spark, data_dir).spending("year"), by=["year"]
    )


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the overview KPIs by year, party and state, including the grand total."""
    return overview.rollup(
        load_full_scope(spark, data_dir).spending("year"), ["year", "party", "state"]
    )


def _load_filtered_scope(
    spark: SparkSession, data_dir: str, start=None, end=None, parties=None, labels=None
) -> Scope:
    return (
        load_full_scope(spark, data_dir)
        .in_period(start, end)
        .in_parties(parties)
        .of_members(labels)
    )


def member_comparison(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Sum spending per member. This report and the next four accept `start`, `end`, `parties` and `labels` filters."""
    return members.label_totals(
        _load_filtered_scope(spark, data_dir, **filters).spending()
    )


def formatted_amounts(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Format each member's total as currency."""
    return members.as_currency(member_comparison(spark, data_dir, **filters))


def monthly_trend(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Sum spending per member and month."""
    return members.monthly_totals(
        _load_filtered_scope(spark, data_dir, **filters).spending("month")
    ).drop("row_count")


def category_totals(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Sum spending per member and category, with each category's share of the member's total."""
    return categories.category_shares(
        _load_filtered_scope(spark, data_dir, **filters).spending("category")
    )


def category_breakdown(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Compute each member's pie chart slices, grouping categories under 2% into a single slice."""
    return categories.category_slices(
        _load_filtered_scope(spark, data_dir, **filters).spending("category")
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable index and color palette slot to each category."""
    return categories.category_dictionary(
        load_full_scope(spark, data_dir).totals("category")
    )


def member_running_totals(
    spark: SparkSession, data_dir: str, start: str = "2022-01", end: str = "2024-12"
) -> DataFrame:
    """Return gap-filled monthly totals per member, with year-to-date totals and a three-month moving average."""
    return members.running_totals(load_full_scope(spark, data_dir), start, end)


def outlier_threshold(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Compute the mean expense amount and the outlier threshold of ten times the mean."""
    return outliers.alert_limits(
        load_full_scope(spark, data_dir).in_period(start, end).totals()
    ).drop("cutoff")


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses above ten times the mean for their category and year."""
    return outliers.outliers_within_category(load_full_scope(spark, data_dir))


def outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers iteratively, recomputing the threshold after removing those already found."""
    return outliers.peel_outliers(load_full_scope(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expense amount quantiles per category."""
    return sketches.estimate_amount_quantiles(load_full_scope(spark, data_dir))


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently repeated expense amounts within each category."""
    return sketches.find_frequent_amounts(read_input(spark, data_dir, "expenses"))
