"""Forecast each member's monthly spending."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.literals import array_literal
from tallyroll.functions.months import first_day, month_range, shift_month
from tallyroll.reports.scope import in_period, spending
from tallyroll.scratch import materialize

# Prevents a near-zero factor from inflating the seasonally adjusted totals of a month with little spending.
_MIN_SEASONAL_FACTOR = 0.05


def _compute_seasonal_factors(
    series: DataFrame, history_months: list[str]
) -> dict[int, float]:
    """Return each calendar month's spending relative to the average month, weighting all members equally."""
    scale_expr = "aggregate(map_values(past), 0D, (so_far, total) -> so_far + abs(total)) AS scale"
    with_scale = series.selectExpr("past", scale_expr).filter("scale > 0")
    monthly_totals = with_scale.selectExpr("scale", "explode(past) AS (month, total)")
    shares = dict(
        monthly_totals.groupBy("month").agg(F.expr("sum(total / scale)")).collect()
    )

    shares_by_season: dict[int, list[float]] = {}
    for month in history_months:
        shares_by_season.setdefault(first_day(month).month, []).append(
            shares.get(month, 0.0)
        )
    means = {
        season: sum(values) / len(values) for season, values in shares_by_season.items()
    }
    overall_mean = sum(means.values()) / len(means)
    return (
        {
            season: max(mean / overall_mean, _MIN_SEASONAL_FACTOR)
            for season, mean in means.items()
        }
        if overall_mean > 0
        else {}
    )


def forecast_months(
    expenses: DataFrame,
    start: str,
    end: str,
    horizon: int = 3,
    lookback_months: int = 12,
) -> DataFrame:
    """Train on the months `start` through `end` and return `forecast` and `actual` for the next `horizon` months.

    The forecast is the member's level times a seasonal factor estimated across all members. The level is the
    median seasonally adjusted total of the last `lookback_months` months. Monthly totals are long-tailed, and
    the median is robust to spikes while still reflecting that a member has become inactive.
    """
    history_months = month_range(start, end)
    future_months = month_range(shift_month(end, 1), shift_month(end, horizon))
    if not history_months or not future_months:
        raise ValueError(
            "A forecast needs at least one month to learn from and one to predict"
        )
    # The collected series is bounded: at most one entry per member and month of the period.
    series = spending(in_period(expenses, start, future_months[-1]), "month").groupBy(
        "member_id"
    )
    series = series.agg(
        F.expr(
            f"map_from_entries(collect_list(IF(month <= '{end}', struct(month, double(total)), NULL))) AS past"
        ),
        F.expr(
            f"map_from_entries(collect_list(IF(month > '{end}', struct(month, total), NULL))) AS outcome"
        ),
    )
    series = materialize(series.filter("size(past) > 0"))
    seasonal_factors = _compute_seasonal_factors(series, history_months)

    def build_factor_array(months: list[str]) -> Column:
        entries = [
            {
                "month": month,
                "season": seasonal_factors.get(first_day(month).month, 1.0),
            }
            for month in months
        ]
        return array_literal(entries, "struct<month: string, season: double>")

    recent_months = history_months[-lookback_months:]
    adjusted_expr = (
        "array_sort(transform(latest, m -> coalesce(past[m.month], 0) / m.season))"
    )
    return (
        series.withColumn("latest", build_factor_array(recent_months))
        .withColumn("adjusted", F.expr(adjusted_expr))
        .withColumn(
            "level",
            F.expr(
                f"(adjusted[{(len(recent_months) - 1) // 2}] + adjusted[{len(recent_months) // 2}]) / 2"
            ),
        )
        .select(
            "member_id", "outcome", "level", F.inline(build_factor_array(future_months))
        )
        .selectExpr(
            "member_id",
            "month",
            "coalesce(outcome[month], 0) AS actual",
            "level * season AS forecast",
        )
    )
