"""Spending dashboard tables for a single request. See `plans.publish` for processing requests in bulk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.reports import categories, currency, members, options, outliers, overview
from tallyroll.reports.scope import Scope, roll_up_totals


def _build_overview_sections(period_scope: Scope) -> dict[str, DataFrame]:
    totals = materialize_for_stats(period_scope.spending())
    return {
        "headline": currency.with_headline_text(overview.headline(totals)),
        "parties_by_total": overview.parties_by_total(totals),
        "parties_by_average": overview.parties_by_average(totals),
        "top_spenders": currency.with_total_text(overview.top_spenders(totals)),
        "alert_limit": currency.with_limit_text(roll_up_totals(totals)).select(
            "mean_text", "threshold_text"
        ),
        "party_choices": options.choices(totals, "party"),
    }


def _build_drilldown_sections(
    member_scope: Scope, period_scope: Scope
) -> dict[str, DataFrame]:
    totals = materialize_for_stats(member_scope.spending("month", "category"))
    ranked_outliers = outliers.largest_first(
        outliers.outliers(member_scope, period_scope)
    )
    return {
        "outlier_count": outliers.count_outliers(ranked_outliers),
        "outliers": currency.with_amount_text(ranked_outliers),
        "comparison": members.label_totals(totals),
        "categories": categories.category_slices(totals),
        "monthly": members.monthly_totals(totals),
        "listing": currency.with_amount_text(
            members.newest_first(member_scope.rows(), spending=totals)
        ),
    }


def build_dashboard(
    full_scope: Scope,
    start: str | None = None,
    end: str | None = None,
    parties: Sequence[str] | None = None,
    labels: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return the dashboard sections by name, including the member drill-down only if `labels` is non-empty.

    The period filter applies to every metric. The party filter only restricts which members can be selected,
    so the rankings and the alert threshold are always computed over all members.
    """
    period_scope = full_scope.in_period(start, end)
    party_scope = period_scope.in_parties(parties)
    sections = {
        "month_choices": options.get_month_options(full_scope),
        **_build_overview_sections(period_scope),
        "member_choices": options.member_choices(party_scope),
    }
    if labels:
        sections |= _build_drilldown_sections(
            party_scope.of_members(labels), period_scope
        )
        sections["category_colours"] = categories.category_dictionary(
            full_scope.totals("category")
        )
    return sections
