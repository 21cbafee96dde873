"""Estimate the expected expense amount for each member and category.

The log amount is fitted by least squares as a member effect plus a category effect. The count and sum per
member and category are sufficient statistics, so the expenses are scanned once to fit and once to score.
A member's effect is its mean residual after subtracting the category effects. Substituting it leaves one
linear equation per category, regardless of the number of members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.models.profiles import VALID_EXPENSE_FILTER
from tallyroll.operators.joins import lookup_join
from tallyroll.operators.sizing import materialize_for_stats
from tallyroll.scratch import materialize

_CONVERGENCE_TOLERANCE = 1e-12


def _sum_demeaned_by_category(group_stats: DataFrame, value_expr: str) -> DataFrame:
    """Return each category's expense count and sum of `value_expr` after subtracting each member's mean."""
    member_means = group_stats.groupBy("member_id").agg(
        F.expr(f"sum({value_expr}) / sum(n) AS mean")
    )
    by_category = lookup_join(
        group_stats, materialize_for_stats(member_means), "member_id"
    ).groupBy("category")
    return by_category.agg(
        F.expr("sum(n) AS weight"), F.expr(f"sum({value_expr} - n * mean) AS net")
    )


def _fit_category_effects(group_stats: DataFrame, most_steps: int) -> DataFrame:
    """Solve for each category's `effect` by conjugate gradients, storing the vectors as DataFrame columns."""
    state = _sum_demeaned_by_category(group_stats, "log_sum")
    state = materialize(
        state.selectExpr(
            "category", "weight", "0D AS effect", "net AS residual", "0D AS direction"
        )
    )
    previous_error = None
    for _ in range(most_steps + 1):
        error, expense_count = state.selectExpr(
            "sum(residual * residual / weight)", "sum(weight)"
        ).first()
        if expense_count is None or error <= _CONVERGENCE_TOLERANCE**2 * expense_count:
            return state.select("category", "effect")
        beta = error / previous_error if previous_error else 0.0
        state = state.withColumn(
            "direction", F.expr("residual / weight") + beta * F.col("direction")
        )
        with_direction = lookup_join(
            group_stats, state.select("category", "direction"), "category"
        )
        state = materialize(
            state.join(
                _sum_demeaned_by_category(with_direction, "n * direction").drop(
                    "weight"
                ),
                "category",
            )
        )
        step_size = error / state.selectExpr("sum(direction * net)").first()[0]
        updates = {
            "effect": F.col("effect") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("net"),
        }
        state = state.withColumns(updates).drop("net")
        previous_error = error
    raise ArithmeticError(
        f"The category effects did not converge in {most_steps} steps"
    )


def score_expenses(expenses: DataFrame, most_steps: int = 500) -> DataFrame:
    """Return each positive, categorised expense with its `expected_amount` and `score` (actual / expected)."""
    valid_expenses = expenses.filter(VALID_EXPENSE_FILTER).select(
        "doc_code", "member_id", "category", "amount"
    )
    group_keys = ["member_id", "category"]
    group_stats = materialize(
        valid_expenses.groupBy(*group_keys).agg(
            F.expr("count(*) AS n"), F.expr("sum(ln(amount)) AS log_sum")
        )
    )
    group_stats = lookup_join(
        group_stats, _fit_category_effects(group_stats, most_steps), "category"
    )
    member_effects = group_stats.groupBy("member_id").agg(
        F.expr("sum(log_sum - n * effect) / sum(n) AS level")
    )
    expected = lookup_join(
        group_stats, materialize_for_stats(member_effects), "member_id"
    ).selectExpr(*group_keys, "exp(level + effect) AS expected_amount")
    scored = lookup_join(
        valid_expenses, materialize(expected), group_keys, spread_by=["doc_code"]
    )
    return scored.selectExpr(
        *valid_expenses.columns,
        "expected_amount",
        "double(amount) / expected_amount AS score",
    )
