"""Monetary expressions. Amounts are exact decimals, so sums and comparisons do not depend on partitioning."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

Factor = int | float | Decimal | Fraction

CURRENCY = "R$"


def as_fraction(factor: Factor) -> Fraction:
    """Convert a number to a fraction via its string form, so 0.02 is exactly 1/50, not the nearest binary float."""
    return Fraction(str(factor))


def sum_or_zero(amount: str = "amount") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38,2))")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def _divmod_cents(total: str, count: str, factor: Factor) -> tuple[str, str, str]:
    """Return SQL for the integer quotient, remainder and divisor of `factor * total / count` in cents."""
    multiplier = as_fraction(factor)
    cents = f"CAST({total} * {100 * multiplier.numerator} AS DECIMAL(38,0))"
    divisor = f"nullif(CAST({count} AS DECIMAL(19,0)) * {multiplier.denominator}, 0)"
    remainder = f"pmod({cents}, {divisor})"
    return (
        f"CAST(({cents} - {remainder}) / {divisor} AS DECIMAL(36,0))",
        remainder,
        divisor,
    )


def mean_multiple_in_cents(total: str, count: str, factor: Factor) -> Column:
    """Return `factor * total / count` floored to a whole cent, or null if the count is 0 or null.

    Amounts are whole cents, so an amount exceeds this value if and only if it exceeds the unrounded value.
    """
    return F.expr(
        f"CAST({_divmod_cents(total, count, factor)[0]} * 0.01 AS DECIMAL(38,2))"
    )


def rounded_mean(total: str, count: str, factor: Factor = 1) -> Column:
    """Return the exact `factor * total / count` rounded half-even to cents, or null if the count is 0 or null."""
    cents, remainder, divisor = _divmod_cents(total, count, factor)
    should_round_up = f"2 * {remainder} + pmod({cents}, 2) > {divisor}"
    return F.expr(f"CAST(({cents} + int({should_round_up})) * 0.01 AS DECIMAL(38,2))")


def grouped_currency(amount: Column | str, symbol: str = CURRENCY) -> Column:
    """Format an amount for summaries, with thousands separators (`R$ 1,234.50`), regardless of locale."""
    return F.concat(F.lit(f"{symbol} "), F.format_number(amount, 2))


def plain_currency(amount: str, symbol: str = CURRENCY) -> Column:
    """Format an amount for listings, without thousands separators (`R$ 1234.50`), regardless of locale."""
    return F.concat(
        F.lit(f"{symbol} "), F.col(amount).cast("decimal(38,2)").cast("string")
    )
