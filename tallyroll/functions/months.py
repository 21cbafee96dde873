"""Calendar month helpers. Months are formatted as `yyyy-MM` so that the strings sort chronologically."""

import calendar
import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date_column: str = "expense_date") -> Column:
    return F.date_format(date_column, "yyyy-MM")


def previous_month(month: str = "month") -> Column:
    return F.expr(f"date_format(add_months(CAST({month} AS DATE), -1), 'yyyy-MM')")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )


def first_day(month: str) -> date:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"A month is written yyyy-MM, not {month!r}")
    return date.fromisoformat(f"{month}-01")


def last_day(month: str) -> date:
    month_start = first_day(month)
    return month_start.replace(
        day=calendar.monthrange(month_start.year, month_start.month)[1]
    )


def _month_ordinal(month: str) -> int:
    month_start = first_day(month)
    return month_start.year * 12 + month_start.month - 1


def shift_month(month: str, offset: int) -> str:
    year, month_index = divmod(_month_ordinal(month) + offset, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def month_range(start: str, end: str) -> list[str]:
    """Return all months from `start` to `end` inclusive, or an empty list if `start` is after `end`."""
    return [
        shift_month(start, offset)
        for offset in range(_month_ordinal(end) - _month_ordinal(start) + 1)
    ]
