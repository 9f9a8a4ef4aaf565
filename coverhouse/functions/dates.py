"""Date arithmetic. Timestamps are wall-clock times, so results are independent of time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    quarter,
    weekday,
    weekofyear,
)

from coverhouse.functions import ColumnOrName, as_column


def day_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def month_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMM format."""
    return F.year(date_col) * 100 + F.month(date_col)


def age_in_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    return floor((day_key(as_of_date) - day_key(birth_date)) / 10_000).cast("int")


def calendar_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar years; 31 December to 1 January counts as one year."""
    return F.year(end) - F.year(start)


def whole_day_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in calendar days, converted to hours at 24 per day."""
    return datediff(end, start) * 24


def exact_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference between two timestamps in fractional hours.

    Avoids `timestamp_diff`, which would apply the session time zone and its DST transitions.
    """
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def calendar_attributes(date_col: ColumnOrName) -> dict[str, Column]:
    """Return date dimension attributes. Weeks are ISO weeks and start on Monday (day 0)."""
    return {
        "day_of_week": weekday(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "day_of_month": dayofmonth(date_col),
        "day_of_year": dayofyear(date_col),
        "week_of_year": weekofyear(date_col),
        "month_actual": F.month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "quarter_actual": quarter(date_col),
        "year_actual": F.year(date_col),
        "is_weekend": weekday(date_col) >= 5,
        "is_holiday": lit(False),
        "holiday_name": lit(None).cast("string"),
        "fiscal_year": F.year(date_col),
    }


def months_before(base_date: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the target month."""
    year, month_index = divmod(base_date.year * 12 + base_date.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(base_date.day, calendar.monthrange(year, month)[1]))
