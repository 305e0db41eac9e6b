"""Calendar expressions over ``order_date``.

Year filters are written as half-open date ranges rather than ``year(d) = y``:
Catalyst pushes a range into the Parquet scan (row groups are skipped by their
min/max statistics), while a function of the column only pushes ``IS NOT NULL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def in_year(col: Column | str, year: int) -> Column:
    """The date falls in the calendar year (NULL dates do not)."""
    c = _c(col)
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def on_or_after_year_before(col: Column | str, as_of: dt.date | str) -> Column:
    """The date is on or after ``as_of`` minus one year; there is no upper bound.

    One year back from 29 February is 28 February, as with ``add_months``.
    """
    as_of_date = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return _c(col) >= F.add_months(F.lit(as_of_date), -12)


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(col), "month")


def month_index(col: Column | str) -> Column:
    """year * 12 + month, for month arithmetic without dates."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c)


def weekday_name_padded(col: Column | str) -> Column:
    """English weekday name, capitalised and blank-padded to 9 characters."""
    return F.rpad(F.date_format(_c(col), "EEEE"), 9, " ")


def season(col: Column | str) -> Column:
    """Months 4-6 'Spring', 7-8 'Summer', every other month (and NULL) 'Winter'."""
    m = F.month(_c(col))
    return F.when(m.between(4, 6), "Spring").when(m.between(7, 8), "Summer").otherwise("Winter")
