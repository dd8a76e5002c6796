"""Calendar columns of the daily rollups.

The bucket of every rollup is the calendar date of a TIMESTAMP_NTZ as stored;
no time zone is applied.  A NULL timestamp gives a NULL date and NULL calendar
columns, which form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["created_date", "day", "dayname", "quarter", "year"]


def day_of(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def weekday_name(date: Column) -> Column:
    """Full English weekday name (Monday .. Sunday)."""
    return F.date_format(date, "EEEE")


def calendar_columns(date_col: str = "created_date") -> list[Column]:
    """``created_date, day, dayname, quarter, year`` derived from ``date_col``."""
    d = F.col(date_col)
    return [
        d.alias("created_date"),
        F.dayofmonth(d).alias("day"),
        weekday_name(d).alias("dayname"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    ]
