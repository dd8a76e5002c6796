"""Elapsed-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes of the absolute time between two timestamps.

    Seconds are dropped (26 min 59 s is 26), the sign is ignored so an update
    stamped before filing counts like one after, and there is no upper cap.
    NULL when either side is NULL.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.abs(F.timestamp_diff("MINUTE", start, end))


def minutes_since(start: str | Column, end: str | Column) -> Column:
    """Signed whole minutes from ``start`` to ``end``, rounded down."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")
