"""Checksums per filing day that do not depend on the order of rows.

Two tables with equal marks hold the same rows on that day, so only days whose
marks differ need to be looked at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyroll.functions.calendar import day_of
from dutyroll.operators.rollups import ROLLUPS

MARK_COLUMNS = ["marked", "created_date", "rows", "mark"]
#: Marks the types of all users, which the user-type rollup takes as given; it has no day.
USER_TYPES = "user_types"
_READ = {
    "applications": ["id", "user_id", "application_type_id", "sector_id", "status_id", "total_shipping_amount",
                     "actual_waiver_amount"],
    "users": ["id"],
}


def _marks(rows: DataFrame, marked: str, day: Column, columns: list[str]) -> DataFrame:
    # As texts, a NULL in one column differs from a NULL in the next one.
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return rows.groupBy(day.alias("created_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*texts).cast("decimal(20,0)")).alias("mark")
    ).select(F.lit(marked).alias("marked"), "created_date", "rows", "mark")


def fact_marks(applications: DataFrame, users: DataFrame, given_users: DataFrame) -> DataFrame:
    """Marks of what the rollups read: the facts per filing day, and the types of ``given_users``."""
    facts = {"applications": applications, "users": users}
    parts = [_marks(rows, name, day_of("created_at"), _READ[name]) for name, rows in facts.items()]
    parts.append(_marks(given_users, USER_TYPES, F.lit(None).cast("date"), ["id", "user_type_id"]))
    return reduce(DataFrame.unionByName, parts)


def rollup_marks(tables: dict[str, DataFrame]) -> DataFrame:
    """Marks of the keys and measures of public rollup tables, by name and filing day."""
    return reduce(DataFrame.unionByName, [
        _marks(table, name, F.col("created_date"), [c for c in (ROLLUPS[name].dimension,) if c] + ROLLUPS[name].measures)
        for name, table in tables.items()])


def differing_days(stored: DataFrame, now: DataFrame) -> DataFrame:
    """``source, created_date`` of all days on which marks differ, with ``source`` the facts they depend on."""
    def source(marked: Column) -> Column:
        from_users = [name for name, spec in ROLLUPS.items() if spec.source == "users"]
        return F.when(marked.isin("users", *from_users), "users").otherwise("applications")

    both = stored.unionByName(now).groupBy("marked", "created_date").agg(
        F.count(F.lit(1)).alias("all"),
        F.min(F.struct("rows", "mark")).eqNullSafe(F.max(F.struct("rows", "mark"))).alias("equal"))
    is_types = F.col("marked") == USER_TYPES
    differs = ~F.col("equal") | (F.col("all") != 2)
    all_days = both.where(~is_types).select(source(F.col("marked")).alias("source"), "created_date")
    # Other user types may change every day.
    new_types = both.where(is_types & differs).select(F.lit("applications").alias("source"))
    return both.where(~is_types & differs).select(source(F.col("marked")).alias("source"), "created_date").unionByName(
        all_days.join(new_types, "source", "left_semi")).distinct()
