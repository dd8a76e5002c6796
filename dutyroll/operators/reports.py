"""Dashboard figures computed from the published rollups.

Reports group by *label*, merging labels that are equal when trailing spaces,
case and accents are ignored; the group shows its least member label in
code-point order.  Rows are ordered by the total descending (NULL totals last),
ties by label.  The inputs are rollups (days x members), so these plans are
small however large the facts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyroll.functions.labels import fold_label, least_label
from dutyroll.sources.schemas import MONEY_TOTAL


def by_label(rollup: DataFrame, label: str, measure: str, out_label: str, out_total: str,
             money: bool = True) -> DataFrame:
    """Sum ``measure`` of a rollup per merged label, largest first."""
    total = F.sum(measure)
    total = total.cast(MONEY_TOTAL) if money else total.cast("bigint")
    return (
        rollup.groupBy(fold_label(label).alias("_key"))
        .agg(least_label(label).alias(out_label), total.alias(out_total))
        .select(out_label, out_total)
        .orderBy(F.desc_nulls_last(out_total), F.asc(out_label))
    )


def status_counts(status_daily: DataFrame) -> DataFrame:
    return by_label(status_daily, "application_status", "status_counter",
                    "application_status", "status_counter", money=False)


def top_approved_sectors(sector_approved_daily: DataFrame) -> DataFrame:
    return by_label(sector_approved_daily, "sector", "daily_waiver_value",
                    "sector_with_approved_applications", "total_waiver")


def waiver_by_sector(sector_daily: DataFrame) -> DataFrame:
    return by_label(sector_daily, "sector", "daily_waiver_value", "sector", "total_waiver")


def waiver_by_user_type(user_type_daily: DataFrame) -> DataFrame:
    return by_label(user_type_daily, "user_category", "daily_waiver_value",
                    "user_category", "total_waiver")


def registered_users(users: DataFrame) -> DataFrame:
    """Number of users rows (one row, 0 on an empty table)."""
    return users.agg(F.count(F.lit(1)).cast("bigint").alias("total_registered_users"))


def shipping_and_waiver(sector_daily: DataFrame) -> DataFrame:
    """Grand totals over a sector rollup, which covers every application."""
    return sector_daily.agg(
        F.sum("daily_waiver_value").cast(MONEY_TOTAL).alias("total_waiver"),
        F.sum("daily_shipping_value").cast(MONEY_TOTAL).alias("total_shipping"),
    )


REPORTS = {
    "report_status_counts": ("status_daily", status_counts),
    "report_top_approved_sectors": ("sector_approved_daily", top_approved_sectors),
    "report_waiver_by_sector": ("sector_daily", waiver_by_sector),
    "report_waiver_by_user_type": ("user_type_daily", waiver_by_user_type),
    "report_shipping_and_waiver": ("sector_daily", shipping_and_waiver),
}
