"""Ad-hoc analyses over applications and the approved-waiver rollup.

All are single-pass aggregations or windows partitioned by a bounded key (a
filing date, a month, a user).  The two windows without a partition key run
on one row per active day, never on facts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyroll.functions.calendar import day_of, weekday_name
from dutyroll.functions.durations import elapsed_minutes
from dutyroll.functions.labels import with_label
from dutyroll.operators.rollups import APPROVED_STATUS, OPEN_STATUSES, with_user_types
from dutyroll.sources.schemas import MONEY, MONEY_SUM, MONEY_TOTAL


def _approved(applications: DataFrame) -> DataFrame:
    return applications.where(F.col("status_id") == F.lit(APPROVED_STATUS))


def _sum_or_null(col: str, dtype=MONEY_SUM) -> Column:
    """Exact sum of non-NULL amounts, NULL when there are none."""
    return F.sum(col).cast(dtype)


def shipping_total(applications: DataFrame) -> DataFrame:
    return applications.agg(_sum_or_null("total_shipping_amount").alias("total_shipping"))


def shipping_max(applications: DataFrame) -> DataFrame:
    return applications.agg(F.max("total_shipping_amount").cast(MONEY).alias("max_shipping"))


def shipping_avg(applications: DataFrame) -> DataFrame:
    """Exact decimal sum over the count of non-NULL amounts, as a double."""
    total = F.sum("total_shipping_amount")
    n = F.count("total_shipping_amount")
    # Decimal division keeps 14 decimals of the exact mean before the double.
    return applications.agg(
        F.try_divide(total, n.cast("decimal(20,0)")).cast("double").alias("avg_shipping")
    )


def daily_peak_waiver(sector_approved_daily: DataFrame) -> DataFrame:
    """Each rollup row's date with the largest sector total of that date."""
    per_day = Window.partitionBy("created_date")
    return sector_approved_daily.select(
        "created_date",
        F.max("daily_waiver_value").over(per_day).cast(MONEY_SUM).alias("max_daily_waiver"),
    )


def daily_sector_ranking(sector_approved_daily: DataFrame) -> DataFrame:
    """Gapped rank, dense rank and unique position of sectors within a date."""
    by_value = Window.partitionBy("created_date").orderBy(F.desc_nulls_last("daily_waiver_value"))
    by_position = Window.partitionBy("created_date").orderBy(
        F.desc_nulls_last("daily_waiver_value"), F.asc_nulls_last("sector_id")
    )
    return sector_approved_daily.select(
        "created_date",
        "sector_id",
        "sector",
        "daily_waiver_value",
        F.rank().over(by_value).cast("int").alias("rnk"),
        F.dense_rank().over(by_value).cast("int").alias("drnk"),
        F.row_number().over(by_position).cast("int").alias("rn"),
    )


def daily_waiver_neighbors(sector_approved_daily: DataFrame) -> DataFrame:
    """Daily approved total beside the previous and next active day's totals.

    The window has no partition key, so it runs after the reduction to one
    row per active day (about 365 rows a year), not on the rollup itself.
    """
    daily = (
        sector_approved_daily.where(F.col("created_date").isNotNull())
        .groupBy("created_date")
        .agg(F.sum("daily_waiver_value").cast(MONEY_TOTAL).alias("daily_waiver_value"))
    )
    ordered = Window.orderBy("created_date")
    return daily.select(
        "created_date",
        "daily_waiver_value",
        F.lag("daily_waiver_value").over(ordered).alias("previous_value"),
        F.lead("daily_waiver_value").over(ordered).alias("next_value"),
    )


def fast_turnaround_share(applications: DataFrame, under_minutes: int = 27) -> DataFrame:
    """Share of rows updated within ``under_minutes`` of filing, 4 decimals."""
    minutes = elapsed_minutes("created_at", "updated_at")
    fast = F.count_if(minutes < F.lit(under_minutes))
    total = F.count(F.lit(1))
    share = F.try_divide(fast.cast("decimal(20,0)"), total.cast("decimal(20,0)"))
    return applications.agg(F.round(share, 4).cast("double").alias("share"))


def turnaround_minutes(applications: DataFrame) -> DataFrame:
    minutes = elapsed_minutes("created_at", "updated_at")
    return applications.select(
        "id",
        minutes.cast("bigint").alias("minutes"),
        (minutes % 60).cast("int").alias("minute_part"),
    )


def _month_start(ts: str) -> Column:
    return F.trunc(day_of(ts), "month")


def consecutive_month_activity(applications: DataFrame, users: DataFrame) -> DataFrame:
    """Applications whose user also filed in the previous calendar month.

    The filings are first reduced to distinct (user, month) pairs, which take up
    the user's attributes.  All filings are then joined once, by user and month,
    so a user with a large share of them is spread over the months.
    """
    dated = applications.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    active = dated.select(
        F.col("user_id").alias("_uid"), _month_start("created_at").alias("_month")
    ).distinct()
    people = users.select(
        F.col("id").alias("_uid"), "user_type_id", F.col("created_at").alias("user_created_at")
    )
    previous = F.add_months(_month_start("created_at"), -1)
    return dated.select("id", "user_id", "created_at", previous.alias("_prev")).join(
        active.join(people, "_uid", "left"),
        (F.col("user_id") == F.col("_uid")) & (F.col("_prev") == F.col("_month")),
    ).select("id", "user_id", "created_at", "user_type_id", "user_created_at")


def repeat_applicant_volume(applications: DataFrame,
                            month_pairs: tuple[tuple[int, int], ...] = ((10, 11), (11, 1))) -> DataFrame:
    """Rows of users active in both months of each pair, summed over pairs.

    One scan: per user, the set of active month numbers (at most 12) and the
    row count; a user counts its rows once for every pair it covers.
    """
    per_user = (
        applications.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.collect_set(F.month("created_at")).alias("months"),
        )
    )
    pairs_hit = sum(
        (
            F.when(F.array_contains("months", a) & F.array_contains("months", b), 1).otherwise(0)
            for a, b in month_pairs
        ),
        F.lit(0),
    )
    return per_user.agg(
        F.coalesce(F.sum(F.col("n") * pairs_hit), F.lit(0)).cast("bigint").alias("total")
    )


def active_months(applications: DataFrame) -> DataFrame:
    return applications.select(F.month("created_at").cast("int").alias("month")).distinct()


def monthly_sector_waiver_ranking(applications: DataFrame, sectors: DataFrame) -> DataFrame:
    monthly = (
        _approved(applications)
        .where(F.col("created_at").isNotNull())
        .groupBy(
            F.year("created_at").cast("int").alias("year"),
            F.month("created_at").cast("int").alias("month"),
            "sector_id",
        )
        .agg(_sum_or_null("actual_waiver_amount").alias("total_waiver"))
    )
    ranked = monthly.withColumn(
        "rnk",
        F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc_nulls_last("total_waiver")))
        .cast("int"),
    )
    return with_label(ranked, "sector_id", sectors, "sector").select(
        "year", "month", "sector_id", "sector", "total_waiver", "rnk"
    )


def sector_waiver_share_quarterly(applications: DataFrame) -> DataFrame:
    per_sector = (
        applications.where(F.col("created_at").isNotNull())
        .groupBy(
            F.year("created_at").cast("int").alias("year"),
            F.quarter("created_at").cast("int").alias("quarter"),
            "sector_id",
        )
        .agg(_sum_or_null("actual_waiver_amount").alias("total_waiver"))
    )
    quarter_total = F.sum("total_waiver").over(Window.partitionBy("year", "quarter"))
    return per_sector.select(
        "year",
        "quarter",
        "sector_id",
        "total_waiver",
        F.when(quarter_total != 0, F.col("total_waiver").cast("double") / quarter_total.cast("double"))
        .alias("share"),
    )


def user_type_approval_rate(applications: DataFrame, users: DataFrame, user_types: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate per filing user's type.

    Counts are taken per user first, so the join to users sees one row per
    active user, whatever share of all filings a single user has.
    """
    per_user = applications.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_id") == F.lit(APPROVED_STATUS)).alias("ok"),
    )
    typed = with_user_types(per_user, users)
    agg = typed.groupBy("user_type_id").agg(
        F.sum("n").cast("bigint").alias("applications"),
        F.sum("ok").cast("bigint").alias("approved"),
    )
    agg = agg.withColumn("approval_rate", F.col("approved").cast("double") / F.col("applications").cast("double"))
    return with_label(agg, "user_type_id", user_types, "user_category").select(
        "user_type_id", "user_category", "applications", "approved", "approval_rate"
    )


def approval_turnaround_by_sector(applications: DataFrame) -> DataFrame:
    minutes = elapsed_minutes("created_at", "updated_at")
    return (
        _approved(applications)
        .where(F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
        .select("sector_id", minutes.alias("m"))
        .groupBy("sector_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("approved"),
            F.avg("m").cast("double").alias("avg_minutes"),
            F.max("m").cast("bigint").alias("max_minutes"),
        )
    )


def open_backlog_by_age(applications: DataFrame, as_of: str = "2024-07-01 00:00:00",
                        open_statuses: tuple[int, ...] = OPEN_STATUSES) -> DataFrame:
    """Open applications by status and age band at ``as_of``."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    age = F.floor(F.timestamp_diff("SECOND", F.col("created_at"), as_of_ts) / F.lit(86400))
    band = (
        F.when(F.col("created_at").isNull(), "unknown")
        .when(age < 7, "0-6")
        .when(age < 30, "7-29")
        .when(age < 90, "30-89")
        .otherwise("90+")
    )
    return (
        applications.where(F.col("status_id").isin(*open_statuses))
        .groupBy("status_id", band.alias("band"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("applications"),
            _sum_or_null("actual_waiver_amount").alias("proposed_waiver"),
        )
    )


def top_applicants_by_waiver(applications: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest approved waiver total.

    Totals are summed per user first; the top-k is then taken by Spark's
    ordered limit, which keeps only ``k`` rows per task.
    """
    per_user = (
        _approved(applications)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("approved_applications"),
            _sum_or_null("actual_waiver_amount").alias("total_waiver"),
        )
    )
    top = per_user.orderBy(F.desc_nulls_last("total_waiver"), F.asc("user_id")).limit(k)
    order = Window.orderBy(F.desc_nulls_last("total_waiver"), F.asc("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "approved_applications",
        "total_waiver",
    )


def running_approved_waiver(applications: DataFrame) -> DataFrame:
    """Daily approved waiver and its running total (window on one row per day)."""
    daily = (
        _approved(applications)
        .where(F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("created_date"))
        .agg(_sum_or_null("actual_waiver_amount").alias("daily_waiver_value"))
    )
    upto = Window.orderBy("created_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "created_date",
        "daily_waiver_value",
        F.sum("daily_waiver_value").over(upto).cast(MONEY_TOTAL).alias("cumulative_waiver"),
    )


def weekday_filing_profile(applications: DataFrame) -> DataFrame:
    return (
        applications.where(F.col("created_at").isNotNull())
        .groupBy(weekday_name(day_of("created_at")).alias("dayname"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("applications"),
            F.count_if(F.col("status_id") == F.lit(APPROVED_STATUS)).cast("bigint").alias("approved"),
            _sum_or_null("total_shipping_amount").alias("total_shipping"),
        )
    )


def repeat_applicants_by_month_pair(applications: DataFrame) -> DataFrame:
    """Per calendar month, returning users and their filings that month.

    Filings are reduced to (user, month, rows) first; the previous-month test
    is a join of that table with itself shifted by one month.
    """
    dated = applications.where(F.col("created_at").isNotNull()).withColumn(
        "month_start", _month_start("created_at")
    )
    months = dated.select("month_start").distinct()
    per_user = (
        dated.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "month_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    earlier = per_user.select(
        F.col("user_id").alias("_uid"), F.add_months("month_start", 1).alias("_next")
    )
    returning = per_user.join(
        earlier,
        (per_user["user_id"] == earlier["_uid"]) & (per_user["month_start"] == earlier["_next"]),
        "left_semi",
    ).groupBy("month_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("returning_users"),
        F.sum("n").cast("bigint").alias("returning_applications"),
    )
    return months.join(returning, "month_start", "left").select(
        "month_start",
        F.coalesce("returning_users", F.lit(0)).cast("bigint").alias("returning_users"),
        F.coalesce("returning_applications", F.lit(0)).cast("bigint").alias("returning_applications"),
    )


def approx_turnaround_quantiles(applications: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th/90th/99th percentile of turnaround minutes per sector.

    ``percentile_approx`` keeps a bounded quantile sketch per group (relative
    rank error 1/accuracy), merged across tasks, so a large sector never has
    to be sorted or collected in one place.
    """
    minutes = elapsed_minutes("created_at", "updated_at")
    return (
        applications.where(F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
        .select("sector_id", minutes.alias("m"))
        .groupBy("sector_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("applications"),
            F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "sector_id",
            "applications",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_applicants_daily(applications: DataFrame, lg_k: int = 15) -> DataFrame:
    """Approximate distinct filing users per day, exact row counts.

    Uses a mergeable HyperLogLog sketch (Apache DataSketches, 2^lg_k buckets,
    about 0.6% standard error at lg_k = 15) built map-side and merged across
    tasks.  For small days the sketch still holds the individual hashed
    values, so counts up to a few hundred are exact in practice, which
    Spark's HyperLogLog++ estimator does not give for single-digit counts.
    """
    return (
        applications.where(F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("created_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("applications"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("distinct_users"),
        )
    )


RERATE = Decimal("0.1")


def rerated_waiver(rate: Decimal = RERATE) -> Column:
    return F.round(F.col("total_shipping_amount") * F.lit(rate), 4).cast(MONEY)


def rerate_waivers(applications: DataFrame, rate: Decimal = RERATE) -> DataFrame:
    """Every waiver set to shipping x ``rate``, rounded half away from zero."""
    return applications.withColumn("actual_waiver_amount", rerated_waiver(rate)).select(applications.columns)
