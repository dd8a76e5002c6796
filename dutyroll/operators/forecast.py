"""Next-quarter forecast of approved waiver cost per sector.

A quarter's cost is what its filings end up being waived.  Recent filings are
mostly undecided, so their approved waiver alone is too low: each quarter counts
its approved waiver plus the waiver of its open applications times the
sector's approval rate among decided ones.

``trend_waiver`` is a least-squares line through these quarterly costs,
extrapolated one quarter ahead and floored at zero; with fewer than two quarters,
the mean of what there is.  It is the forecast.  A last quarter whose filings stop more than
a week before its end is unfinished: it is left out, and is the one forecast.  ``pipeline_waiver`` tells how much
open applications of past quarters are still expected to cost; as part
of those quarters it is not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyroll.functions.labels import with_label
from dutyroll.operators.rollups import APPROVED_STATUS, OPEN_STATUSES

DECIDED_STATUSES = (3, 5, 6)


def _quarter_index(ts: str):
    return F.year(ts) * 4 + F.quarter(ts) - 1


def waiver_cost_forecast(applications: DataFrame, sectors: DataFrame) -> DataFrame:
    is_approved = F.col("status_id") == F.lit(APPROVED_STATUS)

    def total(rows):
        return F.coalesce(F.sum(F.when(rows, F.col("actual_waiver_amount"))), F.lit(0)).cast("double")

    quarterly = (
        applications.where(F.col("created_at").isNotNull())
        .groupBy("sector_id", _quarter_index("created_at").alias("q"))
        .agg(F.max("created_at").alias("latest"), F.count_if(is_approved).alias("approved"),
             F.count_if(F.col("status_id").isin(*DECIDED_STATUSES)).alias("decided"),
             total(is_approved).alias("approved_waiver"),
             total(F.col("status_id").isin(*OPEN_STATUSES)).alias("open_waiver"))
    )
    # One row per sector and quarter.
    latest = F.max("latest").over(Window.partitionBy())
    quarter_end = F.date_add(F.add_months(F.to_date(F.date_trunc("quarter", latest)), 3), -1)
    unfinished = F.when(F.datediff(quarter_end, F.to_date(latest)) > 7, _quarter_index(latest))
    quarterly = quarterly.withColumn("unfinished", unfinished).where("unfinished IS NULL OR q < unfinished")
    in_sector = Window.partitionBy("sector_id")
    rate = F.coalesce(F.try_divide(F.sum("approved").over(in_sector), F.sum("decided").over(in_sector)), F.lit(0.0))
    expected = quarterly.withColumn("rate", rate).withColumn("y", F.col("approved_waiver") + F.col("open_waiver") * F.col("rate"))
    per_sector = expected.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("quarters_observed"),
        F.sum("q").cast("double").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("q") * F.col("y")).alias("sxy"),
        F.sum(F.col("q").cast("double") * F.col("q")).alias("sxx"),
        F.max("q").alias("last_filed_q"),
        F.max_by("y", "q").alias("last_quarter_waiver"),
        F.max("rate").alias("approval_rate"),
        F.sum("open_waiver").alias("open_waiver"),
    )
    # One row per sector: the latest filing quarter overall is the base.
    next_q = F.max("last_filed_q").over(Window.partitionBy()) + 1
    n = F.col("quarters_observed").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((n >= 2) & (denom != 0), (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    intercept = F.when(slope.isNotNull(), (F.col("sy") - slope * F.col("sx")) / n)
    trend = F.coalesce(intercept + slope * F.col("_next_q"), F.col("sy") / n)
    out = per_sector.withColumn("_next_q", next_q).select(
        "sector_id",
        F.make_date((F.col("_next_q") / 4).cast("int"), (F.col("_next_q") % 4 * 3 + 1).cast("int"),
                    F.lit(1)).alias("forecast_quarter_start"),
        "quarters_observed",
        "last_quarter_waiver",
        F.greatest(trend, F.lit(0.0)).alias("trend_waiver"),
        "approval_rate",
        (F.col("open_waiver") * F.col("approval_rate")).alias("pipeline_waiver"),
    ).withColumn("forecast_waiver", F.col("trend_waiver"))
    return with_label(out, "sector_id", sectors, "sector").select(
        "sector_id", "sector", "forecast_quarter_start", "quarters_observed",
        "last_quarter_waiver", "trend_waiver", "approval_rate", "pipeline_waiver", "forecast_waiver",
    )
