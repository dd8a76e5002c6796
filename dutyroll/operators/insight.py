"""Figures that the daily rollups cannot give: retention, a cube with distinct applicants, unusual waivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyroll.functions.labels import with_label
from dutyroll.operators.rollups import APPROVED_STATUS, with_user_types, with_user_types_of_all
from dutyroll.operators.spread import spread_by
from dutyroll.sources.schemas import MONEY_SUM


def _quarter_number(ts: str) -> Column:
    """Quarters since year 0."""
    return F.year(ts) * 4 + F.quarter(ts) - 1


def _quarter_start(number: str) -> Column:
    return F.make_date(F.floor(F.col(number) / 4).cast("int"), (F.col(number) % 4 * 3 + 1).cast("int"), F.lit(1))


def applicant_retention(users: DataFrame, applications: DataFrame) -> DataFrame:
    """How many users file, and how many do so for the first time, by quarter of registration and quarters since.

    Filings are reduced to one row per user and quarter before they meet the users.  Filings
    before the quarter of registration don't count.
    """
    registered = users.where("created_at IS NOT NULL").select("id", _quarter_number("created_at").alias("joined"))
    active = applications.where("created_at IS NOT NULL AND user_id IS NOT NULL").select(
        F.col("user_id").alias("id"), _quarter_number("created_at").alias("filed")).distinct()
    since = active.join(registered, "id").withColumn("since", F.col("filed") - F.col("joined")).where("since >= 0")
    first = F.min("since").over(Window.partitionBy("id"))
    counts = since.withColumn("first", first).groupBy("joined", "since").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("since") == F.col("first")).alias("new"))
    cohorts = registered.groupBy("joined").agg(F.count(F.lit(1)).alias("registered"))
    # Every cohort has a row for its own quarter, also if nobody filed in it.
    start = cohorts.select("joined", F.lit(0).alias("since"), F.lit(0).alias("active"), F.lit(0).alias("new"))
    rows = counts.unionByName(start).groupBy("joined", "since").agg(F.sum("active").alias("active"), F.sum("new").alias("new"))
    return rows.join(cohorts, "joined").select(
        _quarter_start("joined").alias("cohort"), F.col("since").cast("int").alias("quarters_since"),
        F.col("registered").alias("registered_users"), F.col("active").alias("active_users"), F.col("new").alias("new_applicants"))


#: Dimensions of the cube with the lookup and the label of each.
CUBE_DIMENSIONS = {
    "filing_quarter": None,
    "application_type_id": ("application_type", "application_type"),
    "sector_id": ("sector", "sector"),
    "status_id": ("status", "application_status"),
    "user_type_id": ("user_type", "user_category"),
}

#: Applications among which one task finds the distinct combinations of user and dimensions.
FILINGS_PER_TASK = 1_000_000
#: Such combinations that one task multiplies by all subsets of the dimensions.
CUBE_ROWS_PER_TASK = 50_000


def _in_subset(name: str) -> Column:
    """Whether the dimension is in ``subset``, a number with one bit for each dimension."""
    return F.col("subset").bitwiseAND(1 << list(CUBE_DIMENSIONS).index(name)) != 0


def _for_all_subsets(rows: DataFrame) -> DataFrame:
    """Each row once for every subset of the dimensions, with NULL in those outside it."""
    repeated = rows.withColumn("subset", F.explode(F.array(*[F.lit(n) for n in range(1 << len(CUBE_DIMENSIONS))])))
    return repeated.withColumns({name: F.when(_in_subset(name), F.col(name)) for name in CUBE_DIMENSIONS})


def dashboard_cube(applications: DataFrame, users: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Totals for every combination of the dimensions, with all subtotals.

    Counts and amounts add up, so their subtotals come from the totals of the full combinations.
    Applicants don't: a user's combinations are brought together in one task, which finds
    the distinct ones of each subset and passes on only their numbers.
    """
    names = list(CUBE_DIMENSIONS)
    filed = applications.withColumn("filing_quarter", F.to_date(F.date_trunc("quarter", "created_at")))
    sums = {"shipping_value": "total_shipping_amount", "waiver_value": "actual_waiver_amount"}
    totals = with_user_types_of_all(filed, users).groupBy(*names).agg(
        F.count(F.lit(1)).alias("applications"), *[F.sum(amount).cast(MONEY_SUM).alias(name) for name, amount in sums.items()])

    count = applications.count()
    keys = ["user_id", *[name for name in names if name != "user_type_id"]]
    combinations = spread_by(filed.where("user_id IS NOT NULL").select(*keys), keys, count, FILINGS_PER_TASK).distinct()
    by_user = spread_by(with_user_types(combinations, users), ["user_id"], count, CUBE_ROWS_PER_TASK)
    applicants = _for_all_subsets(by_user).select("subset", *names, "user_id").distinct().groupBy("subset", *names).agg(
        F.count(F.lit(1)).alias("applicants"))

    cube = _for_all_subsets(totals).withColumn("applicants", F.lit(0)).unionByName(
        applicants, allowMissingColumns=True).groupBy("subset", *names).agg(
        F.sum("applications").alias("applications"), F.sum("applicants").alias("applicants"),
        *[F.sum(name).cast(MONEY_SUM).alias(name) for name in sums])
    columns = [F.concat_ws(",", *[F.when(_in_subset(name), name) for name in names]).alias("dimensions")]
    for name, labelled in CUBE_DIMENSIONS.items():
        columns.append(F.col(name))
        if labelled:
            lookup, label = labelled
            cube = with_label(cube, name, lookups[lookup], label).withColumn(label, F.when(_in_subset(name), F.col(label)))
            columns.append(F.col(label))
    return cube.select(*columns, "applications", "applicants", "shipping_value", "waiver_value")


def excess_waivers(applications: DataFrame) -> DataFrame:
    """Approved applications whose waiver is far above what their sector usually gets for the value shipped.

    The limit is the upper quartile of a sector's rates plus three times the distance between
    its quartiles.  Rates have six decimals, so equal ones are counted first and the exact
    quartiles come from running counts over them.
    """
    rate = F.round(F.col("actual_waiver_amount") / F.col("total_shipping_amount"), 6).cast("decimal(28,6)")
    rated = applications.where(
        (F.col("status_id") == APPROVED_STATUS) & F.col("actual_waiver_amount").isNotNull() & (F.col("total_shipping_amount") > 0)
    ).select("id", "user_id", "sector_id", "total_shipping_amount", "actual_waiver_amount", rate.alias("waiver_rate"))
    in_sector = Window.partitionBy("sector_id")
    counted = rated.groupBy("sector_id", "waiver_rate").agg(F.count(F.lit(1)).alias("n")).select(
        "sector_id", "waiver_rate", F.sum("n").over(in_sector.orderBy("waiver_rate")).alias("up_to"),
        F.sum("n").over(in_sector).alias("all"))

    def quartile(number: int) -> Column:
        return F.min(F.when(F.col("up_to") * 4 >= F.col("all") * number, F.col("waiver_rate")))

    limits = counted.groupBy(F.col("sector_id").alias("_sector")).agg(
        (quartile(3) + (quartile(3) - quartile(1)) * 3).cast("decimal(28,6)").alias("rate_limit"))
    return rated.join(limits, F.col("sector_id").eqNullSafe(F.col("_sector"))).where("waiver_rate > rate_limit").drop("_sector")
