"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dutyroll.functions.durations import elapsed_minutes
from dutyroll.operators.analysis import approx_distinct_applicants_daily
from dutyroll.plans import analysis_jobs as aj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_applicants_within_bounds(spark, folder):
    source = data_dir(folder)
    approx = aj.approx_distinct_applicants_daily(spark, source)
    apps = spark.read.parquet(f"{source}/applications.parquet").where(F.col("created_at").isNotNull())
    exact = apps.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("exact"))
    joined = approx.join(exact, "created_date", "full_outer").collect()
    assert joined, "no days"
    for r in joined:
        assert r.applications == r.n
        if r.exact <= 20:
            assert r.distinct_users == r.exact
        else:
            assert abs(r.distinct_users - r.exact) <= 0.05 * r.exact


def test_distinct_applicants_on_busy_days(spark):
    """100 days of 20,000 users each, with other users every day."""
    filed = spark.range(2_000_000).select(
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id div 20000 as int))").alias("created_at"),
        F.col("id").alias("user_id"))
    worst = approx_distinct_applicants_daily(filed).agg(F.max(F.abs(F.col("distinct_users") - 20_000))).first()[0]
    assert worst <= 0.05 * 20_000


def test_turnaround_quantiles_rank_error(spark):
    source = data_dir("sf0.01")
    got = {r.sector_id: r for r in aj.approx_turnaround_quantiles(spark, source).collect()}
    apps = spark.read.parquet(f"{source}/applications.parquet").where(
        F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
    minutes = apps.select("sector_id", elapsed_minutes("created_at", "updated_at").alias("m"))
    exact = minutes.groupBy("sector_id").agg(F.sort_array(F.collect_list("m")).alias("ms")).collect()
    assert len(exact) == len(got)
    for r in exact:
        values, n = r.ms, len(r.ms)
        row = got[r.sector_id]
        assert row.applications == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} does not occur in sector {r.sector_id}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
