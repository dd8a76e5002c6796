"""Jobs for figures beyond the daily rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutyroll.operators import insight
from dutyroll.plans.context import start_run
from dutyroll.sources.schemas import LOOKUPS
from dutyroll.sources.tables import SourceTables


def applicant_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered importers who go on to file, by quarter of registration and quarters since."""
    tables = SourceTables(spark, source_dir)
    return insight.applicant_retention(tables.users, tables.applications)


def build_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table behind the dashboard's filters; a new version replaces the last one."""
    run = start_run(spark, source_dir, "build_dashboard_cube")
    lookups = {name: run.tables.lookup(name) for name in LOOKUPS}
    cube = insight.dashboard_cube(run.tables.applications, run.tables.users, lookups)
    return run.store.read("dashboard_cube", run.store.replace("dashboard_cube", cube))


def find_excess_waivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved applications with an unusually high waiver for auditors to review."""
    return insight.excess_waivers(SourceTables(spark, source_dir).applications)
