"""Dashboard figures and their publication.

Each figure is computed from a rollup of the facts (or from users for the
user count), exactly as the dashboard reads it.  ``publish_dashboard`` writes
all six as tables, each replaced atomically by a new committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.operators import reports
from dutyroll.operators.rollups import ROLLUPS, build
from dutyroll.plans.context import Run, start_run
from dutyroll.plans.maintain import RollupMaintainer
from dutyroll.sources.tables import SourceTables

REPORT_NAMES = [
    "report_status_counts",
    "report_top_approved_sectors",
    "report_waiver_by_sector",
    "report_waiver_by_user_type",
    "report_registered_users",
    "report_shipping_and_waiver",
]


def rollup_frame(tables: SourceTables, name: str, applications: DataFrame | None = None) -> DataFrame:
    """Rollup ``name`` over ``applications`` (the snapshot by default), not written."""
    spec = ROLLUPS[name]
    facts = applications if applications is not None else tables.applications
    users = tables.users if spec.via_user else None
    lookup = tables.lookup(spec.lookup) if spec.lookup else None
    return build(spec, facts, lookup, users)


def dashboard_figures(tables: SourceTables, applications: DataFrame | None = None,
                      users: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six figures over ``applications``/``users`` (snapshots by default).

    User types always come from the users table as given; ``users`` only
    replaces the table that the registered-user count reads.
    """
    figures = {}
    for name, (rollup, figure) in reports.REPORTS.items():
        figures[name] = figure(rollup_frame(tables, rollup, applications))
    figures["report_registered_users"] = reports.registered_users(
        users if users is not None else tables.users
    )
    return {name: figures[name] for name in REPORT_NAMES}


def _figure(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One figure over the snapshots (only its own rollup is planned)."""
    tables = SourceTables(spark, source_dir)
    if name == "report_registered_users":
        return reports.registered_users(tables.users)
    rollup, figure = reports.REPORTS[name]
    return figure(rollup_frame(tables, rollup))


def report_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _figure(spark, source_dir, "report_status_counts")


def report_top_approved_sectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _figure(spark, source_dir, "report_top_approved_sectors")


def report_waiver_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return _figure(spark, source_dir, "report_waiver_by_sector")


def report_waiver_by_user_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _figure(spark, source_dir, "report_waiver_by_user_type")


def report_registered_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _figure(spark, source_dir, "report_registered_users")


def report_shipping_and_waiver(spark: SparkSession, source_dir: str) -> DataFrame:
    return _figure(spark, source_dir, "report_shipping_and_waiver")


def write_figures(run: Run, figures: dict[str, DataFrame]) -> None:
    """Write each figure as the next version of its table."""
    for name, df in figures.items():
        run.store.replace(name, df)


def publish_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six figures from the stored rollups; one row per report with its size.

    The first run on a snapshot builds the rollups, with one scan of each source.
    """
    run = start_run(spark, source_dir, "publish_dashboard")
    maintainer = RollupMaintainer(run.store, run.tables)
    maintainer.backfill()
    figures = {name: figure(maintainer.rollup(rollup, 0)) for name, (rollup, figure) in reports.REPORTS.items()}
    figures["report_registered_users"] = reports.registered_users(run.tables.users)
    write_figures(run, figures)
    parts = [run.store.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(name).alias("report"), "rows") for name in REPORT_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
