"""Jobs that keep copies of the stored rollups right: exports of touched rows, and an audit that repairs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.functions.calendar import day_of
from dutyroll.operators.marks import differing_days, fact_marks, rollup_marks
from dutyroll.operators.rollups import (
    APPLICATION_ROLLUPS,
    REGISTERED_USERS_DAILY,
    ROLLUPS,
    STATE_KEYS,
    RollupSpec,
    publish,
    rollups_delta,
    signed,
    with_user_types_of_all,
)
from dutyroll.plans.change_jobs import current_applications, current_users
from dutyroll.plans.context import Run, start_run
from dutyroll.plans.maintain import ROLLUP_STATE, RollupMaintainer
from dutyroll.plans.rollup_jobs import write_backfill, write_marks
from dutyroll.plans.store import work_root
from dutyroll.sources.schemas import MONEY_SUM


def _keeps(measure) -> Column:
    """Whether the rollup of a state row has a measure, given as a test of its definition."""
    return F.col("rollup").isin(*[name for name, spec in ROLLUPS.items() if measure(spec)])


def export_rollup_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every rollup row that the change feeds touched, with its update stamp.

    A copy of the dashboard tables becomes current by taking over these rows:
    ``removed`` ones go, the others replace their key.  The stored rollup rows
    keep the stamp; rows that no change touched have none.
    """
    run = start_run(spark, source_dir, "export_rollup_changes", root)
    maintainer = RollupMaintainer(run.store, run.tables)
    touched = run.store.read(ROLLUP_STATE, maintainer.apply_feeds()).where("updated_at IS NOT NULL").withColumn(
        "removed", F.col("rows") == 0)

    def amount(key: str, column: str) -> Column:
        kept = _keeps(lambda spec: column in [source for _, source in spec.sums])
        return F.when(kept & (F.col(f"n_{key}") > 0), F.col(f"s_{key}")).cast(MONEY_SUM).alias(f"{key}_value")

    return touched.select(
        "rollup", "created_date", F.col("dim_id").alias("dimension_id"), "updated_at", "removed",
        F.when(_keeps(lambda spec: spec.count) & ~F.col("removed"), F.col("rows")).alias("row_count"),
        amount("shipping", "total_shipping_amount"), amount("waiver", "actual_waiver_amount"))


def _on(days: DataFrame, source: str, rows: DataFrame, day: Column) -> DataFrame:
    """Rows of the given days; days are few, one row each."""
    wanted = days.where(F.col("source") == source).select(F.col("created_date").alias("_wanted"))
    return rows.join(F.broadcast(wanted), day.eqNullSafe(F.col("_wanted")), "left_semi")


def _rebuild(run: Run, days: DataFrame, applications: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """All six rollups on some days, from a state that is computed and written once."""
    day = day_of("created_at")
    filed = with_user_types_of_all(_on(days, "applications", applications, day), run.tables.users)
    state = rollups_delta(APPLICATION_ROLLUPS, signed(filed)).unionByName(
        rollups_delta([REGISTERED_USERS_DAILY], signed(_on(days, "users", users, day))))
    written = run.store.read("audit_state", run.store.replace("audit_state", state))
    return {name: publish(spec, written, run.tables.lookup(spec.lookup) if spec.lookup else None)
            for name, spec in ROLLUPS.items()}


def _keyed_measures(spec: RollupSpec, table: DataFrame, stored: bool) -> DataFrame:
    """A public rollup table in one layout for all rollups; measures that it lacks are NULL."""
    money = [F.col(name).cast(MONEY_SUM) for name, _ in spec.sums]
    money += [F.lit(None).cast(MONEY_SUM)] * (2 - len(money))
    count = F.col(spec.count) if spec.count else F.lit(None)
    return table.select(
        F.lit(spec.name).alias("rollup"), "created_date",
        (F.col(spec.dimension) if spec.dimension else F.lit(None)).cast("int").alias("dim_id"),
        F.struct(count.cast("bigint").alias("count"), money[0].alias("first"), money[1].alias("second")).alias("measures"),
        F.lit(stored).alias("stored"))


def audit_stored_rollups(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Filing days on which the stored rollup tables differ from the current facts; these days are then put right.

    ``root`` is the store to check.  Without it, a new store is made that holds the
    rollups of the snapshots, so the result shows what the feeds have changed.

    The store keeps a mark of the facts and of the stored rows of each day.  Only days
    with another mark than before are rebuilt and compared.
    """
    run = start_run(spark, source_dir, "audit_stored_rollups",
                    root or f"{work_root(spark)}/dutyroll/audit_stored_rollups/{uuid.uuid4().hex}")
    if root is None:
        write_backfill(run)
    applications, users = current_applications(run.tables), current_users(run.tables)
    facts = fact_marks(applications, users, run.tables.users)
    facts = run.store.read("fact_marks", run.store.replace("fact_marks", facts))
    now = facts.unionByName(rollup_marks({name: run.store.read(name) for name in ROLLUPS}))
    kept = run.store.read("marks") if run.store.exists("marks") else now.limit(0)
    days = run.store.read("open_days", run.store.replace("open_days", differing_days(kept, now)))
    rebuilt = _rebuild(run, days, applications, users)
    rows = None
    for name, spec in ROLLUPS.items():
        stored = _on(days, spec.source, run.store.read(name), F.col("created_date"))
        both = _keyed_measures(spec, stored, True).unionByName(_keyed_measures(spec, rebuilt[name], False))
        rows = both if rows is None else rows.unionByName(both)
    keys = rows.groupBy(*STATE_KEYS).agg(
        F.count_if("stored").alias("stored"), F.count_if(~F.col("stored")).alias("rebuilt"),
        F.min("measures").eqNullSafe(F.max("measures")).alias("equal"))
    wrong = keys.groupBy("rollup", "created_date").agg(
        F.count_if(F.col("stored") == 0).alias("missing_keys"), F.count_if(F.col("rebuilt") == 0).alias("extra_keys"),
        F.count_if(F.expr("rebuilt > 0 AND (stored > 1 OR (stored = 1 AND NOT equal))")).alias("changed_keys"),
    ).where("missing_keys + extra_keys + changed_keys > 0")
    report = run.store.read("audit_report", run.store.replace("audit_report", wrong))
    for (name,) in report.select("rollup").distinct().collect():
        days = report.where(F.col("rollup") == name).select(F.col("created_date").alias("wrong_date"))
        stored, is_wrong = run.store.read(name), F.col("created_date").eqNullSafe(F.col("wrong_date"))
        mended = stored.join(days, is_wrong, "left_anti").unionByName(rebuilt[name].join(days, is_wrong, "left_semi"))
        run.store.replace(name, mended, {"position": "feed"})
    write_marks(run, facts)
    return report
