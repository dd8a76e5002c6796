"""Rollup jobs over a folder of source tables.

Backfills build each rollup in one aggregation of its source.  Incremental
jobs go on from the stored state: they turn the feed files that have come since
into a delta under a maintenance policy and write the merged state as the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.operators import changes as ch
from dutyroll.operators.maintenance import posted_delta
from dutyroll.operators.marks import fact_marks, rollup_marks
from dutyroll.operators.rollups import (
    ROLLUPS,
    RollupSpec,
    backfill_state,
    build,
    merge_state,
    publish,
    rollup_delta,
    signed,
)
from dutyroll.plans.context import Run, start_run
from dutyroll.plans.ledger import FeedLedger
from dutyroll.plans.maintain import RollupMaintainer
from dutyroll.sources.schemas import APPLICATION_COLUMNS, USER_COLUMNS


def _lookup(run: Run, spec: RollupSpec):
    return run.tables.lookup(spec.lookup) if spec.lookup else None


def _facts(run: Run, spec: RollupSpec) -> DataFrame:
    return run.tables.applications if spec.source == "applications" else run.tables.users


def _columns(spec: RollupSpec) -> list[str]:
    return APPLICATION_COLUMNS if spec.source == "applications" else USER_COLUMNS


def rollup_of(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Backfill rollup ``name`` from the snapshots, write it, return the table."""
    spec = ROLLUPS[name]
    run = start_run(spark, source_dir, name)
    users = run.tables.users if spec.via_user else None
    table = build(spec, _facts(run, spec), _lookup(run, spec), users)
    run.store.replace(name, table, {"position": "snapshot"})
    return run.store.read(name)


def application_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications and waiver total per filing day and application type."""
    return rollup_of(spark, source_dir, "application_type_daily")


def sector_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications, shipping and waiver totals per filing day and sector."""
    return rollup_of(spark, source_dir, "sector_daily")


def sector_approved_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved waiver total per filing day and sector."""
    return rollup_of(spark, source_dir, "sector_approved_daily")


def status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per filing day and current status."""
    return rollup_of(spark, source_dir, "status_daily")


def user_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications, shipping and waiver totals per filing day and user type."""
    return rollup_of(spark, source_dir, "user_type_daily")


def registered_users_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """User registrations per day."""
    return rollup_of(spark, source_dir, "registered_users_daily")


def _row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_backfill(run: Run) -> None:
    """Write all six rollups of the snapshots as tables of the run's store, in place of earlier versions."""
    # Maintained rollups in the same store have a state of their own, which goes with their facts.
    state = RollupMaintainer(run.store, run.tables).snapshot_state()
    state = run.store.read("backfill_state", run.store.replace("backfill_state", state, {"position": "snapshot"}))
    for name, spec in ROLLUPS.items():
        run.store.replace(name, publish(spec, state, _lookup(run, spec)), {"position": "snapshot", "feed_seq": None})
    write_marks(run, fact_marks(run.tables.applications, run.tables.users, run.tables.users))


def write_marks(run: Run, facts: DataFrame) -> None:
    """Keep the marks of the rollup tables, and of the facts that they were computed from, for later audits."""
    run.store.replace("marks", facts.unionByName(rollup_marks({name: run.store.read(name) for name in ROLLUPS})))


def backfill_rollups(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all six rollups from the snapshots; one row per rollup with its size.

    The five application rollups come from one scan of the applications
    (see :func:`~dutyroll.operators.rollups.rollups_delta`) and are written
    once as one small state; each public rollup table is then written
    from that small state.  Commit markers record that the tables reflect the
    snapshot, before any change of the feed.  A repeated run replaces every table.
    """
    run = start_run(spark, source_dir, "backfill_rollups", root)
    write_backfill(run)
    return _row_counts({name: run.store.read(name) for name in ROLLUPS}, "rollup")


def maintain_rollups(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bring all six rollups current from both change feeds (net policy).

    The first run starts with a backfill.  Each run applies the feed files that have
    come since the last one as the next version.
    """
    run = start_run(spark, source_dir, "maintain_rollups", root)
    maintainer = RollupMaintainer(run.store, run.tables)
    return maintainer.row_counts(maintainer.apply_feeds())


def _net(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Rollup ``name`` after all feed files: each change retracts the row it replaces and adds the row it writes."""
    spec = ROLLUPS[name]
    run = start_run(spark, source_dir, f"net_{name}")
    maintainer = RollupMaintainer(run.store, run.tables, [spec])
    return maintainer.rollup(name, maintainer.apply_feeds())


def _added(spark: SparkSession, source_dir: str, name: str, policy: str) -> DataFrame:
    """Stored state of ``name`` plus what ``policy`` adds for the new feed files.

    ``insert`` adds the ``after`` image of every valid insert; ``posted`` follows the
    original trigger rules and keeps emptied keys.  Both count a change once, in
    whichever file it is delivered again, so the seqs of all changes are kept.
    """
    spec = ROLLUPS[name]
    run = start_run(spark, source_dir, f"{policy}_{name}")
    state_table, store = f"{name}_state", run.store
    users, columns = run.tables.users if spec.via_user else None, _columns(spec)
    if not store.is_committed(state_table, 0):
        store.write(state_table, backfill_state(spec, _facts(run, spec), users), 0, {"position": "snapshot"})

    def apply(version: int) -> None:
        feed = ledger.read(spec.source, version)
        if store.exists("applied_changes"):
            # A version that was stopped may have written its own changes down already.
            earlier = store.read_all("applied_changes").where(F.col("version") < version)
            feed = feed.join(earlier, "seq", "left_anti")
        if not store.is_committed("quarantine", version):
            store.write("quarantine", ch.quarantine(feed), version)
        if not store.is_committed("applied_changes", version):
            seqs = ch.valid_rows(feed).select("seq", F.lit(version).alias("version")).distinct()
            store.write("applied_changes", seqs, version)
        delta = (rollup_delta(spec, signed(ch.inserted_rows(feed, columns), 1), users) if policy == "insert"
                 else posted_delta(spec, feed, columns, users))
        merged = merge_state(spec, store.read(state_table, version - 1), delta, keep_empty=policy == "posted")
        store.write(state_table, merged, version, {"position": "feed", "policy": policy})

    ledger = FeedLedger(store, source_dir, {spec.source})
    if ledger.is_planned(store.latest_version(state_table) + 1):
        apply(store.latest_version(state_table) + 1)
    if ledger.plan(store.latest_version(state_table) + 1):
        apply(store.latest_version(state_table) + 1)
    return publish(spec, store.read(state_table), _lookup(run, spec))


def incr_application_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application-type rollup kept current from the feed; equals a rebuild."""
    return _net(spark, source_dir, "application_type_daily")


def incr_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector rollup kept current from the feed; equals a rebuild."""
    return _net(spark, source_dir, "sector_daily")


def incr_sector_approved_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved-waiver rollup after the insert path only."""
    return _added(spark, source_dir, "sector_approved_daily", "insert")


def incr_sector_approved_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved-waiver rollup kept current from every change; equals a rebuild."""
    return _net(spark, source_dir, "sector_approved_daily")


def incr_status_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status rollup after the insert path only."""
    return _added(spark, source_dir, "status_daily", "insert")


def incr_status_transition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status rollup kept current from status moves; equals a rebuild."""
    return _net(spark, source_dir, "status_daily")


def incr_user_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-type rollup kept current from the application feed; equals a rebuild."""
    return _net(spark, source_dir, "user_type_daily")


def incr_registered_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration rollup kept current from the user feed; equals a rebuild."""
    return _net(spark, source_dir, "registered_users_daily")


def posted_sector_approved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved-waiver rollup under the original trigger rules (add only)."""
    return _added(spark, source_dir, "sector_approved_daily", "posted")


def posted_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status rollup under the original trigger rules (old filing day, rows kept)."""
    return _added(spark, source_dir, "status_daily", "posted")


def posted_sector_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector rollup under the original insert-only trigger."""
    return _added(spark, source_dir, "sector_daily", "posted")
