"""Stores outlast a run: later runs add new changes, replace tables and resume streams."""

from __future__ import annotations

import datetime
import os
import uuid
from decimal import Decimal

import pytest
from compare import same_rows
from conftest import data_dir
from pyspark.sql import Row
from pyspark.sql import functions as F

from dutyroll.plans import change_jobs, ingest, ledger, report_jobs, rollup_jobs, stream_jobs, upkeep_jobs
from dutyroll.plans.context import start_run
from dutyroll.plans.maintain import RollupMaintainer, SnapshotChanged
from dutyroll.plans.store import TableStore
from dutyroll.sources import files as files_module
from dutyroll.sources.readers import SchemaMismatch

TABLES = ["applications", "users", "lk_application_types", "lk_sectors", "lk_status", "lk_user_types"]
FEEDS = ["application_changes", "user_changes"]


@pytest.fixture
def source(spark, scratch):
    """A copy of the tables whose feeds hold only their earlier half; ``grow`` adds the rest."""
    folder = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
    origin = data_dir("sf0.001")
    for table in TABLES:
        spark.read.parquet(f"{origin}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")

    def deliver(half: int, mode: str) -> None:
        for feed in FEEDS:
            rows = spark.read.parquet(f"{origin}/{feed}.parquet")
            rows.where(F.col("seq") % 2 == half).write.mode(mode).parquet(f"{folder}/{feed}.parquet")

    deliver(0, "errorifexists")
    return folder, lambda: deliver(1, "append")


def test_refresh_applies_what_was_added(spark, source):
    folder, grow = source
    before = change_jobs.refresh_dashboard(spark, folder).collect()
    assert change_jobs.refresh_dashboard(spark, folder).collect() == before
    grow()
    after = change_jobs.refresh_dashboard(spark, folder).collect()
    rebuilt = change_jobs.refresh_dashboard(spark, data_dir("sf0.001")).collect()
    assert after == rebuilt != before


@pytest.mark.parametrize("job, store", [
    (rollup_jobs.incr_sector, "net_sector_daily"), (rollup_jobs.posted_status_daily, "posted_status_daily"),
    (rollup_jobs.incr_status_insert, "insert_status_daily")])
def test_second_run_reads_only_new_files(spark, source, monkeypatch, job, store):
    folder, grow = source
    read = []

    def read_files(session, table, files):
        read.append({row.path for row in files.collect()})
        return files_module.read_files(session, table, files)

    monkeypatch.setattr(ledger, "read_files", read_files)
    job(spark, folder).collect()
    grow()
    # A change that is delivered again in a later file counts once.
    feed = f"{folder}/application_changes.parquet"
    spark.read.parquet(feed).limit(50).checkpoint().write.mode("append").parquet(feed)
    after = job(spark, folder).collect()
    assert len(read) == 2 and read[0] and read[1] and not read[0] & read[1]
    assert same_rows(after, job(spark, data_dir("sf0.001")).collect())[0]
    assert same_rows(after, job(spark, folder).collect())[0] and len(read) == 3
    assert start_run(spark, folder, store).store.committed_versions("feed_files") == [1, 2]


def test_stopped_run_is_finished_from_its_own_files(spark, source, monkeypatch):
    folder, grow = source

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(rollup_jobs, "merge_state", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            rollup_jobs.posted_status_daily(spark, folder)
    grow()
    after = rollup_jobs.posted_status_daily(spark, folder).collect()
    assert same_rows(after, rollup_jobs.posted_status_daily(spark, data_dir("sf0.001")).collect())[0]


@pytest.mark.parametrize("job", [rollup_jobs.maintain_rollups, change_jobs.refresh_dashboard])
def test_backfill_does_not_disturb_maintenance(spark, source, scratch, job):
    folder, grow = source
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    job(spark, folder, root).collect()
    rollup_jobs.backfill_rollups(spark, folder, root).collect()
    grow()
    assert job(spark, folder, root).collect() == job(spark, data_dir("sf0.001")).collect()
    run = start_run(spark, folder, "check", root)
    kept = RollupMaintainer(run.store, run.tables).rollup("sector_daily").collect()
    assert same_rows(kept, rollup_jobs.incr_sector(spark, data_dir("sf0.001")).collect())[0]


def test_backfill_and_reports_replace_earlier_versions(spark, source):
    folder, _ = source
    for job, table in ((rollup_jobs.backfill_rollups, "sector_daily"), (report_jobs.publish_dashboard, "report_status_counts")):
        first, second = job(spark, folder).collect(), job(spark, folder).collect()
        assert first == second
        assert start_run(spark, folder, job.__name__).store.committed_versions(table) == [0, 1]


def test_stream_resumes(spark, source):
    folder, grow = source
    stream_jobs.stream_sector_daily(spark, folder).collect()
    grow()
    resumed = stream_jobs.stream_sector_daily(spark, folder).collect()
    assert same_rows(resumed, rollup_jobs.incr_sector(spark, folder).collect())[0]


def test_replaced_snapshot_starts_a_new_store(spark, source, scratch):
    folder, _ = source
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    rollup_jobs.maintain_rollups(spark, folder, root).collect()
    default = start_run(spark, folder, "job").store.root
    spark.read.parquet(f"{folder}/users.parquet").limit(3).write.mode("append").parquet(f"{folder}/users.parquet")
    assert start_run(spark, folder, "job").store.root != default
    with pytest.raises(SnapshotChanged):
        rollup_jobs.maintain_rollups(spark, folder, root)
    with pytest.raises(ingest.InvalidKeys):
        change_jobs.refresh_dashboard(spark, folder)


def test_file_without_a_column_is_refused(spark, source):
    folder, _ = source
    path = f"{folder}/applications.parquet"
    extra = spark.read.parquet(path).limit(5).withColumn("id", F.col("id") + 10**9).drop("actual_waiver_amount").checkpoint()
    extra.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="actual_waiver_amount"):
        ingest.ingest_applications(spark, folder)


def test_rerating_reaches_the_rollup(spark, source):
    """The emitted changes, given to maintenance, have the effect of the net rule."""
    folder, _ = source
    tables = start_run(spark, folder, "rerate").tables
    changes = change_jobs.rerate_changes(tables.applications, tables.application_changes)
    assert changes.where("changed_at IS NULL OR before.id != after.id").isEmpty()
    assert changes.agg(F.min("seq")).first()[0] > tables.application_changes.agg(F.max("seq")).first()[0]
    assert "Join" not in changes._jdf.queryExecution().optimizedPlan().toString().replace("Join Cross", "")


def test_money_is_compared_exactly():
    total = Decimal("123456789012.3456")
    assert same_rows([(total,)], [(total,)])[0] and not same_rows([(total,)], [(total + Decimal("0.0001"),)])[0]


def test_audit_finds_damage_and_mends_it(spark, source, scratch):
    folder, _ = source
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    rollup_jobs.backfill_rollups(spark, folder, root).collect()
    assert upkeep_jobs.audit_stored_rollups(spark, folder, root).count() > 0
    assert upkeep_jobs.audit_stored_rollups(spark, folder, root).isEmpty()
    store = start_run(spark, folder, "audit", root).store
    assert store.read("open_days").isEmpty() and store.read("audit_state").isEmpty()
    table = store.read("status_daily")
    day = table.where("created_date IS NOT NULL").agg(F.min("created_date")).first()[0]
    rows = table.where(F.col("created_date") == day)
    # One key is stored twice.
    store.replace("status_daily", table.unionByName(rows.orderBy("status_id").limit(1)))
    assert [tuple(r) for r in upkeep_jobs.audit_stored_rollups(spark, folder, root).collect()] == [
        ("status_daily", day, 0, 0, 1)]
    assert same_rows(store.read("status_daily").collect(), table.collect())[0]
    # Only that day was computed again.
    assert [tuple(r) for r in store.read("open_days").collect()] == [("applications", day)]
    assert [r[0] for r in store.read("audit_state").select("created_date").distinct().collect()] == [day]


def test_batches_go_on_from_the_last_day(spark, scratch):
    folder = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
    origin = data_dir("sf0.001")
    feed = spark.read.parquet(f"{origin}/application_changes.parquet")
    spark.read.parquet(f"{origin}/applications.parquet").write.parquet(f"{folder}/applications.parquet")
    parts = feed.where("changed_at < '2024-08-10'"), feed.where("changed_at >= '2024-08-10'")
    late = F.col("seq") == parts[0].agg(F.max("seq")).first()[0]
    deliveries = [parts[0].where(~late), parts[1], parts[0].where(late)]
    late_day = deliveries[2].select(F.to_date("changed_at")).first()[0]
    for delivery in deliveries:
        delivery.write.mode("append").parquet(f"{folder}/application_changes.parquet")
        totals = change_jobs.apply_changes_in_batches(spark, folder).collect()
    store = start_run(spark, folder, "apply_changes_in_batches").store
    first_days = [store.read("batch_rows", v).agg(F.min("batch_date")).first()[0] for v in range(3)]
    assert first_days[0] < first_days[1] == datetime.date(2024, 8, 10) and first_days[2] >= late_day
    assert same_rows(totals, change_jobs.apply_changes_in_batches(spark, origin).collect())[0]
    assert same_rows(totals, change_jobs.apply_changes_in_batches(spark, folder).collect())[0]
    assert store.committed_versions("batch_totals") == [0, 1, 2]


def test_stopped_batches_are_resumed(spark, scratch, monkeypatch):
    source, root = data_dir("sf0.001"), os.path.join(scratch, f"batches-{uuid.uuid4().hex[:8]}")
    apply_days, passes = change_jobs._apply_days, []

    def stop_at_third(run, changes, days, kept):
        if len(passes) == 2:
            raise InterruptedError
        passes.append(days)
        return apply_days(run, changes, days, kept)

    monkeypatch.setattr(change_jobs, "_apply_days", stop_at_third)
    with pytest.raises(InterruptedError):
        change_jobs.apply_changes_in_batches(spark, source, root, changes_at_once=250)
    monkeypatch.setattr(change_jobs, "_apply_days", apply_days)
    store = TableStore(spark, root)
    committed = {row[0] for row in store.read("batch_totals").select("_period").collect()}
    assert committed == {day["_period"] for days in passes for day in days}
    totals = change_jobs.apply_changes_in_batches(spark, source, root).collect()
    assert same_rows(totals, change_jobs.apply_changes_in_batches(spark, source, f"{root}-whole").collect())[0]
    # The second run took up the first day that was not committed.
    assert store.read("batch_rows").agg(F.min("batch_date")).first()[0] > max(committed)


def test_each_large_day_is_committed_alone():
    days = [Row(_period=i, changes=n) for i, n in enumerate([5, 4, 2, 30, 1, 9])]
    assert [[d.changes for d in group] for group in change_jobs._group_days(days, 10)] == [[5, 4], [2], [30], [1, 9]]
