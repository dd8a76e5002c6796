"""Jobs over the change feeds: validation, merges, replays and reconciliation."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dutyroll.functions.calendar import day_of
from dutyroll.functions.labels import with_label
from dutyroll.operators import analysis, reports
from dutyroll.operators import changes as ch
from dutyroll.operators.maintenance import posted_delta
from dutyroll.operators.replay import Measure, from_parts, replay_steps, replay_totals, running_parts, total_parts
from dutyroll.operators.rollups import (
    APPROVED_STATUS,
    OPEN_STATUSES,
    REGISTERED_USERS_BY_TYPE_DAILY,
    ROLLUPS,
    SECTOR_APPROVED_DAILY,
    SECTOR_DAILY,
    STATUS_DAILY,
    USER_TYPE_DAILY,
    backfill_state,
    build,
    measure_columns,
    merge_state,
    rollups_delta,
    signed,
    spec_state,
    with_user_types_of_all,
)
from dutyroll.plans.context import Run, start_run
from dutyroll.plans.ingest import check_columns_of_files, check_unique_key
from dutyroll.plans.maintain import RollupMaintainer, source_delta
from dutyroll.plans.report_jobs import write_figures
from dutyroll.sources.readers import table_path
from dutyroll.sources.schemas import APPLICATION_COLUMNS, LOOKUPS, MONEY, MONEY_SUM, MONEY_TOTAL, USER_COLUMNS
from dutyroll.sources.tables import SourceTables


def quarantine_application_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid application change rows, one per seq, with the reason; written to their own table."""
    run = start_run(spark, source_dir, "quarantine_application_changes")
    run.store.replace("application_changes_quarantine", ch.quarantine(run.tables.application_changes))
    return run.store.read("application_changes_quarantine")


def quarantine_user_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid user change rows, one per seq, with the reason; written to their own table."""
    run = start_run(spark, source_dir, "quarantine_user_changes")
    run.store.replace("user_changes_quarantine", ch.quarantine(run.tables.user_changes))
    return run.store.read("user_changes_quarantine")


def _merge(spark: SparkSession, source_dir: str, table: str, feed_table: str,
           columns: list[str]) -> DataFrame:
    run = start_run(spark, source_dir, f"merge_{table}")
    snapshot, feed = run.tables.read(table), run.tables.read(feed_table)
    run.store.replace(f"{feed_table}_quarantine", ch.quarantine(feed))
    position = ch.valid_rows(feed).agg(F.max("seq")).first()[0]
    run.store.replace(table, ch.current_rows(snapshot, feed, columns), {"max_seq": position})
    return run.store.read(table)


def merge_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current applications: the snapshot with each id's latest valid change applied."""
    return _merge(spark, source_dir, "applications", "application_changes", APPLICATION_COLUMNS)


def merge_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current users: the snapshot with each id's latest valid change applied."""
    return _merge(spark, source_dir, "users", "user_changes", USER_COLUMNS)


def current_applications(tables: SourceTables) -> DataFrame:
    return ch.current_rows(tables.applications, tables.application_changes, APPLICATION_COLUMNS)


def current_users(tables: SourceTables) -> DataFrame:
    return ch.current_rows(tables.users, tables.user_changes, USER_COLUMNS)


def status_daily_as_of(spark: SparkSession, source_dir: str,
                       as_of: str = "2024-08-15 00:00:00") -> DataFrame:
    """Status rollup over the facts as they stood at ``as_of``."""
    tables = SourceTables(spark, source_dir)
    cutoff = F.col("changed_at") < F.lit(as_of).cast("timestamp_ntz")
    facts = ch.current_rows(tables.applications, tables.application_changes,
                            APPLICATION_COLUMNS, before=cutoff)
    return build(STATUS_DAILY, facts, tables.lookup("status"))


def _approved(row: Column) -> Column:
    return row["status_id"] == F.lit(APPROVED_STATUS)


def _open(row: Column) -> Column:
    return row["status_id"].isin(*OPEN_STATUSES)


BATCH_MEASURES = [
    Measure("live_applications", "count", lambda r: F.lit(True)),
    Measure("approved_applications", "count", _approved),
    Measure("approved_waiver", "sum", _approved, "actual_waiver_amount"),
]


def _group_days(days: list[Row], most: int) -> list[list[Row]]:
    """Runs of consecutive days with at most ``most`` changes together; a larger day stands alone."""
    groups: list[list[Row]] = [[]]
    for day in days:
        if groups[-1] and sum(d.changes for d in groups[-1]) + day.changes > most:
            groups.append([])
        groups[-1].append(day)
    return groups


def _apply_days(run: Run, changes: DataFrame, days: list[Row], kept: DataFrame | None) -> DataFrame:
    """Replay ``days`` onto the facts after the ``kept`` days, commit them and return the totals of all days so far."""
    dates = [day["_period"] for day in days]
    first, last = min(dates, default=datetime.date.max), max(dates, default=datetime.date.max)
    in_days = F.col("_period") >= F.lit(first)
    snapshot = run.tables.applications
    changes = changes.where(F.coalesce(F.col("_period") <= F.lit(last), F.lit(True)))
    if kept is not None:
        changes = changes.join(changes.where(in_days).select("id").distinct(), "id", "left_semi")
    steps = replay_steps(snapshot, changes.drop("_period", "id"), APPLICATION_COLUMNS, day_of("changed_at"))
    if kept is not None:
        steps = steps.where(in_days)
    version = run.store.replace("batch_rows", steps.withColumnRenamed("_period", "batch_date"))
    steps = run.store.read("batch_rows", version).withColumnRenamed("batch_date", "_period")
    if kept is None:
        base = total_parts(snapshot, APPLICATION_COLUMNS, BATCH_MEASURES)
    else:
        base = kept.agg(F.max_by(F.struct(*kept.columns), "_period").alias("last")).select("last.*")
    marks = run.spark.createDataFrame([(day["_period"], day.mark) for day in days], "_period date, mark long")
    totals = running_parts(base, steps, marks.select("_period"), BATCH_MEASURES).join(marks, "_period")
    run.store.replace("batch_totals", totals if kept is None else kept.unionByName(totals), {"position": "feed"})
    return run.store.read("batch_totals")


def apply_changes_in_batches(spark: SparkSession, source_dir: str, root: str | None = None,
                             changes_at_once: int = 500_000_000) -> DataFrame:
    """Approved totals after each day-batch of the feed, replayed onto the snapshot.

    Batches are the calendar days of ``changed_at``.  They are committed in order,
    and a run goes on from the first day whose changes differ from those that
    earlier runs committed: a stopped run is resumed, new days are added, and a late
    change reopens its own day.  Each pass (see :mod:`dutyroll.operators.replay`)
    reads the feed and commits as many days as hold ``changes_at_once`` changes
    together, one day at least, so a stopped run has no more than that to repeat.
    The rows that each day replaced are stored with their day, beside the totals after it.
    """
    run = start_run(spark, source_dir, "apply_changes_in_batches", root)
    changes = ch.valid_rows(run.tables.application_changes).withColumn("_period", day_of("changed_at"))
    # The mark tells whether a day has the same changes as before; the remainder keeps the sum in range.
    days = changes.where("_period IS NOT NULL").groupBy("_period").agg(
        F.sum(F.xxhash64("seq") % (1 << 31)).alias("mark"), F.count("*").alias("changes")).orderBy("_period").collect()
    kept = None
    if run.store.exists("batch_totals"):
        stored = run.store.read("batch_totals")
        marks = {day["_period"]: day.mark for day in days}
        applied = {day["_period"]: day.mark for day in stored.select("_period", "mark").collect()}
        differing = [day for day in marks.keys() | applied.keys() if marks.get(day) != applied.get(day)]
        if not differing:
            return from_parts(stored, BATCH_MEASURES, "batch_date")
        first = min(differing)
        days = [day for day in days if day["_period"] >= first]
        if min(applied, default=first) < first:
            kept = stored.where(F.col("_period") < F.lit(first))
    for group in _group_days(days, changes_at_once):
        kept = _apply_days(run, changes, group, kept)
    return from_parts(kept, BATCH_MEASURES, "batch_date")


def waiver_backlog_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open backlog and approvals at the end of each week of the feed.

    Weeks start on Monday; the figures for a week are those of the facts with
    every change committed before the following Monday applied, so the series
    shows how fast decisions clear the pending, in-review and queried
    applications and what waiver they hold.
    """
    week = F.to_date(F.date_trunc("week", F.col("changed_at")))
    tables = SourceTables(spark, source_dir)
    return replay_totals(
        tables.applications,
        tables.application_changes,
        APPLICATION_COLUMNS,
        week,
        [
            Measure("open_applications", "count", _open),
            Measure("proposed_waiver", "sum", _open, "actual_waiver_amount"),
            Measure("approved_applications", "count", _approved),
            Measure("approved_waiver", "sum", _approved, "actual_waiver_amount"),
        ],
        "week_start",
    )


def reconcile(stored: DataFrame, rebuilt: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys where two versions of a rollup disagree, NULL-safe on keys and values."""
    s = stored.select(*[F.col(k).alias(f"s_{k}") for k in keys], F.col(value).alias("stored_value"))
    r = rebuilt.select(*[F.col(k).alias(f"r_{k}") for k in keys], F.col(value).alias("rebuilt_value"))
    cond = None
    for k in keys:
        c = s[f"s_{k}"].eqNullSafe(r[f"r_{k}"])
        cond = c if cond is None else cond & c
    joined = s.withColumn("_in_s", F.lit(True)).join(r.withColumn("_in_r", F.lit(True)), cond, "full_outer")
    return joined.where(~F.col("stored_value").eqNullSafe(F.col("rebuilt_value"))).select(
        *[F.coalesce(F.col(f"s_{k}"), F.col(f"r_{k}")).alias(k) for k in keys],
        "stored_value",
        "rebuilt_value",
        F.coalesce("_in_s", F.lit(False)).alias("in_stored"),
        F.coalesce("_in_r", F.lit(False)).alias("in_rebuilt"),
    )


def reconcile_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys where the approved rollup kept by the original trigger rules differs from a rebuild."""
    tables = SourceTables(spark, source_dir)
    spec = SECTOR_APPROVED_DAILY
    snapshot, feed = tables.applications, tables.application_changes
    stored_state = merge_state(
        spec, backfill_state(spec, snapshot), posted_delta(spec, feed, APPLICATION_COLUMNS),
        keep_empty=True,
    )
    stored = spec_state(spec, stored_state).select("created_date", "sector_id", *measure_columns(spec))
    rebuilt = spec_state(spec, backfill_state(spec, current_applications(tables))).select(
        "created_date", "sector_id", *measure_columns(spec)
    )
    out = reconcile(stored, rebuilt, ["created_date", "sector_id"], "daily_waiver_value")
    return out.select(
        "created_date",
        F.col("sector_id").cast("int").alias("sector_id"),
        F.col("stored_value").cast(MONEY_SUM).alias("stored_value"),
        F.col("rebuilt_value").cast(MONEY_SUM).alias("rebuilt_value"),
        "in_stored",
        "in_rebuilt",
    )


def rerate_changes(applications: DataFrame, feed: DataFrame) -> DataFrame:
    """One update change per application from its old row to its re-rated row.

    The changes follow all of ``feed``, so that maintenance applies them last.
    """
    last = feed.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("last_seq"))
    rated = F.struct(*[analysis.rerated_waiver().alias(c) if c == "actual_waiver_amount" else F.col(c)
                       for c in APPLICATION_COLUMNS])
    return applications.crossJoin(F.broadcast(last)).select(
        (F.col("last_seq") + 1 + F.col("id")).alias("seq"),
        F.lit("U").alias("op"),
        F.localtimestamp().alias("changed_at"),
        F.struct(*APPLICATION_COLUMNS).alias("before"),
        rated.alias("after"),
    )


def rerate_waivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot with every waiver re-rated to shipping x 0.1, written as a new version."""
    run = start_run(spark, source_dir, "rerate_waivers")
    changes = run.store.replace(
        "application_changes", rerate_changes(run.tables.applications, run.tables.application_changes))
    rated = run.store.read("application_changes", changes).select("after.*")
    run.store.replace("applications", rated, {"change": "rerate 0.1"})
    return run.store.read("applications")


def rerate_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved rollup after the re-rating under the net rule and the original rule.

    The net rule replaces each old waiver by the re-rated one; the original rule adds
    the re-rated waivers of approved rows on top.  Both need only two sums, of the old and
    of the re-rated waivers, which one pass over the approved applications gives.
    """
    tables = SourceTables(spark, source_dir)
    old, rated = F.sum("actual_waiver_amount"), F.sum("rated")
    out = tables.applications.where(F.col("status_id") == APPROVED_STATUS).withColumn(
        "rated", analysis.rerated_waiver().cast(MONEY)).groupBy(day_of("created_at").alias("created_date"), "sector_id").agg(
        rated.cast(MONEY_TOTAL).alias("net_waiver_value"),
        F.coalesce(old + rated, old, rated).cast(MONEY_TOTAL).alias("posted_waiver_value"))
    return with_label(out, "sector_id", tables.lookup("sector"), "sector").select(
        "created_date", "sector_id", "sector", "net_waiver_value", "posted_waiver_value"
    )


def refresh_dashboard(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """End to end: validate, merge facts, maintain all rollups, publish the figures.

    Returns the approved waiver per sector over the current facts.  Each run goes
    on from the versions that earlier runs committed.
    """
    run = start_run(spark, source_dir, "refresh_dashboard", root)
    maintainer = RollupMaintainer(run.store, run.tables)
    if maintainer.latest_version() < 0:
        for table in ("applications", "users", *LOOKUPS.values()):
            check_columns_of_files(spark, table_path(source_dir, table), run.tables.read(table).columns)
            check_unique_key(run.tables.read(table), table)
    version = maintainer.apply_feeds()
    # Figures read the maintained rollups rather than rebuilding them.
    rollups = {name: maintainer.rollup(name, version) for name in
               ("status_daily", "sector_approved_daily", "sector_daily", "user_type_daily")}
    figures = {name: figure(rollups[rollup]) for name, (rollup, figure) in reports.REPORTS.items()}
    figures["report_registered_users"] = reports.registered_users(maintainer.current("users", version))
    write_figures(run, figures)
    return run.store.read("report_top_approved_sectors").orderBy(
        F.desc_nulls_last("total_waiver"), F.asc("sector_with_approved_applications")
    )


def sector_daily_as_of(spark: SparkSession, source_dir: str,
                       as_of: str = "2024-08-15 00:00:00") -> DataFrame:
    """Sector rollup over the facts as they stood at ``as_of``."""
    tables = SourceTables(spark, source_dir)
    cutoff = F.col("changed_at") < F.lit(as_of).cast("timestamp_ntz")
    facts = ch.current_rows(tables.applications, tables.application_changes,
                            APPLICATION_COLUMNS, before=cutoff)
    return build(SECTOR_DAILY, facts, tables.lookup("sector"))


def user_type_daily_current_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-type rollup of the current facts, with each user's type after the user feed.

    The maintained user-type rollup keeps the types of the users snapshot;
    this view shows where the dashboard would move if types were re-read.
    """
    tables = SourceTables(spark, source_dir)
    return build(USER_TYPE_DAILY, current_applications(tables), tables.lookup("user_type"),
                 current_users(tables))


def _long_measures(spec, state: DataFrame) -> DataFrame:
    """Rollup state rows of ``spec`` as (keys, measure, value) for its own measures."""
    pairs = []
    if spec.count:
        pairs.append(("rows", F.col("rows").cast(MONEY_TOTAL)))
    for _, amount in spec.sums:
        key = "shipping" if amount == "total_shipping_amount" else "waiver"
        pairs.append((key, F.when(F.col(f"n_{key}") > 0, F.col(f"s_{key}")).cast(MONEY_TOTAL)))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in pairs
    ]))
    return state.where(F.col("rollup") == spec.name).select(
        "rollup", "created_date", "dim_id", stacked.alias("_m")
    ).select("rollup", "created_date", "dim_id", "_m.measure", "_m.value")


def rollup_drift_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the original trigger rules leave each application rollup off a rebuild.

    For the five application rollups, the state kept by the original rules
    (snapshot backfill plus the feed under those rules) is compared with a
    rebuild over the current facts, measure by measure.  One row per rollup,
    key and measure that differ, NULL-safe; an empty result means no drift.
    """
    run = start_run(spark, source_dir, "rollup_drift_by_rule")
    tables = run.tables
    # Every rule reads the feed, so its rows are fetched from the source once.
    snapshot, feed, users = tables.applications, tables.application_changes.checkpoint(), tables.users
    specs = [s for s in ROLLUPS.values() if s.source == "applications"]
    # Both states start from the snapshot's, which is small once it is written.
    base = rollups_delta(specs, signed(with_user_types_of_all(snapshot, users)))
    base = run.store.read("base", run.store.replace("base", base))
    posted = reduce(DataFrame.unionByName, [posted_delta(spec, feed, APPLICATION_COLUMNS, users) for spec in specs])
    net = source_delta(specs, *ch.changed_snapshot_rows(snapshot, feed, APPLICATION_COLUMNS), users)
    stored, rebuilt = merge_state(None, base, posted, keep_empty=True), merge_state(None, base, net)
    stored = run.store.read("stored", run.store.replace("stored", stored))
    rebuilt = run.store.read("rebuilt", run.store.replace("rebuilt", rebuilt))
    keys = ["rollup", "created_date", "dim_id", "measure"]
    s = None
    r = None
    for spec in specs:
        sp, rp_ = _long_measures(spec, stored), _long_measures(spec, rebuilt)
        s = sp if s is None else s.unionByName(sp)
        r = rp_ if r is None else r.unionByName(rp_)
    out = reconcile(s.withColumnRenamed("value", "v"), r.withColumnRenamed("value", "v"), keys, "v")
    return out.select(
        "rollup", "created_date", F.col("dim_id").cast("int").alias("dim_id"), "measure",
        F.col("stored_value").cast(MONEY_TOTAL).alias("stored_value"),
        F.col("rebuilt_value").cast(MONEY_TOTAL).alias("rebuilt_value"),
        "in_stored", "in_rebuilt",
    )


def registered_users_by_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per day and user type over the current users (user feed applied)."""
    tables = SourceTables(spark, source_dir)
    return build(REGISTERED_USERS_BY_TYPE_DAILY, current_users(tables), tables.lookup("user_type"))
