"""Jobs over the whole course of applications: versions, waiting times, approvals and feed gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dutyroll.functions.durations import minutes_since
from dutyroll.functions.labels import with_label
from dutyroll.operators import changes as ch
from dutyroll.operators.rollups import APPROVED_STATUS
from dutyroll.operators.spread import spread_by
from dutyroll.plans.context import start_run
from dutyroll.sources.schemas import APPLICATION_COLUMNS, MONEY_SUM, USER_COLUMNS
from dutyroll.sources.tables import SourceTables


def _images(snapshot: DataFrame, feed: DataFrame, columns: list[str]) -> DataFrame:
    """Snapshot rows and valid changes in one layout; ``seq`` and ``op`` are NULL for snapshot rows."""
    row = F.struct(*columns)
    # Copies of one delivery are equal, so they are removed within the changes of their id.
    changes = ch.valid_rows(feed).select("id", "seq", "op", "changed_at", "before", "after").dropDuplicates(["id", "seq"])
    none = lambda kind: F.lit(None).cast(kind)
    kind = changes.schema["after"].dataType
    return snapshot.select("id", none("bigint").alias("seq"), none("string").alias("op"),
                           none("timestamp_ntz").alias("changed_at"), none(kind).alias("before"),
                           row.cast(kind).alias("after")).unionByName(changes)


def build_application_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every application with the time it held, written as a table.

    The open versions (``valid_to`` NULL) are the current applications.
    """
    run = start_run(spark, source_dir, "build_application_history")
    by_seq = Window.partitionBy("id").orderBy(F.col("seq").asc_nulls_first())
    is_version = ~F.col("op").eqNullSafe("D")
    versions = (
        _images(run.tables.applications, run.tables.application_changes, APPLICATION_COLUMNS)
        .withColumn("valid_to", F.lead("changed_at").over(by_seq))
        .withColumn("version", F.count(F.when(is_version, 1)).over(by_seq).cast("int"))
        .where(is_version)
        .select("after.*", "version", "seq", F.col("changed_at").alias("valid_from"), "valid_to")
    )
    run.store.replace("application_history", versions)
    return run.store.read("application_history")


def _gaps(feed_name: str, snapshot: DataFrame, feed: DataFrame, columns: list[str]) -> DataFrame:
    by_seq = Window.partitionBy("id").orderBy(F.col("seq").asc_nulls_first())
    previous = F.lag(F.struct("seq", "op", "after")).over(by_seq)
    differing: Column = F.filter(
        F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"expected.{c}")), F.lit(c)) for c in columns]),
        lambda c: c.isNotNull())
    compared = (
        _images(snapshot, feed, columns).withColumn("previous", previous).where("seq IS NOT NULL")
        .withColumn("expected", F.when(~F.col("previous.op").eqNullSafe("D"), F.col("previous.after")))
        .withColumn("differing_columns", F.when((F.col("op") != "I") & F.col("expected").isNotNull(), differing))
    )
    problem = (F.when((F.col("op") == "I") & F.col("expected").isNotNull(), "already_exists")
               .when((F.col("op") != "I") & F.col("expected").isNull(), "unknown_row")
               .when(F.size("differing_columns") > 0, "row_differs"))
    return compared.withColumn("problem", problem).where("problem IS NOT NULL").select(
        F.lit(feed_name).alias("feed"), "seq", "op", F.col("id").alias("row_id"), "changed_at",
        F.col("previous.seq").alias("previous_seq"), "problem", "differing_columns")


def find_feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes that don't connect to the row before them, the sign of lost changes in a feed."""
    tables = SourceTables(spark, source_dir)
    return _gaps("application_changes", tables.applications, tables.application_changes, APPLICATION_COLUMNS).unionByName(
        _gaps("user_changes", tables.users, tables.user_changes, USER_COLUMNS))


def _quarter(time: str) -> Column:
    return F.to_date(F.date_trunc("quarter", F.col(time)))


#: Entries of the lines of applications that one task sorts.
ENTRIES_PER_TASK = 1_000_000


def time_in_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long applications stay in each status, by the quarter in which they entered it.

    The status log, the snapshot and the change feed of each application are put
    in one line.  A stay ends when another status or the deletion follows it.
    """
    tables = SourceTables(spark, source_dir)
    unknown = F.lit(None).cast("timestamp_ntz")
    logged = tables.read("application_status_log").where("application_id IS NOT NULL").select(
        F.col("application_id").alias("id"), F.lit(0).alias("part"), F.col("id").alias("place"), "status_id",
        F.col("entered_at").alias("entered"), F.lit(False).alias("deleted"))
    filed = tables.applications.select("id", F.lit(1).alias("part"), F.lit(0).cast("bigint").alias("place"), "status_id",
                                       unknown.alias("entered"), F.lit(False).alias("deleted"))
    changed = ch.valid_rows(tables.application_changes).select(
        "id", F.lit(2).alias("part"), F.col("seq").alias("place"),
        F.when(F.col("op") != "D", F.col("after.status_id")).alias("status_id"),
        F.col("changed_at").alias("entered"), (F.col("op") == "D").alias("deleted"))
    count = sum(tables.read(name).count() for name in ("application_status_log", "applications", "application_changes"))
    in_order = Window.partitionBy("id").orderBy("part", "place")
    # All windows have one order, so the entries are sorted once.
    known = F.max("part").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) > 0
    entries = (
        spread_by(logged.unionByName(filed).unionByName(changed), ["id"], count, ENTRIES_PER_TASK)
        .withColumn("known", known).where("known AND (deleted OR status_id IS NOT NULL)")
        # A change that was delivered twice repeats its own status or deletion.
        .withColumn("last", F.lag(F.struct("status_id", "deleted")).over(in_order))
        .where(F.col("last").isNull() | ~F.col("status_id").eqNullSafe(F.col("last.status_id")))
        .withColumn("next", F.lead(F.struct("entered")).over(in_order))
        .where("NOT deleted")
        .withColumn("minutes", minutes_since("entered", F.col("next.entered")))
    )
    stays = entries.groupBy(_quarter("entered").alias("entered_quarter"), "status_id").agg(
        F.count(F.lit(1)).alias("stays"), F.count(F.when(F.col("next").isNull(), 1)).alias("open_stays"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)").cast("bigint").alias("median_minutes"))
    return with_label(stays, "status_id", tables.lookup("status"), "application_status").select(
        "entered_quarter", "status_id", "application_status", "stays", "open_stays", "median_minutes")


def waiver_by_approval_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved waiver by filing quarter, quarter of approval and sector.

    The time of approval comes from the change feed or, for applications approved
    before the snapshot, from the status log.
    """
    tables = SourceTables(spark, source_dir)
    approved = ch.current_rows(tables.applications, tables.application_changes, APPLICATION_COLUMNS).where(
        F.col("status_id") == APPROVED_STATUS)
    approving = (F.col("after.status_id") == APPROVED_STATUS) & (
        (F.col("op") == "I") | ((F.col("op") == "U") & ~F.col("before.status_id").eqNullSafe(APPROVED_STATUS)))
    fed = ch.valid_rows(tables.application_changes).where(approving).groupBy("id").agg(
        F.max_by(F.struct("changed_at"), "seq").alias("fed"))
    logged = tables.read("application_status_log").where(F.col("status_id") == APPROVED_STATUS).groupBy(
        F.col("application_id").alias("id")).agg(F.max_by("entered_at", "id").alias("entered_at"))
    timed = approved.join(fed, "id", "left").join(logged, "id", "left").withColumn(
        "approved_at", F.when(F.col("fed").isNotNull(), F.col("fed.changed_at")).otherwise(F.col("entered_at")))
    totals = timed.groupBy(_quarter("created_at").alias("filing_quarter"), _quarter("approved_at").alias("approval_quarter"),
                           "sector_id").agg(F.count(F.lit(1)).alias("applications"),
                                            F.sum("actual_waiver_amount").cast(MONEY_SUM).alias("waiver"))
    return with_label(totals, "sector_id", tables.lookup("sector"), "sector").select(
        "filing_quarter", "approval_quarter", "sector_id", "sector", "applications", "waiver")
