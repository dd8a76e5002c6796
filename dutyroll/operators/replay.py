"""Totals of the facts as they stood at the end of each period of a change feed.

Replaying a feed period by period onto a snapshot would merge the whole facts
once per period.  Instead, per id, the row in force after period ``p`` is its
valid change of highest seq among changes in periods up to ``p``; that row
only changes in periods where the id has a newer change.  Each such step adds
``measure(new row) - measure(old row)`` to its period, and the totals after a
period are the snapshot totals plus the running sum of those differences.
The work is one shuffle of the feed by id, one join of the changed ids with
the snapshot and a window over the (few) periods.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyroll.operators.changes import valid_rows
from dutyroll.sources.schemas import MONEY_SUM


@dataclass(frozen=True)
class Measure:
    """A total over the rows in force.

    ``kind`` is ``count`` (rows where ``where`` holds) or ``sum`` (of
    ``amount`` over those rows, NULL when no non-NULL amount is included).
    """

    name: str
    kind: str
    where: Callable[[Column], Column]
    amount: str | None = None


def _parts(measure: Measure, row: Column) -> list[Column]:
    """Per-row contributions of ``measure`` for a row struct that may be NULL."""
    hit = row.isNotNull() & F.coalesce(measure.where(row), F.lit(False))
    if measure.kind == "count":
        return [F.when(hit, 1).otherwise(0)]
    value = row[measure.amount]
    return [
        F.when(hit & value.isNotNull(), value).otherwise(F.lit(0)),
        F.when(hit & value.isNotNull(), 1).otherwise(0),
    ]


def _part_names(measure: Measure) -> list[str]:
    return [f"_{measure.name}"] + ([f"_{measure.name}_n"] if measure.kind == "sum" else [])


def replay_steps(snapshot: DataFrame, feed: DataFrame, columns: list[str], period: Column) -> DataFrame:
    """Rows that each period of a feed replaces: ``id, _period, row, old``, NULL for a row that is not there.

    All changes of an id must be in ``feed``; other ids may be left out.
    """
    valid = valid_rows(feed).withColumn("_period", period)
    per_period = valid.groupBy("id", "_period").agg(
        F.max_by(F.struct("seq", "op", "after"), F.col("seq")).alias("c")
    )
    upto = Window.partitionBy("id").orderBy("_period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_id = Window.partitionBy("id").orderBy("_period")
    row_type = snapshot.select(F.struct(*columns).alias("r")).schema["r"].dataType
    in_force = (
        per_period.select("id", "_period", F.max_by(F.col("c"), F.col("c.seq")).over(upto).alias("eff"))
        .select(
            "id",
            "_period",
            F.when(F.col("eff.op") != "D", F.col("eff.after")).cast(row_type).alias("row"),
            F.col("eff.seq").alias("eff_seq"),
        )
        .withColumn("prev_seq", F.lag("eff_seq").over(by_id))
        .withColumn("prev_row", F.lag("row").over(by_id))
        .withColumn("first", F.lag("_period").over(by_id).isNull())
    )
    # Only snapshot rows of changed ids matter; the semi join lets a small
    # change set be broadcast so the snapshot is scanned, not shuffled.
    snap_rows = snapshot.join(valid.select("id"), "id", "left_semi").select(
        "id", F.struct(*columns).alias("snap")
    )
    return (
        in_force.where(F.col("first") | (F.col("eff_seq") != F.col("prev_seq")))
        .join(snap_rows, "id", "left")
        .withColumn("old", F.when(F.col("first"), F.col("snap")).otherwise(F.col("prev_row")))
        .select("id", "_period", "row", "old")
    )


def total_parts(snapshot: DataFrame, columns: list[str], measures: list[Measure]) -> DataFrame:
    """One row with the parts that make up the measures over ``snapshot``."""
    row = F.struct(*columns)
    return snapshot.agg(*[F.coalesce(F.sum(part), F.lit(0)).alias(name)
                          for m in measures for name, part in zip(_part_names(m), _parts(m, row))])


def running_parts(base: DataFrame, steps: DataFrame, periods: DataFrame, measures: list[Measure]) -> DataFrame:
    """Parts of the measures after each of ``periods``: the row ``base`` and all steps up to then."""
    names = [name for m in measures for name in _part_names(m)]
    diffs = [F.sum(new - old).alias(name) for m in measures
             for name, new, old in zip(_part_names(m), _parts(m, F.col("row")), _parts(m, F.col("old")))]
    filled = periods.join(steps.groupBy("_period").agg(*diffs), "_period", "left").select(
        "_period", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    # The base enters the running sum as a leading row without a period.
    leading = base.select(F.lit(None).cast(periods.schema["_period"].dataType).alias("_period"), *names)
    running = Window.orderBy(F.asc_nulls_first("_period")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds = {name: MONEY_SUM if name == f"_{m.name}" and m.kind == "sum" else "bigint"
             for m in measures for name in _part_names(m)}
    return leading.unionByName(filled).select(
        "_period", *[F.sum(n).over(running).cast(kinds[n]).alias(n) for n in names]
    ).where(F.col("_period").isNotNull())


def from_parts(parts: DataFrame, measures: list[Measure], period_name: str) -> DataFrame:
    """The measures after each period, from their parts."""
    out = [F.col("_period").alias(period_name)]
    for m in measures:
        value = F.col(f"_{m.name}")
        out.append((value if m.kind == "count" else F.when(F.col(f"_{m.name}_n") > 0, value)).alias(m.name))
    return parts.select(*out)


def replay_totals(snapshot: DataFrame, feed: DataFrame, columns: list[str], period: Column,
                  measures: list[Measure], period_name: str) -> DataFrame:
    """Totals of ``measures`` after each period (``period`` of ``changed_at``) of ``feed``."""
    periods = valid_rows(feed).select(period.alias("_period")).distinct()
    parts = running_parts(total_parts(snapshot, columns, measures), replay_steps(snapshot, feed, columns, period),
                          periods, measures)
    return from_parts(parts, measures, period_name)
