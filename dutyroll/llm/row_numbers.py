"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Append ``name``, counting the rows of each ``group`` from 0 in the order of ``order``, nulls first.

    A window would sort each group in one task.  Here the whole table is sorted in ranges,
    which split large groups, and only the number of rows per group and range is summed up.
    ``order`` should tell the rows of a group apart, or equal ones stay in one range.  The
    sorted rows are checkpointed, so that their places hold if executors are lost.
    """
    placed = (rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
              .withColumn("_place", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_place", 33))
              .checkpoint())
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*group, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(group)], F.col("_range").alias("_in"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_range") == F.col("_in")
    for i, column in enumerate(group):
        same = same & placed[column].eqNullSafe(starts[f"_{i}"])
    return placed.join(starts, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(name))
