"""Give every row the one that follows it in a table too large to sort in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deal_in_ranges(rows: DataFrame, key: str, tie: Column) -> DataFrame:
    """Append ``range``, ``extra`` and ``tie``, so that each row shares a range with its successor.

    Rows are dealt out in ranges of the integer column ``key``, nulls first.  All rows
    with the first key of a range also end the range before it, marked ``extra``; those
    of the first range end the last one, so the last row is followed by the first.
    ``tie`` puts rows with equal keys in order.  Read the successor's values with
    :func:`next_value`, then drop the extra rows.  A table without rows gives none.
    """
    ranges = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))) * 4
    found = rows.agg(F.min(key).alias("low"), F.count_if(F.col(key).isNull()).alias("nulls"), F.percentile_approx(
        key, [i / ranges for i in range(1, ranges)], 20 * ranges).alias("cuts")).first()
    bounds = sorted({found.low, *(found.cuts or [])} - {None})
    if found.nulls or not bounds:
        bounds.insert(0, bounds[0] - 1 if bounds else 0)
    last = len(bounds) - 1

    @F.pandas_udf("range int, opens boolean")
    def place(keys: pd.Series) -> pd.DataFrame:
        """The range of each key, and whether the key is the first one of that range."""
        ranges = np.searchsorted(bounds, keys, side="right") - 1
        return pd.DataFrame({"range": ranges.astype(np.int32), "opens": np.array(bounds)[ranges] == keys})

    own = F.struct(F.col("place.range").alias("range"), F.lit(False).alias("extra"))
    before = F.struct(F.when(F.col("place.range") == 0, last).otherwise(F.col("place.range") - 1).alias("range"),
                      F.lit(True).alias("extra"))
    homes = F.when(F.col("place.opens"), F.array(own, before)).otherwise(F.array(own))
    return (rows.select("*", tie.alias("tie"), place(F.coalesce(key, F.lit(bounds[0]))).alias("place"))
            .select(*rows.columns, "tie", F.explode(homes).alias("home")).select(*rows.columns, "tie", "home.*"))


def next_value(column: str, key: str) -> Column:
    """The value of ``column`` in the row that follows, within rows dealt by :func:`deal_in_ranges`."""
    return F.lead(column).over(Window.partitionBy("range").orderBy("extra", key, "tie"))
