"""Dealing rows out by keys so that a task's memory doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_by(rows: DataFrame, keys: list[str], count: int, per_task: int) -> DataFrame:
    """Bring rows with equal ``keys`` together, with about ``per_task`` of all ``count`` rows in a task.

    Shuffled rows are sized by their compressed bytes otherwise, which tells little about
    the memory of steps that sort or multiply them.
    """
    return rows.repartition(max(1, -(-count // per_task)), *keys)
