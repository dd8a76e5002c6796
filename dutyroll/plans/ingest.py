"""Ingestion: typed, validated copies of the source snapshots and lookups."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.plans.context import start_run
from dutyroll.sources.readers import SchemaMismatch, table_path
from dutyroll.sources.schemas import LOOKUPS


class InvalidKeys(ValueError):
    """A table's key column is NULL or repeated."""


def check_unique_key(df: DataFrame, table: str, key: str = "id") -> None:
    """Fail when ``key`` is NULL or repeated (one aggregation over the table)."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("keyed"),
        F.count_distinct(key).alias("distinct"),
    ).first()
    if row["keyed"] != row["rows"]:
        raise InvalidKeys(f"{table}.{key} is NULL in {row['rows'] - row['keyed']} rows")
    if row["distinct"] != row["keyed"]:
        raise InvalidKeys(f"{table}.{key} repeats: {row['keyed'] - row['distinct']} extra rows")


def check_columns_of_files(spark: SparkSession, path: str, columns: list[str]) -> None:
    """Fail when a file of the table lacks a column, which would read as NULL.

    A lacking column has no value in the whole file.  Tasks look for such files, and
    only their schemas are read one by one.
    """
    values = [F.count(F.when(F.col(c).isNotNull(), 1)).alias(c) for c in columns]
    counts = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(*values)
    for row in counts.where(F.least(*columns) == 0).select("file").toLocalIterator():
        missing = set(columns) - set(spark.read.parquet(unquote(row["file"])).columns)
        if missing:
            raise SchemaMismatch(f"{row['file']} lacks {', '.join(sorted(missing))}")


def _ingest(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    run = start_run(spark, source_dir, f"ingest_{table}")
    df = run.tables.read(table)
    check_columns_of_files(spark, table_path(source_dir, table), df.columns)
    check_unique_key(df, table)
    run.store.replace(table, df, {"source": source_dir})
    return run.store.read(table)


def ingest_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated applications: declared types, every row kept, ids checked."""
    return _ingest(spark, source_dir, "applications")


def ingest_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated users: declared types, every row kept, ids checked."""
    return _ingest(spark, source_dir, "users")


def ingest_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four code lookups as one reference set ``(lookup, id, name)``.

    All lookups are checked for NULL or repeated ids before any is written as its own
    table; names are kept exactly as stored.
    """
    run = start_run(spark, source_dir, "ingest_lookups")
    for table in LOOKUPS.values():
        check_unique_key(run.tables.read(table), table)
    parts = []
    for name, table in LOOKUPS.items():
        run.store.replace(table, run.tables.read(table), {"source": source_dir})
        parts.append(run.store.read(table).select(F.lit(name).alias("lookup"), "id", "name"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
