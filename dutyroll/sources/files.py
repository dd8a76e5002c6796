"""The data files of tables, listed by Spark, so that jobs can tell what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.sources.readers import conform
from dutyroll.sources.schemas import TABLE_SCHEMAS

FILE_COLUMNS = ["path", "length", "modified"]


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, length, modified`` of all data files under ``paths``.  Their content is not read.

    A path that does not exist has no files.
    """
    path_class, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    present = [p for p in paths if path_class(p).getFileSystem(conf).exists(path_class(p))]
    if not present:
        return spark.createDataFrame([], "path string, length bigint, modified timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(present)
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``; it changes with their content."""
    marks = F.xxhash64(*FILE_COLUMNS).cast("decimal(20,0)")
    row = list_files(spark, paths).agg(F.count(F.lit(1)).alias("files"), F.sum(marks).alias("marks")).first()
    return f"{row['files']:x}-{int(row['marks'] or 0) % (1 << 64):016x}"


def read_files(spark: SparkSession, table: str, files: DataFrame) -> DataFrame | None:
    """The rows of ``table`` in ``files``, None if there are none."""
    paths = [row["path"] for row in files.select("path").toLocalIterator()]
    return conform(spark.read.parquet(*paths), TABLE_SCHEMAS[table], table) if paths else None

