"""Reading text tables, and the labelled rows that models learn from."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_and_read(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them from there.

    Unlike ``checkpoint()``, which keeps the planner's old estimate of their size, this gives
    the planner the true size.  Loops that join their own results need it: estimates would be
    multiplied in each round.
    """
    spark = rows.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = f"{folder}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def is_held_out(doc_id) -> F.Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` labelled documents as ``(doc_id, text, label)``.

    The labels are thinned by a hash of the id before they meet the texts, so
    the broadcast side never holds more than that bound, whatever the input.
    Held-out documents and null labels or texts never take part.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        ~is_held_out(F.col("doc_id")) & F.col("label").isin(0, 1))
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "doc_id")
