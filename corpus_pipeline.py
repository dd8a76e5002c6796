"""Prepare a corpus for training: from raw documents to piece ids.

Every stage takes ``(spark, docs, sf_dir)`` and gives back the documents that go
on, with the same columns; the last one gives their piece ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.llm import piece_tokens, quality_model, secret_scan, shingle_join, source_mix
from dutyroll.llm.jobs import PIECE_FILE
from dutyroll.llm.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.  Null and empty texts are scored like others."""
    model = quality_model.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return quality_model.score_quality(whole, model).where("predicted = 1").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id count as one document; the one whose text has the smallest
    hash stays.  Blank texts are no copies of each other.  Rows without an id cannot be
    told apart and all stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = shingle_join.group_similar(named).where("doc_id = component_id").select("doc_id").distinct()
    whole = F.struct(*(F.col(c) for c in docs.columns))
    one = named.join(kept, "doc_id").groupBy("doc_id").agg(F.min_by(whole, F.xxhash64("text")).alias("document"))
    return one.select("document.*").unionByName(docs.where("doc_id IS NULL"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in all texts by a mark; every document stays."""
    return secret_scan.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights.

    Rows that agree in id, text and source get the same number of copies.
    """
    key = F.struct("doc_id", F.xxhash64("text", "source").alias("content"))
    copies = (source_mix.mix_sources(docs.select(key.alias("doc_id"), "source", "text")).groupBy("doc_id")
              .agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
              .select(F.col("doc_id").alias("key"), "copies"))
    mixed = docs.select(key.alias("key"), F.struct(*(F.col(c) for c in docs.columns)).alias("document")).join(copies, "key")
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all texts; null and empty ones have no pieces."""
    return piece_tokens.encode_documents(docs, piece_tokens.load_model(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", remove_secrets),
    ("source mix", mix_to_targets),
    ("pieces", to_pieces),
]


def _finished(spark: SparkSession, pattern: str) -> str | None:
    """The first folder that matches ``pattern`` and was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; each result is written under ``folder`` and read again.

    By default that is a new folder under the checkpoint folder.  A stopped run goes on
    after its last finished stage if it is started again with the same ``folder``.
    """
    folder = folder or f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = _finished(spark, f"{folder}/{number}-*")
        if written is None:
            written = f"{folder}/{number}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
