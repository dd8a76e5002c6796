"""The operators of this subpackage, applied to a folder of tables.

Each job takes the Spark session and the folder, reads whole tables, and gives
back one row for each document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.llm import (page_text, piece_tokens, quality_model, quality_rules, secret_scan, sharding, shingle_join,
                          source_mix, toxicity)
from dutyroll.llm.tables import is_held_out, read_table

PIECE_FILE = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model learnt from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(documents, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document."""
    return secret_scan.scan_documents(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode every document to SentencePiece ids, checked by decoding them.

    The model is a file on the machine that starts the job, by default the
    32,000-piece file in the folder named by ``TOKENIZER_DIR``.
    """
    model = piece_tokens.load_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    return piece_tokens.encode_documents(read_table(spark, folder, "documents"), model)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Decide how many copies of each document a mix with target weights per source takes."""
    mixed = source_mix.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with dictionaries built from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = quality_model.train_quality_model(documents, read_table(spark, folder, "labels"))
    return quality_model.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and hold it against the limits of its language and source."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are linked by nearly equal sets of four-word shingles."""
    return shingle_join.group_similar(read_table(spark, folder, "documents"), words=4, percent=85)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 16 shards whose numbers of documents differ by one at most."""
    sharded = sharding.shard_documents(read_table(spark, folder, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
