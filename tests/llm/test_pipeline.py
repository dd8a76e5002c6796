"""The corpus pipeline on tables with odd rows."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, docs = docs.columns, docs.unionByName(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        if name == "near duplicates":
            assert docs.count() == docs.select("doc_id").distinct().count()
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.count() == docs.count() > 0 and pieces.where("NOT identical").isEmpty()


def test_one_text_of_a_repeated_id_stays(spark):
    rows = [(1, f"text number {i} " * 5, "web") for i in range(6)] + [(None, "x y", "web"), (None, "x y", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {tuple(sorted(map(str, corpus_pipeline.keep_one_of_each(spark, docs.repartition(n), "").collect()))) for n in (1, 4, 7)}
    assert len(kept) == 1 and len(kept.pop()) == 3


def test_mix_of_documents_without_ids_meets_the_targets(spark):
    """Sources weigh 1 and 2, so a gives up a third of its words and b grows by a third."""
    rows = [(None, f"{source} {i} " * 5, source) for source in "ab" for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = corpus_pipeline.mix_to_targets(spark, docs, "").groupBy("source").agg(F.sum(F.size(F.split("text", " ")) - 1)).collect()
    assert {source: round(count / 100) for source, count in words} == {"a": 20, "b": 40}


def test_a_stopped_run_goes_on(spark, scratch, monkeypatch):
    """The first run stops in its third stage; the second one repeats only that."""
    calls = []

    def stage(name, stops=False):
        def run(spark, docs, folder):
            calls.append(name)
            if stops and calls.count(name) == 1:
                raise RuntimeError("stopped")
            return docs.withColumn(name, F.lit(1))
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c", stops=True)])
    source, folder = data_dir("sf0.001"), f"{scratch}/corpus"
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, source, folder)
    docs = corpus_pipeline.run(spark, source, folder)
    assert calls == ["a", "b", "c", "c"] and docs.where("a + b + c = 3").count() == docs.count() > 0
