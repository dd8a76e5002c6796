"""Merkle manifest against a tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from dutyroll.llm import merkle_manifest
from dutyroll.llm.merkle_manifest import build_manifest, missing_nodes, prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, received string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = row.doc_id, row.source, row.lang, row.n_chars, text
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level: list[str]) -> tuple[str, list[str]]:
    """The highest node, and the joined siblings of each leaf."""
    siblings, at = [""] * len(level), list(range(len(level)))
    while len(level) > 1:
        for i, place in enumerate(at):
            begin = place // 16 * 16
            siblings[i] += "".join(level[begin:place] + level[place + 1:begin + 16])
        level, at = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)], [place // 16 for place in at]
    return level[0], siblings


def brute_force(rows) -> dict:
    sources = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, leaf(r, r.text))):
        sources.setdefault(row.source, []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: climb([leaf(r, r.text) for r in sources[name]]) for name in names}
    root, upper = climb([trees[name][0] for name in names])
    return {(r.doc_id, leaf(r, r.text)): (trees[name][0], root, digest(trees[name][1][i] + upper[n]))
            for n, name in enumerate(names) for i, r in enumerate(sources[name])}


def check(documents, rows):
    found = prove_documents(build_manifest(documents, "received")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in found} == brute_force(rows)
    changed = {(r.doc_id, leaf(r, r.text)) for r in rows if r.text != r.received}
    assert {(r.doc_id, r.leaf) for r in found if not r.verified} == changed
    assert all(r.verified == (r.folded_root == r.root) for r in found)


@pytest.mark.parametrize("run_leaves", [16, 4096])
def test_proofs_match_a_tree_in_memory(spark, monkeypatch, run_leaves):
    monkeypatch.setattr(merkle_manifest, "RUN_LEAVES", run_leaves)
    rows = [(i, f"source {i % 7 if i % 3 else 0}", "en", i, f"text {i}") for i in range(900)]
    rows += [(2000 + i, f"é{i}", None, None, "word " * 20_000) for i in range(15)]
    rows += [(5000, None, None, None, None), (5000, None, None, None, None), (None, "", "en", 0, "")]
    documents = spark.createDataFrame([(*row, 1, "changed" if row[0] and row[0] % 5 == 0 else row[4]) for row in rows], SCHEMA)
    assert prove_documents(build_manifest(documents.limit(0), "received")).collect() == []
    collected = documents.where("doc_id IS NOT NULL").collect()
    check(documents.where("doc_id IS NOT NULL"), collected)
    check(documents.where("doc_id = 5"), [r for r in collected if r.doc_id == 5])
    assert prove_documents(build_manifest(documents)).where("NOT verified").isEmpty()


def test_tables_with_repeated_ids(spark):
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").withColumn("received", F.col("text"))
    check(documents, documents.collect())


def test_neighbours_are_not_fetched():
    assert missing_nodes(0, 299, 300) == []
    assert missing_nodes(16, 31, 40) == [(1, 0), (1, 2)]
    assert missing_nodes(17, 17, 20) == [(0, 16), (0, 18), (0, 19), (1, 0)]
