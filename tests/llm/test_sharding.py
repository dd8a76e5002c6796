"""Even shards: sizes, slots and how many copies end up apart."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from dutyroll.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard int, size int, link long"


def check(documents, shards: int = 16) -> tuple[int, int]:
    """Check the law and give the number of texts with copies, and of those in more than one shard."""
    found = shard_documents(documents, shards).collect()
    given = {(r.doc_id, r.text) for r in documents.collect()}
    texts = dict(given)
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
        text = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[shard]) for shard in range(shards)]
    assert sum(counts) == documents.count() and max(counts) - min(counts) <= 1
    homes = defaultdict(Counter)
    for row in found:
        homes[texts[row.doc_id] or ""][row.shard] += 1
    copied = [home for home in homes.values() if home.total() > 1]
    return len(copied), sum(len(home) > 1 for home in copied)


@pytest.mark.parametrize("texts", [
    {f"text {i}": 1 for i in range(500)} | {f"pair {i}": 2 for i in range(100)} | {f"some {i}": 7 for i in range(30)},
    {f"pair {i}": 2 for i in range(4000)},
])
def test_copies_share_a_shard(spark, texts):
    rows = [(i, text, 1, 1, 1) for i, text in enumerate(t for t, n in texts.items() for _ in range(n))]
    copied, apart = check(spark.createDataFrame(rows, SCHEMA))
    assert apart <= copied // 20


def test_a_text_larger_than_a_shard_fills_whole_shards(spark):
    rows = [(i, "same" if i % 3 == 0 else None if i == 1 else f"text {i}", 1, 1, 1) for i in range(3000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    check(documents)
    homes = Counter(r.shard for r in shard_documents(documents).join(documents.where("text = 'same'").select("doc_id"), "doc_id")
                    .collect())
    assert len(homes) <= 8


def test_odd_tables(spark):
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").dropDuplicates(["doc_id"])
    copied, apart = check(documents)
    assert copied > 10 and apart <= copied // 10
    assert shard_documents(documents.limit(0)).collect() == []
    few = spark.createDataFrame([(1, "a", 0, 0, 0), (1, "a", 0, 0, 0), (2, "", 0, 0, 0), (3, "x" * 200_000, 0, 0, 0)], SCHEMA)
    check(few)
    assert shard_documents(few).collect() == shard_documents(few).collect()
