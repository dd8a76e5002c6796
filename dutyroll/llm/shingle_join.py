"""Group documents whose word shingles are nearly the same (an exact Jaccard self-join).

1. Most documents are like no other.  A document is alone if more of its
   shingles occur nowhere else than a similar document may lack.  Counting a fixed
   share of all shingles, chosen by hash, already proves that for most.
2. The rest are indexed.  Two similar sets share shingles among the first few of
   each in any common order; here rare ones come first.  Rare shingles are indexed
   one by one; frequent ones, which many unrelated documents share, only in
   pairs, for which the indexed prefix is a little longer.
3. Documents that meet in the index are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyroll.llm.components import connect
from dutyroll.llm.text_bytes import Texts, find_words, hash_words, mix, row_of, text_slices

#: A shingle is frequent if this many of the indexed documents have it.
FREQUENT = 8
#: At most so many frequent shingles are told apart, which bounds what tasks are sent.
MAX_FREQUENT = 200_000
#: Up to so many ids are sent to all tasks, which then need not shuffle the texts to find them.
MAX_BROADCAST_IDS = 1_000_000
#: Shingles of the documents that one task compares at a time.
BLOCK_SHINGLES = 1_000_000
#: Frequent shingles of a prefix are paired within classes of about this many.
CLASS_SIZE = 8


class Shingles(NamedTuple):
    """Distinct shingles of a slice of texts, by row and hash."""

    rows: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def distinct_shingles(texts: Texts, words: int) -> Shingles:
    """Runs of ``words`` words, lower-cased; a shorter text is one shingle, a blank one has none."""
    found = find_words(texts)
    hashes, rows = hash_words(texts, found), row_of(found.row_offsets)
    counts = np.diff(found.row_offsets)
    lengths = np.minimum(counts, words)
    starts = np.flatnonzero(np.arange(len(hashes)) + lengths[rows] <= found.row_offsets[1:][rows])
    size = lengths[rows[starts]]
    combined = np.zeros(len(starts), np.uint64)
    for i in range(words):
        inside = i < size
        combined[inside] = mix(combined[inside] + hashes[starts[inside] + i])
    rows = rows[starts]
    order = np.lexsort((combined, rows))
    rows, combined = rows[order], combined[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (combined[1:] != combined[:-1])
    rows, combined = rows[new], combined[new]
    return Shingles(rows, combined, np.searchsorted(rows, np.arange(texts.last - texts.first + 1)))


def set_keys(shingles: Shingles) -> np.ndarray:
    """A hash of each row's whole set; equal sets have equal keys."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles.hashes ^ np.uint64(0x5BF03635)))])
    return mix(sums[shingles.offsets[1:]] - sums[shingles.offsets[:-1]]).view(np.int64)


def _allowance(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's shingles a similar set may lack."""
    return sizes - -(-sizes * percent // 100)


def signatures(shingles: Shingles, frequent: np.ndarray, ranks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of which any two similar sets share at least one: ``(row, signature)``.

    ``frequent`` holds the frequent shingles in order of hash and ``ranks`` their
    places in order of frequency.  If a prefix is longer than needed by ``c``, two
    similar sets share ``c + 1`` of its shingles.  Either one of those is rare, or
    two of them fall into the same one of ``c`` classes, where they are indexed as a pair.
    """
    sizes = np.diff(shingles.offsets)
    place = np.minimum(np.searchsorted(frequent, shingles.hashes), max(0, len(frequent) - 1))
    common = frequent[place] == shingles.hashes if len(frequent) else np.zeros(len(place), bool)
    order_key = np.where(common, ranks[place] + 1, 0) if len(frequent) else np.zeros(len(place), np.int64)
    order = np.lexsort((order_key, shingles.rows))  # rows are in order of hash already
    rows, hashes, common = shingles.rows[order], shingles.hashes[order], common[order]
    position = np.arange(len(rows)) - shingles.offsets[:-1][rows]
    found = []
    # Similar sets differ in size by less than a factor of two: the larger one's power of two is known to both.
    lower = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    upper = np.floor(np.log2(np.maximum(sizes, 1) * 100 / percent)).astype(np.int64)
    for number, band in enumerate((lower, upper)):
        classes = np.maximum(1, (100 - percent) * (1 << band) // (100 * CLASS_SIZE))
        inside = position < (_allowance(sizes, percent) + 1 + classes)[rows]
        if number:
            inside &= (upper != lower)[rows]
        rare = inside & ~common
        found.append((rows[rare], hashes[rare]))
        pick = inside & common
        own_rows, own, own_band = rows[pick], hashes[pick], band[rows[pick]]
        group = own_rows * (1 << 32) + (mix(own) % classes[own_rows].astype(np.uint64)).astype(np.int64)
        by_group = np.argsort(group, kind="stable")
        own_rows, own, own_band, group = own_rows[by_group], own[by_group], own_band[by_group], group[by_group]
        step = 1
        while step < len(group) and (same := group[step:] == group[:-step]).any():
            pair = mix(own[:-step][same] + mix(own[step:][same] + own_band[step:][same].astype(np.uint64)))
            found.append((own_rows[step:][same], pair))
            step += 1
    rows, values = (np.concatenate(part) for part in zip(*found))
    return rows, values.view(np.int64)


def _shingle_slices(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, Shingles]]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            yield batch.column("doc_id").slice(texts.first, texts.last - texts.first), distinct_shingles(texts, words)


def _describe(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, set_key, n_shingles`` of every document."""
    def describe(batches):
        for ids, shingles in _shingle_slices(batches, words):
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "set_key": pa.array(set_keys(shingles)),
                                               "n_shingles": pa.array(np.diff(shingles.offsets))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, set_key long, n_shingles long")


def _unshared(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """How many shingles each set is seen to have for itself alone: ``(set_key, unshared)``."""
    limit = np.uint64(min(0.999, 1.7 * (100 - percent) / 100) * 2**64)

    def sample(batches):
        for _, shingles in _shingle_slices(batches, words):
            low = shingles.hashes < limit
            yield pa.RecordBatch.from_pydict({
                "shingle": pa.array(shingles.hashes[low].view(np.int64)),
                "set_key": pa.array(set_keys(shingles)[shingles.rows[low]])})

    return (documents.select("doc_id", "text").mapInArrow(sample, "shingle long, set_key long")
            .groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.count("*").alias("uses")).where("uses = 1")
            .groupBy("set_key").agg(F.count("*").alias("unshared")))


def _as_shingles(batch: pa.RecordBatch) -> Shingles:
    column = batch.column("shingles")
    sizes = np.array([len(value) // 8 for value in column.to_pylist()], np.int64)
    hashes = np.frombuffer(b"".join(column.to_pylist()), np.uint64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return Shingles(row_of(offsets), hashes, offsets)


def _frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles in order of hash, and their ranks by frequency."""
    def count(batches):
        for batch in batches:
            values, counts = np.unique(_as_shingles(batch).hashes, return_counts=True)
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(values.view(np.int64)), "uses": pa.array(counts)})

    rows = (sets.select("shingles").mapInArrow(count, "shingle long, uses long").groupBy("shingle")
            .agg(F.sum("uses").alias("uses")).where(F.col("uses") >= FREQUENT)
            .orderBy(F.desc("uses"), "shingle").limit(MAX_FREQUENT).toPandas())
    values = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], (len(values) - 1 - np.arange(len(values)))[order]


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``leader, set_key``: each set with the first set of every index entry it is in.

    Any two similar sets are in the same entry, so they have a leader in common.
    """
    shared = sets.sparkSession.sparkContext.broadcast(_frequent_shingles(sets))

    def index(batches):
        for batch in batches:
            rows, values = signatures(_as_shingles(batch), *shared.value, percent)
            yield pa.RecordBatch.from_pydict({"entry": pa.array(values), "set_key": batch.column("set_key").take(pa.array(rows))})

    entries = sets.select("set_key", "shingles").mapInArrow(index, "entry long, set_key long")
    leaders = entries.groupBy("entry").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last"))
    return (entries.join(leaders.where("leader < last"), "entry").select("leader", "set_key").distinct())


def link_sets(keys: np.ndarray, sets: list[np.ndarray], percent: int, guests: np.ndarray | None = None) -> np.ndarray:
    """The smallest key that each set is linked to within this group, directly or through others.

    After the first set is compared with all, only sets outside the largest class
    need to be: pairs inside one class are linked already.  If places of ``guests``
    are given, only they are compared with all.
    """
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    root = np.arange(len(sets))

    def compare(i: int) -> None:
        own = np.zeros(numbers.max() + 1, np.int32)
        own[numbers[offsets[i]:offsets[i] + sizes[i]]] = 1
        both = np.add.reduceat(own[numbers], offsets)
        linked = np.unique(root[100 * both >= percent * (sizes + sizes[i] - both)])
        root[np.isin(root, linked)] = linked[0]

    if guests is None:
        compare(0)
        guests = np.flatnonzero(root != np.bincount(root).argmax())
    for i in guests:
        compare(i)
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, root, keys)
    return least[root]


def _count_blocks(members: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """``leader`` and how many blocks of shingles its ``members`` fill."""
    return members.join(sizes, "set_key").groupBy("leader").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(name))


def _block(number: str) -> Column:
    return F.pmod(F.xxhash64("set_key"), F.col(number)).cast("int")


def _all_blocks(number: str) -> Column:
    return F.sequence(F.lit(0), F.col(number) - 1)


def compare_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """``leader, set_key, other, apart``: links within each block of a group.

    The leader is in every block, so all sets linked to it are linked to each
    other.  ``apart`` marks the rest of a group of several blocks.
    """
    homes = F.when(F.col("set_key") == F.col("leader"), _all_blocks("blocks")).otherwise(F.array(_block("blocks")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("set_key")
        keys = group["set_key"].to_numpy()
        others = link_sets(keys, [np.frombuffer(value, np.uint64) for value in group["shingles"]], percent)
        apart = (group["blocks"].to_numpy() > 1) & (others != group["leader"].to_numpy())
        found = pd.DataFrame({"leader": group["leader"].to_numpy(), "set_key": keys, "other": others, "apart": apart})
        return found[(others != keys) | apart]

    return members.withColumn("block", F.explode(homes)).groupBy("leader", "block").applyInPandas(
        link, "leader long, set_key long, other long, apart boolean")


def compare_guests(guests: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``set_key, other``: links between ``guests`` and all ``members`` of their groups.

    Guests are dealt into parts, and every part meets every block.
    """
    columns = ["leader", "block", "part", "set_key", "shingles", "guest"]
    meeting = (guests.withColumn("part", _block("parts")).withColumn("block", F.explode(_all_blocks("blocks")))
               .withColumn("guest", F.lit(True)).select(columns)
               .unionByName(members.withColumn("block", _block("blocks")).withColumn("part", F.explode(_all_blocks("parts")))
                            .withColumn("guest", F.lit(False)).select(columns)))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["set_key"].to_numpy()
        others = link_sets(keys, [np.frombuffer(value, np.uint64) for value in group["shingles"]], percent,
                           np.flatnonzero(group["guest"]))
        return pd.DataFrame({"set_key": keys, "other": others})[others != keys]

    return meeting.groupBy("leader", "block", "part").applyInPandas(link, "set_key long, other long")


def _links(sets: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """``set_key, other``: links that connect all similar sets.

    A group that is too large for one task is dealt into blocks.  Near copies of its
    leader are settled there; only sets that are no such copies go on to meet
    the other blocks, so the work for a large group of copies grows with its size.
    """
    sizes = sets.select("set_key", "n_shingles")
    members = (candidates.join(sets.select("set_key", "shingles"), "set_key")
               .join(_count_blocks(candidates, sizes, "blocks"), "leader"))
    found = compare_in_blocks(members, percent).checkpoint()
    links = found.where("other != set_key").select("set_key", "other")
    apart = found.where("apart").select("leader", "set_key")
    if not apart.isEmpty():
        members = members.join(_count_blocks(apart, sizes, "parts"), "leader")
        guests = members.join(apart, ["leader", "set_key"], "left_semi")
        links = links.unionByName(compare_guests(guests, members, percent))
    return links.distinct()


def group_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked if their sets of shingles share at least ``percent``
    in 100 of all shingles that either has.  ``component_id`` is the smallest id
    that links lead to.  A text with fewer words than a shingle is one shingle;
    null and blank texts have none and stay alone.  Copies count as one set.
    """
    described = _describe(documents, words).checkpoint()
    filled = described.where("n_shingles > 0")
    distinct = filled.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    allowed = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    open_sets = (distinct.where("n_shingles > 1").join(_unshared(documents, words, percent), "set_key", "left")
                 .where(F.coalesce("unshared", F.lit(0)) <= allowed))

    open_ids = open_sets.select("doc_id").checkpoint()
    if open_ids.count() <= MAX_BROADCAST_IDS:
        open_ids = F.broadcast(open_ids)

    def collect(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                shingles = distinct_shingles(texts, words)
                values = [shingles.hashes[a:b].tobytes() for a, b in zip(shingles.offsets[:-1], shingles.offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "set_key": pa.array(set_keys(shingles)), "n_shingles": pa.array(np.diff(shingles.offsets)),
                    "shingles": pa.array(values, pa.binary())})

    sets = (documents.select("doc_id", "text").join(open_ids, "doc_id").select("text")
            .mapInArrow(collect, "set_key long, n_shingles long, shingles binary").dropDuplicates(["set_key"]).checkpoint())
    links = _links(sets, _candidates(sets, percent).checkpoint(), percent)
    classes = connect(links.select(F.col("set_key").alias("left"), F.col("other").alias("right")))
    labelled = distinct.join(classes, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = labelled.join(smallest, "component").select("set_key", "component_id")
    return (filled.join(by_set, "set_key").select("doc_id", "n_shingles", "component_id")
            .unionByName(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
