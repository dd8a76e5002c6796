"""Even shards of a corpus that keep documents with equal texts together.

Documents with the same text are linked.  They start wherever a hash of their id
puts them, and in each round move towards the shard that holds most of their
copies, as far as that shard has room (balanced label propagation).  Copies are
alike, so the rounds only move numbers of copies per text and shard, which stay
few however many copies there are.  Documents without a copy then fill the shards up,
so that their numbers of documents differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyroll.llm.row_numbers import number_rows
from dutyroll.llm.tables import write_and_read

MAX_ROUNDS = 16
#: Copies of a text that are looked up together.
BLOCK = 1000
#: Share of its size that a shard may be overfull between rounds, so that full shards can swap copies.
SLACK = 0.02


def _quota(shard: Column, documents: int, shards: int) -> Column:
    """Documents that a shard holds at the end."""
    return F.lit(documents // shards) + (shard < documents % shards).cast("int")


def _wishes(cells: DataFrame, rooms: DataFrame) -> DataFrame:
    """For each text and shard the best shard to move to: one with room and more copies, or as many and a higher rank."""
    def rank(n: str, shard: str) -> Column:
        return F.struct(F.col(n), F.xxhash64("link", shard))

    others = cells.select("link", F.col("shard").alias("to"), F.col("copies").alias("there"))
    better = cells.join(others, "link").where(rank("there", "to") > rank("copies", "shard"))
    return (better.join(F.broadcast(rooms), "to").where("room > 0")
            .groupBy("link", "shard", "copies").agg(F.max_by("to", rank("there", "to")).alias("to")))


def _propagate(cells: DataFrame, documents: int, shards: int) -> DataFrame:
    """Move copies between shards until none wants to, or for ``MAX_ROUNDS``."""
    all_shards = cells.sparkSession.range(shards).select(F.col("id").cast("int").alias("to"))
    for number in range(MAX_ROUNDS):
        load = cells.groupBy(F.col("shard").alias("to")).agg(F.sum("copies").alias("load"))
        rooms = all_shards.join(load, "to", "left").select(
            "to", (_quota(F.col("to"), documents, shards) * (1 + SLACK) - F.coalesce("load", F.lit(0))).alias("room"))
        wishes = write_and_read(_wishes(cells, rooms))
        if wishes.isEmpty():
            break
        arriving = wishes.groupBy("to").agg(F.sum("copies").alias("arriving"))
        leaving = wishes.groupBy(F.col("shard").alias("to")).agg(F.sum("copies").alias("leaving"))
        share = F.least(F.lit(1.0), (F.col("room") + F.coalesce("leaving", F.lit(0))) / F.col("arriving"))
        admitted = arriving.join(leaving, "to", "left").join(rooms, "to").select("to", share.alias("share"))
        # A share of a single copy is a chance, drawn by a hash so that a repeated task draws the same.
        chance = F.pmod(F.xxhash64("link", "shard", F.lit(number)), F.lit(1 << 20)) / (1 << 20)
        moves = wishes.join(F.broadcast(admitted), "to").select(
            "link", "shard", "to", F.floor(F.col("copies") * F.col("share") + chance).alias("moved"))
        changes = moves.select("link", F.inline(F.array(
            F.struct("shard", (-F.col("moved")).alias("copies")),
            F.struct(F.col("to").alias("shard"), F.col("moved").alias("copies")))))
        cells = write_and_read(cells.unionByName(changes).groupBy("link", "shard").agg(
            F.sum("copies").alias("copies")).where("copies > 0"))
    return cells


def _fill_up(ranked: DataFrame, documents: int, shards: int) -> DataFrame:
    """Put the documents that have no home yet, or whose home is full, where there are gaps."""
    loads = ranked.groupBy("home").agg(F.count(F.lit(1)).alias("load"))
    quota = _quota(F.col("shard"), documents, shards)
    each = ranked.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(
        loads, F.col("shard") == F.col("home"), "left").select("shard", F.coalesce("load", F.lit(0)).alias("load"), quota.alias("quota"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    over, gap = F.greatest(F.col("load") - F.col("quota"), F.lit(0)), F.greatest(F.col("quota") - F.col("load"), F.lit(0))
    plan = each.select("shard", over.alias("over"), (F.col("quota") - gap).alias("kept"), gap.alias("gap"),
                       sum_before(over).alias("over_before"), sum_before(gap).alias("gap_before"))
    # One row with an entry for each shard.
    plan = plan.agg(F.array_sort(F.collect_list(F.struct(*plan.columns))).alias("plan"), F.sum("over").alias("all_over"))
    own = F.get("plan", "home")
    placed = ranked.crossJoin(F.broadcast(plan)).withColumn("stays", F.coalesce(F.col("rank") < own["kept"], F.lit(False)))
    queue = F.coalesce(F.col("rank") - own["kept"] + own["over_before"], F.col("rank") + F.col("all_over"))
    gap_of_row = F.get(F.filter("plan", lambda s: (F.col("queue") >= s["gap_before"])
                                & (F.col("queue") < s["gap_before"] + s["gap"])), F.lit(0))
    return placed.withColumn("queue", queue).withColumn("filled", gap_of_row).select(
        "doc_id", "size", "text_crc32", F.when(F.col("stays"), F.col("home")).otherwise(F.col("filled.shard")).alias("shard"),
        F.when(F.col("stays"), F.col("rank")).otherwise(
            F.col("filled.kept") + F.col("queue") - F.col("filled.gap_before")).alias("slot"))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """The shard of every document (``doc_id, text``) and its ``slot`` there, counted from 0.

    Returns ``doc_id, size, text_crc32, shard, slot``.  ``size`` is the length in bytes plus 1.  A null
    text counts as an empty one, and documents without text as copies of each other.  Rows that share an id
    are separate documents.
    """
    text = F.coalesce("text", F.lit(""))
    plain = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"))
    numbered = number_rows(plain, ["link"], ["doc_id"], "nth").checkpoint()
    total = numbered.count()
    start = F.pmod(F.xxhash64("doc_id", "nth"), F.lit(shards)).cast("int")
    copies = numbered.groupBy("link", start.alias("shard")).agg(F.count(F.lit(1)).alias("copies"))
    in_all = F.sum("copies").over(Window.partitionBy("link"))
    cells = write_and_read(copies.withColumn("all", in_all).where("all > 1").drop("all"))
    parts = _propagate(cells, total, shards).groupBy("link").agg(
        F.array_sort(F.collect_list(F.struct("shard", "copies"))).alias("parts"), F.sum("copies").alias("all"))
    # The first copies of a text go to its first shard, and so on; documents without a copy belong to none yet.
    free = F.lit(shards)
    ends = F.transform("parts", lambda p, i: F.struct(p["shard"].alias("shard"), F.aggregate(
        F.slice("parts", 1, i + 1), F.lit(0).cast("long"), lambda sum, q: sum + q["copies"]).alias("end")))
    home = F.get(F.filter("ends", lambda p: F.col("nth") < p["end"]), F.lit(0))["shard"]
    # Blocks spread the copies of a frequent text over many tasks.
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("all") - 1) / BLOCK))).alias("block")
    settled = numbered.withColumn("block", F.floor(F.col("nth") / BLOCK)).join(
        parts.select("link", ends.alias("ends"), blocks), ["link", "block"], "left").select(
        *numbered.columns, F.coalesce(home, free).alias("home"))
    ranked = number_rows(settled, ["home"], ["link", "nth"], "rank")
    return _fill_up(ranked, total, shards)
