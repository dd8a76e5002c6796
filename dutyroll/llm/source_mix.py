"""Mix sources to target weights by Pareto order sampling.

Every document of a source is expected ``target / size`` times in the mix.  The
whole part of that number is certain.  The rest is an inclusion probability:
documents are ranked by the odds of a random number over their inclusion odds,
and the first ones are taken until the source's words are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024


def count_words(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Target words of each source: ``(source, source_size, target)``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating.  They
    share all words by weight, but none gets more than ``max_copies`` times its
    own words; what it cannot use goes to the others by weight.  Ordered by
    the ratio of limit to weight, the sources at their limit come first, and the
    first source that stays below it fixes the words per unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
              .withColumn("limit", F.col("source_size") * F.lit(float(max_copies))))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = before.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    shares = (totals
              .withColumn("words_left", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
              .withColumn("share", F.col("words_left") / F.col("weight_left"))
              .withColumn("place", F.row_number().over(before))
              .withColumn("below", F.col("share") * F.col("weight") <= F.col("limit")))
    level = F.min_by("share", F.when(F.col("below"), F.col("place"))).over(everything)
    return shares.select("source", "source_size",
                         F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(documents: DataFrame, preference: Column | None = None, max_copies: int = 3,
                seed: int = 0) -> DataFrame:
    """Copies of each document in the mix: ``(doc_id, size, source_size, target, copies)``.

    ``preference`` (positive, default 1) makes some documents of a source
    likelier than others.  Equal input gives equal output.  Null or blank texts
    have size 0; a null source is a source of its own.  Rows that repeat an id
    are separate documents.

    A source of any size spreads over all tasks: its ranks are first counted in
    bins, and only the one bin that holds the cut is put in exact order.
    """
    preference = F.lit(1.0) if preference is None else preference.cast("double")
    sizes = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                             preference.alias("preference"),
                             F.monotonically_increasing_id().alias("row")).checkpoint()
    targets = source_targets(sizes, max_copies)
    wanted = sizes.groupBy("source").agg(F.sum(F.col("preference") * F.col("size")).alias("preferred_words"))
    targets = (targets.alias("t").join(wanted.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")))
               .select("t.*", "preferred_words").checkpoint())

    copies = F.least(F.coalesce(F.try_divide(F.col("preference") * F.col("target"), F.col("preferred_words")), F.lit(0.0)),
                     F.lit(float(max_copies)))
    chance = F.col("copies") - F.floor("copies")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rank = F.when(chance > 0, uniform * (1 - chance) / (uniform * (1 - chance) + (1 - uniform) * chance))
    ranked = (sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("row", "doc_id", "s.source", "size", "source_size", "target", copies.alias("copies"))
              .withColumn("whole", F.floor("copies"))
              # A value in (0, 1) that rises with the odds of the random number over the inclusion odds.
              .withColumn("rank", rank)
              .withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)).cast("int")))

    in_source = Window.partitionBy("source")
    bins = (ranked.groupBy("source", "bin")
            .agg(F.sum("size").alias("bin_words"), F.sum(F.col("whole") * F.col("size")).alias("certain"),
                 F.first("target").alias("target"))
            .withColumn("rest", F.col("target") - F.sum("certain").over(in_source))
            .where(F.col("bin").isNotNull())
            .withColumn("before", F.sum("bin_words").over(in_source.orderBy("bin")) - F.col("bin_words")))
    cuts = (bins.where(F.col("before") <= F.col("rest")).groupBy("source")
            .agg(F.max_by(F.struct("bin", "before", "rest"), "bin").alias("cut")))
    placed = (ranked.alias("r").join(cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")), "left")
              .select("r.*", "cut"))
    at_cut = F.coalesce(F.col("bin") == F.col("cut.bin"), F.lit(False))
    columns = ["row", "doc_id", "source", "size", "source_size", "target", "whole"]
    clear = placed.where(~at_cut).select(*columns, F.coalesce(F.col("bin") < F.col("cut.bin"), F.lit(False)).alias("more"))
    in_order = (Window.partitionBy("source").orderBy("rank", "doc_id", "size", "row")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = F.col("cut.before") + F.sum("size").over(in_order) - F.col("size") / 2
    exact = placed.where(at_cut).select(*columns, (reached <= F.col("cut.rest")).alias("more"))
    return _close_gaps(clear.unionByName(exact).checkpoint(), max_copies)


def _close_gaps(chosen: DataFrame, max_copies: int) -> DataFrame:
    """Add or drop one copy of one document per source, the one that brings it closest to its target.

    The document at the cut may be very long, which would leave a small source
    far from its target.
    """
    copies = F.col("whole") + F.col("more").cast("int")
    change = F.when(F.col("more"), -F.col("size")).when(F.col("whole") < max_copies, F.col("size"))
    gaps = chosen.groupBy("source").agg((F.first("target") - F.sum(copies * F.col("size"))).alias("gap"))
    swaps = (chosen.alias("d").join(gaps.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source")))
             .select("row", "d.source", "gap", change.alias("change"))
             .where(F.abs(F.col("gap") - F.col("change")) < F.abs("gap"))
             .groupBy("source").agg(F.min_by("row", F.struct(F.abs(F.col("gap") - F.col("change")), "row")).alias("row")))
    swapped = F.col("s.row").isNotNull()
    return chosen.alias("d").join(swaps.select("row").alias("s"), "row", "left").select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") + (F.col("more") != swapped).cast("int")).alias("copies"))
