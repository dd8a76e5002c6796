"""Quality rules whose limits follow each language and source.

Measures of every text are summarised in quantile sketches per language and
source.  A text is dropped when a measure lies far above what is usual for its
own group, so a source full of tables is not judged by the limits of prose.
Every group borrows a few documents from its source, its language and the whole:
they decide where it has hardly any of its own, and count for little in others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
#: Rates that a group's limit is set for, each with the least limit it can have.  Those that are zero in
#: most texts need one, or a single symbol or repeated line would fail a text.
RATES = {"symbol_rate": 0.05, "duplicate_line_rate": 0.5, "repeat_rate": 0.25, "word_length": 0.0}
SPREADS = 6.0
#: The least spread of a rate as a share of its upper quartile, for groups whose texts are all alike.
LEAST_SPREAD = 0.05
#: Documents that a group borrows at most from its source, from its language and from the whole, each.
BORROWED = 20
#: Evenly spaced quantiles that stand for the values in a sketch.
QUANTILES = 40


def _bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _pairs(values: Column, step: int) -> Column:
    """Hashes of each value with the one ``step`` places later."""
    def zipped(v: Column) -> Column:
        count = F.greatest(F.size(v) - step, F.lit(0))
        return F.zip_with(F.slice(v, 1, count), F.slice(v, 1 + step, count), lambda a, b: F.xxhash64(a, b))

    return _bind(values, zipped)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more: each adds what the one before does not cover."""
    def places(ordered: Column) -> Column:
        count = F.size(ordered) - 1
        return F.flatten(F.zip_with(F.slice(ordered, 1, count), F.slice(ordered, 2, count), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(F.sort_array(F.array_distinct(_bind(ordered, places))), start, lambda s, i: F.struct(
        (s["words"] + F.least(i - s["last"], F.lit(WINDOW))).alias("words"), i.alias("last")), lambda s: s["words"])


def measure_texts(documents: DataFrame) -> DataFrame:
    """Counts of every whole text beside its ``doc_id, lang, source``; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    words = documents.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source", count(r"[\x20\x09-\x0D]+").alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)),
                    lambda w: F.xxhash64(w)).alias("words"))
    return words.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _bind(_pairs(_pairs(_pairs(F.col("words"), 1), 2), 4), lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), _repeated_words(w)).otherwise(F.lit(0).cast("long")))
        .alias("n_repeat_words"))


def _values(groups: DataFrame, keys: list[str], level: str, most: int | None = None) -> DataFrame:
    """The sketched values of each group as column ``level``, with weights that add up to its documents, or ``most``."""
    ranks = ", ".join(f"{(i + 0.5) / QUANTILES}D" for i in range(QUANTILES))
    documents = F.least(F.col("rows"), F.lit(most)) if most else F.col("rows")

    def weighted(name: str) -> Column:
        return F.transform(F.expr(f"kll_sketch_get_quantile_double({name}, array({ranks}))"), lambda value: F.struct(
            value.alias("value"), (documents / QUANTILES).alias("weight"))).alias(name)

    return groups.select(*(F.col(key).alias(f"{level}_{key}") for key in keys), F.struct(*map(weighted, RATES)).alias(level))


def _upper_limit(values: Column, least: float) -> Column:
    """The upper quartile of weighted values and some multiples of the spread above it."""
    def quartiles(ordered: Column) -> Column:
        total = F.aggregate(ordered, F.lit(0.0), lambda s, v: s + v["weight"])
        start = F.struct(total.alias("total"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("low"),
                         F.lit(None).cast("double").alias("high"))

        def step(s: Column, v: Column) -> Column:
            reached = s["sum"] + v["weight"]
            first = lambda known, share: F.coalesce(known, F.when(reached >= share * s["total"], v["value"]))
            return F.struct(s["total"].alias("total"), reached.alias("sum"), first(s["low"], 0.25).alias("low"),
                            first(s["high"], 0.75).alias("high"))

        return F.aggregate(ordered, start, step, lambda s: s["high"] + SPREADS * F.greatest(
            s["high"] - s["low"], LEAST_SPREAD * s["high"]))

    return F.greatest(_bind(F.sort_array(values), quartiles), F.lit(least))


def _limits(sketches: DataFrame) -> DataFrame:
    """Upper limits for each language and source, from its own documents and the borrowed ones."""
    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("rows").alias("rows"), *(
            F.expr(f"kll_merge_agg_double({name})").alias(name) for name in RATES)).where("rows > 0")

    levels = (_values(sketches, ["lang", "source"], "own")
              .join(_values(merged("source"), ["source"], "alike", BORROWED),
                    F.col("own_source").eqNullSafe(F.col("alike_source")))
              .join(_values(merged("lang"), ["lang"], "spoken", BORROWED), F.col("own_lang").eqNullSafe(F.col("spoken_lang")))
              .join(F.broadcast(_values(merged(), [], "whole", BORROWED))))
    return levels.select(F.col("own_lang").alias("lang"), F.col("own_source").alias("source"), *(
        _upper_limit(F.concat(*(F.col(level)[name] for level in ("own", "alike", "spoken", "whole"))), least)
        .alias(f"{name}_limit") for name, least in RATES.items()))


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Counts of every document, ``base_failed``, and ``kept``.

    Texts under 20 words, or with over 30 words in 100 inside repeated windows
    of eight words, fail outright.  The rest are held against the limits of their
    language and source, set in the same way for groups of any size.  Null language
    or source are groups of their own.
    """
    rate = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    measured = measure_texts(documents).checkpoint()
    rated = measured.select(
        "*", ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        rate("n_symbols", "word_chars").alias("symbol_rate"), rate("n_dup_lines", "n_lines").alias("duplicate_line_rate"),
        rate("n_repeat_words", "n_words").alias("repeat_rate"), rate("word_chars", "n_words").alias("word_length"))
    sketches = (rated.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.expr(f"kll_sketch_agg_double({name})").alias(name) for name in RATES))
        .checkpoint())
    joined = rated.alias("d").join(
        _limits(sketches).alias("g"), F.col("d.lang").eqNullSafe(F.col("g.lang"))
        & F.col("d.source").eqNullSafe(F.col("g.source")), "left")
    usual = F.lit(True)
    for name in RATES:
        usual = usual & F.coalesce(F.col(f"d.{name}") <= F.col(f"g.{name}_limit"), F.lit(True))
    return joined.select(*(F.col(f"d.{c}") for c in (
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")),
        (~F.col("base_failed") & usual).alias("kept"))
