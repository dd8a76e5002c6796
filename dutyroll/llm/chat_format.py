"""Format conversations for training, with text that cannot imitate the format.

A turn is written as ``[INST]role[/INST]text</s>``.  Each conversation is first
written as it is, parsed again and compared with its source.  Where the two
differ, the text holds control strings, and the conversation is written again
with a backslash inside each of them; the parser takes that backslash out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"
#: The place after the first character of a control string, where backslashes may stand.
_INSIDE = r"(?<=[<\[]){}(?=\\*(?:/?INST\]|/s>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _INSIDE.format(""), r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _INSIDE.format(r"\\"), "")


def _render(turns: Column, change=lambda text: text) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), change(t["role"]), F.lit(MIDDLE), change(t["text"]), F.lit(CLOSE))), "")


def parse_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of ``(role, text)``."""
    return F.arrays_zip(
        F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)), unescape).alias("role"),
        F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)), unescape).alias("text"))


def _loss_spans(formatted: Column, role: str) -> Column:
    """Where the texts of ``role`` lie in a formatted conversation."""
    def step(state, turn):
        start = state["end"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        spans = F.when(turn["head"] == OPEN + role + MIDDLE,
                       F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))))
        return F.struct((end + len(CLOSE)).alias("end"), spans.otherwise(state["spans"]).alias("spans"))

    pieces = F.arrays_zip(
        F.regexp_extract_all(formatted, F.lit(r"(?s)(\[INST\].*?\[/INST\]).*?</s>"), F.lit(1)).alias("head"),
        F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)).alias("text"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, loss_spans, identical)``.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text is empty,
    a null turn comes first, and rows that share a turn number follow in order
    of role and text.  Repeated rows are kept.  ``loss_spans`` holds start and
    end (exclusive) of each text of ``loss_role``, in characters of
    ``formatted``.  ``identical`` says that parsing gives back the turns.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("rows"))
    source = grouped.select("conv_id", F.transform("rows", lambda r: F.struct(r["role"], r["text"])).alias("source"))
    plain = source.withColumn("plain", _render(F.col("source")))
    formatted = plain.select(
        "conv_id", "source",
        F.when(parse_turns(F.col("plain")) == F.col("source"), F.col("plain"))
        .otherwise(_render(F.col("source"), escape)).alias("formatted"))
    return formatted.select("conv_id", "formatted", _loss_spans(F.col("formatted"), loss_role).alias("loss_spans"),
                            (parse_turns(F.col("formatted")) == F.col("source")).alias("identical"))


def text_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """The original text that the loss mask covers, joined in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what :func:`format_conversations` wrote, all read back from its output."""
    read = format_conversations(conversations).select(
        "conv_id", "formatted", "identical", parse_turns(F.col("formatted")).alias("turns"),
        text_under_loss(F.col("formatted"), F.col("loss_spans")).alias("loss_text"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "identical")
