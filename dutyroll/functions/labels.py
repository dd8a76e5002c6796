"""Dimension labels and the comparison reports use to merge them.

Rollups store dimension ids and take labels from the code lookups when they
are published: the lookup name as stored, or ``Not Specified`` when the id is
NULL or has no lookup row.  Reports group by label, and two labels belong to
one group when they are equal after removing trailing spaces, folding case and
removing accents (canonical decomposition with combining marks dropped).
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_SPECIFIED = "Not Specified"


def with_label(df: DataFrame, id_col: str, lookup: DataFrame, label_col: str) -> DataFrame:
    """Left-join ``lookup`` (id, name) on ``id_col`` and add ``label_col``.

    Lookup ids are unique, so the join never repeats a row; a NULL or unknown
    id gets :data:`NOT_SPECIFIED`.
    """
    names = lookup.select(F.col("id").alias("_lk_id"), F.col("name").alias("_lk_name"))
    return (
        df.join(names, df[id_col] == names["_lk_id"], "left")
        .withColumn(label_col, F.coalesce(F.col("_lk_name"), F.lit(NOT_SPECIFIED)))
        .drop("_lk_id", "_lk_name")
    )


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """Precomposed letters and the base letter their decomposition starts with.

    Derived from the Unicode database at import time: every BMP code point
    whose canonical decomposition is one base character plus combining marks
    maps to that base character; one made only of marks maps to nothing.
    """
    src, dst, drop = [], [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.combining(c))
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif not base:
            drop.append(ch)
    # translate() deletes source characters that have no counterpart.
    return "".join(src) + "".join(drop), "".join(dst)


def fold_label_py(name: str | None) -> str | None:
    """Python form of :func:`fold_label`, for tests and small local checks."""
    if name is None:
        return None
    nfd = unicodedata.normalize("NFD", name.rstrip(" ").lower())
    return "".join(c for c in nfd if not unicodedata.combining(c)).lower()


def fold_label(col: str | Column) -> Column:
    """Comparison key of a label: trailing spaces removed, lower case, no accents.

    Runs as built-in JVM expressions (rtrim, lower, translate, regexp) so it
    stays inside whole-stage code generation.
    """
    col = F.col(col) if isinstance(col, str) else col
    src, dst = _accent_map()
    lowered = F.lower(F.rtrim(col))
    no_marks = F.regexp_replace(F.translate(lowered, src, dst), r"\p{M}+", "")
    return F.lower(no_marks)


def least_label(col: str | Column) -> Column:
    """The member label shown for a merged group: least in code-point order."""
    col = F.col(col) if isinstance(col, str) else col
    return F.min(col)

