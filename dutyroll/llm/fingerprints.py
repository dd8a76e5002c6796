"""Fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases as LZ78 does: each phrase is the longest one seen
so far plus one more word.  Texts that would compress well together share many
phrases.  The smallest hash in each of 128 bins stands for the phrase set, and
the share of bins in which two fingerprints agree estimates how much of their
phrases two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyroll.llm.text_bytes import (IDEOGRAPH_LEADS, NOT_ALPHANUMERIC, find_words, hash_words, mix, text_slices)

BINS = 128
#: Written for a bin without phrases; phrases use the other values.
EMPTY = 255
_MASK = (1 << 64) - 1


def phrase_set(words: list[int]) -> set[int]:
    """Hashes of the distinct phrases of a text, given its word hashes."""
    phrases: set[int] = set()
    phrase = 0
    for word in words:
        phrase = (phrase * 0x9E3779B97F4A7C15 + word) & _MASK
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = 0
    return phrases


def fingerprint(words: list[int]) -> bytes:
    """One byte per bin: a digest of the bin's smallest phrase hash."""
    phrases = phrase_set(words)
    hashes = np.sort(mix(np.fromiter(phrases, np.uint64, len(phrases))))
    bins, first = np.unique(hashes >> np.uint64(57), return_index=True)
    digest = np.full(BINS, EMPTY, np.uint8)
    digest[bins.astype(np.int64)] = mix(hashes[first]) % np.uint64(EMPTY)
    return digest.tobytes()


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint under the new name.

    Fingerprints are 256 hexadecimal digits.  Equal texts have equal ones.  Null
    and blank texts have no phrases.
    """
    @F.pandas_udf("string")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for part in text_slices(pa.array(batch, pa.string(), from_pandas=True)):
                words = find_words(part, NOT_ALPHANUMERIC, IDEOGRAPH_LEADS)
                hashes = hash_words(part, words)
                found += [fingerprint(hashes[a:b].tolist()).hex() for a, b in
                          zip(words.row_offsets[:-1], words.row_offsets[1:])]
            yield pd.Series(found, dtype=object)

    kept = [c for c in texts.columns if c not in columns]
    return texts.select(*kept, *(prints(F.col(old)).alias(new) for old, new in columns.items()))


def add_likeness(pairs: DataFrame, comparisons: dict[str, tuple[str, str]]) -> DataFrame:
    """Append the likeness of two fingerprint columns, from 0 to 1, for each name in ``comparisons``.

    Bins that are empty on both sides do not count.  Two blank texts are alike (1);
    a missing fingerprint is like nothing (0).
    """
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        scores = np.zeros(len(left))
        both = np.flatnonzero(left.notna() & right.notna())
        if len(both):
            a, b = (np.frombuffer(bytes.fromhex("".join(side.iloc[both])), np.uint8).reshape(-1, BINS)
                    for side in (left, right))
            used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
            same = ((a == b) & (a != EMPTY)).sum(axis=1)
            # Different hashes share a byte once in 255 times.
            share = (same / np.maximum(used, 1) - 1 / EMPTY) / (1 - 1 / EMPTY)
            scores[both] = np.where(used == 0, 1.0, np.clip(share, 0, 1))
        return pd.Series(scores)

    compare = F.pandas_udf(likeness, "double")
    return pairs.select("*", *(compare(*names).alias(new) for new, names in comparisons.items()))
