"""Encoding against a plain search, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dutyroll.llm import piece_tokens as pt
from dutyroll.llm.text_bytes import text_slices


@pytest.fixture(scope="module")
def model():
    return pt.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode(model, texts):
    lists = []
    for part in text_slices(pa.array(texts, pa.string())):
        ids, offsets = pt.encode_texts(model, part)
        data, ends = pt.decode_pieces(model, ids, offsets)
        assert data.tobytes() == part.data.tobytes() and np.array_equal(ends, part.offsets)
        lists += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    return lists


def best_score(pieces, text, unknown):
    """The highest sum of scores over all ways to cut a text."""
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            score = pieces.get(text[start:end], unknown if end - start == 1 else -np.inf)
            best[end] = max(best[end], best[start] + score)
    return best[-1]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("abc é▁\n漢", max_size=12), min_size=1, max_size=5))
def test_best_cut(texts):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "c": -4.0, "ab": -3.1, "bc": -2.2, "▁a": -2.4, "abc": -5.0, "▁▁": -3.5, "é": -3.0}
    table = [(f"<{b}>", None) for b in range(256)] + list(pieces.items())
    small = pt.build_model(table, {b: b for b in range(256)})
    unknown = min(pieces.values()) - pt.UNKNOWN_PENALTY
    for text, ids in zip(texts, encode(small, texts)):
        if text:
            wanted = best_score({k.replace("▁", " "): v for k, v in pieces.items()}, " " + text, unknown)
            scores = [small.scores[i] for i in ids if i > 255]
            spelled = bytes(i for i in ids if i < 256).decode()
            assert sum(scores) + unknown * len(spelled) == pytest.approx(wanted)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=8))
def test_round_trip(model, texts):
    encode(model, texts)


def test_documents(spark, model):
    rows = [(1, None), (2, ""), (3, "  Hello▁ world\n"), (3, "  Hello▁ world\n"), (4, "x" * 100_000)]
    encoded = pt.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).checkpoint()
    assert encoded.where("NOT identical").isEmpty() and encoded.count() == 5
    decoded = {r.doc_id: r.text for r in pt.decode_documents(encoded, model).collect()}
    assert decoded == {i: text or "" for i, text in rows}
    assert pt.encode_documents(encoded.selectExpr("doc_id", "'' AS text").limit(0), model).count() == 0
