"""Held-out accuracy of the trained classifiers, and odd rows."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from dutyroll.llm import jobs, quality_model, toxicity

ODD = [(1, None, "x"), (2, "", "x"), (3, " \n\t", None), (4, "word " * 50_000, "x"), (5, "same", "x"), (5, "same", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("job, label, floor", [(jobs.toxicity_scores, "toxic", 0.93), (jobs.quality_scores, "quality", 0.93)])
def test_held_out_accuracy(spark, job, label, floor):
    folder = data_dir("sf0.01")
    scored = job(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= floor
    assert scored.where("score NOT BETWEEN 0 AND 1 OR score IS NULL").isEmpty()


def test_odd_rows_and_no_labels(odd, no_labels):
    toxic = toxicity.score_toxicity(odd, toxicity.train_toxicity_model(odd, no_labels)).collect()
    assert len(toxic) == len(ODD) and {r.predicted for r in toxic} == {0}
    good = quality_model.score_quality(odd.drop("score"), quality_model.train_quality_model(odd, no_labels)).collect()
    assert len(good) == len(ODD) and {r.score for r in good} == {0.5}


def test_empty_table(odd, no_labels):
    model = toxicity.train_toxicity_model(odd, no_labels)
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0


def test_toxic_words_are_learnt():
    import numpy as np

    rows = [np.array([1, 7, i % 50 + 100], np.int32) if i % 4 == 0 else np.array([1, i % 50 + 100], np.int32) for i in range(400)]
    model = toxicity.fit_toxicity_model(rows, [int(i % 4 == 0) for i in range(400)])
    weights = dict(zip(model.features.tolist(), model.weights.tolist()))
    assert weights[7] > 2 and all(abs(w) < 2 for f, w in weights.items() if f != 7)


def test_long_texts_are_scored_by_all_their_parts():
    """Made-up words of two kinds: a long text keeps the verdict of its kind, whatever it begins with."""
    import random

    draw = random.Random(0)
    kinds = [["".join(draw.choices(letters, k=7)) for _ in range(3000)] for letters in ("abcdefghij", "klmnopqrst")]
    write = lambda kind, words: " ".join(draw.choices(kinds[kind], k=words))
    model = quality_model.fit_quality_model([write(i % 2, 150) for i in range(400)], [i % 2 for i in range(400)])
    difference = quality_model.size_difference(model.good, model.bad)
    short, long = ([difference(write(kind, words).encode()) for kind in (0, 1)] for words in (500, 250_000))
    assert long[0] < 0.7 * short[0] < 0 < 0.7 * short[1] < long[1]
    assert difference((write(0, 2_000) + " " + write(1, 100_000)).encode()) > 0.7 * short[1]


def test_every_text_adds_to_the_dictionary():
    texts = [b"%06d " % i * (1 + i % 300) for i in range(12_000)]
    content = quality_model._build_dictionary(texts)
    assert 0.99 * quality_model.DICTIONARY_BYTES < len(content) <= quality_model.DICTIONARY_BYTES
    assert all(b"%06d" % i in content for i in range(12_000))
    assert quality_model._build_dictionary([b"a", b"", b"bcd"]) == b"a\n\nbcd" and quality_model._build_dictionary([]) == b""


def test_every_text_is_found_in_the_dictionary():
    """A passage from any training text compresses as well as one from the last text."""
    choice = random.Random(1)
    vocabulary = ["".join(choice.choices("abcdefghijklmnop", k=choice.randint(3, 9))) for _ in range(60_000)]
    texts = [" ".join(choice.choices(vocabulary, k=60)).encode() for _ in range(12_000)]
    content = quality_model._build_dictionary(texts)
    size = quality_model._sizes_with(content)
    passages = [piece[40:290] for piece in content.split(b"\n")]
    sizes = [size(passages[number]) for number in (0, 1, 10, 100, 1000, 3000, 6000, 9000, -1)]
    unseen = size(" ".join(choice.choices(vocabulary, k=60)).encode()[40:290])
    assert max(sizes) < unseen / 2 and sum(sizes) / len(sizes) < unseen / 4


def test_weights_match_the_plain_formulas():
    """Follow the regularised leader, one coordinate of one text at a time."""
    import math
    from collections import Counter

    import numpy as np

    draw = random.Random(4)
    rows = [sorted(draw.sample(range(40), draw.randint(0, 12))) for _ in range(150)]
    labels = [int(3 in row or draw.random() < 0.1) for row in rows]
    seen = Counter(feature for row in rows for feature in row)
    pull, squares = Counter(), Counter()
    prior = math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 9))

    def weight(feature):
        z = pull[feature]
        if abs(z) <= toxicity.L1:
            return 0.0
        rate = (toxicity.SMOOTHING + math.sqrt(squares[feature])) / toxicity.RATE
        return (math.copysign(toxicity.L1, z) - z) / (rate + toxicity.L2)

    for _ in range(toxicity.EPOCHS):
        for row, label in zip(rows, labels):
            row = [f for f in row if seen[f] >= toxicity.MIN_TEXTS]
            weights = {f: weight(f) for f in row}
            error = 1 / (1 + math.exp(-(sum(weights.values()) + prior))) - label
            for f in row:
                step = (math.sqrt(squares[f] + error ** 2) - math.sqrt(squares[f])) / toxicity.RATE
                pull[f] += error - step * weights[f]
                squares[f] += error ** 2
    model = toxicity.fit_toxicity_model([np.array(row, np.int32) for row in rows], labels)
    found = dict(zip(model.features.tolist(), model.weights.tolist()))
    assert found == pytest.approx({f: weight(f) for f in seen if weight(f)}, abs=1e-5) and found[3] > 1
