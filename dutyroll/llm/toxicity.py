"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

The model learns by follow-the-regularised-leader (FTRL-Proximal).  Every
feature has a learning rate of its own, and the L1 penalty keeps the weights of
uninformative features at exactly zero, so a model of a few thousand weights is
all that tasks need for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyroll.llm.tables import training_rows
from dutyroll.llm.text_bytes import (IDEOGRAPH_LEADS, NOT_ALPHANUMERIC, Texts, find_words, hash_words, mix, row_of,
                                     text_slices)

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 16_000
#: Features of fewer training texts than this stay at zero.
MIN_TEXTS = 3
#: Bytes of a word that stand for all its inflected forms.
STEM_BYTES = 5
RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 1.5, 0.1
EPOCHS = 3


class ToxicityModel(NamedTuple):
    """Non-zero weights: sorted feature numbers and their values, plus the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words, their stems, neighbouring pairs, and pairs with one word between: ``(row, feature)``."""
    words = find_words(texts, NOT_ALPHANUMERIC, IDEOGRAPH_LEADS)
    hashes, rows = hash_words(texts, words), row_of(words.row_offsets)
    stems = words._replace(ends=np.minimum(words.ends, words.starts + STEM_BYTES))
    found = [(rows, hashes), (rows, mix(hash_words(texts, stems)))]
    for step in (1, 2):
        same = rows[step:] == rows[:-step]
        pairs = mix(hashes[:-step] * np.uint64(2 * step + 1) + hashes[step:])
        found.append((rows[step:][same], pairs[same]))
    features = np.concatenate([f for _, f in found]) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate([r for r, _ in found]), features.astype(np.int32)


def fit_toxicity_model(rows: list[np.ndarray], labels: list[int]) -> ToxicityModel:
    """Learn from the distinct features of each text, one text after another, several times over."""
    positive = sum(labels)
    prior = np.log((positive + 1) / (len(labels) - positive + 9))
    seen = np.bincount(np.concatenate([*rows, np.zeros(0, np.int32)]), minlength=1 << FEATURE_BITS)
    kept = np.flatnonzero(seen >= MIN_TEXTS)
    place = np.full(len(seen), -1, np.int32)
    place[kept] = np.arange(len(kept))
    rows = [(own := place[features])[own >= 0] for features in rows]
    pull, squares = np.zeros(len(kept)), np.zeros(len(kept))

    def weights_of(index) -> np.ndarray:
        z = pull[index]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z)
                        / ((SMOOTHING + np.sqrt(squares[index])) / RATE + L2))

    for _ in range(EPOCHS):
        for features, label in zip(rows, labels):
            weights = weights_of(features)
            error = 1 / (1 + np.exp(-np.clip(weights.sum() + prior, -30, 30))) - label
            before = squares[features]
            squares[features] = before + error * error
            pull[features] += error - (np.sqrt(before + error * error) - np.sqrt(before)) / RATE * weights
    weights = weights_of(slice(None))
    used = weights != 0
    return ToxicityModel(kept[used].astype(np.int32), weights[used].astype(np.float32), float(prior))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on a sample of at most about ``max_rows`` labelled documents, in one task.

    Without labelled rows every text gets the same low score.
    """
    def fit(batches):
        rows, known = [], []
        for batch in batches:
            known += batch.column("label").to_pylist()
            for texts in text_slices(batch.column("text")):
                row, feature = text_features(texts)
                pairs = np.unique(row.astype(np.int64) << 32 | feature)
                cuts = np.searchsorted(pairs, np.arange(1, texts.last - texts.first) << 32)
                rows += np.split((pairs & 0xFFFFFFFF).astype(np.int32), cuts)
        model = fit_toxicity_model(rows, known)
        yield pa.RecordBatch.from_pylist([{"features": model.features.tobytes(), "weights": model.weights.tobytes(),
                                           "bias": model.bias}])

    sample = (training_rows(documents, labels, "toxic", max_rows).repartition(1)
              .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text"))
    fitted = sample.mapInArrow(fit, "features binary, weights binary, bias double").first()
    if fitted is None:
        return fit_toxicity_model([], [])
    return ToxicityModel(np.frombuffer(fitted.features, np.int32), np.frombuffer(fitted.weights, np.float32),
                         fitted.bias)


def score_texts(texts: Texts, model: ToxicityModel, table: np.ndarray) -> np.ndarray:
    """Scores of a slice of texts; each distinct feature of a text counts once."""
    rows, features = text_features(texts)
    used = table[features] != 0
    pairs = np.unique(rows[used].astype(np.int64) << 32 | features[used])
    sums = np.bincount(pairs >> 32, table[pairs & 0xFFFFFFFF], minlength=texts.last - texts.first)
    return 1 / (1 + np.exp(-np.clip(sums + model.bias, -30, 30)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher is more toxic) and ``predicted`` for every document.

    The whole text counts; a null text is scored as an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(*shared.value)
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[fitted.features] = fitted.weights
        for batch in batches:
            found = [score_texts(texts, fitted, table) for texts in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(found) if found else [], pa.float64())],
                ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
