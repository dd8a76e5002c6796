"""Quality classifier by compression.

Two Zstandard dictionaries hold good and bad labelled text.  A text that is
like the good text compresses better with the good dictionary.  The difference
of the two sizes, per byte of text, is turned into a probability.  Long texts are
compressed in pieces, each on its own: otherwise their later parts would match
their own beginning instead of the dictionaries, and would hardly count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyroll.llm.tables import training_rows

#: Room for some 350 bytes of each text if all training rows are of one kind.
DICTIONARY_BYTES = 4 << 20
LEVEL = 6
#: Places of a dictionary that the compressor can look up, as a power of two: all of them.
LOOKUP_LOG = DICTIONARY_BYTES.bit_length() - 1
#: Bytes of text compressed at a time.
FRAME_BYTES = 4 << 10
MAX_TRAINING_ROWS = 12_000
#: Bytes added to a text's length, so that very short texts stay near the base rate.
SMOOTHING_BYTES = 30


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _sizes_with(dictionary: bytes):
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    # The usual tables of this level hold only the last part of a large dictionary.
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, window_log=LOOKUP_LOG + 1, hash_log=LOOKUP_LOG, chain_log=LOOKUP_LOG,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    content.precompute_compress(compression_params=settings)
    compressor = zstandard.ZstdCompressor(dict_data=content, compression_params=settings)
    return lambda text: sum(len(compressor.compress(text[at:at + FRAME_BYTES])) for at in range(0, len(text), FRAME_BYTES))


def size_difference(good: bytes, bad: bytes):
    """A function from a text to the bytes that the good dictionary saves over the bad one, per byte of text."""
    if not good or not bad:
        return lambda text: 0.0
    with_good, with_bad = _sizes_with(good), _sizes_with(bad)
    return lambda text: (with_bad(text) - with_good(text)) / (len(text) + SMOOTHING_BYTES)


def _build_dictionary(texts: list[bytes]) -> bytes:
    """A piece from the middle of every text, all as long as the dictionary has room for; shorter texts go in whole."""
    room, length = DICTIONARY_BYTES, 0
    lengths = sorted(len(text) + 1 for text in texts)
    for at, whole in enumerate(lengths):
        length = room // (len(lengths) - at)
        if whole > length:
            break
        room, length = room - whole, whole
    length = max(0, length - 1)
    return b"\n".join(text[(start := max(0, (len(text) - length) // 2)):start + length] for text in texts)


def fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a small penalty on the slope."""
    columns = np.stack([values, np.ones(len(values))], axis=1)
    weights = np.array([0.0, np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))])
    penalty = np.array([1e-4, 1e-6])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        slope = columns.T @ (labels - chance) - penalty * weights
        curve = (columns * (chance * (1 - chance))[:, None]).T @ columns + np.diag(penalty)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -50, 50)
    return float(weights[0]), float(weights[1])


def fit_quality_model(texts: list[str], labels: list[int]) -> QualityModel:
    """Build the dictionaries from a piece of every row, and the curve from rows that their dictionaries had not seen.

    For the curve, dictionaries of every other row measure the rows between them, and the other way round.
    """
    encoded, known = [text.encode() for text in texts], np.array(labels, float)

    def build(rows: slice) -> list[bytes]:
        return [_build_dictionary([t for t, label in zip(encoded[rows], known[rows]) if label == wanted])
                for wanted in (1, 0)]

    differences = np.zeros(len(encoded))
    halves = slice(0, None, 2), slice(1, None, 2)
    for content, held in (halves, halves[::-1]):
        difference = size_difference(*build(content))
        differences[held] = [difference(t) for t in encoded[held]]
    return QualityModel(*build(slice(None)), *fit_logistic(differences, known))


def train_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on a sample of at most about ``max_rows`` labelled documents, in one task.

    Without labelled rows every text scores 0.5.
    """
    def fit(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        model = fit_quality_model([r["text"] for r in rows], [r["label"] for r in rows])
        yield pa.RecordBatch.from_pylist([model._asdict()])

    sample = (training_rows(documents, labels, "quality", max_rows).repartition(1)
              .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text"))
    fitted = sample.mapInArrow(fit, "good binary, bad binary, slope double, intercept double").first()
    if fitted is None:
        return QualityModel(b"", b"", 0.0, 0.0)
    return QualityModel(bytes(fitted.good), bytes(fitted.bad), fitted.slope, fitted.intercept)


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Append ``score`` (0 to 1, higher is better) and ``predicted`` to every document.

    The whole text counts; a null text is scored as an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = QualityModel(*shared.value)
        difference = size_difference(fitted.good, fitted.bad)
        for texts in batches:
            values = np.array([difference((text or "").encode()) for text in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(fitted.slope * values + fitted.intercept, -30, 30))))

    return (documents.withColumn("score", scores("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
