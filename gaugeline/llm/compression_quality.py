"""Quality of documents by how well good and bad text compress them.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A document is compressed with each, whole but in blocks, so
that the dictionary and not the text before decides the size. The difference of
the two sizes, divided by their sum, tells good from bad; their sum by the
text's length tells repetitive text. A logistic curve fitted on other labelled
documents turns the two into a probability.

Null texts count as empty; an empty text is one empty block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.labelled import labelled_sample
from gaugeline.llm.text import whole_text

_PIECE = 4096  # bytes of each training sample; every text is used whole, in pieces
_BLOCK = 512
_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve from compressed sizes to probability."""

    good: bytes
    bad: bytes
    slopes: tuple[float, ...]
    offset: float


def _dictionary(texts: list[bytes], size: int) -> bytes:
    pieces = [t[i:i + _PIECE] for t in texts for i in range(0, len(t), _PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: the texts themselves serve
        return b"".join(pieces)[-size:]


class _Sizes:
    """Compares the compressed sizes of texts."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (zstandard.ZstdCompressor(
            level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None) for d in (good, bad))

    def measure(self, text: bytes) -> tuple[float, float]:
        """Above 0 if good text helps more than bad text does; log of the compressed share."""
        blocks = [text[i:i + _BLOCK] for i in range(0, max(len(text), 1), _BLOCK)]
        good = sum(len(self.good.compress(b)) for b in blocks)
        bad = sum(len(self.bad.compress(b)) for b in blocks)
        return (bad - good) / (bad + good), math.log((bad + good) / (2 * max(len(text), 1)))


def _probability(x: np.ndarray, slopes: tuple[float, ...], offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ np.array(slopes) + offset, -30, 30)))


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Slopes and offset of a logistic curve, by Newton steps with a little shrinkage."""
    features = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        p = _probability(features, tuple(weights), 0.0)
        slope = features.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(len(weights)), slope)
    return tuple(weights[:-1].tolist()), float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 2000, size: int = 112_640) -> QualityModel:
    """Fit on up to ``per_class`` documents of each label: half for the dictionaries, half for the curve."""
    sample = labelled_sample(docs, labels, "quality", usable, per_class)
    rows = sample.select("label", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("key")).collect()
    rows = list({r.key: (int(r.label), bytes(r.text)) for r in sorted(rows, key=lambda r: r.key)}.values())
    good, bad = (_dictionary([t for label, t in rows[::2] if label == k], size) for k in (1, 0))
    rest = rows[1::2]
    if len({label for label, _ in rest}) < 2:
        return QualityModel(good, bad, (0.0, 0.0), 0.0)
    share = labels.where(F.col("quality").isin(0, 1) & usable).agg(F.avg("quality")).first()[0]
    sizes = _Sizes(good, bad)
    x, y = np.array([sizes.measure(t) for _, t in rest]), np.array([label for label, _ in rest], float)
    slopes, offset = _curve(x, y)
    # The sample's classes are about as large; move the curve to the share among all labels.
    return QualityModel(good, bad, slopes, offset + float(np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability that a document is good."""
    kind = dict(docs.dtypes)["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        sizes = _Sizes(own.good, own.bad)
        for batch in batches:
            x = np.array([sizes.measure(t.as_py()) for t in batch.column(1)], float).reshape(-1, 2)
            scores = _probability(x, own.slopes, own.offset)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
