"""Toxic documents and the sentences that make them so.

Labels are known for documents, not for sentences. The model scores sentences
by their words and combines them by noisy-or: a document is toxic unless every
sentence is harmless. Fitting the documents' labels this way teaches the
sentence scores, which then locate the offending sentences. Words also count by
their stem, the first letters, so that new endings of a known insult are found.

The model is fitted on a bounded sample of labelled documents. Its candidate words
are all that differ clearly between the sample's toxic and clean documents. Null and empty texts have no sentences that offend
and get the model's lowest score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.labelled import labelled_sample
from gaugeline.llm.text import stored, whole_text

_PIECES = re.compile(r"[^\W\d_]+|[.!?\n]")
_ENDS = frozenset(".!?\n")
_STEM = 4
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and the score of a sentence without any of them."""

    weights: dict[str, float]
    bias: float


def _features(word: str) -> tuple[str, ...]:
    return (word, f"{word[:_STEM]}*") if len(word) > _STEM else (word,)


def sentence_words(text: str, vocabulary: Container[str]) -> tuple[list[list[str]], int]:
    """Known words and stems of each sentence that has any, and the number of other sentences."""
    found, own, words, others = [], [], 0, 0
    for piece in [*_PIECES.findall(text.lower()), "."]:
        if piece in _ENDS:
            if own:
                found.append(own)
            elif words:
                others += 1
            own, words = [], 0
        else:
            words += 1
            own += [x for x in _features(piece) if x in vocabulary]
    return found, others


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word, by label, summed within the task."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label].update({x for w in set(_PIECES.findall(text.lower())) if w not in _ENDS for x in _features(w)})
    words = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(words, pa.string()), *(pa.array([counts[k][w] for w in words], pa.int64()) for k in (0, 1))],
        ["word", "clean", "toxic"])


def candidate_words(sample: DataFrame, evidence: float) -> list[str]:
    """Words of a labelled sample whose share of toxic documents is ``evidence`` standard errors off the sample's."""
    counts = (sample.select(F.col("label").cast("int"), "text").mapInArrow(_word_counts, "word string, clean long, toxic long")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 3"))
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    seen = F.col("clean") + F.col("toxic")
    surprise = (F.col("toxic") - share * seen) / F.sqrt(seen * share * (1 - share) + 1)
    # As many words as the sample has at most, whatever the size of the corpus.
    return [r.word for r in counts.where(F.abs(surprise) >= evidence).select("word").orderBy("word").collect()]


def fit_noisy_or(sizes: list[np.ndarray], words: list[np.ndarray], others: list[int], labels: list[int], vocabulary: list[str],
                 steps: int = 800, penalty: float = 2e-4) -> ToxicityModel:
    """Gradient ascent on the likelihood of document labels under noisy-or, with an L1 penalty.

    Each document has the ``words`` of its sentences one after another, as numbers in the
    vocabulary, the ``sizes`` of these sentences, and a number of ``others`` without known words.
    """
    if not sum(map(len, words)) or len(set(labels)) < 2:
        return ToxicityModel({}, float(np.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5)))
                             if labels else 0.0)
    doc_of = np.repeat(np.arange(len(sizes)), [len(x) for x in sizes])
    each_size = np.concatenate(sizes)
    sent, word = np.repeat(np.arange(len(each_size)), each_size), np.concatenate(words).astype(np.int64)
    others, y = np.array(others, float), np.array(labels, float)
    weights, bias, n = np.zeros(len(vocabulary)), -6.0, len(labels)
    mean, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(sent, weights[word], len(doc_of)), -30, 30)))
        plain = 1 / (1 + np.exp(-bias))
        harmless = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-9)), n) + others * np.log1p(-plain))
        harmless = np.minimum(harmless, 1 - 1e-9)
        pull = np.where(y == 1, harmless / (1 - harmless), -1.0)
        each = pull[doc_of] * p
        slope = np.append(np.bincount(word, each[sent], len(weights)), each.sum() + (pull * others * plain).sum()) / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights + move[:-1], min(bias + move[-1], -1.0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.1 * penalty / (np.sqrt(square[:-1] / (1 - 0.99**step)) + 1e-6), 0)
    return ToxicityModel({w: float(x) for w, x in zip(vocabulary, weights) if abs(x) > 0.05}, float(bias))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 4000, evidence: float = 2.0) -> ToxicityModel:
    """Fit on up to ``per_class`` distinct documents of each label; ``usable`` tells which labels may be used.

    With as many toxic as clean documents, the default ``evidence`` lets in words that
    seven toxic documents and no clean one have.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", usable, per_class).dropDuplicates(["text"]), "labelled-sample")
    vocabulary = candidate_words(sample, evidence)
    known = {w: i for i, w in enumerate(vocabulary)}

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sentence_words(t, known) for t in batch.column(1).to_pylist()]
            sizes = [np.array([len(s) for s in found], np.int32).tobytes() for found, _ in rows]
            words = [np.array([known[w] for s in found for w in s], np.int32).tobytes() for found, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.binary()), pa.array(words, pa.binary()), pa.array([r[1] for r in rows], pa.int64())],
                ["label", "sizes", "words", "others"])

    rows = (sample.select(F.col("label").cast("int"), "text")
            .mapInArrow(reduced, "label int, sizes binary, words binary, others long").collect())
    numbers = lambda column: [np.frombuffer(r[column], np.int32) for r in rows]
    return fit_noisy_or(numbers("sizes"), numbers("words"), [r.others for r in rows], [r.label for r in rows], vocabulary)


def _document_score(found: list[list[str]], others: int, weights: dict[str, float], bias: float, plain: float) -> float:
    """Noisy-or over all sentences; ``plain`` is minus the log of the chance that one without known words is harmless."""
    each = sum(math.log1p(math.exp(min(bias + sum(weights[w] for w in words), 700.0))) for words in found)
    return -math.expm1(-others * plain - each)


def score(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """``doc_id, score, sentences``: the document's score and its sentences above ``offending``."""
    kind = dict(docs.dtypes)["doc_id"]
    weights, bias = model.weights, model.bias
    plain = float(np.log1p(np.exp(bias)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, sentences = [], []
            for text in batch.column(1).to_pylist():
                found, others = sentence_words(text, weights)
                each = [bias + sum(weights[w] for w in words) for words in found]
                scores.append(_document_score(found, others, weights, bias, plain))
                limit = np.log(offending / (1 - offending))
                sentences.append([s for s in _SENTENCE.findall(text) if bias + sum(
                    weights.get(x, 0.0) for w in _PIECES.findall(s.lower()) for x in _features(w)) > limit]
                    if each and max(each) > limit else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(sentences, pa.list_(pa.string()))],
                ["doc_id", "score", "sentences"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double, sentences array<string>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    at, weights, bias = docs.columns.index("text"), model.weights, model.bias
    plain = float(np.log1p(np.exp(bias)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [_document_score(*sentence_words(t or "", weights), weights, bias, plain) < threshold
                     for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
