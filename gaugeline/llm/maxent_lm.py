"""Language-model scores from a maximum-entropy model with a weight for every counted n-gram.

A word depends on the words before it in three views: the last but one alone, the
last, and the last two together. Each view sharpens the distribution of the one
before it, beginning with single words: of all distributions that give the words
seen after a context their smoothed share, it takes the one nearest to the view
before. That is a log-linear model, ``p(w | context) = q(w) * exp(weight) / Z``, with
``exp(weight) = 1 + n(context, w) / (strength * q(w))`` and
``Z = 1 + n(context) / strength``. Weights and sums follow from counts, so nothing
is trained step by step, and probabilities add up to one over all words.

Texts are held in bundles. A bundle sends each of its different n-grams once, with
its count in the training texts, and gets back the count in the whole corpus. N-grams
are dealt by kind and hash; one that every text has arrives once per bundle. Only
n-grams and counts travel: bundles lie in buckets, and the answers come to them.

Words are cut at ASCII white space and compared without the case of A-Z. Each
text has one more token, its end, which also stands for what is before its first
word. A null text is its end alone. One more share stands for all words never seen.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gaugeline.llm.text import joined, small_batches, stored, stored_in_buckets, whole_text, word_hashes

# How many tokens of a context the view before it counts for: last but one alone, last, last two.
STRENGTHS = (30000.0, 1000.0, 5.0)

_END = np.uint64(xxh3_64_intdigest(b""))
# Bits kept of the hash of a word, and of a word with each of the three contexts. Of a billion different
# n-grams with 48 bits, about one in 300,000 is taken for another.
_BITS = (56, 48, 48, 48)
_BUNDLE = 3500  # texts
_TEXT_LEVEL = 9  # how hard texts are compressed


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and text numbers of all tokens, each text's end included."""
    hashes, sizes = [], []
    for text in texts:
        words = text.lower().split()
        hashes += [word_hashes(words), [_END]]
        sizes.append(len(words) + 1)
    return np.concatenate(hashes).astype(np.uint64), np.repeat(np.arange(len(sizes)), sizes)


def _before(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The last token and the last but one before every token."""
    before = np.full((2, len(hashes)), _END)
    for back in (1, 2):
        same = text[back:] == text[:-back]
        before[back - 1, back:][same] = hashes[:-back][same]
    return before


def _keys(hashes: np.ndarray, last: np.ndarray, second: np.ndarray) -> Iterator[np.ndarray]:
    """What is counted for every token, one kind after the other: the word, and the word after each of the three contexts."""
    for bits, key in zip(_BITS, (lambda: hashes, lambda: joined(second, hashes), lambda: joined(last, hashes),
                                 lambda: joined(joined(second, last), hashes))):
        yield key() >> np.uint64(64 - bits)


def _counted(keys: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each is ``used``."""
    both = keys << np.uint64(1)
    both |= used
    both.sort()
    used = (both & np.uint64(1)).astype(np.int64)
    both >>= np.uint64(1)
    first = np.flatnonzero(np.diff(both, prepend=~both[:1]))
    return both[first], np.add.reduceat(used, first)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as many bytes as the largest needs, equal places side by side, compressed."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    raw = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return struct.pack("<BI", width, len(values)) + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(blob: bytes) -> np.ndarray:
    width, n = struct.unpack_from("<BI", blob)
    raw = np.frombuffer(pa.decompress(memoryview(blob)[5:], width * n, "zstd"), np.uint8)
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = raw.reshape(width, n).T
    return out.view("<u8").ravel()


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, _BUNDLE):
        if batch.num_rows:
            texts = [t.as_py() for t in batch.column(2)]
            whole = pa.Codec("zstd", _TEXT_LEVEL).compress(b"".join(texts), asbytes=True)
            lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), pa.concat_arrays([c]))
                     for c in (batch.column(0), batch.column(1), pa.array([len(t) for t in texts], pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65], pa.int64()), *lists, pa.array([whole], pa.binary())],
                                             ["bundle", "ids", "held_out", "sizes", "texts"])


def _texts(sizes: pa.Scalar, texts: pa.Scalar) -> list[bytes]:
    """The texts of a bundle."""
    ends = np.cumsum(sizes.as_py()).tolist()
    whole = pa.decompress(texts.as_buffer(), ends[-1], "zstd", asbytes=True)
    return [whole[a:b] for a, b in zip([0, *ends], ends)]


def _send(owners: int) -> Callable:
    """The different keys of each bundle by kind and range of keys, with their counts in training texts.

    Words have a second count behind the first: how often they are the last word but one.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bundle, held, sizes, texts = (batch.column(c)[i] for c in range(4))
                hashes, text = _tokens(_texts(sizes, texts))
                used = ~np.array(held.as_py(), bool)[text]
                last, second = _before(hashes, text)
                for kind, every in enumerate(_keys(hashes, last, second)):
                    keys, counts = _counted(every, used)
                    counts = counts[None]
                    if kind == 0:
                        contexts, n = _counted(second >> np.uint64(64 - _BITS[0]), used)
                        counts = np.vstack([counts, np.zeros_like(counts)])
                        counts[1, np.searchsorted(keys, contexts)] = n
                    starts = [(o << _BITS[kind]) // owners for o in range(owners)]
                    bounds = [*np.searchsorted(keys, np.array(starts, np.uint64)).tolist(), len(keys)]
                    rows = [(kind * owners + o, _packed(np.diff(keys[a:b], prepend=np.uint64(starts[o]))), _packed(counts[:, a:b].ravel()))
                            for o, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
                    part, gaps, n = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part, pa.int32()), pa.array([bundle.as_py()] * len(rows), pa.int64()),
                         pa.array(gaps, pa.binary()), pa.array(n, pa.binary())], ["part", "bundle", "gaps", "counts"])

    return send


def _total(sent: pd.DataFrame) -> pd.DataFrame:
    """Counts over all bundles, for each bundle in the order of its keys; one more row sums up the part."""
    keys = [np.cumsum(_unpacked(gaps), dtype=np.uint64) for gaps in sent["gaps"]]  # all from the start of the same range
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    places = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
    total = np.zeros((len(_unpacked(sent["counts"].iloc[0])) // len(keys[0]), len(known)), np.int64)
    for at, counts in zip(places, sent["counts"]):
        total[:, at] += _unpacked(counts).astype(np.int64).reshape(len(total), -1)
    none = [0] * len(keys)
    return pd.DataFrame({"part": sent["part"].iloc[0], "bundle": pd.array([*sent["bundle"], None], "Int64"),
                         "counts": [*(_packed(total[:, at].ravel()) for at in places), None],
                         "tokens": [*none, int(total[0].sum())], "different": [*none, int((total[0] > 0).sum())]})


def _chances(counts: np.ndarray, text: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every token as a single word and after the words before it."""
    word, apart, after_apart, after_last, after_both = counts
    # The token before a text's first is the end of another text, which is counted once per text.
    last, both = np.roll(word, 1), np.roll(after_last, 1)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    both[first] = last[first]
    single = (word + 1) / (tokens + words + 1)
    chance = single
    for strength, seen, context in zip(STRENGTHS, (after_apart, after_last, after_both), (apart, last, both)):
        chance = (seen + strength * chance) / (context + strength)
    return single, chance


def _score(tokens: int, words: int, owners: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, held, sizes, texts, replies = (batch.column(c)[i] for c in range(5))
                hashes, text = _tokens(_texts(sizes, texts))
                replies = sorted(replies.as_py(), key=lambda r: r["part"])
                last, second = _before(hashes, text)
                counts = np.empty((5, len(hashes)))
                for kind, every in enumerate(_keys(hashes, last, second)):
                    keys, place = np.unique(every, return_inverse=True)
                    total = np.concatenate([_unpacked(r["counts"]).reshape(1 if kind else 2, -1)
                                            for r in replies if r["part"] // owners == kind], axis=1)
                    counts[kind + 1 if kind else 0] = total[0][place]
                    if kind == 0:
                        counts[1] = total[1][np.searchsorted(keys, second >> np.uint64(64 - _BITS[0]))]
                single, chance = _chances(counts, text, tokens, words)
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, held.values, pa.array(np.bincount(text, minlength=n).astype(np.int64)),
                     pa.array(np.bincount(text, counts[0] > 0, n).astype(np.int64)), pa.array(np.full(n, tokens, np.int64)),
                     pa.array(np.bincount(text, np.log10(single), n)), pa.array(np.bincount(text, np.log10(chance), n))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all whole texts, as log10 probabilities; rows of ``held_out`` aren't learnt from.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``;
    ``base_score`` is that of single words with counts plus one.
    """
    kind = dict(docs.dtypes)["doc_id"]
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = f"ids array<{kind}>, held_out array<boolean>, sizes array<long>, texts binary"
    bundles = stored_in_buckets(
        docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text().cast("binary").alias("text"))
        .mapInArrow(_bundle, f"bundle long, {lists}"), "bundles", "bundle", owners)
    sent = (bundles.select("bundle", "held_out", "sizes", "texts")
            .mapInArrow(_send(owners), "part int, bundle long, gaps binary, counts binary"))
    replies = stored(sent.groupBy("part").applyInPandas(
        _total, "part int, bundle long, counts binary, tokens long, different long"), "ngram-counts")
    total = (replies.where(F.col("bundle").isNull() & (F.col("part") < owners))
             .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "different"))).first())
    back = replies.where("bundle IS NOT NULL").groupBy("bundle").agg(F.collect_list(F.struct("part", "counts")).alias("replies"))
    return (bundles.join(back, "bundle").select("ids", "held_out", "sizes", "texts", "replies")
            .mapInArrow(_score(int(total.tokens), int(total.different), owners),
                        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
