"""Removal of long passages that repeat anywhere in the corpus.

A window is ``length`` consecutive words. A window is repeated when the same
words also start at another place, in the same document or another. In a suffix
tree over all word positions these are the positions below an inner node of
depth ``length`` or more; the tree is only needed down to that depth.

The tree is split into parts that fit a task. Windows go to the part of their
rarest-looking piece of ``PIECE`` words (the one with the smallest hash), so
that neighbouring windows travel together as one run. Each part sorts its
windows and finds the repeated ones. Windows that already repeat within a task
are settled there: one entry without a position is enough for the others, so a
passage that a third of all documents share doesn't gather in one part. Windows are
counted first: there are as many parts as their number needs, and windows around a
piece that would fill much of a part alone, such as a common line, are dealt by their
own hash.

A null text has no words. Documents with fewer words than a window keep all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import marks
from gaugeline.llm.text import run_hashes, small_batches, stored, whole_text, word_hashes

PIECE = 8
_WIDTH = 7  # bytes kept of a window's hash; its part settles further bits
_PARTS_PER_TASK = 4
PART_WINDOWS = 2**21  # a part is meant to hold no more
_SENT = "part int, docs binary, starts binary, sizes binary, windows binary, known binary, settled boolean"


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each run of ``span`` neighbours."""
    size, out = 1, values
    while size * 2 <= span:
        out, size = np.minimum(out[:-size], out[size:]), size * 2
    rest = span - size
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :_WIDTH].tobytes()


def _unpacked(blobs: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, _WIDTH)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :_WIDTH] = raw
    return out.view("<u8").ravel()


def _runs(doc: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of runs of neighbouring windows of one document and group."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1) | (group[1:] != group[:-1])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(doc)))


def _windows(texts: pa.Array, rows: list[int], length: int) -> tuple[np.ndarray, ...] | None:
    """Hash, piece, number of the text and place of all windows."""
    found = []
    for i, row in enumerate(rows):
        hashes = word_hashes(texts[row].as_py().split())
        windows = run_hashes(hashes, length)
        if len(windows):
            near = _smallest(run_hashes(hashes, PIECE), length - PIECE + 1)
            found.append((windows, near, np.full(len(windows), i), np.arange(len(windows))))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else None


def _count(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many different windows of each batch belong to a piece."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if found := _windows(batch.column(1), list(range(batch.num_rows)), length):
                _, first = np.unique(found[0], return_index=True)
                pieces, n = np.unique(found[1][first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pieces.view(np.int64)), pa.array(n.astype(np.int64))], ["piece", "n"])

    return count


def _send(length: int, parts: int, large: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of each batch by part of the tree, with those settled within the batch."""

    def rows_of(batch: pa.RecordBatch) -> list[tuple]:
        keys, first, copies = np.unique(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64),
                                        return_index=True, return_counts=True)
        found = _windows(batch.column(1), first.tolist(), length)
        if not found:
            return []
        windows, near, doc, at = found
        dealt_by = np.where(np.isin(near, large), windows, near)
        part = ((dealt_by * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(33)) % np.uint64(parts)
        order = np.argsort(windows)
        ordered = windows[order]
        same = ordered[1:] == ordered[:-1]
        repeated = np.zeros(len(windows), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        repeated |= copies[doc] > 1
        out = []

        fresh = np.flatnonzero(~repeated)
        fresh = fresh[np.argsort(part[fresh], kind="stable")]
        known = np.flatnonzero(repeated)
        _, one = np.unique(windows[known], return_index=True)
        known = known[one]
        known = known[np.argsort(part[known], kind="stable")]
        for p in np.union1d(part[fresh], part[known]):
            a, b = np.searchsorted(part[fresh], [p, p + np.uint64(1)])
            c, d = np.searchsorted(part[known], [p, p + np.uint64(1)])
            own = fresh[a:b]
            start, size = _runs(doc[own], at[own], near[own]) if len(own) else (own, own)
            out.append((int(p), keys[doc[own[start]]].tobytes(), at[own[start]].astype("<i4").tobytes(),
                        size.astype("<i4").tobytes(), _packed(windows[own]), _packed(windows[known[c:d]]), False))

        own = np.flatnonzero(repeated)
        if len(own):
            start, size = _runs(doc[own], at[own], doc[own])
            key, at_, where = keys[doc[own[start]]], at[own[start]], keys[doc[own[start]]].view(np.uint64) % np.uint64(parts)
            for p in np.unique(where):
                m = where == p
                out.append((int(p), key[m].tobytes(), at_[m].astype("<i4").tobytes(),
                            size[m].astype("<i4").tobytes(), b"", b"", True))
        return out

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), *[pa.binary()] * 5, pa.bool_()]
        for batch in small_batches(batches):
            if rows := rows_of(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    ["part", "docs", "starts", "sizes", "windows", "known", "settled"])

    return send


def _deep_nodes(sent: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated windows in one part of the tree: ``key, start, size``."""
    def refs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(rows["docs"]), "<i8"), np.frombuffer(b"".join(rows["starts"]), "<i4"),
                np.frombuffer(b"".join(rows["sizes"]), "<i4"))

    settled, open_ = sent[sent["settled"]], sent[~sent["settled"]]
    docs, starts, sizes = refs(open_)
    windows, known = _unpacked(list(open_["windows"])), _unpacked(list(open_["known"]))
    everything = np.concatenate([windows, known, known])
    order = np.argsort(everything)
    ordered = everything[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(everything), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    hit = np.flatnonzero(repeated[:len(windows)])
    run = np.repeat(np.arange(len(sizes)), sizes)[hit]
    within = hit - (np.cumsum(sizes) - sizes)[run]
    at = starts[run] + within
    first, size = _runs(run, at, run) if len(hit) else (hit, hit)
    more = refs(settled)
    return pd.DataFrame({"key": np.concatenate([docs[run[first]], more[0]]),
                         "start": np.concatenate([at[first], more[1]]).astype(np.int32),
                         "size": np.concatenate([size, more[2]]).astype(np.int32)})


def dealt_windows(docs: DataFrame, length: int) -> DataFrame:
    """The windows of all texts, packed by the part of the tree that they belong to."""
    if length < PIECE:
        raise ValueError(f"a window has {PIECE} words at least")
    text = whole_text()
    texts = docs.select(F.xxhash64(text).alias("key"), text.cast("binary").alias("text"))
    pieces = stored(texts.mapInArrow(_count(length), "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")), "pieces")
    total = pieces.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    large = [r.piece for r in pieces.where(F.col("n") > PART_WINDOWS // 8).select("piece").collect()]
    parts = max(_PARTS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-2 * total // PART_WINDOWS))
    return texts.mapInArrow(_send(length, parts, np.array(large, np.int64).view(np.uint64)), _SENT)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``key, start, size``: runs of repeated windows; ``key`` is the text's xxhash64."""
    return dealt_windows(docs, length).groupBy("part").applyInPandas(_deep_nodes, "key long, start int, size int")


def _keep(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts, sizes in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                words = text.split()
                gone = 0
                if starts:
                    edges = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.add(starts, sizes) + length - 1, -1)
                    stay = np.cumsum(edges[:-1]) == 0
                    gone = len(words) - int(stay.sum())
                    words = [w for w, s in zip(words, stay.tolist()) if s]
                n_words.append(len(words) + gone)
                n_removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return keep


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: every document without its repeated passages.

    The words that stay are joined by single spaces.
    """
    runs = stored(repeated_windows(docs, length), "repeated-windows")
    spans = (runs.distinct().groupBy("key")
             .agg(F.collect_list(F.struct("start", "size")).alias("runs")))
    text = whole_text()
    rows = docs.select("doc_id", text.cast("binary").alias("text"), F.xxhash64(text).alias("key"))
    split = marks.marked(rows, F.col("key"), stored(marks.bitmap(runs, "key"), "marks"))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept_text string"
    touched = (split.where("__marked").join(spans, "key", "left")
               .select("doc_id", "text", F.col("runs.start").alias("starts"), F.col("runs.size").alias("sizes")))
    none = F.lit(None).cast("array<int>")
    whole = split.where("not __marked").select("doc_id", "text", none.alias("starts"), none.alias("sizes"))
    return touched.mapInArrow(_keep(length), schema).unionByName(whole.mapInArrow(_keep(length), schema))
