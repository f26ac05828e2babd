"""Exact de-duplication by an exchange of compressed fingerprints.

Every task sorts the 64-bit fingerprints of its texts, Golomb-codes the gaps
and sends each range of fingerprints to the range's owner. Owners answer with a
bitmap of the fingerprints that came more than once. Only texts whose bit is
set are shuffled, and these are compared byte by byte.

Texts are equal when they are identical without ASCII white space; a null text
counts as empty, and empty texts are equal. Of equal texts the row with the
most characters stays, then the one with the smallest ``doc_id`` (null ids come
last). Of rows repeated with the same id and text, one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import marks
from gaugeline.llm.text import stored, whole_text

OWNER_BITS = 10
_SENT = "owner long, code binary, repeated binary"


def golomb_encode(values: np.ndarray, start: int = 0) -> bytes:
    """Golomb-code sorted distinct unsigned values as gaps from ``start``.

    The divisor is a power of two near the mean gap. Quotients come first, in
    unary, then all remainders in fixed width.
    """
    values = np.asarray(values, np.uint64)
    n = len(values)
    if n == 0:
        return b""
    gaps = np.diff(values, prepend=np.uint64(start))
    width = max(0, int((int(values[-1]) - start) // n).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + n, np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(width, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    head = np.array([n, len(unary), width], "<u8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.ravel()).tobytes()


def golomb_decode(code: bytes, start: int = 0) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    if not code:
        return np.empty(0, np.uint64)
    n, length, width = (int(x) for x in np.frombuffer(code, "<u8", 3))
    body = np.frombuffer(code, np.uint8, offset=24)
    cut = (length + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=length))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    if width:
        rest = np.unpackbits(body[cut:], count=n * width).reshape(n, width).astype(np.uint64)
        gaps += (rest << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(start)


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's fingerprints, by owner; copies within the task become one entry."""
    parts = [b.column(0).to_numpy(zero_copy_only=False).astype(np.int64) for b in batches]
    if not parts:
        return
    values, counts = np.unique(np.concatenate(parts).view(np.uint64), return_counts=True)
    owners = values >> np.uint64(64 - OWNER_BITS)
    rows = []
    for owner in np.unique(owners):
        first, last = np.searchsorted(owners, [owner, owner + np.uint64(1)])
        own, start = values[first:last], int(owner) << (64 - OWNER_BITS)
        again = own[counts[first:last] > 1]
        rows.append((int(owner), golomb_encode(own, start), golomb_encode(again, start)))
    if rows:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["owner", "code", "repeated"])


def _answer(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
    """The owner's part of the bitmap: fingerprints that came more than once."""
    start = int(key[0]) << (64 - OWNER_BITS)
    values = np.concatenate([golomb_decode(c, start) for c in sent["code"]])
    again = [golomb_decode(c, start) for c in sent["repeated"]]
    values, counts = np.unique(values, return_counts=True)
    found = np.unique(np.concatenate([values[counts > 1], *again]))
    slots = found >> np.uint64(64 - marks.SLOT_BITS)
    bits = np.uint64(1) << ((found >> np.uint64(58 - marks.SLOT_BITS)) & np.uint64(63))
    slots, first = np.unique(slots, return_index=True)
    bits = np.bitwise_or.reduceat(bits, first) if len(found) else bits
    return pd.DataFrame({"__slot": slots.astype(np.int64), "__bits": bits.view(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Bitmap ``(__slot, __bits)`` of the values in a single long column that repeat."""
    return (fingerprints.mapInArrow(_send, _SENT)
            .groupBy("owner").applyInPandas(_answer, "__slot long, __bits long"))


def normalised(column: str = "text") -> Column:
    """The text without ASCII white space."""
    return F.translate(whole_text(column), " \t\n\x0b\x0c\r", "")


def _rank(size: Column, doc_id: Column) -> Column:
    """Smallest for the row that stays."""
    return F.struct((-size).alias("size"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row's group: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    text = normalised()
    digests = stored(docs.select(
        "doc_id", F.length(whole_text()).cast("long").alias("size"),
        F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256")), "digests")
    repeats = stored(repeated_fingerprints(digests.select("fingerprint")), "repeats")

    texts = marks.marked(docs.select(
        "doc_id", F.length(whole_text()).cast("long").alias("size"), text.alias("same")),
        F.xxhash64("same"), repeats)
    groups = (texts.where("__marked").groupBy("same")
              .agg(F.count("*").alias("group_size"), F.min(_rank(F.col("size"), F.col("doc_id"))).alias("best"))
              .select(F.sha2("same", 256).alias("text_sha256"), "group_size", "best"))

    split = marks.marked(digests, F.col("fingerprint"), repeats)
    members = (split.where("__marked").groupBy("doc_id", "size", "text_sha256")
               .agg(F.count("*").alias("copies"))
               .join(groups, "text_sha256")
               .withColumn("copy", F.explode(F.expr("sequence(1L, copies)"))))
    first = ((F.col("copy") == 1) & F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
             & (F.col("size") == -F.col("best.size")))
    return (members.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                           first.alias("kept"), "text_sha256")
            .unionByName(split.where("not __marked").select(
                "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                F.lit(True).alias("kept"), "text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns."""
    repeats = stored(repeated_fingerprints(docs.select(F.xxhash64(normalised()))), "repeats")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), normalised().alias("same"))
    split = marks.marked(rows, F.xxhash64("same"), repeats)
    best = _rank(F.length(F.coalesce(F.col("row.text"), F.lit(""))), F.col("row.doc_id"))
    kept = split.where("__marked").groupBy("same").agg(F.min_by("row", best).alias("row"))
    return kept.select("row.*").unionByName(split.where("not __marked").select("row.*"))
