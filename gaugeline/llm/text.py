"""Shared text helpers: words, word hashes, row keys and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gaugeline.session import scratch_dir

# ASCII white space, as ``bytes.split()`` cuts it: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = "\\x20\\x09-\\x0D"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def whole_text(column: str = "text") -> Column:
    """The text of a row, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def held_out(id_column: str, modulus: int, remainder: int) -> Column:
    """True for rows kept from training: crc32 of the id as text leaves ``remainder``.

    A null id counts as the empty text.
    """
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus == remainder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later jobs then survive lost executors and don't repeat the work.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, label: str, column: str, buckets: int) -> DataFrame:
    """Like ``stored``, but in buckets by ``column``: joins on it then move only the other table.

    The catalog knows the table only while it is opened; the files stay.
    """
    spark, name = df.sparkSession, f"{label}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, column).option("path", scratch_dir(spark, label)).format("parquet").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows`` at most, which bounds what a task holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring pieces from the hashes of each (order matters)."""
    out = left * _MULTIPLIER
    out ^= right
    out *= _MULTIPLIER
    out ^= out >> _SHIFT
    return out


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words, by doubling run lengths.

    Runs of 1, 2, 4, ... words are combined, so a run costs log(length) steps.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            piece = power[done:done + n]
            out = piece.copy() if out is None else joined(out, piece)
            done += size
        if done == length:
            return out
        power = joined(power[:-size], power[size:])
        size *= 2
