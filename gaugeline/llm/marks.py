"""A bitmap of fixed size that marks keys, to pick rows without moving the rest.

The bitmap has ``2**SLOT_BITS`` words of 64 bits, so it can be broadcast at any
size of the data. A marked key always has its bit set; other keys may share a
bit, so what it picks is checked exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 18


def slot_of(key: Column) -> Column:
    """The bitmap word of a 64-bit key: its highest bits."""
    return F.shiftrightunsigned(key, 64 - SLOT_BITS)


def bit_of(key: Column) -> Column:
    """The bit of a 64-bit key within its bitmap word: the next six bits."""
    return F.shiftrightunsigned(key, 58 - SLOT_BITS).bitwiseAND(F.lit(63)).cast("int")


def bitmap(keys: DataFrame, column: str) -> DataFrame:
    """``(slot, bits)`` of the keys: ``2**SLOT_BITS`` rows at most."""
    key = F.col(column)
    bit = F.expr("shiftleft(1L, __bit)")
    return (keys.select(slot_of(key).alias("__slot"), bit_of(key).alias("__bit"))
            .groupBy("__slot").agg(F.bit_or(bit).alias("__bits")))


def marked(df: DataFrame, key: Column, marks: DataFrame) -> DataFrame:
    """``df`` with a boolean ``__marked``: whether the key's bit is set."""
    keyed = df.withColumn("__key", key).withColumn("__slot", slot_of(F.col("__key")))
    bit = F.getbit(F.col("__bits"), bit_of(F.col("__key")))
    return (keyed.join(F.broadcast(marks), "__slot", "left")
            .withColumn("__marked", F.coalesce(bit, F.lit(0)) == 1)
            .drop("__slot", "__bits", "__key"))


def as_array(marks: DataFrame) -> np.ndarray:
    """All words of a bitmap, for tasks that look up keys in numpy."""
    rows = marks.toArrow()
    words = np.zeros(2**SLOT_BITS, np.uint64)
    words[rows.column("__slot").to_numpy()] = rows.column("__bits").to_numpy().view(np.uint64)
    return words


def are_marked(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether the bit of each 64-bit key is set in ``words``."""
    keys = keys.view(np.uint64)
    return words[keys >> np.uint64(64 - SLOT_BITS)] >> (keys >> np.uint64(58 - SLOT_BITS) & np.uint64(63)) & np.uint64(1) == 1
