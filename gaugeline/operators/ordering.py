"""Sorted outputs: the newest stored rows and a time-ordered feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.ids import number_rows

# Tie-break rank of series when ordering by time: location, then co2, then
# logs, then everything else.
SERIES_RANK = {"location": 1, "co2": 2, "logs": 3}
OTHER_SERIES_RANK = 4


def latest(df: DataFrame, n: int = 10, by: str = "id") -> DataFrame:
    """The ``n`` rows with the highest id (not the newest timestamps), highest first.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps ``n`` rows.
    """
    return df.orderBy(F.col(by).desc()).limit(n)


def series_rank(bucket: str = "bucket"):
    rank = F.lit(OTHER_SERIES_RANK)
    for name, value in sorted(SERIES_RANK.items(), key=lambda kv: -kv[1]):
        rank = F.when(F.col(bucket) == F.lit(name), F.lit(value)).otherwise(rank)
    return rank


def chronological(df: DataFrame, position: str = "position") -> DataFrame:
    """Number all rows 1..N by time, ties by series rank, then id.

    The numbering is distributed (see ``number_rows``); the result is not
    re-sorted, sort by ``position`` when order matters to the reader.
    """
    ranked = df.withColumn("__series_rank", series_rank())
    out = number_rows(ranked, ["timestamp", "__series_rank", "id"], first=1, name=position)
    return out.drop("__series_rank")
