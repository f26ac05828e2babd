"""Readings of documents as one long table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import num_text


def present(values: dict[str, Column]) -> Column:
    """Array of ``reading, value`` for the values that aren't NULL."""
    pairs = F.array(*(F.struct(F.lit(k).alias("reading"), v.alias("value")) for k, v in values.items()))
    return F.filter(pairs, lambda p: p["value"].isNotNull())


def with_readings(docs: DataFrame, keys: tuple[str, ...], data: str = "data") -> DataFrame:
    """Adds ``readings``, the payload's readings among ``keys``; each payload is parsed once."""
    raw = [f"text_{k}" for k in keys]
    parsed = docs.select("*", F.json_tuple(data, *keys).alias(*raw))
    return parsed.withColumn("readings", present({k: num_text(F.col(r)) for k, r in zip(keys, raw)})).drop(*raw)


def unpivoted(docs: DataFrame, keys: tuple[str, ...], beside: tuple[str, ...]) -> DataFrame:
    """One row for each reading among ``keys``: ``beside``, ``reading, value``."""
    return with_readings(docs, keys).select(*beside, F.inline("readings"))
