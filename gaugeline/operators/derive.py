"""Columns derived from each stored row.

Derivations are plain column expressions, so they stay correct for rows stored
before and after the columns were introduced: a view computes them at read
time, and a backfill job writes the same expressions out as real columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeline.functions import month_of_year, with_fields

# Payload readings materialized by the derived-column layout.
DERIVED_READINGS = ("co2", "humidity")


def with_derived(df: DataFrame, fields: tuple[str, ...] = DERIVED_READINGS, data: str = "data") -> DataFrame:
    """Add reading columns (``num`` of each field); a field that is already a column is left alone."""
    return with_fields(df, nums=tuple(f for f in fields if f not in df.columns), data=data)


def with_month(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the two-digit month of year; no-op if the column exists."""
    if "month" in df.columns:
        return df
    return df.withColumn("month", month_of_year(ts))
