"""Hourly figures that can be added up.

Numbers, extremes and sums of an hour can be computed for any share of its
readings and merged later, so new readings never need the old ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators.readings import unpivoted

READINGS = ("co2", "humidity", "lux")
_KEY = ("bucket", "reading", "hour")


def hourly(docs: DataFrame) -> DataFrame:
    """Figures of each bucket, reading and full hour in ``docs``."""
    values = unpivoted(docs, READINGS, ("bucket", "timestamp"))
    return values.groupBy("bucket", "reading", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).agg(
        F.count("value").alias("readings"), F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("total"))


def merged(figures: DataFrame) -> DataFrame:
    """One row for each bucket, reading and hour."""
    return figures.groupBy(*_KEY).agg(F.sum("readings").alias("readings"), F.min("min").alias("min"), F.max("max").alias("max"),
                                      F.sum("total").alias("total")).select(*schemas.HOURLY.fieldNames())


def with_mean(figures: DataFrame) -> DataFrame:
    """The figures with ``avg`` in place of the sum."""
    return figures.withColumn("avg", F.col("total") / F.col("readings")).drop("total")
