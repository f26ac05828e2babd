"""A year of synthetic telemetry generated on the executors.

Cadence and counts follow the project's loader: one location every 10 minutes,
one CO2 reading every minute, and bursts of 10 log entries 100 ms apart that
share user and endpoint, a burst starting every 3,601 seconds. Random values
come from ``xxhash64(seed, field, index)``, so the output does not depend on
how rows are partitioned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


DEFAULT_START = "2023-01-01 00:00:00"
DEFAULT_END = "2023-12-31 00:00:00"
DEFAULT_SEED = 123

LOCATION_EVERY_MS = 600_000
CO2_EVERY_MS = 60_000
BURST_SIZE = 10
BURST_STEP_MS = 100
BURST_EVERY_MS = 3_601_000
ERROR_SHARE = 0.05


def _ms(start: str, end: str) -> int:
    a, b = _dt.datetime.fromisoformat(start), _dt.datetime.fromisoformat(end)
    return int((b - a).total_seconds() * 1000)


def _count(span_ms: int, every_ms: int) -> int:
    return max(0, -(-span_ms // every_ms))


def uniform(seed: int, field: str, index: Column) -> Column:
    """Deterministic draw in [0, 1) from ``(seed, field, index)``."""
    h = F.xxhash64(F.lit(seed), F.lit(field), index)
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def _at(start: str, offset_ms: Column) -> Column:
    return F.timestamp_add("MILLISECOND", offset_ms, F.lit(start).cast("timestamp_ntz"))


def locations(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END,
              seed: int = DEFAULT_SEED) -> DataFrame:
    """One random coordinate (longitude +-180, latitude +-90) every 10 minutes."""
    n = _count(_ms(start, end), LOCATION_EVERY_MS)
    i = F.col("id")
    lon = F.round(uniform(seed, "longitude", i) * 360 - 180, 4)
    lat = F.round(uniform(seed, "latitude", i) * 180 - 90, 4)
    return spark.range(n).select(
        _at(start, i * LOCATION_EVERY_MS).alias("timestamp"), F.lit("location").alias("bucket"),
        F.to_json(F.struct(lon.alias("longitude"), lat.alias("latitude"))).alias("data"),
        i.alias("seq"), (i * LOCATION_EVERY_MS).alias("offset_ms"))


def co2(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END,
        seed: int = DEFAULT_SEED) -> DataFrame:
    """One fractional CO2 reading in [0, 5000] every minute."""
    n = _count(_ms(start, end), CO2_EVERY_MS)
    i = F.col("id")
    value = uniform(seed, "co2", i) * 5000
    return spark.range(n).select(
        _at(start, i * CO2_EVERY_MS).alias("timestamp"), F.lit("co2").alias("bucket"),
        F.to_json(F.struct(value.alias("co2"))).alias("data"), i.alias("seq"),
        (i * CO2_EVERY_MS).alias("offset_ms"))


def logs(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END,
         seed: int = DEFAULT_SEED) -> DataFrame:
    """Bursts of 10 structured log entries, 5% of them errors."""
    bursts = _count(_ms(start, end), BURST_EVERY_MS)
    b = F.col("id")
    burst = spark.range(bursts).select(
        b.alias("burst"),
        F.concat(F.lit("user"), (uniform(seed, "user", b) * 100000).cast("bigint").cast("string")).alias("user"),
        F.concat(F.lit("https://host"), (uniform(seed, "host", b) * 1000).cast("bigint").cast("string"),
                 F.lit(".example/api/"), (uniform(seed, "path", b) * 50).cast("bigint").cast("string")
                 ).alias("endpoint"))
    rows = burst.select("*", F.explode(F.sequence(F.lit(0), F.lit(BURST_SIZE - 1))).alias("k"))
    i = F.col("burst") * BURST_SIZE + F.col("k")
    level = F.when(uniform(seed, "level", i) < ERROR_SHARE, F.lit("error")).otherwise(F.lit("success"))
    payload = F.struct(
        (uniform(seed, "span", i) * float((1 << 53) - 1)).cast("bigint").alias("span_id"),
        level.alias("level"), F.col("user"),
        F.concat(F.lit("message "), (uniform(seed, "message", i) * 1e6).cast("bigint").cast("string")).alias("message"),
        F.col("endpoint"))
    offset = F.col("burst") * BURST_EVERY_MS + F.col("k") * BURST_STEP_MS
    return rows.select(_at(start, offset).alias("timestamp"), F.lit("logs").alias("bucket"),
                       F.to_json(payload).alias("data"), i.alias("seq"), offset.alias("offset_ms"))


def year(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END,
         seed: int = DEFAULT_SEED) -> DataFrame:
    """The three series in one feed ``(timestamp, bucket, data, seq, offset_ms)``, duplicates kept."""
    return (locations(spark, start, end, seed).unionByName(co2(spark, start, end, seed))
            .unionByName(logs(spark, start, end, seed)))



def _ceil_div(a: Column, b: int) -> Column:
    return F.floor((a + F.lit(b - 1)) / F.lit(b)).cast("bigint")


def _at_most(a: Column, n: int) -> Column:
    return F.least(a, F.lit(n).cast("bigint"))


def load_order_ids(feed: DataFrame, first: int, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Add ``id``: the position of each row in load order, counted from ``first``.

    Load order is by time, ties by series (location, co2, logs). Because the
    cadence is fixed, the number of rows of each series before a time ``t`` is
    arithmetic on ``t``, so every row gets its id from its own time alone: no
    sort, no shuffle, the same ids for any partitioning.
    """
    span = _ms(start, end)
    n_loc = _count(span, LOCATION_EVERY_MS)
    n_co2 = _count(span, CO2_EVERY_MS)
    n_bursts = _count(span, BURST_EVERY_MS)
    t = F.col("offset_ms")
    loc_before = _at_most(_ceil_div(t, LOCATION_EVERY_MS), n_loc)
    co2_before = _at_most(_ceil_div(t, CO2_EVERY_MS), n_co2)
    bursts_before = _at_most(_ceil_div(t, BURST_EVERY_MS), n_bursts)
    last_start = (bursts_before - 1) * BURST_EVERY_MS
    in_last = F.least(_ceil_div(t - last_start, BURST_STEP_MS), F.lit(BURST_SIZE).cast("bigint"))
    logs_before = F.when(bursts_before > 0, (bursts_before - 1) * BURST_SIZE + in_last).otherwise(F.lit(0))
    loc_at = F.when((t % LOCATION_EVERY_MS == 0) & (t / LOCATION_EVERY_MS < n_loc), 1).otherwise(0)
    co2_at = F.when((t % CO2_EVERY_MS == 0) & (t / CO2_EVERY_MS < n_co2), 1).otherwise(0)
    ties = (F.when(F.col("bucket") == "co2", loc_at)
            .when(F.col("bucket") == "logs", loc_at + co2_at).otherwise(F.lit(0)))
    position = loc_before + co2_before + logs_before + ties
    return feed.withColumn("id", (F.lit(first).cast("bigint") + position).cast("bigint"))
