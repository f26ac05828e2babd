"""What happened along the way: positions of readings, bursts of log entries, errors by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions import with_fields
from gaugeline.operators import filters, rollup
from gaugeline.operators.timeline import runs, with_latest
from gaugeline.plans.analytics import CO2_THRESHOLD, LOOKBACK_ANCHOR, LOOKBACK_DAYS, _duck_num
from gaugeline.session import configure, written
from gaugeline.sources.tables import read_metrics, read_typed

BURST_PAUSE = "INTERVAL 1 SECOND"


def co2_with_position(spark: SparkSession, folder: str) -> DataFrame:
    """Every CO2 reading with the position that was reported last before it."""
    configure(spark)
    located = with_latest(read_typed(spark, folder, "co2"), read_typed(spark, folder, "location"))
    return located.select("id", "timestamp", "co2", "latest.longitude", "latest.latitude",
                          F.col("latest.timestamp").alias("located_at"))


def climate_map(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CO2, humidity and brightness for each cell of one degree, with their numbers.

    A reading belongs to the position reported last before it. Readings that aren't
    finite, or whose position is missing or impossible, are left out.
    """
    configure(spark)
    sensors = {"co2": "co2", "humidity": "humidity", "brightness": "lux"}
    readings = reduce(DataFrame.unionByName, [
        read_typed(spark, folder, sensor).select("id", "timestamp", F.lit(column).alias("reading"), F.col(column).alias("value"))
        for sensor, column in sensors.items()])
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    placed = with_latest(readings.where(finite), read_typed(spark, folder, "location")).where(
        F.col("latest.longitude").between(-180, 180) & F.col("latest.latitude").between(-90, 90))
    cell = [F.floor(f"latest.{c}").cast("int").alias(c) for c in ("longitude", "latitude")]
    own: dict[str, Column] = {c: F.when(F.col("reading") == c, F.col("value")) for c in sensors.values()}
    return placed.groupBy(*cell).agg(*(F.avg(v).alias(c) for c, v in own.items()),
                                     *(F.count(v).alias(f"{c}_count") for c, v in own.items()))


def log_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries of one user and endpoint that follow each other within a second, as one row each."""
    configure(spark)
    logs = with_fields(filters.in_bucket(read_metrics(spark, folder), "logs"), texts=("user", "endpoint", "level"))
    failed = F.coalesce((F.col("level") == "error").cast("long"), F.lit(0))
    return runs(logs, ["user", "endpoint"], lambda before: F.col("timestamp") > before + F.expr(BURST_PAUSE), {
        "ended": (F.max, F.col("timestamp")), "entries": (F.sum, F.lit(1).cast("long")), "errors": (F.sum, failed)})


def co2_high_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which every moment's highest CO2 reading of the co2 series was above the threshold.

    ``back_at`` is the first moment after a period. All moments of a period have the
    same one, so high moments are grouped by the next moment that isn't high.
    """
    configure(spark)
    readings = with_fields(filters.in_bucket(read_metrics(spark, folder), "co2"), nums=("co2",)).where(F.col("co2").isNotNull())
    backwards = -F.unix_micros(F.col("timestamp").cast("timestamp"))
    moments = written(readings.groupBy("timestamp").agg(F.max("co2").alias("co2")).withColumn("backwards", backwards), "moments")
    high = F.col("co2") > CO2_THRESHOLD
    ahead = with_latest(moments.where(high), moments.where(~high), time="backwards", tie="timestamp")
    # The smallest of these is the highest value, and the earliest moment with it.
    peak = F.min(F.struct((-F.col("co2")).alias("co2"), "timestamp"))
    periods = ahead.groupBy(F.col("latest.timestamp").alias("back_at")).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("moments"), peak.alias("top"))
    return periods.select("started", "ended", "back_at", "moments", (-F.col("top.co2")).alias("peak"),
                          F.col("top.timestamp").alias("peak_at"))


def errors_by_endpoint_window(spark: SparkSession, folder: str) -> DataFrame:
    """Error log entries for each endpoint and day of the lookback."""
    configure(spark)
    recent = filters.since(filters.in_bucket(read_metrics(spark, folder), "logs"), LOOKBACK_ANCHOR, LOOKBACK_DAYS)
    errors = with_fields(recent, texts=("level", "endpoint")).where(F.col("level") == "error")
    return errors.groupBy("endpoint", F.to_date("timestamp").alias("day")).agg(F.count("*").alias("count"))


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write figures of each series, reading and hour to a table of their own, and read them back."""
    configure(spark)
    return rollup.with_mean(written(rollup.hourly(read_metrics(spark, folder)), "hourly"))


# ---- reference SQL ------------------------------------------------------------
# DuckDB statements over the same tables that state what the queries return.

_POSITIONS = ("(SELECT timestamp, max_by(longitude, id) AS longitude, max_by(latitude, id) AS latitude "
              "FROM location_readings GROUP BY timestamp) p ON r.timestamp >= p.timestamp")

CO2_WITH_POSITION_SQL = (
    "SELECT r.id, r.timestamp, r.co2, p.longitude, p.latitude, p.timestamp AS located_at "
    f"FROM co2_readings r ASOF LEFT JOIN {_POSITIONS}")
CLIMATE_MAP_SQL = (
    "SELECT CAST(floor(p.longitude) AS INT) AS longitude, CAST(floor(p.latitude) AS INT) AS latitude, "
    "avg(co2) AS co2, avg(humidity) AS humidity, avg(lux) AS lux, "
    "count(co2) AS co2_count, count(humidity) AS humidity_count, count(lux) AS lux_count FROM ("
    "SELECT timestamp, co2, NULL AS humidity, NULL AS lux FROM co2_readings WHERE isfinite(co2) "
    "UNION ALL SELECT timestamp, NULL, humidity, NULL FROM humidity_readings WHERE isfinite(humidity) "
    "UNION ALL SELECT timestamp, NULL, NULL, lux FROM brightness_readings WHERE isfinite(lux)) r "
    f"ASOF JOIN {_POSITIONS} "
    "WHERE p.longitude BETWEEN -180 AND 180 AND p.latitude BETWEEN -90 AND 90 GROUP BY 1, 2")
LOG_BURSTS_SQL = (
    "WITH l AS (SELECT id, timestamp, json_extract_string(data, '$.user') AS \"user\", "
    "json_extract_string(data, '$.endpoint') AS endpoint, json_extract_string(data, '$.level') AS level "
    "FROM metrics WHERE bucket = 'logs'), "
    "m AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 1 SECOND, true) AS opens FROM l "
    "WINDOW w AS (PARTITION BY \"user\", endpoint ORDER BY timestamp, id)), "
    "n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY \"user\", endpoint ORDER BY timestamp, id) AS burst FROM m) "
    "SELECT \"user\", endpoint, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS entries, "
    "count(*) FILTER (level = 'error') AS errors FROM n GROUP BY \"user\", endpoint, burst")
ERRORS_BY_ENDPOINT_WINDOW_SQL = (
    "SELECT json_extract_string(data, '$.endpoint') AS endpoint, CAST(timestamp AS DATE) AS day, count(*) AS count "
    "FROM metrics WHERE bucket = 'logs' AND json_extract_string(data, '$.level') = 'error' "
    "AND timestamp > TIMESTAMP '2023-10-03 00:00:00' GROUP BY 1, 2")
HOURLY_ROLLUP_SQL = (
    "SELECT bucket, reading, date_trunc('hour', timestamp) AS hour, count(*) AS readings, min(value) AS min, "
    "max(value) AS max, avg(value) AS avg FROM (" + " UNION ALL ".join(
        f"SELECT bucket, timestamp, '{k}' AS reading, {_duck_num(k)} AS value FROM metrics" for k in rollup.READINGS)
    + ") WHERE value IS NOT NULL GROUP BY 1, 2, 3")
CO2_HIGH_PERIODS_SQL = (
    f"WITH m AS (SELECT timestamp, max({_duck_num('co2')}) AS co2 FROM metrics WHERE bucket = 'co2' "
    f"AND {_duck_num('co2')} IS NOT NULL GROUP BY 1), "
    f"n AS (SELECT *, lead(timestamp) OVER (ORDER BY timestamp) AS next, "
    f"count(*) FILTER (co2 <= {CO2_THRESHOLD}) OVER (ORDER BY timestamp) AS period FROM m) "
    "SELECT min(timestamp) AS started, max(timestamp) AS ended, "
    "nullif(max_by(coalesce(next, TIMESTAMP 'infinity'), timestamp), TIMESTAMP 'infinity') AS back_at, count(*) AS moments, max(co2) AS peak, "
    "min(timestamp) FILTER (co2 = top) AS peak_at "
    f"FROM (SELECT *, max(co2) OVER (PARTITION BY period) AS top FROM n WHERE co2 > {CO2_THRESHOLD}) GROUP BY period")
