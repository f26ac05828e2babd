"""Moving documents between the bucketed and the typed per-sensor layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions import num_text
from gaugeline.operators.ids import number_rows


def with_readings(df: DataFrame, sensor_col: str, data: str = "data") -> DataFrame:
    """Add the five reading columns, each filled only for rows of its own sensor.

    ``json_tuple`` parses each payload once for all five keys.
    """
    raw = [f"__raw_{c}" for c in schemas.READING_COLUMNS]
    df = df.select("*", F.json_tuple(F.col(data), *schemas.READING_COLUMNS).alias(*raw))
    out = {}
    for sensor, cols in schemas.SENSOR_READINGS.items():
        for c in cols:
            out[c] = F.when(F.col(sensor_col) == F.lit(sensor), num_text(F.col(f"__raw_{c}")))
    return df.withColumns(out).drop(*raw)


def usable_reading(sensor_col: Column) -> Column:
    """True when every reading column of the row's sensor is present."""
    ok = F.lit(False)
    for sensor, cols in schemas.SENSOR_READINGS.items():
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        ok = F.when(sensor_col == F.lit(sensor), present).otherwise(ok)
    return ok


def routed_readings(metrics: DataFrame) -> DataFrame:
    """Bucketed documents -> ``(source_id, sensor, timestamp, readings...)`` without new ids.

    Only buckets named exactly like a sensor take part; a row whose reading
    (either coordinate for location) is missing is skipped, zeros are kept.
    """
    candidates = (metrics.where(F.col("bucket").isin(*schemas.SENSOR_READINGS))
                  .select(F.col("id").alias("source_id"), F.col("bucket").alias("sensor"), "timestamp", "data"))
    return with_readings(candidates, "sensor").drop("data").where(usable_reading(F.col("sensor")))


def metrics_to_typed(metrics: DataFrame, first_id: int = 1) -> DataFrame:
    """Bucketed documents -> typed rows with new ids.

    Returns ``(source_id, sensor, id, timestamp, co2, humidity, lux,
    longitude, latitude)`` with new ids from ``first_id`` in ``source_id`` order,
    one counter across all four sensors (see ``routed_readings`` for the rules).
    """
    routed = routed_readings(metrics)
    numbered = number_rows(routed, ["source_id"], first=first_id, name="id", cache_input=True)
    return numbered.select("source_id", "sensor", "id", "timestamp", *schemas.READING_COLUMNS)


def split_by_sensor(typed: DataFrame, sensor_col: str = "sensor") -> dict[str, DataFrame]:
    """One ``(id, timestamp, readings...)`` DataFrame per sensor table."""
    return {sensor: typed.where(F.col(sensor_col) == F.lit(sensor)).select("id", "timestamp", *cols)
            for sensor, cols in schemas.SENSOR_READINGS.items()}


def merge_series(tables: dict[str, DataFrame]) -> DataFrame:
    """Typed tables -> one bucketed feed ``(id, timestamp, bucket, data)``, duplicates kept.

    ``tables`` maps sensor name to its table; ``data`` is a JSON object of the
    sensor's readings, e.g. ``{"lux": 3.0}`` or ``{"longitude": x, "latitude": y}``.
    """
    parts = []
    for sensor, df in tables.items():
        cols = schemas.SENSOR_READINGS[sensor]
        data = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
        parts.append(df.select("id", "timestamp", F.lit(sensor).alias("bucket"), data.alias("data")))
    return reduce(lambda a, b: a.unionByName(b), parts)
