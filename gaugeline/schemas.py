"""Explicit schemas of every stored and raw table. Nothing is inferred."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Bucketed document layout: a free-form series name plus the payload as JSON text.
METRICS = _schema(("id", LongType()), ("timestamp", TimestampNTZType()),
                  ("bucket", StringType()), ("data", StringType()))

# Plain document layout: the keys present in the payload imply the series.
PLAIN = _schema(("id", LongType()), ("timestamp", TimestampNTZType()), ("data", StringType()))

# Plain layout with derived columns materialized next to the payload.
PLAIN_DERIVED = _schema(("id", LongType()), ("timestamp", TimestampNTZType()), ("data", StringType()),
                        ("co2", DoubleType()), ("humidity", DoubleType()), ("month", StringType()))

DERIVED_COLUMNS = ("co2", "humidity", "month")

# Raw upload bodies as captured by the transport.
POSTS = _schema(("request_id", LongType()), ("received_at", TimestampNTZType()),
                ("sender", StringType()), ("body", StringType()))

# Typed per-sensor layout: table name -> reading columns.
SENSOR_READINGS = {
    "co2": ("co2",),
    "humidity": ("humidity",),
    "brightness": ("lux",),
    "location": ("longitude", "latitude"),
}

# Name of the stored table for each sensor type.
SENSOR_TABLES = {
    "co2": "co2_readings",
    "humidity": "humidity_readings",
    "brightness": "brightness_readings",
    "location": "location_readings",
}

READING_COLUMNS = ("co2", "humidity", "lux", "longitude", "latitude")


def sensor_schema(sensor: str) -> StructType:
    return _schema(("id", LongType()), ("timestamp", TimestampNTZType()),
                   *[(c, DoubleType()) for c in SENSOR_READINGS[sensor]])


TYPED = {SENSOR_TABLES[s]: sensor_schema(s) for s in SENSOR_READINGS}

# Rejected upload requests kept for inspection and replay.
QUARANTINE = _schema(("source", StringType()), ("request_id", LongType()), ("reason", StringType()),
                     ("body", StringType()), ("received_at", TimestampNTZType()))

# Figures of one hour that can be added up: the mean is total / readings.
HOURLY = _schema(("bucket", StringType()), ("reading", StringType()), ("hour", TimestampNTZType()), ("readings", LongType()),
                 ("min", DoubleType()), ("max", DoubleType()), ("total", DoubleType()))

# One reading a row, whatever layout it came from.
READINGS = _schema(("source", StringType()), ("source_id", LongType()), ("position", IntegerType()), ("reading", StringType()),
                   ("timestamp", TimestampNTZType()), ("value", DoubleType()))

# The shared events table used to build stand-in documents.
EVENTS = _schema(("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
                 ("event_type", StringType()), ("value", DoubleType()), ("props", StringType()))

TABLES = {
    "metrics": METRICS,
    "bucketed_posts": POSTS,
    "plain_posts": POSTS,
    "array_posts": POSTS,
    "typed_posts": POSTS,
    "events": EVENTS,
    **TYPED,
}

POSITION_TYPE = IntegerType()
