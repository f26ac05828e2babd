"""Read-only queries over the stored documents and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions import num_text, with_fields
from gaugeline.operators import aggregates, filters, ordering
from gaugeline.operators.derive import with_derived, with_month
from gaugeline.session import configure
from gaugeline.sources.events import metrics_from_events
from gaugeline.sources.tables import read_metrics, read_table, read_typed

CO2_THRESHOLD = 1990.0
LOOKBACK_ANCHOR = "2024-01-01 00:00:00"
LOOKBACK_DAYS = 90


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_metrics(spark, folder)


# ---- scans and projections -------------------------------------------------

def scan_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document as stored: ``(id, timestamp, bucket, data)``."""
    return _metrics(spark, folder).select("id", "timestamp", "bucket", "data")


def scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the typed CO2 table."""
    configure(spark)
    return read_typed(spark, folder, "co2").select("id", "timestamp", "co2")


def scan_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the derived-column layout: stored columns plus co2, humidity, month."""
    return with_month(with_derived(_metrics(spark, folder)))


def derive_json_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents plus co2 and humidity read from each payload (any bucket)."""
    return with_derived(_metrics(spark, folder))


def derive_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents plus the two-digit month of year."""
    return with_month(_metrics(spark, folder))


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads flattened to typed columns: five numeric readings and three log texts.

    ``json_tuple`` parses each payload once for all eight keys.
    """
    numeric = ("co2", "humidity", "lux", "longitude", "latitude")
    text = ("level", "endpoint", "user")
    raw = [f"__{k}" for k in numeric + text]
    df = _metrics(spark, folder).select("id", "bucket", F.json_tuple("data", *numeric, *text).alias(*raw))
    return df.select("id", "bucket", *[num_text(F.col(f"__{k}")).alias(k) for k in numeric],
                     *[F.col(f"__{k}").alias(k) for k in text])


def filter_bucket(spark: SparkSession, folder: str, name: str = "co2") -> DataFrame:
    """Documents of one series, exact name."""
    return filters.in_bucket(_metrics(spark, folder), name)


def filter_field_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose payload ``level`` is exactly ``"error"``, any series."""
    df = with_fields(_metrics(spark, folder), texts=("level",))
    return df.where(F.col("level") == F.lit("error")).select("id", "timestamp", "bucket", "data")


def filter_above(spark: SparkSession, folder: str, threshold: float = CO2_THRESHOLD) -> DataFrame:
    """Documents with a co2 reading strictly above the threshold, any series."""
    df = with_fields(_metrics(spark, folder), nums=("co2",))
    return filters.above(df, "co2", threshold).select("id", "timestamp", "bucket", "co2")


def filter_truthy(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a present, non-zero humidity reading, any series."""
    df = with_fields(_metrics(spark, folder), nums=("humidity",))
    return filters.truthy(df, "humidity").select("id", "timestamp", "bucket", "humidity")


def filter_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after 2024-01-01 minus 90 days, no upper bound."""
    df = filters.since(_metrics(spark, folder), LOOKBACK_ANCHOR, LOOKBACK_DAYS)
    return df.select("id", "timestamp", "bucket")


def _gps(spark: SparkSession, folder: str, float32: bool) -> DataFrame:
    df = filters.in_bucket(_metrics(spark, folder), "location")
    pts = df.select("id", F.json_tuple("data", "longitude", "latitude").alias("__lon", "__lat"))
    box = filters.within_box(pts, num_text(F.col("__lon")), num_text(F.col("__lat")), float32=float32)
    return box.select("id", "longitude", "latitude")


def gps_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    """Location points strictly inside lon 6..10, lat 45..50, duplicates kept."""
    return _gps(spark, folder, float32=False)


def gps_bounding_box_float32(spark: SparkSession, folder: str) -> DataFrame:
    """The GPS box with coordinates narrowed to 32-bit floats before comparing."""
    return _gps(spark, folder, float32=True)


# ---- counts -----------------------------------------------------------------

def co2_high_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents with co2 above 1990, any series."""
    return aggregates.count_above(with_fields(_metrics(spark, folder), nums=("co2",)), "co2", CO2_THRESHOLD)


def co2_high_count_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """As ``co2_high_count`` after a truthiness guard and rounding half up."""
    return aggregates.count_above(with_fields(_metrics(spark, folder), nums=("co2",)), "co2", CO2_THRESHOLD,
                                  rounding="half_up", skip_zero=True)


def co2_high_count_derived(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold count on the derived co2 column."""
    return aggregates.count_above(with_derived(_metrics(spark, folder)), "co2", CO2_THRESHOLD)


def co2_high_count_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold count on the typed CO2 table."""
    configure(spark)
    return aggregates.count_above(read_typed(spark, folder, "co2"), "co2", CO2_THRESHOLD)


# ---- monthly means ------------------------------------------------------------

def co2_monthly_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CO2 of the co2 series per month of year."""
    df = with_fields(filters.in_bucket(_metrics(spark, folder), "co2"), nums=("co2",))
    return aggregates.monthly_avg(df, "co2")


def co2_monthly_avg_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CO2 per month of year, each reading first rounded half to even."""
    df = with_fields(filters.in_bucket(_metrics(spark, folder), "co2"), nums=("co2",))
    return aggregates.monthly_avg(df, "co2", rounding="half_even")


def humidity_monthly_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean non-zero humidity per month of year over all documents."""
    df = with_fields(_metrics(spark, folder), nums=("humidity",))
    return aggregates.monthly_avg(df, "humidity", skip_zero=True)


def humidity_monthly_avg_sample(spark: SparkSession, folder: str) -> DataFrame:
    """As ``humidity_monthly_avg``, labelled with the earliest averaged timestamp."""
    df = with_fields(_metrics(spark, folder), nums=("humidity",))
    return aggregates.monthly_avg(df, "humidity", skip_zero=True,
                                  sample_timestamp=True).select("month", "timestamp", "avg")


def humidity_monthly_avg_derived(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled monthly humidity mean on the derived humidity column."""
    df = with_derived(_metrics(spark, folder))
    return aggregates.monthly_avg(df, "humidity", skip_zero=True,
                                  sample_timestamp=True).select("month", "timestamp", "avg")


def humidity_monthly_avg_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean humidity per month of year on the typed table, zeros included."""
    configure(spark)
    return aggregates.monthly_avg(read_typed(spark, folder, "humidity"), "humidity")


# ---- logs -------------------------------------------------------------------

def errors_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Error log entries per endpoint after 2023-10-03 (exclusive), fewest first."""
    return aggregates.errors_by(_metrics(spark, folder), anchor=LOOKBACK_ANCHOR, days=LOOKBACK_DAYS)


def errors_by_endpoint_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """As ``errors_by_endpoint`` with the cutoff instant itself included."""
    return aggregates.errors_by(_metrics(spark, folder), anchor=LOOKBACK_ANCHOR, days=LOOKBACK_DAYS,
                                inclusive=True)


# ---- ordering ------------------------------------------------------------------

def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents with the highest ids, highest first."""
    return ordering.latest(scan_metrics(spark, folder), 10)


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents numbered by time, ties by series (location, co2, logs, other), then id."""
    out = ordering.chronological(_metrics(spark, folder).select("id", "timestamp", "bucket"))
    return out.select("position", "id", "timestamp", "bucket")


# ---- stand-in documents from the shared events table ---------------------------

def metrics_from_events_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in bucketed documents, one per event."""
    configure(spark)
    return metrics_from_events(read_table(spark, folder, "events"))


def entry_co2_monthly_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean CO2 over the stand-in documents built from events."""
    docs = with_fields(filters.in_bucket(metrics_from_events_query(spark, folder), "co2"), nums=("co2",))
    return aggregates.monthly_avg(docs, "co2")



# ---- reference SQL ------------------------------------------------------------
# DuckDB statements over the same tables (registered as views under their
# names) that state what each query returns; the tests compare against them.

def _duck_num(key: str, data: str = "data") -> str:
    """DuckDB form of the reading rule: JSON number or numeric string, finite, else NULL."""
    t = f"json_extract_string({data}, '$.{key}')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


_MONTH = "strftime(timestamp, '%m')"

SCAN_METRICS_SQL = "SELECT id, timestamp, bucket, data FROM metrics"
SCAN_TYPED_SQL = "SELECT id, timestamp, co2 FROM co2_readings"
DERIVE_JSON_COLUMNS_SQL = (f"SELECT id, timestamp, bucket, data, {_duck_num('co2')} AS co2, "
                           f"{_duck_num('humidity')} AS humidity FROM metrics")
DERIVE_MONTH_SQL = f"SELECT id, timestamp, bucket, data, {_MONTH} AS month FROM metrics"
SCAN_DERIVED_SQL = (f"SELECT id, timestamp, bucket, data, {_duck_num('co2')} AS co2, "
                    f"{_duck_num('humidity')} AS humidity, {_MONTH} AS month FROM metrics")
PROJECT_FIELDS_SQL = (
    "SELECT id, bucket, " + ", ".join(f"{_duck_num(k)} AS {k}" for k in
                                      ("co2", "humidity", "lux", "longitude", "latitude"))
    + ", " + ", ".join(f"json_extract_string(data, '$.{k}') AS \"{k}\"" for k in ("level", "endpoint", "user"))
    + " FROM metrics")
FILTER_BUCKET_SQL = "SELECT id, timestamp, bucket, data FROM metrics WHERE bucket = 'co2'"
FILTER_FIELD_EQUALS_SQL = ("SELECT id, timestamp, bucket, data FROM metrics "
                           "WHERE json_extract_string(data, '$.level') = 'error'")
FILTER_ABOVE_SQL = (f"SELECT id, timestamp, bucket, {_duck_num('co2')} AS co2 FROM metrics "
                    f"WHERE {_duck_num('co2')} > 1990")
FILTER_TRUTHY_SQL = (f"SELECT id, timestamp, bucket, {_duck_num('humidity')} AS humidity FROM metrics "
                     f"WHERE {_duck_num('humidity')} <> 0")
FILTER_LOOKBACK_SQL = ("SELECT id, timestamp, bucket FROM metrics "
                       "WHERE timestamp > TIMESTAMP '2024-01-01 00:00:00' - INTERVAL 90 DAY")
GPS_BOUNDING_BOX_SQL = (
    f"SELECT id, {_duck_num('longitude')} AS longitude, {_duck_num('latitude')} AS latitude FROM metrics "
    f"WHERE bucket = 'location' AND {_duck_num('longitude')} > 6 AND {_duck_num('longitude')} < 10 "
    f"AND {_duck_num('latitude')} > 45 AND {_duck_num('latitude')} < 50")
GPS_BOUNDING_BOX_FLOAT32_SQL = (
    f"SELECT id, longitude, latitude FROM (SELECT id, bucket, CAST({_duck_num('longitude')} AS FLOAT) AS longitude, "
    f"CAST({_duck_num('latitude')} AS FLOAT) AS latitude FROM metrics) "
    "WHERE bucket = 'location' AND longitude > CAST(6 AS FLOAT) AND longitude < CAST(10 AS FLOAT) "
    "AND latitude > CAST(45 AS FLOAT) AND latitude < CAST(50 AS FLOAT)")
CO2_HIGH_COUNT_SQL = f"SELECT count(*) AS count FROM metrics WHERE {_duck_num('co2')} > 1990"
CO2_HIGH_COUNT_ROUNDED_SQL = (f"SELECT count(*) AS count FROM metrics WHERE {_duck_num('co2')} <> 0 "
                              f"AND round({_duck_num('co2')}) > 1990")
CO2_HIGH_COUNT_TYPED_SQL = "SELECT count(*) AS count FROM co2_readings WHERE co2 > 1990"
CO2_MONTHLY_AVG_SQL = (f"SELECT {_MONTH} AS month, avg({_duck_num('co2')}) AS avg FROM metrics "
                       f"WHERE bucket = 'co2' GROUP BY 1")
CO2_MONTHLY_AVG_ROUNDED_SQL = (f"SELECT {_MONTH} AS month, avg(round_even({_duck_num('co2')}, 0)) AS avg "
                               f"FROM metrics WHERE bucket = 'co2' GROUP BY 1")
HUMIDITY_MONTHLY_AVG_SQL = (f"SELECT {_MONTH} AS month, avg({_duck_num('humidity')}) AS avg FROM metrics "
                            f"WHERE {_duck_num('humidity')} <> 0 GROUP BY 1")
HUMIDITY_MONTHLY_AVG_SAMPLE_SQL = (f"SELECT {_MONTH} AS month, min(timestamp) AS timestamp, "
                                   f"avg({_duck_num('humidity')}) AS avg FROM metrics "
                                   f"WHERE {_duck_num('humidity')} <> 0 GROUP BY 1")
HUMIDITY_MONTHLY_AVG_TYPED_SQL = (f"SELECT {_MONTH} AS month, avg(humidity) AS avg "
                                  "FROM humidity_readings GROUP BY 1")
ERRORS_BY_ENDPOINT_SQL = (
    "SELECT json_extract_string(data, '$.endpoint') AS endpoint, count(*) AS count FROM metrics "
    "WHERE bucket = 'logs' AND json_extract_string(data, '$.level') = 'error' "
    "AND timestamp > TIMESTAMP '2023-10-03 00:00:00' GROUP BY 1 ORDER BY count")
ERRORS_BY_ENDPOINT_INCLUSIVE_SQL = ERRORS_BY_ENDPOINT_SQL.replace("timestamp > ", "timestamp >= ")
LATEST_ROWS_SQL = "SELECT id, timestamp, bucket, data FROM metrics ORDER BY id DESC LIMIT 10"
CHRONOLOGICAL_ORDER_SQL = (
    "SELECT row_number() OVER (ORDER BY timestamp, CASE bucket WHEN 'location' THEN 1 WHEN 'co2' THEN 2 "
    "WHEN 'logs' THEN 3 ELSE 4 END, id) AS position, id, timestamp, bucket FROM metrics")
METRICS_FROM_EVENTS_SQL = (
    "WITH e AS (SELECT event_id, user_id, event_type, CAST(round(value * 100) AS BIGINT) AS c, "
    "(event_id * 2654435761) % 4294967296 AS h, "
    "TIMESTAMP '2023-01-01 00:00:00' + (ts - TIMESTAMP '2024-01-01 00:00:00') * 14 AS t FROM events) "
    "SELECT event_id + 1 AS id, t AS timestamp, "
    "CASE event_type WHEN 'view' THEN 'co2' WHEN 'click' THEN 'location' WHEN 'error' THEN 'logs' "
    "WHEN 'signup' THEN 'humidity' ELSE 'brightness' END AS bucket, "
    "CASE event_type WHEN 'view' THEN '{\"co2\":' || (h % 5000)::VARCHAR || '.' || (c % 10)::VARCHAR || '}' "
    "WHEN 'click' THEN '{\"latitude\":' || (40 + h % 15)::VARCHAR || '.' || (c % 10)::VARCHAR "
    "|| ',\"longitude\":' || (user_id % 15)::VARCHAR || '.' || (event_id % 10)::VARCHAR || '}' "
    "WHEN 'error' THEN '{\"endpoint\":\"/api/' || (user_id % 12)::VARCHAR || '\",\"level\":\"' "
    "|| CASE WHEN c % 4 = 0 THEN 'error' ELSE 'success' END || '\",\"message\":\"m' || c::VARCHAR "
    "|| '\",\"span_id\":' || h::VARCHAR || ',\"user\":\"u' || user_id::VARCHAR || '\"}' "
    "WHEN 'signup' THEN '{\"humidity\":' || CASE WHEN c % 20 = 0 THEN '0' "
    "ELSE (h % 100)::VARCHAR || '.' || (c % 10)::VARCHAR END || '}' "
    "ELSE '{\"lux\":' || c::VARCHAR || '}' END AS data FROM e")
ENTRY_CO2_MONTHLY_AVG_SQL = (
    f"SELECT {_MONTH} AS month, avg(TRY_CAST(json_extract_string(data, '$.co2') AS DOUBLE)) AS avg "
    f"FROM ({METRICS_FROM_EVENTS_SQL}) WHERE bucket = 'co2' GROUP BY 1")
