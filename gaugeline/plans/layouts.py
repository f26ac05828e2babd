"""Layout jobs: rewrite or convert stored documents so reads skip data.

Each rewrite goes to a new location and leaves the source unchanged. The
returned DataFrame reads the rewritten table back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions import num
from gaugeline.operators import aggregates
from gaugeline.operators.derive import with_derived, with_month
from gaugeline.operators.export import write_json_lines
from gaugeline.operators.routing import merge_series, metrics_to_typed, routed_readings, split_by_sensor
from gaugeline.plans.ingest import ingest_plain
from gaugeline.session import configure, scratch_dir
from gaugeline.sources.plain import PlainTable
from gaugeline.sources.store import in_folders, read_stored
from gaugeline.sources.tables import read_metrics, read_typed


def cluster_by_bucket_time(metrics: DataFrame, path: str) -> None:
    """Write partitioned by bucket, rows ordered by time inside each bucket.

    Range partitioning on ``(bucket, timestamp, id)`` splits a large series
    over many tasks (co2 alone is about half of all rows), so no single task
    writes a whole bucket, even when many rows share one timestamp.
    """
    (in_folders(metrics).repartitionByRange("bucket", "timestamp", "id")
     .sortWithinPartitions("bucket", "timestamp", "id")
     .write.partitionBy("bucket").parquet(path))


def cluster_by_value(metrics: DataFrame, path: str, value: str = "co2") -> None:
    """Write with materialized co2/humidity, range-partitioned and sorted on ``value``.

    Each file then covers a narrow, non-overlapping ``value`` range, so Parquet
    min/max statistics let threshold filters skip most files. The id breaks
    ties, so the many rows without the reading (NULL) spread over many tasks.
    """
    (with_derived(metrics).repartitionByRange(value, "id").sortWithinPartitions(value, "id")
     .write.parquet(path))


def cluster_by_month(metrics: DataFrame, path: str) -> None:
    """Write partitioned by two-digit month of year; month filters read one folder."""
    (with_month(metrics).repartitionByRange("month", "timestamp", "id")
     .sortWithinPartitions("timestamp", "id")
     .write.partitionBy("month").parquet(path))


def layout_bucket_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite metrics by series then time; read the rewritten table back."""
    configure(spark)
    path = scratch_dir(spark, "layout-bucket-time")
    cluster_by_bucket_time(read_metrics(spark, folder), path)
    return read_stored(spark, path, schemas.METRICS).select("id", "timestamp", "bucket", "data")


def layout_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite metrics with co2 and humidity columns, ordered by co2; read it back."""
    configure(spark)
    path = scratch_dir(spark, "layout-by-value")
    cluster_by_value(read_metrics(spark, folder), path)
    return spark.read.schema(
        "id bigint, timestamp timestamp_ntz, bucket string, data string, co2 double, humidity double"
    ).parquet(path)


def layout_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite metrics partitioned by month of year; read it back with month as text."""
    configure(spark)
    path = scratch_dir(spark, "layout-by-month")
    cluster_by_month(read_metrics(spark, folder), path)
    return spark.read.schema(
        "id bigint, timestamp timestamp_ntz, bucket string, data string, month string").parquet(path)


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored document as a JSON-lines record; read the files back."""
    configure(spark)
    path = scratch_dir(spark, "export-json")
    write_json_lines(read_metrics(spark, folder), path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"),
                        F.col("value").alias("json"))


def route_metrics_to_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Convert bucketed documents into four new typed tables; return the routed rows."""
    configure(spark)
    root = scratch_dir(spark, "route-typed")
    routed = metrics_to_typed(read_metrics(spark, folder), first_id=1)
    for sensor, df in split_by_sensor(routed).items():
        df.write.parquet(f"{root}/{schemas.SENSOR_TABLES[sensor]}")
    return routed


def merge_series_query(spark: SparkSession, folder: str) -> DataFrame:
    """The four typed tables as one bucketed document feed, duplicates kept."""
    configure(spark)
    return merge_series({s: read_typed(spark, folder, s) for s in schemas.SENSOR_READINGS})


def layout_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold count and monthly humidity mean on the json, derived and typed layouts.

    ``(layout, measure, month, value)``; for each measure and month the three
    layouts must give the same value.
    """
    configure(spark)
    docs = read_metrics(spark, folder).where(F.col("bucket").isin("co2", "humidity"))
    json_layout = docs.withColumns({"co2": num("co2"), "humidity": num("humidity")})
    derived_layout = with_derived(docs)
    typed = routed_readings(docs).withColumnRenamed("sensor", "bucket")

    def measures(layout: str, df: DataFrame) -> DataFrame:
        high = aggregates.count_above(df.where(F.col("bucket") == "co2"), "co2", 1990.0).select(
            F.lit(layout).alias("layout"), F.lit("co2_high_count").alias("measure"),
            F.lit(None).cast("string").alias("month"), F.col("count").cast("double").alias("value"))
        hum = df.where((F.col("bucket") == "humidity") & F.col("humidity").isNotNull())
        monthly = aggregates.monthly_avg(hum, "humidity").select(
            F.lit(layout).alias("layout"), F.lit("humidity_monthly_avg").alias("measure"), "month",
            F.col("avg").alias("value"))
        return high.unionByName(monthly)

    parts = [measures("json", json_layout), measures("derived", derived_layout), measures("typed", typed)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def backfill_derived(spark: SparkSession, plain_path: str, target_path: str) -> DataFrame:
    """Rewrite a plain document table with co2, humidity and month columns.

    Rows get the values that ``ingest_plain(..., derived=True)`` writes for new ones, and
    purged rows are left out. The source table is left unchanged.
    """
    configure(spark)
    PlainTable(spark, plain_path).rows(schemas.DERIVED_COLUMNS).write.parquet(target_path)
    return spark.read.schema(schemas.PLAIN_DERIVED).parquet(target_path)


def upgrade_plain_table(spark: SparkSession, path: str, posts: DataFrame, quarantine_path: str,
                        source: str = "metrics", posts_source: str = "plain_posts") -> DataFrame:
    """Add co2, humidity and month to a plain table in use, then ingest ``posts`` into it.

    Returns every row of the table with the columns, and where it came from: ``source``
    and its id there for the rows that the table had, ``posts_source`` and the
    request for new ones. Nothing is rewritten: rows stored before get their values on reading.
    """
    configure(spark)
    table = PlainTable(spark, path)
    table.add_columns(schemas.DERIVED_COLUMNS)
    added = ingest_plain(spark, posts, path, quarantine_path, derived=True, source=posts_source).select("id", "request_id")
    new = F.col("request_id").isNotNull()
    return table.rows().join(added, "id", "left").select(
        F.when(new, posts_source).otherwise(source).alias("source"), F.coalesce("request_id", "id").alias("source_id"),
        *schemas.PLAIN_DERIVED.fieldNames())


# ---- reference SQL ------------------------------------------------------------
# DuckDB statement over the ``metrics`` view stating what the conversion returns.

def _readings_sql() -> str:
    from gaugeline.plans.analytics import _duck_num

    cols = []
    for sensor, names in schemas.SENSOR_READINGS.items():
        for c in names:
            cols.append(f"CASE WHEN bucket = '{sensor}' THEN {_duck_num(c)} END AS {c}")
    return ", ".join(cols)


ROUTE_METRICS_TO_TYPED_SQL = (
    "SELECT source_id, sensor, row_number() OVER (ORDER BY source_id) AS id, timestamp, "
    "co2, humidity, lux, longitude, latitude FROM ("
    f"SELECT id AS source_id, bucket AS sensor, timestamp, {_readings_sql()} FROM metrics "
    "WHERE bucket IN ('co2', 'humidity', 'brightness', 'location')) r "
    "WHERE (sensor = 'co2' AND co2 IS NOT NULL) OR (sensor = 'humidity' AND humidity IS NOT NULL) "
    "OR (sensor = 'brightness' AND lux IS NOT NULL) "
    "OR (sensor = 'location' AND longitude IS NOT NULL AND latitude IS NOT NULL)")
