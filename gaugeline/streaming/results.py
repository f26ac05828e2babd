"""Continuously updated results over a stream of stored documents.

Aggregates are Spark streaming aggregations: the running counts and sums live in
the state store under the checkpoint, so a restart neither loses nor
double-counts rows. Every micro-batch adds the results that changed to the result
table, as one part that appears as a whole. ``current`` takes the latest result
of each key. A micro-batch that runs again adds the same results again.

GPS box matches are a stateless filter written with Spark's exactly-once file
sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from gaugeline.functions import month_of_year, with_fields
from gaugeline.operators import filters
from gaugeline.session import configure, start_stateful
from gaugeline.sources.parts import PartTable

CO2_THRESHOLD = 1990.0
_BATCH = "micro_batch"


def co2_high_count(docs: DataFrame) -> DataFrame:
    """Running count of documents with co2 above 1990 (any bucket)."""
    readings = with_fields(docs.select("data"), nums=("co2",))
    return readings.where(F.col("co2") > F.lit(CO2_THRESHOLD)).groupBy().agg(F.count(F.lit(1)).alias("count"))


def co2_monthly_avg(docs: DataFrame) -> DataFrame:
    """Running mean CO2 of the co2 series per month of year."""
    co2 = with_fields(filters.in_bucket(docs, "co2").select("timestamp", "data"), nums=("co2",))
    return co2.groupBy(month_of_year("timestamp").alias("month")).agg(F.avg("co2").alias("avg"))


def errors_by_endpoint(docs: DataFrame, anchor: str = "2024-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Running count of recent error log entries per endpoint."""
    recent = filters.since(filters.in_bucket(docs, "logs"), anchor, days).select("data")
    logs = with_fields(recent, texts=("level", "endpoint")).where(F.col("level") == F.lit("error"))
    return logs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("count"))


def _table(spark: SparkSession, path: str, schema: StructType) -> PartTable:
    return PartTable(spark, path, StructType([*schema.fields, StructField(_BATCH, LongType())]))


def start_result(agg: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Keep ``agg`` (a streaming aggregation) current in the result table at ``path``."""
    configure(agg.sparkSession)
    table = _table(agg.sparkSession, path, agg.schema)
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda changed, number: table.add(changed.withColumn(_BATCH, F.lit(number))))
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    return start_stateful(agg.sparkSession, writer.queryName(name) if name else writer)


def current(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest result of every key; without ``keys`` there is one result."""
    columns = StructType.fromDDL(schema)
    latest = _table(spark, path, columns).rows().groupBy(*keys).agg(
        F.max_by(F.struct(*columns.fieldNames()), _BATCH).alias("result"))
    return latest.where("result is not null").select("result.*")


def start_gps_box(docs: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Append GPS points inside the open box to the Parquet folder at ``path``, exactly once."""
    configure(docs.sparkSession)
    located = with_fields(filters.in_bucket(docs, "location").select("id", "data"),
                          nums=("longitude", "latitude"))
    matches = filters.within_box(located, "longitude", "latitude").select("id", "longitude", "latitude")
    writer = (matches.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
