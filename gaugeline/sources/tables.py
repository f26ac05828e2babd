"""Reading tables from a folder of Parquet files, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metrics")


def read_typed(spark: SparkSession, folder: str, sensor: str) -> DataFrame:
    return read_table(spark, folder, schemas.SENSOR_TABLES[sensor])
