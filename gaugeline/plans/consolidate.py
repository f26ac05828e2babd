"""The readings of every layout and every waiting upload in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import envelopes
from gaugeline.operators.readings import present, with_readings
from gaugeline.session import configure, scratch_dir, written
from gaugeline.sources.store import append
from gaugeline.sources.tables import read_metrics, read_table, read_typed

_KEYS = schemas.READING_COLUMNS
_STAGED = ("source", "source_id", "position", "timestamp", "readings", "reason", "body", "received_at")


def _staged(df: DataFrame, source: str, source_id: str, **absent: Column) -> DataFrame:
    """Rows of one source in the common form; ``absent`` gives the columns that it lacks."""
    return df.withColumns({"source": F.lit(source), "source_id": F.col(source_id), **absent}).select(*_STAGED)


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    """All requests of the four upload tables, checked: accepted ones with readings, others with a reason."""
    def checked(source: str, check) -> DataFrame:
        return check(envelopes.unique_requests(read_table(spark, folder, source)))

    first = {"position": F.lit(0)}
    documents = [_staged(with_readings(checked(source, check), _KEYS), source, "request_id", **first)
                 for source, check in (("bucketed_posts", envelopes.check_bucketed), ("plain_posts", envelopes.check_plain))]
    elements = envelopes.open_arrays(checked("array_posts", envelopes.check_array))
    typed = checked("typed_posts", envelopes.check_typed)
    return reduce(DataFrame.unionByName, [
        *documents, _staged(with_readings(elements, _KEYS), "array_posts", "request_id"),
        _staged(typed, "typed_posts", "request_id", readings=present({c: F.col(c) for c in _KEYS}), **first)])


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of metrics and the four typed tables with their readings."""
    nothing = {"position": F.lit(0), "reason": F.lit(None).cast("string"), "body": F.lit(None).cast("string"),
               "received_at": F.lit(None).cast("timestamp_ntz")}
    typed = [_staged(read_typed(spark, folder, sensor), schemas.SENSOR_TABLES[sensor], "id",
                     readings=present({c: F.col(c) for c in columns}), **nothing)
             for sensor, columns in schemas.SENSOR_READINGS.items()]
    return reduce(DataFrame.unionByName, [_staged(with_readings(read_metrics(spark, folder), _KEYS), "metrics", "id", **nothing), *typed])


def consolidate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write all readings to one new table, and rejected requests to a quarantine table.

    Uploads are checked once: the outcome is stored, and both tables are made from it.
    """
    configure(spark)
    root = scratch_dir(spark, "readings")
    uploads = written(_uploads(spark, folder), "checked-uploads")
    accepted = uploads.where(F.col("reason").isNull()).unionByName(_stored(spark, folder))
    readings = accepted.select("source", "source_id", "position", "timestamp", F.inline("readings"))
    readings.select(*schemas.READINGS.fieldNames()).write.partitionBy("source").parquet(f"{root}/readings")
    rejects = uploads.where(F.col("reason").isNotNull()).withColumnRenamed("source_id", "request_id")
    append(rejects, f"{root}/quarantine", schemas.QUARANTINE, ("source",), not_null=["source", "request_id", "reason"])
    return spark.read.schema(schemas.READINGS).parquet(f"{root}/readings").select(*schemas.READINGS.fieldNames())
