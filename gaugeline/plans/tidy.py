"""Cleaning stored documents: repeated readings, series names that differ only in spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gaugeline import schemas
from gaugeline.plans.layouts import cluster_by_bucket_time
from gaugeline.session import configure, scratch_dir, written
from gaugeline.sources.files import write_record
from gaugeline.sources.store import ID_MARK_FOLDER, MetricsStore, highest_id, read_stored
from gaugeline.sources.tables import read_metrics

REPEATS = "repeats"
_READING = ["timestamp", "bucket", "data"]


def remove_repeated_readings(spark: SparkSession, store: MetricsStore, target: MetricsStore) -> DataFrame:
    """Rewrite the metrics of ``store`` into ``target`` with one row for each reading, the one stored first.

    Rows are repeats if time, bucket and payload text are equal. The table ``repeats``
    beside the target's metrics names each removed id and the id kept in its place,
    and the target goes on above every id that was issued. Returns the rows left with
    ``copies``, the number of rows that a reading had.
    """
    configure(spark)
    issued = highest_id(spark, [store.metrics_path])
    # All columns but the id are the key, so partial counts are all that is shuffled of a reading sent very often.
    single = store.metrics().groupBy(*_READING).agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    cluster_by_bucket_time(single, target.metrics_path)
    kept = read_stored(spark, target.metrics_path, StructType([*schemas.METRICS.fields, StructField("copies", LongType())]))
    repeated = kept.where("copies > 1").withColumnRenamed("id", "kept_id")
    (store.metrics().join(repeated, _READING).where("id <> kept_id")
     .select(F.col("id").alias("removed_id"), "kept_id").write.parquet(target.path(REPEATS)))
    write_record(spark, f"{target.metrics_path}/{ID_MARK_FOLDER}", {"max_id": issued, "rows": kept.count()})
    return kept


@F.pandas_udf(StringType())
def series_of(names: pd.Series) -> pd.Series:
    """What look-alike names have in common: no compatibility forms, no case, no white space around."""
    return names.map(lambda name: unicodedata.normalize("NFKC", name).casefold().strip(), na_action="ignore")


def spellings(documents: DataFrame) -> DataFrame:
    """``stored_as, rows, bucket``: each name in use with the most frequent spelling of its series.

    Of equally frequent spellings the first in code point order counts.
    """
    names = documents.groupBy(F.col("bucket").alias("stored_as")).agg(F.count("*").alias("rows"))
    named = written(names.withColumn("series", series_of("stored_as")), "series-names")
    best = named.groupBy("series").agg(F.min(F.struct(-F.col("rows"), "stored_as")).getField("stored_as").alias("bucket"))
    return named.join(best, "series").select("stored_as", "rows", "bucket")


def unify_names(documents: DataFrame, path: str) -> DataFrame:
    """Write ``documents`` with one spelling for each series to ``path``, and the replaced spellings beside them.

    Returns the new documents, with the former name in ``stored_as``.
    """
    spark = documents.sparkSession
    spellings(documents).where("stored_as <> bucket").write.parquet(f"{path}/spellings")
    replaced = spark.read.parquet(f"{path}/spellings").select("stored_as", F.col("bucket").alias("spelling"))
    renamed = (documents.withColumnRenamed("bucket", "stored_as").join(replaced, "stored_as", "left")
               .select("id", "timestamp", F.coalesce("spelling", "stored_as").alias("bucket"), "data", "stored_as"))
    renamed.write.parquet(f"{path}/documents")
    return spark.read.schema(renamed.schema).parquet(f"{path}/documents")


def unify_series_names(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents with one spelling for each series."""
    configure(spark)
    return unify_names(read_metrics(spark, folder), scratch_dir(spark, "unified"))
