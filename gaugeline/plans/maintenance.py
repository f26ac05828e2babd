"""Store maintenance: purging tables and loading a generated year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import generate, rollup
from gaugeline.session import configure
from gaugeline.plans.analytics import LOOKBACK_ANCHOR, LOOKBACK_DAYS
from gaugeline.plans.layouts import cluster_by_bucket_time
from gaugeline.sources.archive import archive, move_old
from gaugeline.sources.files import write_record
from gaugeline.sources.parts import PartTable
from gaugeline.sources.store import ID_MARK_FOLDER, MetricsStore, highest_id


def purge_metrics(spark: SparkSession, store: MetricsStore) -> DataFrame:
    """Empty the store's metrics; one row ``(rows_removed, rows_left)``."""
    configure(spark)
    removed = store.purge_metrics()
    left = store.metrics().count()
    return spark.createDataFrame([(removed, left)], "rows_removed bigint, rows_left bigint")


def purge_typed(spark: SparkSession, store: MetricsStore) -> DataFrame:
    """Empty the four typed tables; one row per table ``(table_name, rows_removed, rows_left)``."""
    configure(spark)
    removed = store.purge_typed()
    rows = [(table, removed[table], store.typed(sensor).count())
            for sensor, table in schemas.SENSOR_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")


def populate_year(spark: SparkSession, store: MetricsStore, start: str = generate.DEFAULT_START,
                  end: str = generate.DEFAULT_END, seed: int = generate.DEFAULT_SEED) -> DataFrame:
    """Purge metrics, then append a generated year of location, CO2 and log documents.

    Rows are numbered in time order, ties by series (location, co2, logs), so
    ids follow the order a loader would send them in; they continue above the
    purged table's id mark. The fixed cadence makes each row's position
    arithmetic on its time, so numbering needs no sort or shuffle. Returns the
    store's metrics afterwards.
    """
    configure(spark)
    store.purge_metrics()
    first = store.next_metrics_id()
    feed = generate.load_order_ids(generate.year(spark, start, end, seed), first, start, end)
    store.append_metrics(feed.select("id", "timestamp", "bucket", "data"))
    return store.metrics()



def compact_metrics(spark: SparkSession, store: MetricsStore, target: MetricsStore) -> DataFrame:
    """Rewrite the visible metrics rows of ``store`` into ``target``, ordered by bucket and time.

    Rows hidden by purge marks are left behind, and the many small files of
    frequent appends become a few large, time-ordered files per bucket. The id
    counter carries over: ``target`` continues above every id ``store`` issued.
    Returns the target's metrics.
    """
    configure(spark)
    issued = highest_id(spark, [store.metrics_path])
    rows = store.metrics()
    count = rows.count()
    cluster_by_bucket_time(rows, target.metrics_path)
    write_record(spark, f"{target.metrics_path}/{ID_MARK_FOLDER}", {"max_id": issued, "rows": count})
    return target.metrics()


def archive_old_metrics(spark: SparkSession, store: MetricsStore, anchor: str = LOOKBACK_ANCHOR, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Move documents from before the lookback into the archive.

    Returns all documents of both tables with ``place``, ``metrics`` or ``archive``.
    """
    configure(spark)
    cutoff = dt.datetime.fromisoformat(anchor) - dt.timedelta(days=days)
    move_old(store, cutoff.isoformat(sep=" "))
    live = store.metrics().withColumn("place", F.lit("metrics"))
    return live.unionByName(archive(store).rows().withColumn("place", F.lit("archive")))


def hourly_table(store: MetricsStore) -> PartTable:
    """The hourly figures beside the store's metrics. They stay when documents are archived or purged."""
    return PartTable(store.spark, store.path("hourly"), schemas.HOURLY)


def refresh_rollup(spark: SparkSession, store: MetricsStore) -> DataFrame:
    """Add the documents that came since the last refresh to the hourly figures.

    Only the new documents are read, late ones included. Returns the hours that gained
    values, with the number ``added`` and the figures over old and new values.
    """
    configure(spark)
    table = hourly_table(store)
    covered = max((f["through"] for f in table.facts()), default=0)
    through = highest_id(spark, [store.metrics_path])
    new = store.metrics().unionByName(archive(store).rows()).where(F.col("id") > covered)
    record = table.add(rollup.hourly(new), through=through)
    gained = table.rows([record["part"]] if record else []).select("bucket", "reading", "hour", F.col("readings").alias("added"))
    columns = ["bucket", "reading", "hour", "added", "readings", "min", "max", "avg"]
    return rollup.with_mean(rollup.merged(table.rows())).join(gained, ["bucket", "reading", "hour"]).select(*columns)
