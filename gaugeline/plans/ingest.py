"""Batch ingest of raw upload bodies into the three layouts.

Every job has the same shape:

    raw posts -> one row per request_id -> checks (first failing reason)
      -> accepted: ordered ids, append to the layout's tables
      -> rejected: append to the quarantine table with the reason

Copies of a request are collapsed with a map-side partial aggregation before
any shuffle, so a hot request cannot overload one task. Accepted rows are
numbered with ``number_rows`` (no single-task window) and checkpointed there,
so the ids survive a lost executor and every output reads the same ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import envelopes
from gaugeline.operators.derive import with_derived, with_month
from gaugeline.operators.ids import number_rows
from gaugeline.session import configure, ensure_checkpoint_dir, scratch_dir
from gaugeline.sources.store import MetricsStore, append, create_table, highest_id
from gaugeline.sources.tables import read_table

TYPED_OUTPUT = ("request_id", "type", "id", "timestamp", *schemas.READING_COLUMNS)


def _checked(posts: DataFrame, check) -> DataFrame:
    """Collapse copies and run the checks; kept for the two outputs (accepted, rejected)."""
    return check(envelopes.unique_requests(posts)).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def ingest_bucketed(spark: SparkSession, posts: DataFrame, store: MetricsStore,
                    source: str = "bucketed_posts") -> DataFrame:
    """Append accepted ``{timestamp?, bucket, data}`` bodies to ``store``'s metrics.

    Returns ``(request_id, id, timestamp, bucket, data)`` of the stored rows;
    ids continue above every id the metrics table ever issued.
    """
    configure(spark)
    checked = _checked(posts, envelopes.check_bucketed)
    accepted = checked.where(F.col("reason").isNull()).select("request_id", "timestamp", "bucket", "data")
    stored = number_rows(accepted, ["request_id"], first=store.next_metrics_id())
    store.append_metrics(stored)
    store.append_quarantine(envelopes.rejected(checked, source))
    checked.unpersist()
    return stored.select("request_id", "id", "timestamp", "bucket", "data")


def ingest_plain(spark: SparkSession, posts: DataFrame, table_path: str, quarantine_path: str,
                 derived: bool = False, source: str = "plain_posts") -> DataFrame:
    """Store accepted ``{timestamp?, data}`` bodies as a plain document table.

    With ``derived`` the table also carries ``co2``, ``humidity`` and
    ``month`` computed from each row. Ids run from the table's next id upward
    in ``request_id`` order. Returns the stored rows with their ``request_id``.
    """
    configure(spark)
    create_table(spark, table_path)
    create_table(spark, quarantine_path)
    checked = _checked(posts, envelopes.check_plain)
    accepted = checked.where(F.col("reason").isNull()).select("request_id", "timestamp", "data")
    stored = number_rows(accepted, ["request_id"], first=highest_id(spark, [table_path]) + 1)
    if derived:
        stored = with_month(with_derived(stored))
    schema = schemas.PLAIN_DERIVED if derived else schemas.PLAIN
    append(stored, table_path, schema, not_null=["id", "timestamp", "data"])
    append(envelopes.rejected(checked, source), quarantine_path, schemas.QUARANTINE, ("source",),
           not_null=["source", "request_id", "reason"])
    checked.unpersist()
    return stored.select("request_id", *schema.fieldNames())


def ingest_array(spark: SparkSession, posts: DataFrame, table_path: str, quarantine_path: str,
                 source: str = "array_posts") -> DataFrame:
    """Explode accepted JSON-array bodies into one plain document per element.

    An array is accepted or rejected as a whole. Ids follow
    ``(request_id, position)``. Returns ``(request_id, position, id, timestamp, data)``.
    """
    configure(spark)
    create_table(spark, table_path)
    create_table(spark, quarantine_path)
    checked = _checked(posts, envelopes.check_array)
    elements = envelopes.explode_array(checked)
    stored = number_rows(elements, ["request_id", "position"], first=highest_id(spark, [table_path]) + 1)
    append(stored, table_path, schemas.PLAIN, not_null=["id", "timestamp", "data"])
    append(envelopes.rejected(checked, source), quarantine_path, schemas.QUARANTINE, ("source",),
           not_null=["source", "request_id", "reason"])
    checked.unpersist()
    return stored.select("request_id", "position", "id", "timestamp", "data")


def ingest_typed(spark: SparkSession, posts: DataFrame, store: MetricsStore,
                 source: str = "typed_posts") -> DataFrame:
    """Route accepted ``{type, timestamp?, data}`` bodies to the four typed tables.

    One id counter is shared by the four tables. Returns ``(request_id, type,
    id, timestamp, co2, humidity, lux, longitude, latitude)``.
    """
    configure(spark)
    checked = _checked(posts, envelopes.check_typed)
    accepted = checked.where(F.col("reason").isNull()).select(
        "request_id", "type", "timestamp", *schemas.READING_COLUMNS)
    stored = number_rows(accepted, ["request_id"], first=store.next_typed_id())
    for sensor, cols in schemas.SENSOR_READINGS.items():
        store.append_typed(sensor, stored.where(F.col("type") == F.lit(sensor)).select("id", "timestamp", *cols))
    store.append_quarantine(envelopes.rejected(checked, source))
    checked.unpersist()
    return stored.select(*TYPED_OUTPUT)


CHECKS = {
    "bucketed_posts": envelopes.check_bucketed,
    "plain_posts": envelopes.check_plain,
    "array_posts": envelopes.check_array,
    "typed_posts": envelopes.check_typed,
}


def _verdicts(spark: SparkSession, folder: str, keep: str) -> tuple[DataFrame, list[DataFrame]]:
    """Rejected ``(source, request_id, reason)`` and the frames holding the narrow verdicts.

    The checks run once per raw row and only the narrow verdict is kept, so
    the filter on ``reason`` does not re-run the JSON parse. ``keep`` is
    ``"checkpoint"`` (written to the shared folder, nothing left cached) or
    ``"cache"`` (the caller unpersists the returned frames when done).
    """
    configure(spark)
    ensure_checkpoint_dir(spark)
    parts, held = [], []
    for source, check in CHECKS.items():
        verdicts = check(read_table(spark, folder, source)).select(
            F.lit(source).alias("source"), "request_id", "reason")
        if keep == "checkpoint":
            verdicts = verdicts.checkpoint(eager=True)
        else:
            verdicts = verdicts.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            held.append(verdicts)
        # Copies of a request share their verdict; distinct keeps one.
        parts.append(verdicts.where(F.col("reason").isNotNull()).distinct())
    return reduce(lambda a, b: a.unionByName(b), parts), held


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, request_id, reason)`` of every rejected request of the four upload tables."""
    return _verdicts(spark, folder, keep="checkpoint")[0]


# ---- jobs over a folder of tables -------------------------------------------------

def _write_and_release(rows: DataFrame, path: str, held: list[DataFrame], partition_by: str | None = None) -> None:
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(path)
    for frame in held:
        frame.unpersist()


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected request with its original body to a quarantine table
    partitioned by source; read it back as ``(source, request_id, reason, body)``."""
    verdicts, held = _verdicts(spark, folder, keep="cache")
    bodies = reduce(lambda a, b: a.unionByName(b), [
        read_table(spark, folder, source).select(F.lit(source).alias("source"), "request_id", "body")
        for source in CHECKS])
    # Copies are whole-row equal: collapse them (map-side) before the join, so
    # the join is one-to-one and a much-repeated request cannot skew it.
    rows = verdicts.join(bodies.distinct(), ["source", "request_id"])
    path = scratch_dir(spark, "quarantine") + "/quarantine"
    _write_and_release(rows, path, held, partition_by="source")
    return (spark.read.schema("request_id bigint, reason string, body string, source string").parquet(path)
            .select("source", "request_id", "reason", "body"))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests per source table and reason (written as a small table, read back)."""
    verdicts, held = _verdicts(spark, folder, keep="cache")
    summary = verdicts.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("requests"))
    path = scratch_dir(spark, "rejection-summary")
    _write_and_release(summary, path, held)
    return spark.read.schema("source string, reason string, requests bigint").parquet(path)


def ingest_plain_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``plain_posts`` into a new plain document table."""
    root = scratch_dir(spark, "ingest-plain")
    return ingest_plain(spark, read_table(spark, folder, "plain_posts"), root + "/metrics",
                        root + "/quarantine")


def ingest_plain_derived_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``plain_posts`` into a new plain table with derived co2, humidity and month."""
    root = scratch_dir(spark, "ingest-plain-derived")
    return ingest_plain(spark, read_table(spark, folder, "plain_posts"), root + "/metrics",
                        root + "/quarantine", derived=True)


def ingest_array_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``array_posts`` into a new plain document table, one row per element."""
    root = scratch_dir(spark, "ingest-array")
    return ingest_array(spark, read_table(spark, folder, "array_posts"), root + "/metrics",
                        root + "/quarantine")
