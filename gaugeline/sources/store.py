"""Append-only Parquet tables with a persistent id counter.

A store table is a folder of Parquet files written by Spark. Rows are only ever
appended; nothing is rewritten in place.

* **Ids.** Every table (or group of tables sharing one counter) hands out ids
  above the highest id it ever issued. Each append observes the highest id it
  writes (a Spark ``Observation`` collected during the write itself, no extra
  pass) and records it in a small side folder ``_id_marks``; the counter is
  the largest recorded mark, so looking it up never scans the table. An append
  first records that it begins; if it stops before its mark, the table's ids
  are scanned from then on, so rows it may have left are never overlooked. The
  marks also carry row counts, so a purge reports the rows it hides without
  a scan. A table written by other tools (no marks) falls back to a scan of
  its id column.
* **Purge.** Emptying a table records a purge mark, the highest id issued so
  far, in a small side folder ``_purged`` inside the table folder. Readers of
  the table only see rows above the latest mark, so the table reads as empty
  while its schema and id counter stay. No file is deleted: the space of purged
  rows is reclaimed by rewriting the table to a new location with one of the
  layout jobs, which read through the mark.
* **Not-null columns.** Parquet does not enforce ``NOT NULL``; appends check
  the required columns inside the write itself and fail the job on a NULL.
* **Streams.** Each micro-batch of a stream is added by one record and so appears
  as a whole (``sources.batches``).
* **Archive.** Moving old rows away records up to which time and id they have
  moved; readers of the table no longer see those rows (``sources.archive``).
* **Bucket names.** Spark stores an empty partition value as its default
  partition, which reads back as NULL. Since stored bucket names are never
  NULL, the reader maps that back to the empty name. Names that can't be folder
  names, such as very long ones, go to a folder named by their hash, and the
  exact name is stored beside the rows.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from gaugeline import schemas
from gaugeline.sources import batches
from gaugeline.sources.files import filesystem, has_data, path_exists, write_record

PURGE_FOLDER = "_purged"
ID_MARK_FOLDER = "_id_marks"
MOVED_FOLDER = "_moved"
MOVED_SCHEMA = "part string, cutoff string, through long"
ID_MARK_SCHEMA = StructType([StructField("append", StringType(), True), StructField("max_id", LongType(), True),
                             StructField("rows", LongType(), True)])
PURGE_SCHEMA = StructType([StructField("purged_through", LongType(), True),
                           StructField("purged_at", TimestampNTZType(), True)])


def create_table(spark: SparkSession, path: str) -> None:
    """Create an empty table folder if it does not exist yet.

    Store tables are always read with their declared schema, so an empty
    folder is a valid empty table; no Spark job is needed.
    """
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def purge_mark(spark: SparkSession, path: str) -> int | None:
    """Latest purge mark of a table, or None if it was never purged."""
    marks = f"{path}/{PURGE_FOLDER}"
    if not path_exists(spark, marks):
        return None
    row = spark.read.schema(PURGE_SCHEMA).json(marks).agg(F.max("purged_through")).first()
    return row[0]


# The folder of a hashed name starts with this sign. A folder name has 255 bytes at
# most, and escaping makes up to three of one.
HASHED = "#"
LONGEST_PLAIN_NAME = 80
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def in_folders(df: DataFrame) -> DataFrame:
    """Documents with ``bucket`` as a folder name, and ``bucket_name`` where that differs from the exact name."""
    name = F.col("bucket")
    odd = ((F.octet_length(name) > LONGEST_PLAIN_NAME) | name.startswith(HASHED) | name.contains("\0")
           | (name == DEFAULT_PARTITION))
    return df.withColumns({"bucket_name": F.when(odd, name),
                           "bucket": F.when(odd, F.concat(F.lit(HASHED), F.hex(F.xxhash64(name)))).otherwise(name)})


def _exact_buckets(df: DataFrame) -> DataFrame:
    """Documents with their exact bucket names.

    Plain and hashed names are read apart, so that a filter on the bucket still selects folders.
    """
    hashed = F.col("bucket").startswith(HASHED)
    plain = df.withColumn("bucket", F.coalesce(F.col("bucket"), F.lit(""))).where(~hashed)
    return plain.unionByName(df.where(hashed).withColumn("bucket", F.col("bucket_name"))).drop("bucket_name")


def _moved_rows(spark: SparkSession, path: str) -> Column | None:
    """Condition for rows that have moved to the archive, or None if none has."""
    if not path_exists(spark, f"{path}/{MOVED_FOLDER}"):
        return None
    moves = spark.read.schema(MOVED_SCHEMA).json(f"{path}/{MOVED_FOLDER}").collect()
    # A move that reached as far in both time and id makes an earlier one redundant.
    last: list = []
    for move in sorted(moves, key=lambda m: (m.cutoff, m.through), reverse=True):
        if not last or move.through > last[-1].through:
            last.append(move)
    return reduce(Column.__or__, [(F.col("timestamp") <= F.lit(m.cutoff).cast("timestamp_ntz")) & (F.col("id") <= m.through)
                                  for m in last], F.lit(False))


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a store table: declared schema, without purged and archived rows."""
    named = "bucket" in schema.fieldNames()
    stored = StructType([*schema.fields, StructField("bucket_name", StringType())]) if named else schema
    df = spark.read.schema(stored).parquet(path)
    if folders := batches.folders(spark, path):
        arrived = spark.read.schema(stored).option("basePath", f"{path}/{batches.PART_FOLDER}").parquet(*folders)
        df = df.unionByName(arrived.select(*df.columns))
    if named:
        df = _exact_buckets(df)
    mark = purge_mark(spark, path)
    if mark is not None:
        df = df.where(F.col("id") > F.lit(mark))
    moved = _moved_rows(spark, path) if "timestamp" in schema.fieldNames() else None
    if moved is not None:
        df = df.where(~moved)
    return df.select(*schema.fieldNames())


def marked_top(spark: SparkSession, marks: str) -> tuple[int | None, bool]:
    """Highest id among the marks, and whether every append that began also ended."""
    records = spark.read.schema(ID_MARK_SCHEMA).json(marks)
    by_append = records.groupBy("append").agg(F.max("max_id").alias("top"), F.count("rows").alias("ends"))
    row = by_append.agg(F.max("top").alias("top"), F.min("ends").alias("ends")).first()
    return row.top, bool(row.ends)


def highest_id(spark: SparkSession, paths: list[str]) -> int:
    """Highest id ever issued across ``paths`` (id marks or stored rows, and purge marks); 0 if none."""
    best = 0
    for path in paths:
        if not path_exists(spark, path):
            continue
        marks = f"{path}/{ID_MARK_FOLDER}"
        top, complete = None, False
        if path_exists(spark, marks):
            top, complete = marked_top(spark, marks)
        if not complete:
            stored = spark.read.schema(StructType([StructField("id", LongType(), True)])).parquet(path)
            top = max(top or 0, stored.agg(F.max("id")).first()[0] or 0)
        mark = purge_mark(spark, path)
        best = max(best, top or 0, mark or 0, batches.highest_id(spark, path))
    return best


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job when any of ``columns`` is NULL; checked row by row during the write."""
    checked: list[Column] = []
    for name in df.columns:
        col = F.col(name)
        if name in columns:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"NULL in not-null column {name}"))
                         ).otherwise(col).alias(name)
        checked.append(col)
    return df.select(*checked)


def prepared(df: DataFrame, schema: StructType, not_null: list[str] | None = None, beside: tuple[str, ...] = ()) -> DataFrame:
    """Rows in the table's column order and types, with the not-null columns enforced, and the columns ``beside``."""
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *beside)
    return require_not_null(out, list(not_null if not_null is not None else schema.fieldNames()))


def append(df: DataFrame, path: str, schema: StructType, partition_by: tuple[str, ...] = (),
           not_null: list[str] | None = None) -> None:
    """Append rows with the table's column order, enforcing the not-null columns."""
    spark = df.sparkSession
    out = prepared(df, schema, not_null)
    observed = None
    if "id" in schema.fieldNames():
        # Fresh tables, or tables whose every append recorded its mark, keep marks.
        if path_exists(spark, f"{path}/{ID_MARK_FOLDER}") or not has_data(spark, path):
            token = uuid.uuid4().hex
            write_record(spark, f"{path}/{ID_MARK_FOLDER}", {"append": token})
            observed = Observation(f"append-{token}")
            out = out.observe(observed, F.max("id").alias("max_id"), F.count(F.lit(1)).alias("rows"))
    if "bucket" in partition_by:
        out = in_folders(out)
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if observed is not None:
        stats = observed.get
        write_record(spark, f"{path}/{ID_MARK_FOLDER}", {"append": token, "max_id": stats["max_id"], "rows": stats["rows"]})


def visible_rows(spark: SparkSession, path: str) -> int:
    """Rows above the latest purge mark that haven't moved to the archive.

    Summed from the append marks when the table has them (no scan); otherwise
    counted from the id column.
    """
    if path_exists(spark, f"{path}/{MOVED_FOLDER}") or batches.folders(spark, path):
        return read_stored(spark, path, StructType([StructField("id", LongType()), StructField("timestamp", TimestampNTZType())])).count()
    old = purge_mark(spark, path)
    marks_path = f"{path}/{ID_MARK_FOLDER}"
    if path_exists(spark, marks_path) and marked_top(spark, marks_path)[1]:
        marks = spark.read.schema(ID_MARK_SCHEMA).json(marks_path)
        if old is not None:
            marks = marks.where(F.col("max_id") > F.lit(old))
        return marks.agg(F.sum("rows")).first()[0] or 0
    visible = spark.read.schema(StructType([StructField("id", LongType(), True)])).parquet(path)
    if old is not None:
        visible = visible.where(F.col("id") > F.lit(old))
    return visible.count()


def purge(spark: SparkSession, paths: list[str]) -> list[tuple[str, int]]:
    """Empty the tables at ``paths``, keeping schemas and the shared id counter.

    Returns ``(path, rows_removed)`` per table. All tables get the same mark,
    the highest id any of them issued, so a shared counter continues above it.
    """
    mark = highest_id(spark, paths)
    result = []
    for path in paths:
        removed = visible_rows(spark, path)
        write_record(spark, f"{path}/{PURGE_FOLDER}",
                     {"purged_through": mark, "purged_at": datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None).isoformat()})
        result.append((path, removed))
    return result


class MetricsStore:
    """A folder of tables: bucketed metrics, the typed sensor tables and the quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def metrics_path(self) -> str:
        return self.path("metrics")

    @property
    def typed_paths(self) -> dict[str, str]:
        return {sensor: self.path(table) for sensor, table in schemas.SENSOR_TABLES.items()}

    @property
    def plain_path(self) -> str:
        return self.path("plain")

    @property
    def quarantine_path(self) -> str:
        return self.path("quarantine")

    def create(self) -> "MetricsStore":
        for path in (self.metrics_path, self.plain_path, *self.typed_paths.values(), self.quarantine_path):
            create_table(self.spark, path)
        return self

    def metrics(self) -> DataFrame:
        return read_stored(self.spark, self.metrics_path, schemas.METRICS)

    def typed(self, sensor: str) -> DataFrame:
        return read_stored(self.spark, self.typed_paths[sensor], schemas.TYPED[schemas.SENSOR_TABLES[sensor]])

    def quarantine(self) -> DataFrame:
        return read_stored(self.spark, self.quarantine_path, schemas.QUARANTINE)

    def plain(self) -> DataFrame:
        return read_stored(self.spark, self.plain_path, schemas.PLAIN)

    def next_metrics_id(self) -> int:
        return highest_id(self.spark, [self.metrics_path]) + 1

    def next_typed_id(self) -> int:
        return highest_id(self.spark, list(self.typed_paths.values())) + 1

    def append_metrics(self, df: DataFrame) -> None:
        append(df, self.metrics_path, schemas.METRICS, ("bucket",))

    def append_typed(self, sensor: str, df: DataFrame) -> None:
        append(df, self.typed_paths[sensor], schemas.TYPED[schemas.SENSOR_TABLES[sensor]])

    def purge_metrics(self) -> int:
        """Empty metrics; returns the number of rows removed."""
        return purge(self.spark, [self.metrics_path])[0][1]

    def purge_typed(self) -> dict[str, int]:
        """Empty the four typed tables under their shared counter; rows removed per table."""
        removed = dict(purge(self.spark, list(self.typed_paths.values())))
        return {schemas.SENSOR_TABLES[s]: removed[p] for s, p in self.typed_paths.items()}

    def append_quarantine(self, df: DataFrame) -> None:
        append(df, self.quarantine_path, schemas.QUARANTINE, ("source",),
               not_null=["source", "request_id", "reason"])

