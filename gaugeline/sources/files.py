"""Small files and folders on any file system that the cluster supports, without Spark jobs."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme the cluster supports)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds anything besides side folders (names starting with '_' or '.')."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def file_count(spark: SparkSession, folders: list[str]) -> int:
    """How many files lie in all the folders together; a missing folder has none."""
    found = 0
    for folder in folders:
        fs, hpath = filesystem(spark, folder)
        found += fs.getContentSummary(hpath).getFileCount() if fs.exists(hpath) else 0
    return found


def write_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Add one small JSON-lines file holding ``record`` to ``folder`` (no Spark job).

    Used for side records such as id and purge marks; each write is a new
    uniquely named file, so concurrent or repeated writes never overwrite.
    """
    fs, hpath = filesystem(spark, f"{folder}/part-{uuid.uuid4().hex}.json")
    out = fs.create(hpath, False)
    out.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
    out.close()
