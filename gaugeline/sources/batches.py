"""Micro-batches of a stream that appear in all their tables at once.

The tables of a store lie side by side in one folder. A micro-batch writes each
table's rows to a folder of its own inside the table, where readers of the table
don't look, and then one record beside the tables that names them all. Readers
take the folders that have a record. What an interrupted attempt has written is
never read, and the attempt can simply be repeated.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from gaugeline.sources.files import path_exists, write_record

PART_FOLDER = "_arrived"
RECORD_FOLDER = "_batches"


def _split(path: str) -> tuple[str, str]:
    root, _, table = path.rstrip("/").rpartition("/")
    return f"{root}/{RECORD_FOLDER}", table


def records_of(path: str) -> str:
    """Folder of the records for a table and those beside it."""
    return _split(path)[0]


def committed(spark: SparkSession, records: str) -> list[dict]:
    """Records of all micro-batches: ``part, stream, batch, tables, through``."""
    if not path_exists(spark, records):
        return []
    return [json.loads(r.value) for r in spark.read.text(records).where("value != ''").collect()]


def folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of a table's micro-batches."""
    records, table = _split(path)
    return [f"{path}/{PART_FOLDER}/{r['part']}" for r in committed(spark, records) if table in r["tables"]]


def highest_id(spark: SparkSession, path: str) -> int:
    """Highest id that micro-batches have given to rows of a table; 0 if none."""
    records, table = _split(path)
    return max((r["through"] for r in committed(spark, records) if table in r["tables"]), default=0)


def is_committed(spark: SparkSession, path: str, stream: str, batch: int) -> bool:
    """Whether a stream's micro-batch has been added to the tables beside ``path``."""
    return any((r["stream"], r["batch"]) == (stream, batch) for r in committed(spark, _split(path)[0]))


def commit(spark: SparkSession, paths: list[str], part: str, stream: str, batch: int, through: int) -> None:
    """Make a written micro-batch visible in all the tables at ``paths``."""
    tables = [_split(p)[1] for p in paths]
    write_record(spark, _split(paths[0])[0], {"part": part, "stream": stream, "batch": batch, "tables": tables, "through": through})
