"""Tables whose parts appear as a whole or not at all.

Every part is written to a folder of its own and then named in one small record.
Readers see the parts that have a record. A job that stops half-way leaves a
folder that nobody reads, and can simply run again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.sources.files import path_exists, write_record


class PartTable:
    """A table in ``path``; ``records`` is the folder of its records, inside it unless given."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, records: str | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.records = records or f"{path}/_parts"

    def facts(self) -> list[dict]:
        """The record of every part: its folder ``part``, its number of ``rows`` and what ``add`` was told."""
        if not path_exists(self.spark, self.records):
            return []
        return [json.loads(r.value) for r in self.spark.read.text(self.records).where("value != ''").collect()]

    def add(self, rows: DataFrame, **facts) -> dict | None:
        """Add a part and what is to be known about it; gives its record. An empty part isn't recorded."""
        part, seen = f"part-{uuid.uuid4().hex}", Observation()
        counted = rows.select(*self.schema.fieldNames()).observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.parquet(f"{self.path}/{part}")
        if not seen.get["rows"]:
            return None
        record = {"part": part, "rows": seen.get["rows"], **facts}
        write_record(self.spark, self.records, record)
        return record

    def rows(self, parts: list[str] | None = None) -> DataFrame:
        """The rows of the given parts, or of all."""
        names = [f["part"] for f in self.facts()] if parts is None else parts
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{p}" for p in names))
