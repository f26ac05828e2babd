"""Plain document tables to which columns are added while they are in use.

Adding a column writes a small record and no data. New rows may store the
column's value; for all others the reader derives it from the row, by the same
rule. Both give the same value, so readers needn't know how old a row is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.functions import month_of_year, num_text
from gaugeline.sources.files import path_exists, write_record
from gaugeline.sources.store import read_stored

COLUMN_FOLDER = "_columns"


class PlainTable:
    """A table of ``id, timestamp, data`` and the columns added since."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def columns(self) -> list[str]:
        """Names of the added columns."""
        folder = f"{self.path}/{COLUMN_FOLDER}"
        if not path_exists(self.spark, folder):
            return []
        added = {r.name for r in self.spark.read.schema("name string").json(folder).collect()}
        return [c for c in schemas.DERIVED_COLUMNS if c in added]

    def add_columns(self, names: tuple[str, ...]) -> list[str]:
        """Add columns, skipping those that the table has; gives the new ones."""
        if unknown := set(names) - set(schemas.DERIVED_COLUMNS):
            raise ValueError(f"no rule derives {sorted(unknown)}")
        present = self.columns()
        new = [n for n in dict.fromkeys(names) if n not in present]
        for name in new:
            write_record(self.spark, f"{self.path}/{COLUMN_FOLDER}", {"name": name})
        return new

    def rows(self, names: tuple[str, ...] | None = None) -> DataFrame:
        """All rows that haven't been purged, with the added columns or those in ``names``."""
        names = self.columns() if names is None else names
        fields = [f for f in schemas.PLAIN_DERIVED.fields if f.name in names]
        df = read_stored(self.spark, self.path, StructType([*schemas.PLAIN.fields, *fields]))
        if "month" in names:
            df = df.withColumn("month", F.coalesce("month", month_of_year("timestamp")))
        if readings := [n for n in names if n != "month"]:
            # Payloads are parsed only where a stored value is absent.
            absent = F.when(reduce(Column.__or__, [F.col(n).isNull() for n in readings]), F.col("data"))
            df = df.select("*", F.json_tuple(absent, *readings).alias(*(f"text_{n}" for n in readings)))
            df = df.withColumns({n: F.coalesce(F.col(n), num_text(F.col(f"text_{n}"))) for n in readings})
        return df.select(*schemas.PLAIN.fieldNames(), *(f.name for f in fields))
