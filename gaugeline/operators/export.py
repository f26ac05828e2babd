"""JSON records of stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import iso_micros


def record_columns(df: DataFrame, timestamp_format: str = "iso", data_as: str = "text") -> DataFrame:
    """Columns of a JSON record per row: id, timestamp, bucket and data.

    ``timestamp_format``: ``"iso"`` gives ISO text with six fraction digits
    and a ``Z``; ``"epoch_micros"`` gives microseconds since 1970-01-01 UTC.
    ``data_as``: ``"text"`` keeps the stored payload text unchanged (a JSON
    string value); ``"json"`` nests the payload as a JSON value.
    """
    if timestamp_format == "iso":
        ts = iso_micros("timestamp")
    elif timestamp_format == "epoch_micros":
        ts = F.unix_micros(F.col("timestamp").cast("timestamp"))
    else:
        raise ValueError(f"unknown timestamp format {timestamp_format!r}")
    if data_as == "text":
        data = F.col("data")
    elif data_as == "json":
        data = F.try_parse_json(F.col("data"))
    else:
        raise ValueError(f"unknown data form {data_as!r}")
    return df.select(F.col("id"), ts.alias("timestamp"), F.col("bucket"), data.alias("data"))


def to_json_records(df: DataFrame, timestamp_format: str = "iso", data_as: str = "text") -> DataFrame:
    """``(id, json)``: each row of ``record_columns`` as one JSON object text."""
    cols = record_columns(df, timestamp_format, data_as)
    record = F.struct(*[F.col(c) for c in cols.columns])
    return cols.select("id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str, timestamp_format: str = "iso", data_as: str = "text") -> None:
    """Write the records as JSON-lines files (one object per line) into a new folder."""
    (record_columns(df, timestamp_format, data_as).write.option("ignoreNullFields", "false")
     .json(path))
