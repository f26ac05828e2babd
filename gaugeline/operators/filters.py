"""Row filters. Predicates combine with AND, so they are chained ``where`` calls."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import lookback_cutoff, txt


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_bucket(df: DataFrame, name: str, column: str = "bucket") -> DataFrame:
    """Rows of one series. Exact match: case, spaces and Unicode form count.

    On a table partitioned by bucket this becomes a partition filter.
    """
    return df.where(F.col(column) == F.lit(name))


def field_equals(df: DataFrame, key: str, value: str, data: str = "data") -> DataFrame:
    """Rows whose payload key holds exactly the JSON string ``value`` (case-sensitive)."""
    return df.where(txt(key, data) == F.lit(value))


def above(df: DataFrame, value: str | Column, threshold: float) -> DataFrame:
    """Rows with ``value > threshold`` strictly; a missing value never passes."""
    return df.where(_col(value) > F.lit(threshold))


def truthy(df: DataFrame, value: str | Column) -> DataFrame:
    """A bare value used as a predicate: drops missing, NULL and zero readings."""
    v = _col(value)
    return df.where(v.isNotNull() & (v != F.lit(0.0)))


def since(df: DataFrame, anchor: str | _dt.datetime, days: int, inclusive: bool = False,
          ts: str = "timestamp") -> DataFrame:
    """Rows after ``anchor - days`` with no upper bound (later clocks are kept)."""
    cutoff = lookback_cutoff(anchor, days)
    return df.where(F.col(ts) >= cutoff if inclusive else F.col(ts) > cutoff)


def within_box(df: DataFrame, lon: str | Column, lat: str | Column, min_lon: float = 6.0,
               max_lon: float = 10.0, min_lat: float = 45.0, max_lat: float = 50.0,
               float32: bool = False) -> DataFrame:
    """Points strictly inside the box; returns ``(..., longitude, latitude)``.

    The defaults are the fixed GPS search box: longitude 6..10, latitude 45..50.

    With ``float32`` the coordinates are narrowed to 32-bit floats first, and
    both the comparison and the output use the narrowed values (so 6.0000001
    becomes 6 and falls on the edge).
    """
    x, y = _col(lon), _col(lat)
    if float32:
        x, y = x.cast("float"), y.cast("float")
        bounds = [F.lit(b).cast("float") for b in (min_lon, max_lon, min_lat, max_lat)]
    else:
        bounds = [F.lit(float(b)) for b in (min_lon, max_lon, min_lat, max_lat)]
    out = df.withColumns({"longitude": x, "latitude": y})
    return out.where((F.col("longitude") > bounds[0]) & (F.col("longitude") < bounds[1])
                     & (F.col("latitude") > bounds[2]) & (F.col("latitude") < bounds[3]))
