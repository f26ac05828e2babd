"""Timestamp parsing and formatting.

Stored times are UTC wall-clock values in ``TIMESTAMP_NTZ`` columns. Upload
bodies send text in several shapes; only the shape below is a valid time:

    YYYY-MM-DD, 'T' or a space, hh:mm:ss, an optional '.' with 1 to 9 digits,
    then 'Z', '+hh:mm' / '-hh:mm', ' UTC' or nothing (meaning UTC).

The value must be a real calendar time; offsets are applied to get UTC and the
fraction is truncated to microseconds. ``try_cast`` alone is not enough because
it also accepts ``'2023'`` or ``'10:00:00'``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.([0-9]{1,9}))?(Z| UTC|([+-])([0-9]{2}):([0-9]{2}))?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse timestamp text to a UTC ``TIMESTAMP_NTZ``; NULL when invalid.

    Three regex passes per value: a shape test, a rewrite into canonical
    ``yyyy-MM-dd HH:mm:ss.ffffff`` text (fraction padded, then cut to
    microseconds) and the zone suffix. ``try_cast`` then rejects impossible
    calendar values such as February 30.
    """
    shaped = text.rlike(TIMESTAMP_PATTERN)
    canonical = F.substring(F.regexp_replace(text, TIMESTAMP_PATTERN, "$1 $2.$4000000"), 1, 26)
    local = canonical.try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, TIMESTAMP_PATTERN, 5)
    has_offset = zone.startswith("+") | zone.startswith("-")
    hours = F.when(has_offset, F.substring(zone, 2, 2).try_cast("int")).otherwise(F.lit(0))
    minutes = F.when(has_offset, F.substring(zone, 5, 2).try_cast("int")).otherwise(F.lit(0))
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_ok = (hours <= 23) & (minutes <= 59)
    utc = F.timestamp_add("MINUTE", -sign * (hours * 60 + minutes), local)
    return F.when(shaped & offset_ok, utc)


def month_of_year(ts: str | Column = "timestamp") -> Column:
    """Two-digit month '01'..'12' of a timestamp, without the year."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "MM")


def lookback_cutoff(anchor: str | _dt.datetime, days: int) -> Column:
    """``anchor - days`` as a ``TIMESTAMP_NTZ`` literal column."""
    if isinstance(anchor, str):
        anchor = _dt.datetime.fromisoformat(anchor)
    cutoff = anchor - _dt.timedelta(days=days)
    return F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def iso_micros(ts: str | Column = "timestamp") -> Column:
    """ISO-8601 UTC text with six fraction digits, e.g. 2023-05-01T10:00:00.000000Z."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
