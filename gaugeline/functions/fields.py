"""Reading values out of JSON payload text.

Payloads are unchecked client JSON, so every reading goes through one rule:
a reading is a JSON number, or a JSON string that holds a finite decimal
number. Everything else (absent key, null, booleans, objects, arrays, other
text such as "n/a" or "NaN") is a missing reading, i.e. NULL. Plain casts are
avoided on purpose: with ANSI mode a cast raises on dirty text, and
``try_cast`` accepts ``'NaN'`` and padded strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text of a finite decimal number: optional sign, digits with an optional
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def _as_column(data: str | Column) -> Column:
    return F.col(data) if isinstance(data, str) else data


def txt(key: str, data: str | Column = "data") -> Column:
    """Top-level ``key`` of a JSON object as text.

    A JSON string gives its value as is; other values give their compact JSON
    text; null, an absent key or a payload that is not an object give NULL.
    """
    return F.get_json_object(_as_column(data), f"$.{key}")


def num_text(text: Column) -> Column:
    """Text -> double under the reading rule (NULL unless a finite number)."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(_INF)), value)


def num(key: str, data: str | Column = "data") -> Column:
    """Top-level ``key`` of the payload read as a double, or NULL if missing."""
    return num_text(txt(key, data))


def with_fields(df: DataFrame, nums: tuple[str, ...] = (), texts: tuple[str, ...] = (),
                data: str = "data") -> DataFrame:
    """Add payload fields as columns: ``nums`` as readings (doubles), ``texts`` as ``txt``.

    All keys come out of one ``json_tuple`` call, so each payload is parsed
    once per query. Its outputs are generator columns, which Catalyst cannot
    inline into later filters, so a filter on a reading never parses the
    payload a second time.
    """
    keys = list(dict.fromkeys([*nums, *texts]))
    if not keys:
        return df
    raw = [f"__raw_{k}" for k in keys]
    out = df.select("*", F.json_tuple(F.col(data), *keys).alias(*raw))
    cols = {k: num_text(F.col(f"__raw_{k}")) for k in nums}
    cols.update({k: F.col(f"__raw_{k}") for k in texts if k not in nums})
    return out.withColumns(cols).drop(*raw)


def finite_number(value: Column) -> Column:
    """Keep a double only if it is finite."""
    return F.when(F.abs(value) < F.lit(_INF), value)
