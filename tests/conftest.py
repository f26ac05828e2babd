"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from gaugeline.session import build_session

TABLES = ("metrics", "events", "co2_readings", "humidity_readings", "brightness_readings",
          "location_readings", "bucketed_posts", "plain_posts", "array_posts", "typed_posts")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    if scale == "odd":
        return os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(root, "odd")) else os.path.join(root, "odd")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    # The shared folder comes from the session (spark.checkpoint.dir); a local
    # session without one gets a temporary folder from gaugeline.session.
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return value


def _same_but_for_rounding(a: tuple, b: tuple, step: float = 1.01e-6) -> bool:
    """Whether rounded rows are equal up to one step of the last digit."""
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= step) for x, y in zip(a, b))


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duckdb(sql: str, folder: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = Counter()
    for row in res.fetchall():
        rec = dict(zip(names, row))
        out[tuple(_norm(rec[c]) for c in columns)] += 1
    return out


def assert_same_rows(df, sql: str, folder: str):
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duckdb(sql, folder, columns)
    missing = want - got
    extra = got - want
    # Sums depend on the order of rows, so a mean on the edge of rounding can fall to either side.
    for row in list(missing.elements()):
        if twin := next((r for r in extra.elements() if _same_but_for_rounding(row, r)), None):
            missing -= Counter([row])
            extra -= Counter([twin])
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
