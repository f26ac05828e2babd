"""Hand-made documents that pin each rule: thresholds, rounding, zeros, box edges, lookback."""

from __future__ import annotations

import datetime as dt

import pytest

from gaugeline import schemas
from gaugeline.functions import num
from gaugeline.operators import filters, ordering

# Hand-made documents for the test: values on thresholds, box edges and the lookback cutoff.
ROWS = [
    (1, "2023-01-15 00:00:00", "co2", '{"co2":1990}'),
    (2, "2023-01-16 00:00:00", "co2", '{"co2":1990.4}'),
    (3, "2024-01-15 00:00:00", "co2", '{"co2":1990.5}'),
    (4, "2023-02-01 00:00:00", "co2", '{"co2":null}'),
    (5, "2023-02-02 00:00:00", "co2", '{"co2":"n/a"}'),
    (6, "2023-02-03 00:00:00", "test", '{"co2":5000}'),
    (7, "2023-03-01 00:00:00", "humidity", '{"humidity":0}'),
    (8, "2023-03-02 00:00:00", "humidity", '{"humidity":50}'),
    (9, "2023-04-01 00:00:00", "location", '{"latitude":47,"longitude":6}'),
    (10, "2023-04-02 00:00:00", "location", '{"latitude":47,"longitude":6.0000001}'),
    (11, "2023-04-03 00:00:00", "location", '{"latitude":47,"longitude":8}'),
    (12, "2023-10-03 00:00:00", "logs", '{"endpoint":"/a","level":"error"}'),
    (13, "2023-10-03 00:00:00.1", "logs", '{"endpoint":"/a","level":"error"}'),
    (14, "2024-06-01 00:00:00", "logs", '{"endpoint":"/b","level":"error"}'),
    (15, "2023-11-01 00:00:00", "logs", '{"endpoint":"/b","level":"ERROR"}'),
    (16, "2023-11-02 00:00:00", "logs", '{"level":"error"}'),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, dt.datetime.fromisoformat(t), b, d) for i, t, b, d in ROWS]
    return spark.createDataFrame(rows, schemas.METRICS)


def test_box_edges(docs):
    loc = filters.in_bucket(docs, "location")
    wide = filters.within_box(loc, num("longitude"), num("latitude"))
    assert sorted(r.id for r in wide.collect()) == [10, 11]
    narrow = filters.within_box(loc, num("longitude"), num("latitude"), float32=True)
    assert sorted(r.id for r in narrow.collect()) == [11]


def test_latest_rows_by_id(docs):
    assert [r.id for r in ordering.latest(docs, 10).collect()] == list(range(16, 6, -1))


def test_chronological_ties(spark):
    t = dt.datetime(2023, 1, 1)
    rows = [(1, t, "logs", "{}"), (2, t, "co2", "{}"), (3, t, "location", "{}"), (4, t, "other", "{}"),
            (5, t - dt.timedelta(seconds=1), "logs", "{}"), (6, t, "co2", "{}")]
    df = spark.createDataFrame(rows, schemas.METRICS)
    out = ordering.chronological(df).orderBy("position").collect()
    assert [r.id for r in out] == [5, 3, 2, 6, 1, 4]
    assert [r.position for r in out] == [1, 2, 3, 4, 5, 6]
