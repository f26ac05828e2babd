"""Latest rows before a reading and runs of neighbouring rows, across slices of the time line."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import timeline
from gaugeline.plans import history
from tests.conftest import assert_same_rows, data_dir

START = dt.datetime(2023, 1, 1)


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Small tables keep all their partitions, so that there are borders to cross."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["co2_with_position", "climate_map", "log_bursts", "errors_by_endpoint_window", "co2_high_periods"])
def test_queries_match_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(history, name)(spark, folder), getattr(history, f"{name.upper()}_SQL"), folder)


def test_latest_row_with_ties_and_empty_stretches(spark):
    pick = random.Random(3)
    # Many equal times, a long stretch without positions, and readings before the first one.
    others = [(i, _at(pick.choice([5, 5, 5, *range(40)])), i % 7) for i in range(300)] + [(900, None, 1)]
    rows = [(i, _at(pick.choice([5, 5, -3, 2000 + i, pick.random() * 50]))) for i in range(800)] + [(901, None)]
    left = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz").repartition(7)
    right = spark.createDataFrame(others, "id long, timestamp timestamp_ntz, value int").repartition(3)
    found = timeline.with_latest(left, right)
    assert timeline.in_slices(left, ["timestamp", "id"]).select("slice").distinct().count() > 1

    def latest(at):
        before = [(t, i, v) for i, t, v in others if at and t and t <= at]
        return max(before)[::-1] if before else None

    got = {r.id: r.latest and (r.latest.value, r.latest.id, r.latest.timestamp) for r in found.collect()}
    assert got == {i: latest(t) for i, t in rows}


def test_a_run_across_slices_stays_whole(spark):
    # One busy key whose entries fill every slice, besides quiet ones and a null key.
    rows = [(i, "busy", _at(i * 0.5)) for i in range(3000)] + [(5000 + i, "busy", _at(9000 + i * 1.0)) for i in range(2000)]
    rows += [(8000 + i, None, _at(i * 2)) for i in range(5)] + [(8100, "a", _at(0)), (8101, "zz", _at(0)), (8102, "zz", _at(0))]
    df = spark.createDataFrame(rows, "id long, who string, timestamp timestamp_ntz").repartition(5)
    found = timeline.runs(df, ["who"], lambda before: F.col("timestamp") > before + F.expr("INTERVAL 1 SECOND"),
                          {"ended": (F.max, F.col("timestamp")), "n": (F.sum, F.lit(1))})
    assert {tuple(r) for r in found.collect()} == {
        ("busy", _at(0), _at(1499.5), 3000), ("busy", _at(9000), _at(10999), 2000), ("a", _at(0), _at(0), 1),
        ("zz", _at(0), _at(0), 2), *((None, _at(i * 2), _at(i * 2), 1) for i in range(5))}


def test_empty_series(spark):
    none = spark.createDataFrame([], "id long, timestamp timestamp_ntz")
    one = spark.createDataFrame([(1, START)], none.schema)
    assert timeline.with_latest(none, one).count() == 0
    assert [r.latest for r in timeline.with_latest(one, none).collect()] == [None]
    assert timeline.runs(none, [], lambda before: F.lit(False), {"n": (F.sum, F.lit(1))}).count() == 0
