"""The append-only store: ids, purge marks, exact bucket names, not-null enforcement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.plans import maintenance
from gaugeline.session import scratch_dir
from gaugeline.sources.store import MetricsStore

T = dt.datetime(2023, 5, 1)


def _docs(spark, rows):
    """Made-up stored documents for the test."""
    return spark.createDataFrame(rows, schemas.METRICS)


def test_bucket_names_survive_exactly(spark):
    store = MetricsStore(spark, scratch_dir(spark, "test-store")).create()
    names = ["co2", "co2 ", " co2", "CO2", "ｃｏ２", "", "a/b", "x=y", "01", "luftqualität"]
    store.append_metrics(_docs(spark, [(i + 1, T, b, "{}") for i, b in enumerate(names)]))
    got = {r.id: r.bucket for r in store.metrics().collect()}
    assert got == {i + 1: b for i, b in enumerate(names)}
    assert store.metrics().where(F.col("bucket") == "co2").count() == 1


def test_purge_keeps_schema_and_counter(spark):
    store = MetricsStore(spark, scratch_dir(spark, "test-purge")).create()
    store.append_metrics(_docs(spark, [(5, T, "co2", "{}"), (9, T, "logs", "{}")]))
    out = maintenance.purge_metrics(spark, store).first()
    assert (out.rows_removed, out.rows_left) == (2, 0)
    assert store.metrics().columns == ["id", "timestamp", "bucket", "data"]
    assert store.next_metrics_id() == 10
    store.append_metrics(_docs(spark, [(10, T, "co2", "{}")]))
    assert [r.id for r in store.metrics().collect()] == [10]
    again = maintenance.purge_metrics(spark, store).first()
    assert (again.rows_removed, again.rows_left) == (1, 0)
    assert store.next_metrics_id() == 11


def test_purge_typed_shares_counter(spark):
    store = MetricsStore(spark, scratch_dir(spark, "test-purge-typed")).create()
    store.append_typed("co2", spark.createDataFrame([(3, T, 1.0)], schemas.TYPED["co2_readings"]))
    store.append_typed("location", spark.createDataFrame([(8, T, 1.0, 2.0)], schemas.TYPED["location_readings"]))
    out = {r.table_name: (r.rows_removed, r.rows_left) for r in maintenance.purge_typed(spark, store).collect()}
    assert out == {"co2_readings": (1, 0), "humidity_readings": (0, 0), "brightness_readings": (0, 0),
                   "location_readings": (1, 0)}
    assert store.next_typed_id() == 9


def test_not_null_is_enforced(spark):
    store = MetricsStore(spark, scratch_dir(spark, "test-nulls")).create()
    with pytest.raises(Exception, match="NULL in not-null column data"):
        store.append_metrics(_docs(spark, [(1, T, "co2", None)]))


def test_populate_year_after_purge(spark):
    store = MetricsStore(spark, scratch_dir(spark, "test-populate")).create()
    store.append_metrics(_docs(spark, [(700, T, "co2", "{}")]))
    out = maintenance.populate_year(spark, store, end="2023-01-03 00:00:00")
    counts = {r.bucket: r["count"] for r in out.groupBy("bucket").count().collect()}
    assert counts == {"location": 288, "co2": 2880, "logs": 480}
    ids = [r.id for r in out.orderBy("timestamp", "id").collect()]
    assert min(ids) == 701 and len(set(ids)) == len(ids) and ids == sorted(ids)


def test_id_counter_comes_from_recorded_marks(spark):
    from gaugeline.sources.store import ID_MARK_FOLDER, highest_id

    root = scratch_dir(spark, "test-marks")
    store = MetricsStore(spark, root).create()
    store.append_metrics(_docs(spark, [(3, T, "co2", "{}"), (12, T, "logs", "{}")]))
    store.append_metrics(_docs(spark, [(20, T, "co2", "{}")]))
    marks = spark.read.json(f"{store.metrics_path}/{ID_MARK_FOLDER}").collect()
    assert sorted(r.max_id for r in marks if r.rows is not None) == [12, 20]
    assert store.next_metrics_id() == 21
    # A folder written by another tool has no marks: the counter falls back to its ids.
    other = root + "/other"
    _docs(spark, [(7, T, "co2", "{}")]).write.parquet(other)
    assert highest_id(spark, [other]) == 7


def test_compaction_drops_purged_rows_and_keeps_the_counter(spark):
    root = scratch_dir(spark, "test-compact")
    store = MetricsStore(spark, root + "/old").create()
    store.append_metrics(_docs(spark, [(1, T, "co2", "{}"), (2, T, "logs", "{}")]))
    maintenance.purge_metrics(spark, store)
    store.append_metrics(_docs(spark, [(3, T, "co2 ", '{"co2":1}'), (4, T, "", "{}")]))
    target = MetricsStore(spark, root + "/new")
    out = maintenance.compact_metrics(spark, store, target)
    assert sorted((r.id, r.bucket) for r in out.collect()) == [(3, "co2 "), (4, "")]
    assert target.next_metrics_id() == 5
    assert maintenance.purge_metrics(spark, target).first().rows_removed == 2
