"""Tables in use: added columns, archived rows, hourly figures, unusual series names, all readings in one table."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import rollup
from gaugeline.plans import analytics, consolidate, history, ingest, layouts, maintenance
from gaugeline.session import scratch_dir
from gaugeline.sources import parts
from gaugeline.sources.archive import archive, move_old
from gaugeline.sources.plain import PlainTable
from gaugeline.sources.store import MetricsStore, append, purge
from gaugeline.sources.tables import read_table
from tests import brute_ingest as brute
from tests.conftest import assert_same_rows, data_dir

T = dt.datetime(2023, 10, 3)
CUTOFF = "2023-10-03 00:00:00"


def _store(spark, rows):
    """A store with made-up documents."""
    store = MetricsStore(spark, scratch_dir(spark, "test-upkeep")).create()
    store.append_metrics(spark.createDataFrame(rows, schemas.METRICS))
    return store


def _ids(df):
    return sorted(r.id for r in df.collect())


DAYS = [(i, T + dt.timedelta(days=i - 5, microseconds=i == 6), "co2 ", '{"co2":%d}' % i) for i in range(1, 11)]


def test_old_rows_move_once(spark):
    store = _store(spark, DAYS)
    assert move_old(store, CUTOFF) == 5 and move_old(store, CUTOFF) == 0
    assert _ids(store.metrics()) == [6, 7, 8, 9, 10] and _ids(archive(store).rows()) == [1, 2, 3, 4, 5]
    assert {r.bucket for r in archive(store).rows().collect()} == {"co2 "}
    assert store.next_metrics_id() == 11
    # A late reading is live until the next move.
    store.append_metrics(spark.createDataFrame([(11, T - dt.timedelta(days=30), "co2", "{}")], schemas.METRICS))
    assert _ids(store.metrics()) == [6, 7, 8, 9, 10, 11] and move_old(store, CUTOFF) == 1
    assert move_old(store, "2023-10-05 00:00:00") == 2
    assert _ids(store.metrics()) == [8, 9, 10] and len(_ids(archive(store).rows())) == 8
    assert store.purge_metrics() == 3 and store.next_metrics_id() == 12 and len(_ids(archive(store).rows())) == 8


def test_a_move_that_stops_leaves_every_row_live(spark, monkeypatch):
    store = _store(spark, DAYS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(parts, "write_record", stop)
        move_old(store, CUTOFF)
    assert len(_ids(store.metrics())) == 10 and _ids(archive(store).rows()) == []
    assert move_old(store, CUTOFF) == 5 and _ids(store.metrics()) == [6, 7, 8, 9, 10]


def test_columns_added_to_a_table_in_use(spark):
    path = scratch_dir(spark, "test-plain-table") + "/plain"
    purged = [(1, T, '{"co2":1}')]
    old = [(2, T, '{"co2":"2.5","humidity":0}'), (3, T, "[1]"), (4, dt.datetime(2024, 1, 1), '{"humidity":"n/a"}')]
    append(spark.createDataFrame(purged, schemas.PLAIN), path, schemas.PLAIN)
    purge(spark, [path])
    append(spark.createDataFrame(old, schemas.PLAIN), path, schemas.PLAIN)
    table = PlainTable(spark, path)
    assert table.add_columns(("co2",)) == ["co2"] and table.rows().columns == ["id", "timestamp", "data", "co2"]
    posts = spark.createDataFrame([(7, T, "s", '{"data":{"co2":9,"humidity":8}}'), (8, T, "s", "{")], schemas.POSTS)
    out = layouts.upgrade_plain_table(spark, path, posts, path + "-quarantine")
    assert table.add_columns(schemas.DERIVED_COLUMNS) == []
    want = {("metrics", 2, 2.5, 0.0, "10"), ("metrics", 3, None, None, "10"), ("metrics", 4, None, None, "01"),
            ("plain_posts", 7, 9.0, 8.0, "10")}
    assert {(r.source, r.source_id, r.co2, r.humidity, r.month) for r in out.collect()} == want
    back = layouts.backfill_derived(spark, path, path + "-rewritten")
    assert {(r.id, r.co2, r.humidity, r.month) for r in back.collect()} == {(r.id, r.co2, r.humidity, r.month) for r in out.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_figures_match_sql_and_give_monthly_means(spark, scale):
    folder = data_dir(scale)
    figures = history.hourly_rollup(spark, folder)
    assert_same_rows(figures, history.HOURLY_ROLLUP_SQL, folder)
    own = figures.where("bucket = 'co2' and reading = 'co2'").groupBy(F.date_format("hour", "MM").alias("month"))
    means = {r.month: r.avg for r in own.agg((F.sum(F.col("avg") * F.col("readings")) / F.sum("readings")).alias("avg")).collect()}
    want = {r.month: r.avg for r in analytics.co2_monthly_avg(spark, folder).collect() if r.avg is not None}
    assert means == {k: pytest.approx(v) for k, v in want.items()}


def test_refreshed_figures_equal_new_ones(spark):
    folder = data_dir("sf0.001")
    store = _store(spark, [(1, dt.datetime(2023, 5, 1), "co2", '{"co2":5}')])
    maintenance.refresh_rollup(spark, store)
    store.append_metrics(read_table(spark, folder, "metrics").withColumn("id", F.col("id") + 1))
    move_old(store, CUTOFF)
    first = maintenance.refresh_rollup(spark, store)
    ingest.ingest_bucketed(spark, read_table(spark, folder, "bucketed_posts"), store)
    second = maintenance.refresh_rollup(spark, store)
    assert first.count() and second.count() and maintenance.refresh_rollup(spark, store).count() == 0
    everything = store.metrics().unionByName(archive(store).rows())
    key = lambda r: (r.bucket, r.reading, r.hour)
    kept = {key(r): r for r in rollup.merged(maintenance.hourly_table(store).rows()).collect()}
    new = {key(r): r for r in rollup.hourly(everything).collect()}
    assert kept.keys() == new.keys()
    for k, r in new.items():
        assert tuple(kept[k])[3:6] == tuple(r)[3:6] and kept[k].total == pytest.approx(r.total)
    assert all(kept[key(r)].readings == r.readings >= r.added > 0 for r in second.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_readings_in_one_table(spark, scale):
    folder = data_dir(scale)
    want = set()

    def document(source, source_id, position, at, data):
        if isinstance(data, dict):
            want.update((source, source_id, position, k, at, brute.num(data[k])) for k in schemas.READING_COLUMNS
                        if k in data and brute.num(data[k]) is not None)

    for r in read_table(spark, folder, "metrics").collect():
        document("metrics", r.id, 0, r.timestamp, json.loads(r.data))
    for sensor, columns in schemas.SENSOR_READINGS.items():
        table = schemas.SENSOR_TABLES[sensor]
        want.update((table, r.id, 0, c, r.timestamp, r[c]) for r in read_table(spark, folder, table).collect() for c in columns)
    checks = {"bucketed_posts": brute.check_bucketed, "plain_posts": brute.check_plain,
              "array_posts": brute.check_array, "typed_posts": brute.check_typed}
    for source, check in checks.items():
        for r in read_table(spark, folder, source).dropDuplicates(["request_id"]).collect():
            reason, value = check(r.body, r.received_at)
            if reason is None and source == "array_posts":
                for i, (at, data) in enumerate(value):
                    document(source, r.request_id, i, at, data)
            elif reason is None and source == "typed_posts":
                want.update((source, r.request_id, 0, k, value[1], v) for k, v in value[2].items())
            elif reason is None:
                document(source, r.request_id, 0, value[0], value[-1])
    rows = [tuple(r) for r in consolidate.consolidate_readings(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
