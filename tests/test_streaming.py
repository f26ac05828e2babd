"""Streaming ingest and continuous results on small made-up uploads and documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gaugeline import schemas
from gaugeline.functions import num
from gaugeline.plans import ingest
from gaugeline.session import scratch_dir
from gaugeline.sources.files import write_record
from gaugeline.sources.store import ID_MARK_FOLDER, MetricsStore
from gaugeline.streaming import results

NOW = dt.datetime(2023, 6, 1, 12, 0)
ONCE = {"availableNow": True}

# Made-up upload bodies for the test, including a late reading, a bad one and copies.
WAVE_1 = [
    (1, NOW, "s1", '{"bucket":"co2","data":{"co2":2000}}'),
    (2, NOW, "s1", '{"bucket":"co2","data":{"co2":1500},"timestamp":"2023-01-02T00:00:00Z"}'),
    (3, NOW, "s2", '{"bucket":"logs","data":{"level":"error"}'),
    (4, NOW, "s2", '{"bucket":"humidity","data":{"humidity":0}}'),
]
WAVE_2 = [
    (4, NOW, "s2", '{"bucket":"humidity","data":{"humidity":0}}'),  # forwarder copy of request 4
    (5, NOW, "s1", '{"bucket":"co2","data":{"co2":2000}}'),         # client retry, a new request
    (6, NOW, "s3", '{"bucket":5,"data":1}'),
    (7, NOW, "s3", '{"bucket":"location","data":{"longitude":7,"latitude":46},"timestamp":"2022-12-01 00:00:00"}'),
]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, schemas.POSTS).coalesce(1).write.mode("append").parquet(folder)


def test_rows_of_an_append_without_its_mark_are_counted(spark):
    work = scratch_dir(spark, "test-open-append")
    store = MetricsStore(spark, work + "/store").create()
    store.append_metrics(spark.createDataFrame([(1, NOW, "co2", "{}")], schemas.METRICS))
    # An append that began and wrote, but stopped before its mark.
    write_record(spark, f"{store.metrics_path}/{ID_MARK_FOLDER}", {"append": "stopped"})
    (spark.createDataFrame([(9, NOW, "co2", "{}")], schemas.METRICS)
     .write.mode("append").partitionBy("bucket").parquet(store.metrics_path))
    assert store.next_metrics_id() == 10
    assert store.purge_metrics() == 2 and store.metrics().count() == 0


def _docs():
    base = dt.datetime(2023, 10, 1)
    rows = []
    for i in range(60):
        bucket = ["co2", "logs", "location", "humidity"][i % 4]
        data = {"co2": f'{{"co2":{1900 + i * 5}}}', "logs": '{"endpoint":"/e%d","level":"error"}' % (i % 3),
                "location": '{"longitude":%d.5,"latitude":47}' % (i % 12), "humidity": '{"humidity":5}'}[bucket]
        rows.append((i + 1, base + dt.timedelta(days=i % 9), bucket, data))
    return rows
