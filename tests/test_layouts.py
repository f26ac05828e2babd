"""Layout jobs: rows unchanged, and the plans read less (partition and row-group pruning)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.plans import analytics, layouts
from gaugeline.sources.tables import read_metrics, read_typed
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _same_rows(a, b, cols):
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_bucket_time_layout_prunes_partitions(spark):
    folder = data_dir("sf0.01")
    out = layouts.layout_bucket_time(spark, folder)
    assert _same_rows(out, read_metrics(spark, folder), ["id", "timestamp", "bucket", "data"])
    plan = _plan(out.where(F.col("bucket") == "co2"))
    assert "PartitionFilters: [" in plan and "co2" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_value_layout_pushes_threshold(spark):
    folder = data_dir("sf0.01")
    out = layouts.layout_by_value(spark, folder)
    assert _same_rows(out, analytics.derive_json_columns(spark, folder),
                      ["id", "timestamp", "bucket", "data", "co2", "humidity"])
    plan = _plan(out.where(F.col("co2") > 1990))
    assert "PushedFilters: [IsNotNull(co2), GreaterThan(co2,1990.0)]" in plan


def test_month_layout_reads_text_months(spark):
    folder = data_dir("sf0.01")
    out = layouts.layout_by_month(spark, folder)
    assert {r.month for r in out.select("month").distinct().collect()} <= {f"{m:02d}" for m in range(1, 13)}
    assert _same_rows(out, analytics.derive_month(spark, folder), ["id", "timestamp", "bucket", "data", "month"])
    plan = _plan(out.where(F.col("month") == "01"))
    assert "PartitionFilters: [isnotnull(month" in plan


def test_typed_count_reads_one_column(spark):
    plan = _plan(analytics.co2_high_count_typed(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<co2:double>" in plan


def test_export_json_records(spark):
    folder = data_dir("sf0.01")
    out = {r.id: json.loads(r.json) for r in layouts.export_json(spark, folder).collect()}
    src = read_metrics(spark, folder).collect()
    assert len(out) == len(src)
    for r in src:
        rec = out[r.id]
        assert set(rec) == {"id", "timestamp", "bucket", "data"}
        assert rec["id"] == r.id and rec["bucket"] == r.bucket and rec["data"] == r.data
        assert rec["timestamp"] == r.timestamp.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def test_merge_series_payloads(spark):
    folder = data_dir("sf0.01")
    merged = {r.id: r for r in layouts.merge_series_query(spark, folder).collect()}
    total = 0
    for sensor, cols in schemas.SENSOR_READINGS.items():
        for r in read_typed(spark, folder, sensor).collect():
            total += 1
            m = merged[r.id]
            assert m.bucket == sensor and m.timestamp == r.timestamp
            assert json.loads(m.data) == {c: r[c] for c in cols}
    assert total == len(merged)


def test_layout_agreement(spark):
    rows = layouts.layout_agreement(spark, data_dir("sf0.01")).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.measure, r.month), {})[r.layout] = r.value
    for values in by_key.values():
        assert set(values) == {"json", "derived", "typed"}
        assert max(values.values()) - min(values.values()) < 1e-9


def test_export_shapes(spark):
    import datetime as dt

    from gaugeline.operators.export import to_json_records

    # Made-up document for the test.
    df = spark.createDataFrame([(7, dt.datetime(2023, 3, 1, 10, 0, 0, 123456), "a b", '{"co2":5.5,"x":[1]}')],
                               schemas.METRICS)
    iso = json.loads(to_json_records(df).first().json)
    assert iso == {"id": 7, "timestamp": "2023-03-01T10:00:00.123456Z", "bucket": "a b",
                   "data": '{"co2":5.5,"x":[1]}'}
    nested = json.loads(to_json_records(df, "epoch_micros", "json").first().json)
    assert nested["timestamp"] == 1677664800123456 and nested["data"] == {"co2": 5.5, "x": [1]}
