"""Physical plans: filters reach the Parquet reader, scans read only needed columns."""

from __future__ import annotations

from gaugeline.plans import analytics
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filter_is_pushed_to_the_scan(spark):
    plan = _plan(analytics.co2_monthly_avg(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(bucket), EqualTo(bucket,co2)]" in plan
    assert "ReadSchema: struct<timestamp:timestamp_ntz,bucket:string,data:string>" in plan


def test_lookback_and_series_are_pushed(spark):
    plan = _plan(analytics.errors_by_endpoint(spark, data_dir("sf0.01")))
    assert "EqualTo(bucket,logs)" in plan and "GreaterThan(timestamp,2023-10-03T" in plan


def test_box_search_reads_three_columns(spark):
    plan = _plan(analytics.gps_bounding_box(spark, data_dir("sf0.01")))
    assert "EqualTo(bucket,location)" in plan
    assert "ReadSchema: struct<id:bigint,bucket:string,data:string>" in plan


def test_latest_rows_is_a_top_k(spark):
    assert "TakeOrderedAndProject(limit=10" in _plan(analytics.latest_rows(spark, data_dir("sf0.01")))


def test_monthly_means_aggregate_partially_before_the_shuffle(spark):
    plan = _plan(analytics.humidity_monthly_avg_typed(spark, data_dir("sf0.01")))
    assert "partial_avg(humidity" in plan
    assert "ReadSchema: struct<timestamp:timestamp_ntz,humidity:double>" in plan
