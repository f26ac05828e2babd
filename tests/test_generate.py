"""The generated year: counts, cadence, ranges and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gaugeline.functions import num
from gaugeline.operators import generate


def test_default_year_counts(spark):
    counts = {r.bucket: r["count"] for r in generate.year(spark).groupBy("bucket").count().collect()}
    assert counts == {"location": 52_416, "co2": 524_160, "logs": 87_340}


def test_cadence_and_ranges(spark):
    loc = generate.locations(spark).orderBy("timestamp").limit(3).collect()
    assert [r.timestamp for r in loc] == [dt.datetime(2023, 1, 1, 0, m) for m in (0, 10, 20)]
    logs = generate.logs(spark).orderBy("timestamp").limit(11).collect()
    assert logs[9].timestamp == dt.datetime(2023, 1, 1, 0, 0, 0, 900_000)
    assert logs[10].timestamp == dt.datetime(2023, 1, 1, 1, 0, 1)
    stats = generate.co2(spark).agg(F.min(num("co2")), F.max(num("co2"))).first()
    assert 0 <= stats[0] and stats[1] <= 5000
    burst = generate.logs(spark).where(F.col("seq") < 10).select(
        F.get_json_object("data", "$.user").alias("u"), F.get_json_object("data", "$.endpoint").alias("e"))
    assert burst.distinct().count() == 1
    errors = generate.logs(spark).where(F.get_json_object("data", "$.level") == "error").count()
    assert 0.04 < errors / 87_340 < 0.06


def test_same_output_for_any_partitioning(spark):
    a = generate.co2(spark, end="2023-01-02 00:00:00").select("timestamp", "data")
    b = generate.co2(spark, end="2023-01-02 00:00:00").repartition(5).select("timestamp", "data")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_order_ids_match_a_sort(spark):
    from gaugeline.operators.ids import number_rows
    from gaugeline.operators.ordering import series_rank

    end = "2023-01-03 00:00:00"
    feed = generate.year(spark, end=end)
    arithmetic = generate.load_order_ids(feed, 500, end=end).select("bucket", "seq", "id")
    sorted_ids = number_rows(feed.withColumn("r", series_rank()), ["timestamp", "r", "seq"], first=500).select(
        "bucket", "seq", F.col("id").alias("sorted_id"))
    joined = arithmetic.join(sorted_ids, ["bucket", "seq"])
    assert joined.count() == feed.count() == 288 + 2880 + 480
    assert joined.where(F.col("id") != F.col("sorted_id")).count() == 0
