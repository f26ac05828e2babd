"""Timing the four workloads on each storage layout, to choose a layout.

Workloads: ingest (validate and store the bucketed uploads), threshold count
(co2 above 1990), monthly average (humidity per month of year) and bounding
box (GPS points in the open box). Layouts:

* ``json``    - documents with the payload as JSON text (bucketed metrics);
* ``derived`` - the same documents with co2, humidity, longitude and latitude
                written out as columns, ordered by co2;
* ``typed``   - the four per-sensor tables.

Every workload runs to completion on the executors (Spark's ``noop`` sink), so
the timings cover the full scan and computation, not just planning.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.functions import with_fields
from gaugeline.operators import aggregates, filters
from gaugeline.operators.derive import with_derived
from gaugeline.plans import ingest
from gaugeline.session import configure, scratch_dir
from gaugeline.sources.store import MetricsStore
from gaugeline.sources.tables import read_table

WORKLOADS = ("ingest", "threshold_count", "monthly_avg", "bounding_box")


def _run(df: DataFrame) -> float:
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def layout_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """``(layout, workload, seconds, input_rows, rows_per_second)`` for each layout and workload."""
    configure(spark)
    root = scratch_dir(spark, "layout-benchmark")
    metrics = read_table(spark, folder, "metrics")
    posts = read_table(spark, folder, "bucketed_posts")
    results = []

    # Ingest into each layout.
    n_posts = posts.count()
    t = time.perf_counter()
    json_store = MetricsStore(spark, root + "/json").create()
    ingest.ingest_bucketed(spark, posts, json_store).write.format("noop").mode("overwrite").save()
    results.append(("json", "ingest", time.perf_counter() - t, n_posts))

    derived_path = root + "/derived"
    t = time.perf_counter()
    (with_derived(metrics, ("co2", "humidity", "longitude", "latitude"))
     .repartitionByRange("co2", "id").sortWithinPartitions("co2", "id").write.parquet(derived_path))
    results.append(("derived", "ingest", time.perf_counter() - t, metrics.count()))
    derived = spark.read.schema(
        "id bigint, timestamp timestamp_ntz, bucket string, data string, co2 double, humidity double, "
        "longitude double, latitude double").parquet(derived_path)

    typed_store = MetricsStore(spark, root + "/typed").create()
    t = time.perf_counter()
    for sensor, table in schemas.SENSOR_TABLES.items():
        typed_store.append_typed(sensor, read_table(spark, folder, table))
    n_typed = sum(read_table(spark, folder, t2).count() for t2 in schemas.SENSOR_TABLES.values())
    results.append(("typed", "ingest", time.perf_counter() - t, n_typed))

    json_docs = json_store.metrics().unionByName(metrics)
    queries = {
        "json": {
            "threshold_count": aggregates.count_above(with_fields(json_docs, nums=("co2",)), "co2", 1990.0),
            "monthly_avg": aggregates.monthly_avg(with_fields(json_docs, nums=("humidity",)), "humidity",
                                                  skip_zero=True),
            "bounding_box": filters.within_box(
                with_fields(filters.in_bucket(json_docs, "location"), nums=("longitude", "latitude")),
                "longitude", "latitude"),
        },
        "derived": {
            "threshold_count": aggregates.count_above(derived, "co2", 1990.0),
            "monthly_avg": aggregates.monthly_avg(derived, "humidity", skip_zero=True),
            "bounding_box": filters.within_box(filters.in_bucket(derived, "location"), "longitude", "latitude"),
        },
        "typed": {
            "threshold_count": aggregates.count_above(typed_store.typed("co2"), "co2", 1990.0),
            "monthly_avg": aggregates.monthly_avg(typed_store.typed("humidity"), "humidity"),
            "bounding_box": filters.within_box(typed_store.typed("location"), "longitude", "latitude"),
        },
    }
    sizes = {"json": json_docs.count(), "derived": derived.count(), "typed": n_typed}
    for layout, qs in queries.items():
        for workload, df in qs.items():
            results.append((layout, workload, _run(df), sizes[layout]))
    rows = [(layout, workload, float(sec), int(n), float(n / sec) if sec > 0 else None)
            for layout, workload, sec, n in results]
    return spark.createDataFrame(
        rows, "layout string, workload string, seconds double, input_rows bigint, rows_per_second double")
