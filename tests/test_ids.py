"""Distributed dense numbering against a plain sort, including a hot leading key."""

from __future__ import annotations

import random

from gaugeline.operators.ids import number_rows


def test_number_rows_matches_sort(spark):
    rnd = random.Random(7)
    # A third of the rows share one leading key, the rest spread out; some keys are NULL.
    rows = [(0 if i % 3 == 0 else rnd.randint(-50, 50) if i % 11 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, u bigint").repartition(7)
    out = number_rows(df, ["k", "u"], first=101, name="n", partitions=5).collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    got = sorted(out, key=lambda r: r.n)
    assert [r.n for r in got] == list(range(101, 101 + len(rows)))
    assert [(r.k, r.u) for r in got] == want


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, ["k"]).count() == 0
