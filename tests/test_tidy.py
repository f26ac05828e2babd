"""Repeated readings, look-alike series names and the health of devices, against plain Python."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest

from gaugeline import schemas
from gaugeline.plans import devices, tidy
from gaugeline.session import scratch_dir
from gaugeline.sources.store import MetricsStore
from gaugeline.sources.tables import read_metrics, read_table
from tests import brute_ingest as brute
from tests.conftest import data_dir

T = dt.datetime(2023, 5, 1)


def _stores(spark):
    """An empty store, and one that doesn't exist yet."""
    store, target = (MetricsStore(spark, scratch_dir(spark, "test-tidy")) for _ in range(2))
    return store.create(), target


def test_repeats_leave_the_row_stored_first(spark):
    # Made-up documents; one reading was sent very often.
    rows = [(i, T, "co2", '{"co2":1}') for i in range(5, 400)] + [
        (1, T, "co2 ", '{"co2":1}'), (2, T, "co2", '{"co2":1.0}'), (3, T + dt.timedelta(days=90), "co2", '{"co2":1}'),
        (4, T, "", "null"), (900, T, "", "null")]
    store, target = _stores(spark)
    store.append_metrics(spark.createDataFrame(rows, schemas.METRICS).repartition(5))
    left = tidy.remove_repeated_readings(spark, store, target)
    assert {r.id: r.copies for r in left.collect()} == {1: 1, 2: 1, 3: 1, 4: 2, 5: 395}
    assert {tuple(r) for r in target.metrics().collect()} == {r for r in rows if r[0] <= 5}
    removed = {tuple(r) for r in spark.read.parquet(target.path(tidy.REPEATS)).collect()}
    assert removed == {(i, 5) for i in range(6, 400)} | {(900, 4)}
    assert target.next_metrics_id() == 901
    again = tidy.remove_repeated_readings(spark, target, MetricsStore(spark, scratch_dir(spark, "test-tidy")))
    assert {r.id: r.copies for r in again.collect()} == dict.fromkeys([1, 2, 3, 4, 5], 1)


def test_repeats_in_an_empty_store(spark):
    store, target = _stores(spark)
    assert tidy.remove_repeated_readings(spark, store, target).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_series_names(spark, scale):
    documents = read_metrics(spark, data_dir(scale))
    rows = [tuple(r) for r in documents.collect()]
    used = Counter(r[2] for r in rows)
    best: dict = {}
    for name in sorted(used, key=lambda n: (-used[n], n)):
        best.setdefault(unicodedata.normalize("NFKC", name).casefold().strip(), name)
    spelling = {n: best[unicodedata.normalize("NFKC", n).casefold().strip()] for n in used}
    path = scratch_dir(spark, "test-names")
    out = tidy.unify_names(documents, path)
    assert Counter(map(tuple, out.collect())) == Counter((i, t, spelling[b], d, b) for i, t, b, d in rows)
    replaced = {(r.stored_as, r.rows, r.bucket) for r in spark.read.parquet(f"{path}/spellings").collect()}
    assert replaced == {(n, used[n], s) for n, s in spelling.items() if n != s} and replaced
    assert tidy.spellings(out).where("stored_as <> bucket").count() == 0


def test_equally_frequent_and_empty_names(spark):
    names = ["Straße", "STRASSE", " ", "", "é", "é", "e"]
    documents = spark.createDataFrame([(i, T, n, "1") for i, n in enumerate(names)], schemas.METRICS)
    out = tidy.unify_names(documents, scratch_dir(spark, "test-names"))
    assert [r.bucket for r in out.orderBy("id").collect()] == ["STRASSE", "STRASSE", "", "", "é", "é", "e"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_device_health(spark, scale):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = data_dir(scale)
    sent = defaultdict(list)
    for source in ("array", "bucketed", "plain", "typed"):
        for r in set(read_table(spark, folder, f"{source}_posts").collect()):
            reason, found = getattr(brute, f"check_{source}")(r.body, r.received_at)
            if source == "array":
                times = [t for t, _ in found or []]
            else:
                times = [] if reason else [found[1] if source == "typed" else found[0]]
            sent[r.sender].append((r.received_at, bool(reason), sum(t > r.received_at for t in times)))
    want = {}
    for sender, requests in sent.items():
        at = sorted(t for t, _, _ in requests)
        silence = min(((a - b, a, b) for a, b in zip(at, at[1:])), default=(None, None, None))
        want[sender] = (len(at), sum(r for _, r, _ in requests), at[0], at[-1], *silence[1:], sum(n for _, _, n in requests))
    got = {r.sender: tuple(r)[1:] for r in devices.device_health(spark, folder).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == want
