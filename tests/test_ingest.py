"""Upload validation and batch ingest."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import envelopes
from gaugeline.plans import ingest
from gaugeline.session import scratch_dir
from gaugeline.sources.store import MetricsStore
from gaugeline.sources.tables import read_table
from tests import brute_ingest as brute
from tests.conftest import data_dir

NOW = dt.datetime(2024, 5, 1, 12, 0, 0)


def _posts(spark, bodies):
    rows = [(i + 1, NOW, "sensor-test", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.POSTS)


def test_bucketed_edge_envelopes(spark):
    # Made-up upload bodies for the test, several deliberately damaged.
    bodies = [
        '{"bucket":"co2","data":{"co2":1}}',
        '{"bucket":"a","data":1,"timestamp":"2023-03-01T00:30:00+02:00"}',
        '{"bucket":"a","data":1,"timestamp":"2023-03-01 10:00:00.123456789 UTC"}',
        '{"bucket":"a","data":"hi"}',
        '{"bucket":"a","data":null}',
        '{"bucket":"a","data":1,"timestamp":"2023"}',
        '{"data":1}',
        '{"bucket":5,"data":1}',
        '{"bucket":"a"}',
        '{"bucket":',
        '{"bucket":"a","bucket":"b","data":1}',
        '  {"bucket":"","data":[1,{"x":2}],"timestamp":null}\n',
        '{"bucket":"a","data":1,"timestamp":"2023-02-30T00:00:00Z"}',
    ]
    out = envelopes.check_bucketed(_posts(spark, bodies)).orderBy("request_id").collect()
    reasons = [r.reason for r in out]
    assert reasons == [None, None, None, None, None, "bad timestamp", "bad bucket", "bad bucket",
                       "missing data", "malformed", "malformed", None, "bad timestamp"]
    assert out[0].timestamp == NOW
    assert out[1].timestamp == dt.datetime(2023, 2, 28, 22, 30)
    assert out[2].timestamp == dt.datetime(2023, 3, 1, 10, 0, 0, 123456)
    assert out[3].data == '"hi"'
    assert out[4].data == "null"
    assert out[11].bucket == "" and json.loads(out[11].data) == [1, {"x": 2}] and out[11].timestamp == NOW


def test_array_edge_envelopes(spark, tmp_path):
    # Made-up batch bodies for the test, some with bad elements.
    bodies = ['[{"data":1},{"data":1}]', '[]', '[{"data":1},{"data":2,"timestamp":"junk"}]',
              '{"data":1}', '[{"data":1}, 5]', '[{"timestamp":null,"data":1}]', '[{"x":1}]']
    root = str(tmp_path)
    out = ingest.ingest_array(spark, _posts(spark, bodies), root + "/plain", root + "/quarantine")
    rows = out.orderBy("id").collect()
    assert [(r.request_id, r.position, r.id) for r in rows] == [(1, 0, 1), (1, 1, 2)]
    q = {r.request_id: r.reason for r in spark.read.parquet(root + "/quarantine").collect()}
    assert q == {3: "bad timestamp", 4: "malformed", 5: "malformed", 6: "bad timestamp", 7: "missing data"}


def test_typed_edge_envelopes(spark):
    # Made-up typed bodies for the test.
    bodies = ['{"type":"brightness","data":{"lux":3,"x":1}}',
              '{"type":"location","data":{"longitude":8}}',
              '{"type":"noise","data":{}}',
              '{"type":"co2","data":{"co2":"1995.5"}}',
              '{"type":"co2","data":{"co2":"NaN"}}',
              '{"type":5,"data":{"co2":1}}',
              '{"type":"co2","data":{"co2":1},"timestamp":null}']
    out = envelopes.check_typed(_posts(spark, bodies)).orderBy("request_id").collect()
    assert [r.reason for r in out] == [None, "missing reading", "unknown type", None, "missing reading",
                                       "bad type", "bad timestamp"]
    assert out[0].lux == 3.0 and out[0].co2 is None
    assert out[3].co2 == 1995.5


def _compare_with_brute(spark, source, check_spark, check_brute, key, scale):
    folder = data_dir(scale)
    posts = read_table(spark, folder, source)
    raw = {r.request_id: (r.body, r.received_at) for r in posts.collect()}
    want = {rid: check_brute(body, received) for rid, (body, received) in raw.items()}
    got = {r.request_id: r for r in check_spark(posts.dropDuplicates(["request_id"])).collect()}
    assert set(got) == set(want)
    for rid, (reason, value) in want.items():
        assert got[rid].reason == reason, (rid, raw[rid][0], got[rid].reason, reason)
        if reason is None:
            key(got[rid], value, raw[rid][0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucketed_matches_brute_force(spark, scale):
    def same(row, value, body):
        t, bucket, data = value
        assert row.timestamp == t and row.bucket == bucket and json.loads(row.data) == data, body
    _compare_with_brute(spark, "bucketed_posts", envelopes.check_bucketed, brute.check_bucketed, same, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plain_matches_brute_force(spark, scale):
    def same(row, value, body):
        t, data = value
        assert row.timestamp == t and json.loads(row.data) == data, body
    _compare_with_brute(spark, "plain_posts", envelopes.check_plain, brute.check_plain, same, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_matches_brute_force(spark, scale):
    def same(row, value, body):
        kind, t, readings = value
        assert row.type == kind and row.timestamp == t, body
        for c in schemas.READING_COLUMNS:
            assert row[c] == readings.get(c), body
    _compare_with_brute(spark, "typed_posts", envelopes.check_typed, brute.check_typed, same, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_array_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    posts = read_table(spark, folder, "array_posts")
    raw = {r.request_id: (r.body, r.received_at) for r in posts.collect()}
    want = {rid: brute.check_array(b, t) for rid, (b, t) in raw.items()}
    checked = envelopes.check_array(posts.dropDuplicates(["request_id"]))
    got = {r.request_id: r.reason for r in checked.collect()}
    assert got == {rid: w[0] for rid, w in want.items()}
    rows = envelopes.explode_array(checked).collect()
    expected = {(rid, i): e for rid, (reason, els) in want.items() if reason is None for i, e in enumerate(els)}
    assert len(rows) == len(expected)
    for r in rows:
        t, data = expected[(r.request_id, r.position)]
        assert r.timestamp == t and json.loads(r.data) == data


def test_bucketed_ingest_appends_with_growing_ids(spark):
    root = scratch_dir(spark, "test-ingest")
    store = MetricsStore(spark, root).create()
    folder = data_dir("sf0.001")
    store.append_metrics(read_table(spark, folder, "metrics"))
    before = store.metrics().agg(F.max("id"), F.count("*")).first()
    posts = read_table(spark, folder, "bucketed_posts")
    out = ingest.ingest_bucketed(spark, posts, store)
    rows = out.orderBy("request_id").collect()
    ids = [r.id for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and ids[0] == before[0] + 1
    assert ids[-1] == before[0] + len(ids)
    after = store.metrics()
    assert after.count() == before[1] + len(rows)
    assert after.where(F.col("id") > before[0]).count() == len(rows)
    stored = {r.id: r for r in after.where(F.col("id") > before[0]).collect()}
    for r in rows:
        s = stored[r.id]
        assert (s.timestamp, s.bucket, s.data) == (r.timestamp, r.bucket, r.data)
    n_requests = posts.select("request_id").distinct().count()
    assert store.quarantine().count() + len(rows) == n_requests
    again = ingest.ingest_bucketed(spark, posts, store).agg(F.min("id")).first()[0]
    assert again == ids[-1] + 1


def test_typed_ingest_shares_one_counter(spark):
    root = scratch_dir(spark, "test-typed")
    store = MetricsStore(spark, root).create()
    folder = data_dir("sf0.001")
    for sensor in schemas.SENSOR_READINGS:
        store.append_typed(sensor, read_table(spark, folder, schemas.SENSOR_TABLES[sensor]))
    top = max(store.typed(s).agg(F.max("id")).first()[0] for s in schemas.SENSOR_READINGS)
    out = ingest.ingest_typed(spark, read_table(spark, folder, "typed_posts"), store).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(top + 1, top + 1 + len(out)))
    new_rows = sum(store.typed(s).where(F.col("id") > top).count() for s in schemas.SENSOR_READINGS)
    assert new_rows == len(out)


@pytest.mark.parametrize("derived", [False, True])
def test_plain_ingest_numbers_from_one(spark, derived):
    root = scratch_dir(spark, "test-plain")
    posts = read_table(spark, data_dir("sf0.001"), "plain_posts")
    out = ingest.ingest_plain(spark, posts, root + "/plain", root + "/q", derived=derived)
    rows = out.orderBy("request_id").collect()
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))
    if derived:
        stored = spark.read.schema(schemas.PLAIN_DERIVED).parquet(root + "/plain")
        for r in stored.collect():
            d = json.loads(r.data)
            co2 = brute.num(d.get("co2")) if isinstance(d, dict) else None
            assert r.co2 == co2
            assert r.month == r.timestamp.strftime("%m")


def test_backfilled_rows_match_ingested_rows(spark):
    from gaugeline.plans.layouts import backfill_derived

    root = scratch_dir(spark, "test-backfill")
    posts = read_table(spark, data_dir("sf0.001"), "plain_posts")
    ingest.ingest_plain(spark, posts, root + "/plain", root + "/q")
    derived = ingest.ingest_plain(spark, posts, root + "/derived", root + "/q2", derived=True)
    back = backfill_derived(spark, root + "/plain", root + "/backfilled")
    cols = ["id", "timestamp", "data", "co2", "humidity", "month"]
    assert back.select(*cols).exceptAll(derived.select(*cols)).count() == 0
    assert derived.select(*cols).exceptAll(back.select(*cols)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejection_reports_match_brute_force(spark, scale):
    from collections import Counter

    folder = data_dir(scale)
    checks = {"bucketed_posts": brute.check_bucketed, "plain_posts": brute.check_plain,
              "array_posts": brute.check_array, "typed_posts": brute.check_typed}
    want_rows = set()
    for source, check in checks.items():
        for r in read_table(spark, folder, source).collect():
            reason, _ = check(r.body, r.received_at)
            if reason is not None:
                want_rows.add((source, r.request_id, reason, r.body))
    got = [(r.source, r.request_id, r.reason, r.body) for r in ingest.quarantine_rejects(spark, folder).collect()]
    assert len(got) == len({(s, rid) for s, rid, _, _ in got})
    assert set(got) == want_rows
    want_counts = Counter((s, reason) for s, _, reason, _ in want_rows)
    got_counts = {(r.source, r.reason): r.requests for r in ingest.rejection_summary(spark, folder).collect()}
    assert got_counts == dict(want_counts)


def test_clock_for_absent_timestamps(spark):
    fixed = dt.datetime(2030, 1, 1)
    # Made-up upload bodies for the test.
    posts = _posts(spark, ['{"bucket":"a","data":1}', '{"bucket":"a","data":1,"timestamp":"2023-01-01T00:00:00Z"}'])
    rows = envelopes.check_bucketed(posts, now=F.lit(fixed).cast("timestamp_ntz")).orderBy("request_id").collect()
    assert [r.timestamp for r in rows] == [fixed, dt.datetime(2023, 1, 1)]


def test_text_after_the_json_value_is_refused(spark):
    """Made-up damaged bodies: text or a second value after the first, and padded times."""
    good = '{"bucket":"a","type":"co2","data":{"co2":1}}'
    bodies = [good, f" {good}\n", f"{good} trailing", good + good, f"{good},1", f"{good}]",
              '{"bucket":"a","type":"co2","data":{"co2":1},"timestamp":"2023-05-01T10:00:00Z\\n"}']
    posts = spark.createDataFrame([(i, dt.datetime(2023, 6, 1), "s", b) for i, b in enumerate(bodies)], schemas.POSTS)
    arrays = posts.withColumn("body", F.concat(F.lit("["), "body", F.lit("]"))).where("request_id < 2").unionByName(
        posts.where("request_id = 2").withColumn("body", F.lit('[{"data":1}] junk')))
    want = [None, None, *["malformed"] * 4, "bad timestamp"]
    for check in (envelopes.check_bucketed, envelopes.check_plain, envelopes.check_typed):
        assert [r.reason for r in check(posts).orderBy("request_id").collect()] == want
    assert [r.reason for r in envelopes.check_array(arrays).orderBy("request_id").collect()] == [None, None, "malformed"]


def test_extreme_numbers_are_kept_as_sent(spark):
    # Made-up payloads with numbers beyond 64-bit and double range, and strings that look like them.
    digits = "123456789012345678901234567890123456789012345"
    payloads = ['{"co2":1e400,"n":[%s,-0.5E+999,7],"s":"1e400 \\\\\\" %s"}' % (digits, digits), digits, "-1e500", '"%s"' % digits,
                '{"co2":1.5,"a":true}', '{"s":"exact number 5","x":2}']
    exactly = lambda text: json.loads(text, parse_int=str, parse_float=str)
    bodies = ['{"bucket":"a","data":%s}' % p for p in payloads]
    rows = envelopes.check_bucketed(_posts(spark, [*bodies, '{"bucket":1e400,"data":1}', '{"bucket":"a","data":1e400} x'])).orderBy("request_id").collect()
    assert [r.reason for r in rows] == [None] * 6 + ["bad bucket", "malformed"]
    assert [exactly(r.data) for r in rows[:6]] == [exactly(p) for p in payloads]
    arrays = envelopes.check_array(_posts(spark, ["[%s]" % ",".join(bodies[:5]), '[{"data":1e400,"timestamp":5}]', "[1e400]"]))
    assert [r.reason for r in arrays.orderBy("request_id").collect()] == [None, "bad timestamp", "malformed"]
    for opened in (envelopes.explode_array, envelopes.open_arrays):
        elements = opened(arrays.where("reason is null")).orderBy("position").collect()
        assert [exactly(r.data) for r in elements] == [exactly(p) for p in payloads[:5]]
    typed = _posts(spark, ['{"type":"co2","data":{"co2":%s}}' % n for n in (digits, "1e400")])
    assert [(r.co2, r.reason) for r in envelopes.check_typed(typed).orderBy("request_id").collect()] == [
        (float(digits), None), (None, "missing reading")]


def test_texts_of_array_elements_are_taken_out_once(spark, capsys):
    # Made-up upload: the second array has a timestamp that is no text, the third one an impossible date.
    rows = [(1, NOW, "s", '[{"data":1,"timestamp":"2023-01-02T00:00:00Z"},{"data":2}]'), (2, NOW, "s", '[{"data":1,"timestamp":5}]'),
            (3, NOW, "s", '[{"data":1,"timestamp":"2023-02-30T00:00:00Z"}]'), (4, NOW, "s", '[{"data":1,"timestamp":null}]')]
    checked = envelopes.check_array(spark.createDataFrame(rows, schemas.POSTS))
    assert [r.reason for r in checked.orderBy("request_id").collect()] == [None, *["bad timestamp"] * 3]
    capsys.readouterr()
    checked.explain(True)
    assert capsys.readouterr().out.split("== Physical")[0].split("== Optimized")[1].count("variant_get(") < 10
    opened = envelopes.open_arrays(checked).orderBy("request_id", "position").collect()
    assert [(r.request_id, r.position, r.body is None) for r in opened] == [(1, 0, True), (1, 1, True), (2, None, False), (3, None, False), (4, None, False)]
