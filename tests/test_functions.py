"""Column expressions against plain-Python restatements, on generated inputs."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.functions import num, parse_timestamp, txt
from tests import brute_ingest as brute

digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
fractions = st.one_of(st.just(""), st.integers(1, 9).flatmap(
    lambda k: st.text("0123456789", min_size=k, max_size=k).map(lambda s: "." + s)))
zones = st.sampled_from(["", "Z", " UTC", "+05:30", "-03:00", "+00:00", "+24:00", "-12:60", "z", "UTC"])
timestamps = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    st.integers(1, 9999), digits, digits, st.sampled_from(["T", " ", "t", "_"]), digits, digits, digits,
    fractions, zones)
junk = st.sampled_from(["", "2023", "junk", "10:00:00", "2023/05/01 10:00", "1673476782509",
                        "2023-02-30T00:00:00Z", "2023-05-01T10:00:00.1234567890Z", " 2023-05-01 10:00:00"])

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(timestamps, junk), min_size=50, max_size=300))
def test_parse_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_timestamp(F.col("t")).alias("ts")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.parse_ts(t), t


values = st.one_of(
    st.integers(-10**12, 10**12), st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.booleans(), st.none(), st.text(max_size=8),
    st.sampled_from(["1995.5", "-3", "+4", ".5", "5.", "1e3", "NaN", "Infinity", "n/a", " 12 ", "0x10", "1_000"]),
    st.dictionaries(st.sampled_from(["value", "a"]), st.integers(), max_size=2), st.lists(st.integers(), max_size=2))


@SETTINGS
@given(st.lists(st.one_of(values, st.just("<absent>")), min_size=50, max_size=300))
def test_num_and_txt_match_python(spark, readings):
    docs = [json.dumps({} if v == "<absent>" else {"co2": v, "other": 1}) for v in readings]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, data string")
    rows = {r.i: r for r in df.select("i", num("co2").alias("n"), txt("co2").alias("t")).collect()}
    for i, v in enumerate(readings):
        want = None if v == "<absent>" else brute.num(v)
        got = rows[i].n
        assert (got is None and want is None) or (got is not None and want is not None
                                                  and abs(got - want) <= 1e-9 * max(1.0, abs(want))), (v, got)
        if v == "<absent>" or v is None:
            assert rows[i].t is None
        elif isinstance(v, str):
            assert rows[i].t == v
