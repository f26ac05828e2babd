"""A plain-Python restatement of the upload checks, used to test the Spark jobs.

It reads each body with the standard ``json`` module and applies the same
acceptance rules one request at a time; the tests compare the distributed
jobs against it on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z| UTC|([+-])(\d{2}):(\d{2}))?",
                re.ASCII)
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SENSORS = {"co2": ("co2",), "humidity": ("humidity",), "brightness": ("lux",),
           "location": ("longitude", "latitude")}


class Duplicate(Exception):
    pass


def _pairs(items):
    keys = [k for k, _ in items]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(items)


def _bad_constant(name):
    raise ValueError(name)


def parse(body):
    try:
        return True, json.loads(body, object_pairs_hook=_pairs, parse_constant=_bad_constant)
    except (ValueError, Duplicate, TypeError, RecursionError):
        return False, None


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone, sign, oh, om = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")[:6]))
    except ValueError:
        return None
    if sign:
        if int(oh) > 23 or int(om) > 59:
            return None
        off = dt.timedelta(hours=int(oh), minutes=int(om))
        t = t - off if sign == "+" else t + off
    return t


def num(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        v = float(value)
    elif isinstance(value, str) and NUM.fullmatch(value):
        v = float(value)
    else:
        return None
    return v if math.isfinite(v) else None


def _ts(env, received, null_ok):
    if "timestamp" not in env:
        return True, received
    if env["timestamp"] is None:
        return null_ok, received
    t = parse_ts(env["timestamp"])
    return t is not None, t


def check_bucketed(body, received):
    ok, v = parse(body)
    if not ok or not isinstance(v, dict):
        return "malformed", None
    if not isinstance(v.get("bucket"), str):
        return "bad bucket", None
    if "data" not in v:
        return "missing data", None
    good, t = _ts(v, received, null_ok=True)
    if not good:
        return "bad timestamp", None
    return None, (t, v["bucket"], v["data"])


def check_plain(body, received):
    ok, v = parse(body)
    if not ok or not isinstance(v, dict):
        return "malformed", None
    if "data" not in v:
        return "missing data", None
    good, t = _ts(v, received, null_ok=False)
    if not good:
        return "bad timestamp", None
    return None, (t, v["data"])


def check_array(body, received):
    ok, v = parse(body)
    if not ok or not isinstance(v, list) or any(not isinstance(e, dict) for e in v):
        return "malformed", None
    if any("data" not in e for e in v):
        return "missing data", None
    out = []
    for e in v:
        good, t = _ts(e, received, null_ok=False)
        if not good:
            return "bad timestamp", None
        out.append((t, e["data"]))
    return None, out


def check_typed(body, received):
    ok, v = parse(body)
    if not ok or not isinstance(v, dict):
        return "malformed", None
    if not isinstance(v.get("type"), str):
        return "bad type", None
    if "data" not in v:
        return "missing data", None
    good, t = _ts(v, received, null_ok=False)
    if not good:
        return "bad timestamp", None
    kind = v["type"]
    if kind not in SENSORS:
        return "unknown type", None
    data = v["data"] if isinstance(v["data"], dict) else {}
    readings = {c: num(data.get(c)) for c in SENSORS[kind]}
    if any(r is None for r in readings.values()):
        return "missing reading", None
    return None, (kind, t, readings)
