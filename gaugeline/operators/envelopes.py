"""Validation of raw upload bodies.

Each body is parsed once into a ``VARIANT`` (``try_parse_json``), which also
refuses repeated keys. Checks are plain column expressions evaluated in order,
giving the first failing ``reason``; accepted rows carry the parsed fields.

* ``bucketed`` - ``{timestamp?, bucket, data}``: malformed, bad bucket,
  missing data, bad timestamp. An absent or null timestamp means "arrival time".
* ``plain`` - ``{timestamp?, data}``: malformed, missing data, bad timestamp.
  Absent means arrival time; null is invalid. Other keys are ignored.
* ``array`` - a JSON array of plain envelopes, accepted or rejected whole.
* ``typed`` - ``{type, timestamp?, data}``: malformed, bad type, missing data,
  bad timestamp, unknown type, missing reading.

``data`` is kept as compact JSON text equal to the sent value (any JSON value,
null included; numbers too large or too long for Spark's types keep their
digits). Repeated deliveries of one request (same ``request_id``) are
collapsed first; the same body under a new ``request_id`` is a new request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions import num_text, parse_timestamp

MALFORMED = "malformed"
BAD_BUCKET = "bad bucket"
BAD_TYPE = "bad type"
MISSING_DATA = "missing data"
BAD_TIMESTAMP = "bad timestamp"
UNKNOWN_TYPE = "unknown type"
MISSING_READING = "missing reading"

REASONS = (MALFORMED, BAD_BUCKET, BAD_TYPE, MISSING_DATA, BAD_TIMESTAMP, UNKNOWN_TYPE, MISSING_READING)


def unique_requests(posts: DataFrame) -> DataFrame:
    """One row per ``request_id``; copies of a request are whole-row equal.

    ``distinct`` runs a partial aggregation inside each input task before the
    shuffle, so even a request delivered millions of times leaves one row per
    task and no single task receives the whole group.
    """
    return posts.distinct()


def parsed_body(body: Column) -> Column:
    """The JSON value of a body as a ``VARIANT``; NULL unless the whole text is one value.

    The parser stops after the first value. The body is therefore put into an
    array before a hash of itself: anything after its value, such as other text or
    a second value, breaks the array or moves the hash.
    """
    check = F.sha2(body, 256)
    text = F.concat(F.lit("["), body, F.lit(',"'), check, F.lit('"]'))
    both = F.try_parse_json(text)
    whole = both.isNotNull() & (F.get_json_object(text, "$[1]") == check)
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


# A parsed value holds integers of up to 38 digits exactly, and other numbers as
# doubles. This finds bodies that may have more, such as 1e400.
_EXTREME = r"[0-9]{39}|[0-9.][eE]\+?[0-9]{3}"
# The next number outside strings, after what comes before it.
_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
_EXACT = "exact number "
_OWN_MARKS = "__own_marks"


def exact_numbers(body: Column) -> Column:
    """The JSON value of a body with extreme numbers, each number as marked text; NULL for other bodies."""
    extreme = body.rlike(_EXTREME) & _unmarked(body)
    return F.when(extreme, F.try_parse_json(F.regexp_replace(body, _NUMBER, f'$1"{_EXACT}$2"')))


def _unmarked(body: Column) -> Column:
    """Whether a sender's own text can't be mistaken for a marked number."""
    return ~body.contains(_EXACT)


def json_text(value: Column) -> Column:
    """Compact JSON text of a value, with marked numbers as they were sent."""
    text = F.to_json(value)
    return F.when(F.col(_OWN_MARKS) & text.contains(_EXACT), F.regexp_replace(text, f'"{_EXACT}([^"]*)"', "$1")).otherwise(text)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    # Casting to an empty struct succeeds only for JSON objects and looks at no
    # field, so large payloads are not walked (unlike building their schema).
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == F.lit("STRING"), F.lit(False))


def _string(v: Column) -> Column:
    return F.when(_is_string(v), F.try_variant_get(v, "$", "string"))


def _string_in(source: str, key: str, v: Column) -> Column:
    """The text of a field ``v`` that is a string; NULL for other values.

    Turning a variant into text sets up a cast for every row, so text that is only
    compared or parsed comes from the body itself.
    """
    return F.when(_is_string(v), F.get_json_object(F.col("body"), f"$.{key}")) if source == "body" else _string(v)


def fill_timestamp(parsed: Column, now: Column | None = None) -> Column:
    """The envelope's time, or the clock when it sent none.

    The clock is the request's arrival time (``received_at``) unless ``now``
    is given, e.g. a fixed instant in tests or the micro-batch time.
    """
    return F.coalesce(parsed, now if now is not None else F.col("received_at"))


def _first_reason(*checks: tuple[Column, str]) -> Column:
    reason = F.lit(None).cast("string")
    for failed, name in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


# Intermediate columns. Each expensive step (JSON parse, variant lookups,
# timestamp parsing) is computed once into its own column; Spark keeps such a
# column instead of inlining it into every condition that reads it.
_V, _TS, _TS_TEXT, _TS_NULL, _TS_OK, _DATA = "__v", "__ts", "__ts_text", "__ts_null", "__ts_ok", "__data"


def _with_envelope(df: DataFrame, source: str, null_means_absent: bool, keys: tuple[str, ...]) -> DataFrame:
    """Parse ``source`` once and pull out the envelope fields the checks need."""
    df = df.withColumn(_V, parsed_body(F.col(source)) if source == "body" else F.col(source))
    if source == "body":
        df = df.withColumn(_OWN_MARKS, _unmarked(F.col(source)))
    fields = {f"__f_{k}": _field(F.col(_V), k) for k in keys}
    fields["__is_object"] = _is_object(F.col(_V))
    fields["__ts_v"] = _field(F.col(_V), "timestamp")
    data = _field(F.col(_V), "data")
    fields[_DATA] = F.coalesce(_field(exact_numbers(F.col(source)), "data"), data) if source == "body" else data
    df = df.withColumns(fields)
    df = df.withColumns({
        _TS_TEXT: _string_in(source, "timestamp", F.col("__ts_v")),
        _TS_NULL: F.coalesce(F.is_variant_null(F.col("__ts_v")), F.lit(False)),
    })
    df = df.withColumn(_TS, parse_timestamp(F.col(_TS_TEXT)))
    absent = F.col("__ts_v").isNull()
    parsed = F.col(_TS).isNotNull()
    ok = absent | F.col(_TS_NULL) | parsed if null_means_absent else absent | (~F.col(_TS_NULL) & parsed)
    return df.withColumn(_TS_OK, ok)


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])


def check_bucketed(posts: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``reason`` (NULL if accepted), ``timestamp``, ``bucket`` and ``data``."""
    df = _with_envelope(posts, "body", null_means_absent=True, keys=("bucket",))
    df = df.withColumn("__bucket_is_string", _is_string(F.col("__f_bucket")))
    reason = _first_reason((~F.col("__is_object"), MALFORMED), (~F.col("__bucket_is_string"), BAD_BUCKET),
                           (F.col(_DATA).isNull(), MISSING_DATA), (~F.col(_TS_OK), BAD_TIMESTAMP))
    df = df.withColumns({
        "reason": reason,
        "timestamp": fill_timestamp(F.col(_TS), now),
        "bucket": F.when(F.col("__bucket_is_string"), F.try_variant_get(F.col("__f_bucket"), "$", "string")),
        "data": json_text(F.col(_DATA)),
    })
    return _drop_work(df)


def check_plain(posts: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``reason``, ``timestamp`` and ``data`` for ``{timestamp?, data}`` bodies."""
    df = _with_envelope(posts, "body", null_means_absent=False, keys=())
    reason = _first_reason((~F.col("__is_object"), MALFORMED), (F.col(_DATA).isNull(), MISSING_DATA),
                           (~F.col(_TS_OK), BAD_TIMESTAMP))
    df = df.withColumns({
        "reason": reason,
        "timestamp": fill_timestamp(F.col(_TS), now),
        "data": json_text(F.col(_DATA)),
    })
    return _drop_work(df)


def _sent_times(elements: Column) -> Column:
    """The timestamp text of every element: NULL if absent, empty if it isn't a string.

    Parsing reads a text several times, so each is taken out of its element only once.
    """
    sent = F.transform(elements, lambda e: _field(e, "timestamp"))
    return F.transform(sent, lambda ts: F.when(ts.isNotNull(), F.coalesce(_string(ts), F.lit(""))))


def check_array(posts: DataFrame) -> DataFrame:
    """Add ``reason`` and ``elements`` (the array of envelopes) for batch bodies.

    The first reason that applies to any element decides; an empty array is
    accepted and yields nothing.
    """
    opened = lambda value: F.try_variant_get(value, "$", "array<variant>")
    df = posts.withColumn("elements", opened(parsed_body(F.col("body"))))
    elements = F.col("elements")
    df = df.withColumn("elements", F.when(elements.isNotNull(), F.coalesce(opened(exact_numbers(F.col("body"))), elements)))
    df = df.withColumns({
        "__not_object": F.exists(elements, lambda e: ~_is_object(e)),
        "__no_data": F.exists(elements, lambda e: _field(e, "data").isNull()),
        "__bad_ts": F.exists(_sent_times(elements), lambda t: t.isNotNull() & parse_timestamp(t).isNull()),
    })
    reason = _first_reason((elements.isNull() | F.col("__not_object"), MALFORMED),
                           (F.col("__no_data"), MISSING_DATA), (F.col("__bad_ts"), BAD_TIMESTAMP))
    return _drop_work(df.withColumn("reason", reason))


def elements_after(time: Column) -> Column:
    """How many elements of a checked array have a timestamp later than ``time``."""
    return F.size(F.filter(_sent_times(F.col("elements")), lambda t: F.coalesce(parse_timestamp(t) > time, F.lit(False))))


def explode_array(checked: DataFrame, now: Column | None = None) -> DataFrame:
    """One row per element of accepted arrays: ``(request_id, position, timestamp, data)``."""
    accepted = checked.where(F.col("reason").isNull())
    rows = accepted.select("request_id", "received_at", _unmarked(F.col("body")).alias(_OWN_MARKS),
                           F.posexplode("elements").alias("position", "__element"))
    df = _with_envelope(rows, "__element", null_means_absent=False, keys=())
    return df.select("request_id", F.col("position").cast(schemas.POSITION_TYPE).alias("position"),
                     fill_timestamp(F.col(_TS), now).alias("timestamp"),
                     json_text(F.col(_DATA)).alias("data"))


def open_arrays(checked: DataFrame) -> DataFrame:
    """One row per element of accepted arrays, and one per rejected array with its reason.

    Adds ``position`` and the element's ``timestamp`` and ``data`` to the request's columns.
    Only rejected arrays keep their ``body``, which would else be repeated for every element.
    """
    refused = F.col("reason").isNotNull()
    marked = checked.withColumn(_OWN_MARKS, _unmarked(F.col("body"))).withColumn("body", F.when(refused, F.col("body")))
    rows = marked.select(*(c for c in marked.columns if c != "elements"),
                         F.posexplode_outer(F.when(~refused, F.col("elements"))).alias("position", "__element"))
    df = _with_envelope(rows.where("reason is not null or position is not null"), "__element", null_means_absent=False, keys=())
    df = df.withColumns({"timestamp": fill_timestamp(F.col(_TS)), "data": json_text(F.col(_DATA))})
    return _drop_work(df)


def check_typed(posts: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``reason``, ``type``, ``timestamp`` and the five reading columns."""
    df = _with_envelope(posts, "body", null_means_absent=False, keys=("type",))
    df = df.withColumns({
        "__type_is_string": _is_string(F.col("__f_type")),
        "__data_json": json_text(F.col(_DATA)),
    })
    df = df.withColumn("type", _string_in("body", "type", F.col("__f_type")))
    df = df.select("*", F.json_tuple("__data_json", *schemas.READING_COLUMNS).alias(
        *[f"__raw_{c}" for c in schemas.READING_COLUMNS]))
    type_name = F.col("type")
    own = {c: F.lit(None).cast("double") for c in schemas.READING_COLUMNS}
    for sensor, cols in schemas.SENSOR_READINGS.items():
        for c in cols:
            own[c] = F.when(type_name == F.lit(sensor), num_text(F.col(f"__raw_{c}"))).cast("double")
    df = df.withColumns(own)
    usable = F.lit(False)
    for sensor, cols in schemas.SENSOR_READINGS.items():
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        usable = F.when(type_name == F.lit(sensor), present).otherwise(usable)
    known = F.coalesce(type_name.isin(*schemas.SENSOR_READINGS), F.lit(False))
    reason = _first_reason((~F.col("__is_object"), MALFORMED), (~F.col("__type_is_string"), BAD_TYPE),
                           (F.col(_DATA).isNull(), MISSING_DATA), (~F.col(_TS_OK), BAD_TIMESTAMP),
                           (~known, UNKNOWN_TYPE), (~usable, MISSING_READING))
    df = df.withColumns({"reason": reason, "timestamp": fill_timestamp(F.col(_TS), now)})
    return _drop_work(df)


def rejected(checked: DataFrame, source: str) -> DataFrame:
    """Quarantine rows ``(source, request_id, reason, body, received_at)``."""
    return checked.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "request_id", "reason", "body", "received_at")
