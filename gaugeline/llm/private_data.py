"""Personal data in texts: four fixed kinds, and identifiers found by their context.

Emails, IP addresses, card numbers and phone numbers are found by pattern. They
are the seeds of a bootstrap: the words just before them make context patterns,
and every identifier-like string after such words is an instance of a pattern.
Scores go back and forth between patterns and instances. A pattern is as good as
the share of its uses that believed instances follow, an instance as good as its
best pattern. Instances of good patterns that no fixed kind covers are reported as
``id``.

Positions count code points, with the end excluded. Spans of one kind never
overlap. Null and empty texts have none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.text import stored, whole_text


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a cheap test that a text may hold it, and a check of each match."""

    name: str
    pattern: str
    hint: str
    valid: str


# Possessive quantifiers match the same strings as plain ones here, without
# recursion on long texts. Matches start only where a run of characters starts or
# the last match ended, so long runs are read once. The card pattern takes whole runs of digits only and
# leaves out runs that are too short or too long.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".",
         "forall(transform(split(value, '[.]'), p -> trim(LEADING '0' FROM p)), "
         "p -> length(p) <= 3 AND cast(concat('0', right(p, 3)) AS int) <= 255)"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", "",
         "aggregate(transform(split(reverse(regexp_replace(value, '[^0-9]', '')), ''), (d, i) -> "
         "cast(d AS int) * (1 + i % 2) - if(i % 2 = 1 AND d > '4', 9, 0)), 0, (a, d) -> a + d) % 10 = 0"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", "length(regexp_replace(value, '[^0-9]', '')) BETWEEN 8 AND 15"),
)
# Strings of six or more identifier characters with a digit among them.
IDENTIFIER = r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.@-]*+[0-9])[A-Za-z0-9+/_.@-]{6,}+"
# Long strings of letters and digits, such as keys, which nobody writes by hand. They are seeds too.
_OPAQUE = r"^(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{20,}$"
# A word with the equals sign, colon, quotes or spaces after it; the second form reads a text from its end.
_CONTEXT = r"[\p{L}_]++[^\p{L}0-9_]*+"
_CONTEXT_BACKWARDS = r"^[^\p{L}0-9_]*+[\p{L}_]++"
_SPANS = "array<struct<start:int,end:int,value:string,context:string>>"
# Long lists are worked through in blocks, so that the time doesn't grow with the square of their length.
_BLOCK = 256


def _matches(text: str, pattern: str, hint: Column) -> tuple[Column, Column]:
    """All matches of a pattern, and the texts between them."""
    none = F.array().cast("array<string>")
    return (F.when(hint, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none),
            F.when(hint, F.split(text, pattern, -1)).otherwise(none))


def _running_sum(numbers: str) -> Column:
    """The sums of the first, the first two, ... elements of an array column."""
    return F.expr(f"""
        flatten(aggregate(sequence(0, cast(size({numbers}) div {_BLOCK} AS int)),
            struct(0 AS at, cast(array() AS array<array<int>>) AS blocks),
            (a, b) -> transform(array(aggregate(slice({numbers}, b * {_BLOCK} + 1, {_BLOCK}),
                    struct(a.at AS at, cast(array() AS array<int>) AS sums),
                    (c, n) -> struct(c.at + n AS at, concat(c.sums, array(c.at + n)) AS sums))),
                done -> struct(done.at AS at, concat(a.blocks, array(done.sums)) AS blocks))[0],
            a -> a.blocks))""")


def _placed(matches: str, gaps: str, ends: str) -> Column:
    """Start, end, value and context of matches."""
    return F.expr(f"""
        zip_with(zip_with({matches}, slice({gaps}, 1, size({matches})), (v, g) -> struct(v AS value, g AS gap)), {ends},
            (m, e) -> struct(e - length(m.value) AS start, e AS end, m.value AS value,
                             lower(reverse(regexp_extract(reverse(m.gap), r'{_CONTEXT_BACKWARDS}', 0))) AS context))""")


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, key``, a column of spans for each kind, and ``others``: identifiers that no kind covers."""
    rows = docs.select("doc_id", whole_text().alias("__text"))
    digits = F.col("__text").rlike("[0-9]")
    columns = {}
    for kind in KINDS:
        hint = F.contains("__text", F.lit(kind.hint)) & (digits if kind.name != "email" else F.lit(True)) if kind.hint else digits
        columns[f"__{kind.name}"], columns[f"__{kind.name}_gaps"] = _matches("__text", kind.pattern, hint)
    columns["__others"], columns["__others_gaps"] = _matches("__text", IDENTIFIER, digits)
    names = [*(kind.name for kind in KINDS), "others"]
    found = rows.withColumns(columns).withColumns({f"__{k}_lengths": F.expr(
        f"zip_with(__{k}, slice(__{k}_gaps, 1, size(__{k})), (v, g) -> length(v) + length(g))") for k in names})
    found = found.withColumns({f"__{k}_ends": _running_sum(f"__{k}_lengths") for k in names})
    placed = found.select("doc_id", F.xxhash64("__text").alias("key"),
                          *(_placed(f"__{k}", f"__{k}_gaps", f"__{k}_ends").alias(k) for k in names))
    checked = placed.withColumns({k.name: F.expr(f"filter({k.name}, s -> {k.valid.replace('value', 's.value')})") for k in KINDS})
    return _uncovered(checked)


def _uncovered(spans: DataFrame) -> DataFrame:
    """Leaves in ``others`` what has a context and doesn't overlap a span of a fixed kind."""
    taken = ", ".join(f"transform({k.name}, s -> struct(s.start AS start, s.end AS end))" for k in KINDS)
    blocks = spans.withColumn("taken", F.expr(f"array_sort(concat({taken}))")).withColumn("blocks", F.expr(f"""
        transform(sequence(0, cast((size(taken) - 1) div {_BLOCK} AS int)), b -> slice(taken, b * {_BLOCK} + 1, {_BLOCK}))"""))
    reach = blocks.withColumn("blocks", F.expr("""
        transform(blocks, b -> struct(b AS spans, array_min(b.start) AS start, array_max(b.end) AS end))"""))
    overlap = "b.start < s.end AND s.start < b.end"
    return reach.withColumn("others", F.expr(f"""
        if(size(taken) = 0 OR size(blocks) = 0, filter(others, s -> s.context != ''),
           filter(others, s -> s.context != '' AND NOT exists(blocks, b -> {overlap} AND exists(b.spans, b -> {overlap}))))
        """)).drop("taken", "blocks")


def context_counts(docs: DataFrame) -> DataFrame:
    """``context, uses``: how often each word with the signs after it is used, whatever follows."""
    words = F.explode(F.regexp_extract_all(whole_text(), F.lit(_CONTEXT), F.lit(0)))
    return docs.select(words.alias("word")).groupBy(F.lower("word").alias("context")).agg(F.count("*").alias("uses"))


def context_scores(spans: DataFrame, counts: DataFrame, rounds: int = 3, prior: float = 2.0) -> DataFrame:
    """``context, score`` of every context pattern, from the graph of patterns and their instances.

    The score is the share of the context's uses that a believed instance follows, so
    ordinary words after it count against it. ``prior`` counts as so many different
    instances that aren't believed, so a pattern needs several.
    """
    def edges(column: str, seed: Column) -> DataFrame:
        return (spans.select(F.explode(column).alias("s"))
                .select("s.context", F.xxhash64("s.value").alias("instance"), seed.alias("seed")))

    graph = edges("others", F.col("s.value").rlike(_OPAQUE))
    for kind in KINDS:
        graph = graph.unionByName(edges(kind.name, F.lit(True)))
    graph = stored(graph.where("context != ''").groupBy("context", "instance").agg(
        F.max("seed").alias("seed"), F.count("*").alias("n")), "contexts")
    uses = stored(graph.groupBy("context").agg(F.sum("n").alias("n")).join(counts, "context", "left")
                  .select("context", F.greatest("n", "uses").alias("uses")), "context-uses")

    def scored(belief: DataFrame) -> DataFrame:
        believed = belief.groupBy("context").agg(F.sum("belief").alias("different"), F.sum(F.col("belief") * F.col("n")).alias("n"))
        return believed.join(uses, "context").select(
            "context", (F.col("n") / F.col("uses") * F.col("different") / (F.col("different") + F.lit(prior))).alias("score"))

    belief = graph.withColumn("belief", F.col("seed").cast("int").cast("double"))
    for _ in range(rounds):
        best = graph.where("not seed").join(scored(belief), "context").groupBy("instance").agg(F.max("score").alias("best"))
        belief = stored(graph.join(best, "instance", "left").select(
            "context", "instance", "seed", "n",
            F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("belief")), "beliefs")
    return scored(belief)


def find_private_data(docs: DataFrame, confidence: float = 0.6) -> DataFrame:
    """``doc_id``, spans of each kind, and ``id``: identifiers after contexts of ``confidence`` or more."""
    spans = stored(pattern_spans(docs), "spans")
    good = context_scores(spans, context_counts(docs)).where(F.col("score") >= confidence)
    found = (spans.where("size(others) > 0").select("key", "others").distinct()
             .select("key", F.explode("others").alias("s")).join(good, F.col("s.context") == F.col("context"))
             .groupBy("key").agg(F.array_sort(F.collect_list("s")).alias("id")))
    return (spans.join(found, "key", "left")
            .select("doc_id", *(k.name for k in KINDS), F.coalesce("id", F.array().cast(_SPANS)).alias("id")))
