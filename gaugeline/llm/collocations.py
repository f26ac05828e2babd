"""Phrases whose words come together more often than apart, for each language.

Tasks count the phrases of their texts and deal them by hash to partitions. A
partition merges what it gets into a Misra-Gries summary. The summary holds more
phrases than the partition's mass (all occurrences) divided by the threshold,
so no phrase that reaches the threshold can fall out. A second pass over the
same counts then gives the survivors' exact numbers.

Letters A-Z are lower-cased. Texts are cut at ``. , ; : ! ?`` and line ends, and
the pieces into words at spaces and tabs; a phrase lies within one piece. A null
text counts as empty, a null language as ``und``. Repeated rows and copies of a
text count each. Ties are broken by the phrase, so results don't depend on the
order of rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from zstandard import compress, decompress

from gaugeline.llm.text import joined, small_batches, stored, whole_text, word_hashes

ENDS = b".,;:!?\n\v\f\r"
_WORD = r"[^ \t.,;:!?\n\x0B\f\r]+"
_AFTER_WORD = re.compile(rb"[ \t.,;:!?\n\v\f\r]")
_PLAIN = bytes(46 if b in ENDS else b for b in range(256)).lower()

# Occurrences that a partition counts. Its summary holds a tenth of them for a threshold of ten.
PART_MASS = 6_000_000
# Bytes of text that a task counts before it sends, and bytes of a text that it cuts at once.
_BYTES_HELD = 6_000_000
_BYTES_AT_ONCE = 1_000_000
# Three word numbers fit into 64 bits; so few bytes can't hold more different words.
_NUMBER_BITS = 21
MOST_WORDS = 3


class _Numbers(dict):
    """Numbers of words in the order of their coming; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class PhraseCounter:
    """Counts the phrases of one language and deals them to partitions."""

    def __init__(self, longest: int, parts: int):
        self.longest, self.parts = longest, parts
        self.numbers, self.runs, self.new = _Numbers({b".": 0}), [], []

    def add(self, text: bytes, before: list[bytes]) -> list[bytes]:
        """Take one text, or a slice that follows the words ``before``; gives the words before the next slice."""
        words = text.translate(_PLAIN).replace(b".", b" . ").split()
        run = [*before, *words]
        self.runs += [np.fromiter(map(self.numbers.__getitem__, run), np.int64, len(run)), np.zeros(1, np.int64)]
        self.new += [np.arange(len(run)) >= len(before), np.zeros(1, bool)]
        return run[-self.longest + 1:]

    def dealt(self) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
        """Partition, phrases and their counts."""
        # A phrase counts where its last word is new.
        ids, new = np.concatenate(self.runs), np.concatenate(self.new)
        phrase, whole = ids, ids > 0
        keys = [ids[whole & new]]
        for width in range(1, self.longest):
            whole = whole[:-1] & (ids[width:] > 0)
            phrase = phrase[:-1] << _NUMBER_BITS | ids[width:]
            keys.append(phrase[whole & new[width:]])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        mask = (1 << _NUMBER_BITS) - 1
        places = [keys >> _NUMBER_BITS * k & mask for k in range(MOST_WORDS - 1, -1, -1)]
        names = list(self.numbers)
        hashes = word_hashes(names)
        owner = (joined(joined(hashes[places[0]], hashes[places[1]]), hashes[places[2]]) % np.uint64(self.parts)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        owner, counts = owner[order], counts[order]
        names[0] = b""
        texts = [b" ".join((names[a], names[b], names[c])).lstrip() for a, b, c in zip(*(p[order].tolist() for p in places))]
        cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(owner)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                yield int(owner[start]), texts[start:end], counts[start:end]


def text_slices(text: bytes) -> Iterator[bytes]:
    """A text in slices of bounded size that end after a word."""
    start = 0
    while len(text) - start > _BYTES_AT_ONCE and (end := _AFTER_WORD.search(text, start + _BYTES_AT_ONCE)):
        yield text[start:end.start()]
        start = end.start()
    yield text[start:]


def misra_gries(summaries: Iterable[tuple[list[bytes], np.ndarray]], capacity: int) -> dict[bytes, int]:
    """Merge counts into ``capacity`` counters at most.

    When there are more, all lose what the first one beyond the capacity has. Every
    count falls short by at most the whole mass divided by ``capacity + 1``.
    """
    kept: dict[bytes, int] = {}
    for phrases, counts in summaries:
        for phrase, count in zip(phrases, counts.tolist()):
            kept[phrase] = kept.get(phrase, 0) + count
        if len(kept) > capacity:
            held = np.fromiter(kept.values(), np.int64, len(kept))
            cut = int(np.partition(held, len(held) - capacity - 1)[len(held) - capacity - 1])
            kept = {p: n - cut for p, n in kept.items() if n > cut}
    return kept


def exact_counts(summaries: Iterable[tuple[list[bytes], np.ndarray]], phrases: Iterable[bytes]) -> dict[bytes, int]:
    """Full counts of the given phrases."""
    counts = dict.fromkeys(phrases, 0)
    for names, numbers in summaries:
        for name, number in zip(names, numbers.tolist()):
            if name in counts:
                counts[name] += number
    return counts


def frequent_phrases(docs: DataFrame, longest: int, threshold: int, words: int) -> DataFrame:
    """``lang, phrase, f`` of all phrases up to ``longest`` words that occur ``threshold`` times or more.

    ``docs`` has ``lang`` and ``text`` without nulls; ``words`` is the number of words in it.
    """
    parts = max(1, math.ceil(longest * words / PART_MASS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counter in counters.items():
                sent = [(part, lang, compress(b"\n".join(names)), compress(numbers.astype("<i8").tobytes()))
                        for part, names, numbers in counter.dealt()]
                if sent:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*sent), (pa.int64(), pa.string(), pa.binary(), pa.binary()))],
                        ["part", "lang", "phrases", "counts"])
            counters.clear()

        held = 0
        for batch in small_batches(batches, 250):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                before: list[bytes] = []
                for piece in text_slices(text.as_py()):
                    if lang not in counters:
                        counters[lang] = PhraseCounter(longest, parts)
                    before = counters[lang].add(piece, before)
                    held += len(piece)
                    if held > _BYTES_HELD:
                        yield from rows()
                        held = 0
        yield from rows()

    def merge(table: pa.Table) -> pa.Table:
        out = []
        for lang in table.column("lang").unique().to_pylist():
            own = table.filter(pa.compute.equal(table.column("lang"), lang))

            def summaries() -> Iterator[tuple[list[bytes], np.ndarray]]:
                for names, numbers in zip(own.column("phrases"), own.column("counts")):
                    yield decompress(names.as_py()).split(b"\n"), np.frombuffer(decompress(numbers.as_py()), "<i8")

            mass = sum(int(numbers.sum()) for _, numbers in summaries())
            counts = exact_counts(summaries(), misra_gries(summaries(), mass // threshold + 1))
            out += [(lang, p.decode(), n) for p, n in counts.items() if n >= threshold]
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "f"])

    sent = docs.select("lang", F.col("text").cast("binary")).mapInArrow(count, "part long, lang string, phrases binary, counts binary")
    return sent.groupBy("part").applyInArrow(merge, "lang string, phrase string, f long")


def _inner(words: Column, longest: int) -> Column:
    """All phrases of two words or more that lie inside a longer one."""
    runs = [F.when(F.size(words) >= start + width - 1, F.array_join(F.slice(words, start, width), " "))
            for width in range(2, longest) for start in range(1, longest - width + 2)]
    return F.array_compact(F.array(*runs)) if runs else F.array().cast("array<string>")


def score(a: Column, left: Column, right: Column) -> Column:
    """``a * a / (left * right)`` in whole millionths; the products may exceed 64 bits."""
    a, left, right = (c.cast("decimal(38,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000), left * right)


def top_phrases(docs: DataFrame, longest: int = 3, threshold: int = 10, most: int = 2000, inside: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` highest phrases.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all
    words of the language; the score is a * a / (l * r) in millionths. Phrases that lie
    inside a longer one in ``inside`` per cent of their occurrences or more are left out.
    """
    if not 2 <= longest <= MOST_WORDS:
        raise ValueError(f"phrases have 2 to {MOST_WORDS} words")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    sizes = stored(texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(_WORD)).cast("long")).alias("n")), "words")
    words = sizes.agg(F.sum("n")).first()[0] or 0
    counts = stored(frequent_phrases(texts, longest, threshold, words), "phrases").withColumn("words", F.split("phrase", " "))
    phrases = counts.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("f").alias("a"))

    # Both parts of a phrase are at least as frequent as the phrase, so they have been counted.
    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = (phrases.select("lang", F.explode(F.when(size > 2, _inner(F.col("words"), longest))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * inside, F.lit(True)))

    # Each share of a language gives its own best first, so that no task ranks all its phrases.
    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = (free.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= most))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
