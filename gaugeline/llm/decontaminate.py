"""Documents that contain passages of a benchmark, with some words replaced.

Texts and benchmark items become words: runs of letters and digits in lower
case. Fixed masks of five words that skip the positions between them give each
place a seed, so a replaced word spoils few seeds. Where a document and an item
share a seed, the two are laid over each other at that place and compared word
by word; the document is contaminated if enough words are equal.

Long items are compared in passages of at most ``PASSAGE`` words that overlap by
half. Null and empty texts contain nothing, and items without words match
nothing. Items with fewer words than a seed covers are compared word by word at
their first word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import marks
from gaugeline.llm.text import stored, whole_text

# Offsets of the words that count; the others are ignored.
MASKS = ((0, 1, 3, 5, 6), (0, 2, 3, 4, 7))
PASSAGE = 50
# Seeds that are broadcast at once; a larger benchmark is searched for in blocks.
BLOCK_SEEDS = 1_000_000


def _words(column: str) -> Column:
    """Hashes of the words of a text."""
    parts = F.split(F.lower(whole_text(column)), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: str, at: str) -> Column:
    """One seed for each mask; a mask that runs over the end gives null."""
    def seed(number: int, mask: tuple[int, ...]) -> Column:
        picked = [F.get(F.col(words), F.col(at) + i) for i in mask]
        return F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(number), *picked))

    return F.array(*(seed(i, m) for i, m in enumerate(MASKS)))


def passages(benchmark: DataFrame) -> DataFrame:
    """``item_id, passage, words``: the parts of every item that are looked for."""
    step = PASSAGE // 2
    starts = F.expr(f"sequence(0, greatest(0, cast(ceil((size(words) - {PASSAGE}) / {step}) AS int)))")
    return (benchmark.select("item_id", _words("text").alias("words")).where("size(words) > 0")
            .select("item_id", "words", F.explode(starts).alias("part"))
            .withColumn("from", F.least(F.col("part") * step, F.greatest(F.lit(0), F.size("words") - PASSAGE)))
            .select("item_id", F.slice("words", F.col("from") + 1, F.lit(PASSAGE)).alias("words")).distinct()
            .withColumn("passage", F.xxhash64("item_id", "words")))


def _equal_words(document: str, shift: Column, passage: str) -> Column:
    """How many words of a passage are equal when it starts at ``shift`` in the document."""
    return F.size(F.filter(F.transform(F.col(passage), lambda w, i: F.when(shift + i >= 0, F.get(F.col(document), shift + i)) == w),
                           lambda same: same))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``key, item_id, start, n_words, n_equal``: the best place of each item in each text.

    ``key`` is the text's xxhash64; ``start`` counts words.
    """
    looked_for = stored(passages(benchmark), "passages")
    places = looked_for.select("item_id", "passage", "words", F.explode(F.expr("sequence(0, size(words) - 1)")).alias("at"))
    short = F.size("words") <= max(m[-1] for m in MASKS)
    seeds = stored(places.select("passage", "at", F.explode(_seeds("words", "at")).alias("seed")).where("seed IS NOT NULL")
                   .unionByName(places.where(short & (F.col("at") == 0)).select("passage", "at", F.xxhash64(
                       F.get("words", F.col("at"))).alias("seed"))), "seeds")
    n = seeds.count()
    has_short = not looked_for.where(short).isEmpty()

    text = whole_text()
    words = docs.select(F.xxhash64(text).alias("key"), _words("text").alias("words"))
    found = words.select("key", "words", F.posexplode_outer("words").alias("place", "word"))
    all_seeds = _seeds("words", "place")
    if has_short:
        all_seeds = F.concat(all_seeds, F.array(F.xxhash64("word")))
    found = found.select("key", "words", "place", F.explode_outer(all_seeds).alias("seed"))

    def search(block: DataFrame) -> DataFrame:
        return (found.join(F.broadcast(block), "seed")
                .select("key", "words", "passage", (F.col("place") - F.col("at")).alias("start"))
                .select("key", "passage", "start", F.slice(
                    "words", F.greatest(F.col("start"), F.lit(0)) + 1, F.lit(PASSAGE)).alias("near")))

    blocks = -(-n // BLOCK_SEEDS) or 1
    hits = reduce(DataFrame.unionByName, [
        search(seeds.where(F.pmod("seed", F.lit(blocks)) == b) if blocks > 1 else seeds) for b in range(blocks)])
    shift = F.least(F.col("start"), F.lit(0))
    n_equal = _equal_words("near", shift, "words")
    return (hits.dropDuplicates(["key", "passage", "start"]).join(looked_for, "passage")
            .select("key", "item_id", "start", F.size("words").alias("n_words"), n_equal.alias("n_equal"))
            .where(F.col("n_equal") * 100 >= percent * F.col("n_words"))
            .groupBy("key", "item_id").agg(F.max_by(F.struct("start", "n_words", "n_equal"), F.struct("n_equal", "start")).alias("best"))
            .select("key", "item_id", "best.*"))


def contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, start, n_words, n_equal`` of every document with a benchmark item."""
    found = stored(contaminated_texts(docs, benchmark, percent), "contaminated")
    names = docs.select("doc_id", F.xxhash64(whole_text()).alias("key"))
    split = marks.marked(names, F.col("key"), marks.bitmap(found, "key"))
    return split.where("__marked").distinct().join(found, "key").select("doc_id", "item_id", "start", "n_words", "n_equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without benchmark items, with all their columns."""
    found = stored(contaminated_texts(docs, benchmark, percent).select("key").distinct(), "contaminated")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(whole_text()).alias("key"))
    split = marks.marked(rows, F.col("key"), marks.bitmap(found, "key"))
    return (split.where("not __marked").select("row.*")
            .unionByName(split.where("__marked").join(found, "key", "left_anti").select("row.*")))
