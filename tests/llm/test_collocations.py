"""Telling phrases, compared with plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline.llm import collocations


def plain_phrases(rows: list[tuple], threshold: int, most: int) -> set[tuple]:
    """``lang, rank, phrase, a, l, r, n, score`` from counts of all phrases in memory."""
    counts, total = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        name = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[name] += len(words)
            for size in (1, 2, 3):
                counts[name].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < threshold:
                continue
            if any(len(p) > len(phrase) and n >= threshold and 100 * n >= 50 * a
                   and any(p[i:i + len(phrase)] == phrase for i in range(len(p))) for p, n in f.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])}
    return out


def _made_up() -> list[tuple]:
    pick = random.Random(4)
    words = ["a", "B", "cé", "DÉ", "e'", "f\x85g", "日本", "h"]
    ends = [" ", " ", "  ", "\t", " ", ". ", ",", "\n", "?!"]
    text = lambda n: "".join(pick.choice(words) + pick.choice(ends) for _ in range(n))
    rows = [(i, pick.choice(["en", "en", "de", None, ""]), text(pick.randint(0, 40))) for i in range(150)]
    return rows + [(900, "en", None), (901, "fr", ""), (902, "en", " ..\n"), (903, "en", text(3000)), (5, "en", rows[5][2]), (None, "de", rows[6][2])]


@pytest.mark.parametrize("most", [2000, 3])
def test_phrases_equal_plain_counts(spark, monkeypatch, most):
    monkeypatch.setattr(collocations, "PART_MASS", 4000)
    docs = spark.createDataFrame([(*r, 1, "x") for r in _made_up()], "doc_id long, lang string, text string, n int, phrase string").repartition(4)
    assert {tuple(r) for r in collocations.top_phrases(docs, most=most).collect()} == plain_phrases(_made_up(), 10, most)


def test_phrases_inside_longer_ones_are_left_out(spark):
    # "b c" ends a longer phrase in most of its occurrences, "d e" begins one.
    rows = [(1, "en", "a b c. " * 12 + "b c. " * 4 + "d e f. " * 12 + "d e. " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {tuple(r) for r in collocations.top_phrases(docs).collect()}
    assert {r[2] for r in found} == {"a b c", "d e f"} and found == plain_phrases(rows, 10, 2000)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.top_phrases(docs).count() == 0


def test_long_texts_are_cut_without_losing_phrases(monkeypatch):
    text = b"ab cd ef. gh " * 50
    whole = collocations.PhraseCounter(3, 1)
    whole.add(text, [])
    monkeypatch.setattr(collocations, "_BYTES_AT_ONCE", 7)
    sliced, before = collocations.PhraseCounter(3, 1), []
    for piece in collocations.text_slices(text):
        before = sliced.add(piece, before)
    (_, names, counts), = whole.dealt()
    (_, others, same), = sliced.dealt()
    assert dict(zip(names, counts)) == dict(zip(others, same)) and dict(zip(names, counts))[b"ab cd ef"] == 50


def test_frequent_phrases_survive_a_full_summary():
    pick = random.Random(9)
    stream = [b"often"] * 60 + [b"%d" % pick.randrange(10**6) for _ in range(500)] + [b"twice"] * 10
    pick.shuffle(stream)
    parts = [Counter(stream[i:i + 40]) for i in range(0, len(stream), 40)]
    summaries = [(list(c), np.array(list(c.values()))) for c in parts]
    capacity = len(stream) // 10 + 1
    kept = collocations.misra_gries(summaries, capacity)
    assert len(kept) <= capacity and {b"often", b"twice"} <= kept.keys()
    assert collocations.exact_counts(summaries, kept)[b"often"] == 60


def test_scores_beyond_64_bits(spark):
    # 3,000,000,000 occurrences can't be written out, so the counts are put in place of counted texts.
    big = 3_000_000_001
    row = spark.range(1).select(collocations.score(F.lit(big), F.lit(big + 5), F.lit(big + 7))).first()
    assert row[0] == 10**6 * big * big // ((big + 5) * (big + 7))
