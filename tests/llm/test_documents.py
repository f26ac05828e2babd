"""Corpus operators on small made-up documents, compared with plain versions."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeline.llm import decontaminate, exact_dedup, marks, maxent_lm, ngram_join, private_data, substring_dedup
from gaugeline.llm.text import held_out, run_hashes, word_hashes
from tests.llm import brute

SCHEMA = "doc_id long, text string, row string, key int"


def _made_up() -> list[tuple]:
    """Random words with copies, near copies, shared passages, null, empty, short and long texts."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeéß", k=5)) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    passage = prose(12)
    texts = [prose(pick.randint(1, 60)) for _ in range(40)]
    texts += [f"{prose(9)}\n{passage}\t{prose(7)}" for _ in range(8)]
    texts += [texts[3]] * 5 + [texts[3].replace(" ", "  ") + "\n", texts[4].upper()]
    base = prose(80).split()
    texts += [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(0, 30, 3)]
    texts += [None, "", " \n", "one", "one two", "ONE two", " ".join(texts) * 3]
    return [(i, t, "extra", i % 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_made_up(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def plain():
    return [r[:2] for r in _made_up()]


def _by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_exact_copies(docs, plain):
    assert _by_id(exact_dedup.duplicate_groups(docs)) == brute.exact_copies(plain)
    kept = {d for d, row in brute.exact_copies(plain).items() if row[2]}
    rest = exact_dedup.drop_copies(docs)
    assert rest.columns == docs.columns and sorted(r.doc_id for r in rest.collect()) == sorted(kept)


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab"), (2, "c")], "doc_id long, text string")
    groups = exact_dedup.duplicate_groups(rows).collect()
    assert sorted((r.group_size, r.kept) for r in groups) == [(1, True), (3, False), (3, False), (3, True)]
    assert exact_dedup.drop_copies(rows).count() == 2


def test_golomb_codes_read_back():
    for values in ([], [0], [5, 6, 7], [2**63, 2**64 - 1], sorted(random.Random(1).sample(range(2**40), 500))):
        code = exact_dedup.golomb_encode(np.array(values, np.uint64))
        assert exact_dedup.golomb_decode(code).tolist() == values


@pytest.mark.parametrize("length", [8, 11])
def test_repeated_passages(docs, plain, length):
    found = substring_dedup.remove_repeats(docs, length)
    digests = found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256))
    assert _by_id(digests) == brute.repeated_passages(plain, length)


def test_windows_around_a_common_line_are_split(spark, monkeypatch):
    pick = random.Random(11)
    words = lambda n: ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]
    line = min((words(8) for _ in range(3000)), key=lambda w: int(run_hashes(word_hashes([x.encode() for x in w]), 8)[0]))
    rows = [(i, " ".join(words(12) + line + words(12))) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(substring_dedup, "PART_WINDOWS", 800)
    sizes = substring_dedup.dealt_windows(docs, 12).groupBy("part").agg(F.sum(F.octet_length("windows") / 7).alias("n")).collect()
    assert sum(r.n for r in sizes) > 5000 and max(r.n for r in sizes) < 800
    found = substring_dedup.remove_repeats(docs, 12).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256))
    assert _by_id(found) == brute.repeated_passages(rows, 12)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates(docs, plain, width, percent):
    want = brute.near_duplicates(plain, width, percent)
    assert _by_id(ngram_join.near_duplicates(docs, width, percent)) == want
    kept = sorted(d for d, (_, first) in want.items() if d == first)
    assert sorted(r.doc_id for r in ngram_join.drop_near_copies(docs, width, percent).collect()) == kept


@pytest.mark.parametrize("chunk", [1, 400])
def test_sets_of_several_chunks_are_compared(docs, plain, monkeypatch, chunk):
    monkeypatch.setattr(ngram_join, "_CHUNK", chunk)
    assert _by_id(ngram_join.near_duplicates(docs, 4, 85)) == brute.near_duplicates(plain, 4, 85)


def test_more_owners_get_no_more_bytes():
    pick = random.Random(5)
    texts = [" ".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=200)).encode() for _ in range(300)]
    no_copies = SimpleNamespace(value=np.zeros(2**marks.SLOT_BITS, np.uint64))

    def sent(owners: int) -> int:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
        return sum(len(x) for out in ngram_join._send(4, owners, no_copies)(iter([batch]))
                   for row in out.to_pylist() for x in row.values() if isinstance(x, bytes))

    assert sent(1000) == sent(10) < 9 * 300 * 200


def test_large_families_are_compared_in_blocks(docs, plain, monkeypatch):
    monkeypatch.setattr(ngram_join, "_BLOCK", 3)
    assert _by_id(ngram_join.near_duplicates(docs, 4, 85)) == brute.near_duplicates(plain, 4, 85)


def test_benchmark_passages_with_replaced_words(spark):
    pick = random.Random(3)
    words = lambda n: ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]
    items = [words(20), words(120), words(3)]
    changed = [w if i % 6 else "other" for i, w in enumerate(items[0])]
    texts = [words(30) + items[0] + words(5), changed, items[0][:10] + words(10), words(9) + items[1][40:110],
             items[2] + words(4), words(50), []]
    docs = spark.createDataFrame([(i, " ".join(t).upper(), i) for i, t in enumerate(texts)] + [(7, None, 0)],
                                 "doc_id long, text string, words int")
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, bench).collect()}
    assert found == {(0, 0), (1, 0), (3, 1), (4, 2)}
    rest = decontaminate.drop_contaminated(docs, bench)
    assert rest.columns == docs.columns and sorted(r.doc_id for r in rest.collect()) == [2, 5, 6, 7]


def test_personal_data_and_contexts(spark):
    # Made-up addresses and numbers.
    texts = ["mail ann@example.com, 10.0.0.256 or 10.0.0.25", "é card 4111 1111 1111 1111 and 4111 1111 1111 1112", None, "",
             "call +1 (414) 555-7134 now", "1" * 5000, "+" + "1-" * 20]
    texts += [f"contact: user{i}@example.org" for i in range(9)] + ["contact: hidden_77x", "random word_881 here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in private_data.find_private_data(rows).collect()}
    values = lambda i, kind: [texts[i][s.start:s.end] for s in found[i][kind]]
    assert values(0, "email") == ["ann@example.com"] and values(0, "ip") == ["10.0.0.25"]
    assert values(1, "card") == ["4111 1111 1111 1111"]
    assert values(4, "phone") == ["+1 (414) 555-7134"]
    assert values(16, "id") == ["hidden_77x"] and not found[17]["id"]
    assert not any(found[i][k] for i in (2, 3, 5, 6) for k in ("email", "ip", "card", "phone"))


def test_fixed_kinds_against_plain_patterns(spark):
    # Made-up strings of the characters that the patterns are about.
    pick = random.Random(9)
    parts = [*"019+-. @()_%a:", "4111 1111 1111 1111", "10.0.0.1", "ab@c.de", ".255", "+49 30 1234567", "\U0001f600 é", "00"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(1500)]
    texts += [" ".join(texts), "mail a@b.cd, " * 3000 + "x_12345 " * 3000, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    kinds = [k.name for k in private_data.KINDS]
    found = {r.doc_id: {k: [(s.start, s.end) for s in r[k]] for k in kinds} for r in private_data.pattern_spans(rows).collect()}
    assert found == {i: brute.fixed_kinds(t or "") for i, t in enumerate(texts)}


def test_contexts_are_told_from_ordinary_words(spark):
    # Made-up keys. "the" stands before some numbers, but mostly before words.
    pick = random.Random(4)
    keys = ["".join(pick.choices("0123456789abcdef", k=40)) for _ in range(12)]
    texts = [f'the cat and the dog saw the {4111111111110000 + i} token = "{k}" on the mat' for i, k in enumerate(keys)]
    texts += ['then token = "short77" was the 123456789 end', "a" * 1_000_000 + " me@example.org " + "7" * 1_000_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, context string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.id] for r in private_data.find_private_data(rows).collect()}
    assert found == {**{i: [k] for i, k in enumerate(keys)}, 12: ["short77"], 13: []}


def test_language_model_prefers_seen_texts(spark):
    pick = random.Random(5)
    line = "the cat sat on the mat and saw a dog".split()
    texts = [" ".join(line[i % 3:]) for i in range(60)] + [" ".join(pick.choices(line, k=9)) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    apart = held_out("doc_id", 7, 2)
    rows = maxent_lm.score(docs, apart).collect()
    assert len(rows) == len(texts) and all(r.score < 0 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 60]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_against_plain_counts(docs, plain):
    apart = held_out("doc_id", 7, 2)
    held = {r.doc_id for r in docs.where(apart).select("doc_id").collect()}
    found, want = _by_id(maxent_lm.score(docs, apart)), brute.likelihood(plain, held, maxent_lm.STRENGTHS)
    assert found.keys() == want.keys()
    for doc_id, row in want.items():
        assert found[doc_id][:4] == row[:4] and found[doc_id][4:] == pytest.approx(row[4:])


def test_every_rare_word_tells_the_next(spark):
    pairs = [(f"first{i}x", f"then{i}ing") for i in range(200)]
    texts = [" ".join(p) for p in pairs] * 5
    right, wrong = [" ".join(p) for p in pairs], [f"{pairs[i][0]} {pairs[i - 1][1]}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts + right + wrong)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in maxent_lm.score(docs, F.col("doc_id") >= 1000).collect()}
    assert all(scores[1000 + i] > scores[1200 + i] + 1 for i in range(200))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    apart = held_out("doc_id", 7, 2)
    for df in (exact_dedup.duplicate_groups(none), substring_dedup.remove_repeats(none), ngram_join.near_duplicates(none),
               decontaminate.contaminated(docs, bench), private_data.find_private_data(none),
               maxent_lm.score(none, apart)):
        assert df.count() == 0


def test_likelihood_moves_counts_and_not_texts(spark):
    docs = spark.createDataFrame([(i, f"word{i} and more") for i in range(50)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        rows = maxent_lm.score(docs, F.lit(False))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert rows.count() == 50 and not [t for t in spark.catalog.listTables() if t.name.startswith("bundles")]
