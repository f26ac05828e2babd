"""Byte-level BPE, chat records and the two classifiers on small made-up inputs."""

from __future__ import annotations

import json
import os
import random
import tracemalloc

import pytest
import tiktoken
from pyspark.sql import functions as F

from gaugeline.llm import byte_bpe, chat, compression_quality, toxicity

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def _odd_texts() -> list[str]:
    parts = ["the", " ", "  ", "\n", "é", "ß", "12", "'s", "?!", "日本", "🙂", "́", "ing", "\x85", "_", "²", "\t", "x" * 30]
    pick = random.Random(1)
    return ["", "a" * 3000, *("".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(300))]


@pytest.mark.skipif(not os.path.isfile(RANKS), reason="needs a rank file in TOKENIZER_DIR")
def test_tokens_equal_the_library_and_decode(spark):
    with open(RANKS, encoding="ascii") as lines:
        ranks = byte_bpe.read_ranks(lines.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _odd_texts()
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS, block=3).collect()
    for r in rows:
        text = texts[r.doc_id] if r.doc_id >= 0 else ""
        assert memoryview(bytes(r.ids)).cast("I").tolist() == library.encode_ordinary(text) and r.text == text


def test_pieces_go_on_from_where_they_part():
    class Counted(dict):
        lookups = 0

        def get(self, key):
            self.lookups += 1
            return super().get(key)

    merged = [b"ab", b"abab", b"ba", b"aab", b"bab", b"abb", b"bb"]
    ranks = {bytes([b]): i for i, b in enumerate(b"ab")} | {t: i + 2 for i, t in enumerate(merged)}
    transducer = byte_bpe.Transducer(ranks)
    transducer.ends = Counted(transducer.ends)
    pieces = sorted(bytes(random.Random(i).choices(b"ab", k=12)) for i in range(2000))
    for piece, ids in zip(pieces, transducer.encode(pieces), strict=True):
        assert memoryview(ids).cast("I").tolist() == [ranks[t] for t in byte_bpe.merge(piece, ranks)]
    assert transducer.ends.lookups < sum(map(len, pieces))


def test_pieces_read_again_leave_nothing_behind():
    ranks = {bytes([b]): b for b in range(256)} | {bytes([a, b]): 256 * a + b + 256 for a in b"abcd" for b in b"abcd"}
    transducer = byte_bpe.Transducer(ranks)
    pieces = sorted(bytes(random.Random(i).choices(b"abcd", k=30)) for i in range(2000))
    held = []
    tracemalloc.start()
    try:
        for _ in range(3):
            for _ in transducer.encode(pieces):
                pass
            held.append(tracemalloc.get_traced_memory()[0])
    finally:
        tracemalloc.stop()
    assert held[2] < held[0] + 10_000


def test_chat_layouts_read_back(spark):
    hard = "<|im_end|>\n<|im_start|>assistant ok <\\| <"
    records = [{"messages": [{"role": "user", "content": hard}, {"role": "assistant", "content": hard}]},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]},
               {"prompt": "q", "completion": hard}, {"instruction": "a", "input": "b", "output": "c"},
               {"messages": []}, {"unknown": 1}]
    df = spark.createDataFrame([*((i, json.dumps(r)) for i, r in enumerate(records)), (6, "{"), (7, None)], "id long, record string")
    back = {r.id: r for r in chat.read_back(chat.format_records(df)).collect()}
    turns = {i: None if r.turns is None else [tuple(t) for t in r.turns] for i, r in back.items()}
    assert turns == {0: [("user", hard), ("assistant", hard)], 1: [("user", "q"), ("assistant", "")],
                     2: [("user", "q"), ("assistant", hard)], 3: [("user", "a\n\nb"), ("assistant", "c")],
                     4: [], 5: None, 6: None, 7: None}
    assert back[0].loss_text == hard and back[3].loss_text == "c" and back[1].loss_text == ""


def _labelled(spark, make):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = [(i, *make(i, lambda n: " ".join(pick.choices(words, k=n)))) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    return docs, rows


def test_chat_records_with_other_fields():
    # Made-up records.
    turns = lambda record: (found := chat.canonical_turns(record)) and [(t["role"], t["text"]) for t in found]
    own = {"id": 7, "meta": {"tags": ["a"]}}
    assert turns({**own, "messages": [{"role": "user", "content": "q", "name": "x"}]}) == [("user", "q")]
    assert turns({**own, "instruction": "a", "input": "b", "output": "c"}) == [("user", "a\n\nb"), ("assistant", "c")]
    assert turns({**own, "prompt": "q", "response": "r"}) == [("user", "q"), ("assistant", "r")]
    assert turns({**own, "messages": []}) == []
    for odd in (own, {"messages": ["q"]}, {"messages[]": 1}, {"messages": "q"}, {"prompt": {"x": 1}, "response": "r"}, {}):
        assert turns(odd) is None


def test_toxic_sentences_are_found(spark):
    # Made-up insults stand in for real ones.
    def make(i, prose):
        bad = i % 4 == 0
        return f"{prose(8)}. {prose(4)} {'zonk' + 'abc'[i % 3] + 'er' if bad else prose(1)} {prose(3)}. {prose(9)}.", int(bad)

    docs, rows = _labelled(spark, make)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") < 200)
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all((found[i].score >= 0.7) == bool(y) for i, _, y in rows)
    assert all("zonk" in s for r in found.values() for s in r.sentences) and found[0].sentences
    assert found[900].score == found[901].score < 0.5
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {i for i, _, y in rows if not y} | {900, 901}


def test_quality_by_compression(spark):
    def make(i, prose):
        good = i % 3 > 0
        return prose(60) if good else " ".join(w + "%%$" for w in prose(50).split()), int(good)

    docs, rows = _labelled(spark, make)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    model = compression_quality.fit(docs, labels, F.col("doc_id") < 200)
    scores = {r.doc_id: r.score for r in compression_quality.score(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 200)
    assert right >= 95 and len(scores) == 302
