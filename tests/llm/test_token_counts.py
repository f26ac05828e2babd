"""Numbers of tokens, compared with the tokenizer on whole texts."""

from __future__ import annotations

import os
import random

import pytest

from gaugeline.llm import token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")

pytestmark = pytest.mark.skipif(not os.path.isfile(WORDS), reason="needs tokenizers in TOKENIZER_DIR")


def _odd_texts() -> list[str]:
    parts = ["the", " ", "  ", "\n", "é", "é", "ß", "12", "'s", "?!", "日本", "🙂", "́", "ing", "\x85", "\x1c", "\xa0", "_", "²", "\t", "Σ",
             "<|endoftext|>", "<|startoftext|>", "<|", "7", "१", "ﬁ"]
    pick = random.Random(1)
    return ["", " \n", "a" * 3000, "x1" * 4000, "word " * 4000, *("".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(300))]


def test_counts_equal_the_library(spark):
    texts = _odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(-1, None, 0), (-1, None, 0), (None, "one two", 0)],
                                 "doc_id long, text string, n_tokens int").repartition(3)
    with open(WORDS, encoding="utf-8") as lines:
        library = token_counts.load(lines.read())
    want = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    found = [tuple(r) for r in token_counts.count_tokens(docs, WORDS).collect()]
    assert sorted(found, key=str) == sorted([*want, (-1, 0, 0), (-1, 0, 0), (None, 7, 2)], key=str)
    assert token_counts.count_tokens(docs.limit(0), WORDS).count() == 0


def test_batches_hold_about_equal_bytes():
    pick = random.Random(2)
    parts = [b"x" * pick.randint(1, 50) for _ in range(500)]
    batches = list(token_counts.balanced(parts, 1000))
    assert sum(batches, []) == parts and all(1000 <= sum(map(len, b)) < 1050 for b in batches[:-1])


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as lines, pytest.raises(ValueError):
        token_counts.load(lines.read())
