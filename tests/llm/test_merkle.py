"""Hash trees and proofs, compared with a plain tree in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gaugeline.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for every node its siblings level by level."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        nodes = [H(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """``doc_id, leaf, subroot, root, siblings`` of every row."""
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang: dict = {}
    for r in rows:
        by_lang.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, H(*map(written, r)), r[0]))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [(sorted(by_lang[lang]), *plain_tree([x[2] for x in sorted(by_lang[lang])])) for lang in langs]
    root, upper = plain_tree([t[1] for t in trees])
    return sorted((str(leaf[3]), leaf[2], subroot, root, "".join(own + above))
                  for (leaves, subroot, proofs), above in zip(trees, upper) for leaf, own in zip(leaves, proofs))


def _made_up() -> list[tuple]:
    sizes = {None: 3, "": 1, "en": 600, "de": 65, "é": 8, "zz": 9}
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i += 7
            rows.append((i * 31 % 9973, None if i % 3 else "web", lang, i, None if i % 11 == 0 else f"Text Ä {i}"))
    return rows + [rows[10], rows[10], (None, None, "de", None, None), (rows[20][0], "other", "en", 0, "")]


@pytest.mark.parametrize("levels", [3, 1])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    docs = spark.createDataFrame([(*r, "x", 1) for r in _made_up()],
                                 "doc_id long, source string, lang string, n_chars int, text string, leaf string, size int")
    found = merkle.manifest(docs.repartition(5), FIELDS, beside={"size": F.col("size")})
    folded = merkle.fold(F.col("leaf"), F.col("proof"))
    rows = found.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof")).alias("all"), "size", folded.alias("folded")).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in rows) == plain_manifest(_made_up())
    assert all(r.folded == r.root and r.size == 1 for r in rows)


def test_changed_rows_fail_and_small_tables(spark):
    schema = "doc_id long, lang string, text string"
    one = merkle.manifest(spark.createDataFrame([(1, "en", "a")], schema), ["doc_id", "text"]).first()
    assert one.leaf == one.subroot == one.root == H("1:1", "1:a") and one.proof == []
    rows = merkle.manifest(spark.createDataFrame([(i, "en", "a") for i in range(20)], schema), ["doc_id", "text"])
    other = merkle.fold(merkle.digest(merkle.field(F.col("doc_id")), merkle.field(F.lit("b"))), F.col("proof"))
    assert rows.where(other == F.col("root")).count() == 0
    assert merkle.manifest(spark.createDataFrame([], schema), ["doc_id", "text"]).count() == 0
