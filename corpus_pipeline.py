"""Prepares a table of documents for training: clean, without copies, and tokenised.

Each stage takes the documents that the stage before kept. Between stages they
are written as Parquet to the session's shared folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm import byte_bpe, decontaminate, exact_dedup, ngram_join, toxicity
from gaugeline.llm.queries import table, token_ranks
from gaugeline.llm.text import held_out, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the labels doesn't find toxic."""
    model = toxicity.fit(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out("doc_id", 3, 1))
    return toxicity.drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of equal documents."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of documents that share four fifths of their five-word shingles."""
    return ngram_join.drop_near_copies(docs, width=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids, text``: token ids, packed, and the text that they decode to."""
    ranks = token_ranks(os.environ["TOKENIZER_DIR"])
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("n-gram Jaccard join", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
