"""Bounded samples of labelled documents, for fitting small classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """``doc_id, label, text``: up to ``per_class`` labelled documents of each class.

    Rows are picked by a hash of their id. Null labels and texts are left out.
    The ids, ``2 * per_class`` at most, are broadcast.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & usable).select(
        "doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(reduce(DataFrame.unionByName, picked)), "doc_id"))
