"""The corpus jobs over a folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import (byte_bpe, collocations, compression_quality, decontaminate, exact_dedup, maxent_lm, merkle, ngram_join,
                           private_data, substring_dedup, token_counts, toxicity)
from gaugeline.llm.text import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_ranks(folder: str) -> str:
    """The multilingual rank file in a folder of tokenizers."""
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one that stays of each."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 or more words that occur elsewhere too."""
    kept = substring_dedup.remove_repeats(table(spark, folder, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 per cent of their four-word shingles."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"), width=4, percent=85)


def token_round_trip(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``rank_file`` defaults to the multilingual ranks in the folder ``TOKENIZER_DIR``.
    """
    path = rank_file or token_ranks(os.environ["TOKENIZER_DIR"])
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def _scored(scores: DataFrame, modulus: int, remainder: int, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out("doc_id", modulus, remainder).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"), ~held_out("doc_id", 3, 1))
    return _scored(toxicity.score(docs, model), 3, 1, 0.7)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    model = compression_quality.fit(docs, table(spark, folder, "labels"), ~held_out("doc_id", 5, 0))
    return _scored(compression_quality.score(docs, model), 5, 0, 0.3)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from training."""
    return maxent_lm.score(table(spark, folder, "documents"), held_out("doc_id", 7, 2))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row for each document and item."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the fixed kinds, and all spans as text."""
    found = private_data.find_private_data(table(spark, folder, "documents"))
    kinds = [k.name for k in private_data.KINDS]

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    base = F.concat(*(listed(k) for k in kinds))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, listed("id")), ",").alias("spans"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 2,048 tokens.

    ``tokenizer_file`` defaults to the lower-case word tokenizer in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash tree over all documents, by language, and a trial of it.

    The trial lower-cases the text of every document whose id's crc32 is divisible by
    three; ``verified`` tells whether the document's proof still leads to the root.
    """
    docs = table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = merkle.digest(*(merkle.field(lowered if c == "text" else F.col(c)) for c in fields))
    rows = merkle.manifest(docs, fields, beside={"tampered": F.when(held_out("doc_id", 3, 0), tampered)})
    folded = merkle.fold(F.coalesce("tampered", "leaf"), F.col("proof"))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
                       folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language."""
    return collocations.top_phrases(table(spark, folder, "documents"), longest=3, threshold=10, most=2000)
