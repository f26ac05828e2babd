"""How the uploading devices are doing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import envelopes
from gaugeline.operators.timeline import with_previous
from gaugeline.session import configure
from gaugeline.sources.tables import read_table


def _requests(posts: DataFrame, source: str, check, ahead: Column) -> DataFrame:
    """One row for each request: whether it is rejected, and how many of its readings are ``ahead`` of its arrival."""
    accepted = F.col("reason").isNull()
    return check(envelopes.unique_requests(posts)).select(
        "sender", "received_at", F.lit(source).alias("source"), "request_id",
        (~accepted).cast("long").alias("rejected"), F.when(accepted, ahead).otherwise(0).cast("long").alias("ahead"))


def device_health(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, rejections, longest silence and readings from the future, for each sender.

    Requests of all upload tables count together. A silence lies between two requests
    that follow each other; of equally long ones the earliest is given. Requests
    without a known sender form a group of their own.
    """
    configure(spark)
    single = (F.col("timestamp") > F.col("received_at")).cast("long")
    checks = {"bucketed_posts": (envelopes.check_bucketed, single), "plain_posts": (envelopes.check_plain, single),
              "array_posts": (envelopes.check_array, envelopes.elements_after(F.col("received_at"))),
              "typed_posts": (envelopes.check_typed, single)}
    requests = reduce(DataFrame.unionByName, [
        _requests(read_table(spark, folder, source), source, *check) for source, check in checks.items()])
    line = with_previous(requests, ["sender"], ["received_at", "source", "request_id"])
    before = F.col("previous.received_at")
    # The smallest of these is the longest silence, and the earliest of equal ones.
    silence = F.when(before.isNotNull(), F.struct((before - F.col("received_at")).alias("length"), before.alias("from"),
                                                  F.col("received_at").alias("until")))
    health = line.groupBy("sender").agg(
        F.count("*").alias("requests"), F.sum("rejected").alias("rejected"), F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"), F.min(silence).alias("silence"), F.sum("ahead").alias("ahead"))
    return health.select("sender", "requests", "rejected", "first_seen", "last_seen", F.col("silence.from").alias("silent_from"),
                         F.col("silence.until").alias("silent_until"), "ahead")
