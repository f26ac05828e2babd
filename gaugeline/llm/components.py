"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``key, component`` for every key in ``links(a, b)``; the component is its smallest key.

    Each step takes the smallest component among the neighbours and then the
    component of that component, so chains shorten to half in a step. The links
    are computed once, for both directions: a second run of the work behind them
    might name other links of the same component.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.select(ways.alias("way")).select("way.*").distinct(), "links")
    found = stored(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("low"))
                   .select("key", F.least("key", "low").alias("component")), "components")
    while True:
        near = (both.join(found.toDF("b", "component"), "b")
                .groupBy(F.col("a").alias("key")).agg(F.min("component").alias("low")))
        lower = found.join(near, "key").select("key", F.col("component").alias("old"), F.least("component", "low").alias("via"))
        step = stored(lower.join(found.toDF("via", "next"), "via", "left")
                      .select("key", "old", F.least("via", "next").alias("component")), "components")
        found = step.select("key", "component")
        if step.where("component != old").isEmpty():
            return found
