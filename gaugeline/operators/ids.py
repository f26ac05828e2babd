"""Dense, ordered row numbers without a single-partition window.

A global ``row_number()`` sends every row to one task, and
``monotonically_increasing_id`` leaves gaps. Instead:

1. range-partition and sort by the ordering key, so partition ``i`` holds
   smaller keys than partition ``i + 1``;
2. tag each row with its partition and its position inside the partition and
   checkpoint, so the tags are fixed even if an executor is lost and a task
   reruns;
3. count rows per partition (one small row per partition), take a running sum
   over those counts and broadcast it back - its size is bounded by the number
   of partitions, not by the data;
4. number = first + rows in earlier partitions + position in the partition.

Range partitioning samples the full composite key, so a single hot value of
the leading column is still split across partitions when later columns vary.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.session import ensure_checkpoint_dir

_PART = "__part"
_SEQ = "__seq"
_BEFORE = "__before"


def number_rows(df: DataFrame, order_by: list[str | Column], first: int = 1, name: str = "id",
                partitions: int | None = None, presorted: bool = False,
                cache_input: bool = False) -> DataFrame:
    """Add ``name``: consecutive integers from ``first`` following ``order_by``.

    Rows that tie on the whole key get distinct numbers in an unspecified
    order; include a unique column in ``order_by`` for a repeatable result.
    ``presorted`` skips the range exchange when ``df`` is already
    range-partitioned on the leading key and sorted order is all it needs.
    ``cache_input`` keeps an expensive input (such as one computed from JSON
    payloads) on the executors while it is sampled for range bounds and
    shuffled, so it is computed once instead of twice.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if cache_input:
        df = df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if presorted:
        ranged = df
    elif partitions:
        ranged = df.repartitionByRange(partitions, *keys)
    else:
        ranged = df.repartitionByRange(*keys)
    # Persisting first lets the checkpoint write reuse the sorted rows instead
    # of sorting them a second time.
    sorted_rows = (ranged.sortWithinPartitions(*keys)
                   .withColumn(_PART, F.spark_partition_id())
                   .withColumn(_SEQ, F.monotonically_increasing_id())
                   .persist(StorageLevel.MEMORY_AND_DISK_DESER))
    tagged = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    if cache_input:
        df.unpersist()
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias(_BEFORE))
    # One row per partition: a size bound that does not grow with the data.
    joined = tagged.join(F.broadcast(offsets), _PART)
    in_part = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    numbered = joined.withColumn(name, F.lit(first).cast("bigint") + F.col(_BEFORE) + in_part)
    return numbered.drop(_PART, _SEQ, _BEFORE)
