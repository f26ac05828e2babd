"""Steps along a time line that is too long for one task.

A plain window over all rows, or over one busy user's rows, runs in a single
task. Here the rows are range-partitioned and sorted instead, so that each
partition holds one slice of the time line. Every slice is worked through on its
own, and what it needs from the slices before it is carried over from one small
row for each slice.

* ``with_latest`` gives each row the latest row of another series before it.
* ``with_previous`` gives each row the row before it.
* ``runs`` joins neighbouring rows, for instance those less than a pause apart.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.session import written


def in_slices(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``slice``, the number of their partition when all are sorted by ``order``.

    End ``order`` with a unique column, so that many rows with equal times still
    spread over many slices.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ranged.withColumn("slice", F.spark_partition_id()), "time-line")


def _carried(ends: DataFrame, value: str) -> DataFrame:
    """``slice, carried``: the latest ``value`` of the slices before each one (one row for each slice)."""
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return ends.select("slice", F.last(value, ignorenulls=True).over(earlier).alias("carried"))


def with_latest(rows: DataFrame, others: DataFrame, time: str = "timestamp", tie: str = "id", name: str = "latest") -> DataFrame:
    """Adds ``name``, the row of ``others`` with the latest time at or before the row's own.

    Among several with that time the highest ``tie`` counts. ``name`` is a struct of
    the other row's columns, NULL where no row comes before. Rows without a time get
    NULL, and other rows without a time are never taken.
    """
    own, other = (F.struct(*(F.col(f"`{c}`") for c in df.columns)) for df in (rows, others))
    keys = [F.col(time).alias("at"), F.col(tie).alias("tie")]
    line = others.where(F.col(time).isNotNull()).select(
        *keys, F.lit(0).alias("side"), F.lit(None).cast(rows.schema).alias("row"), other.alias("other"))
    line = line.unionByName(rows.select(
        *keys, F.lit(1).alias("side"), own.alias("row"), F.lit(None).cast(others.schema).alias("other")))
    order = ["at", "side", "tie"]
    sliced = in_slices(line, order)
    ends = sliced.groupBy("slice").agg(F.max_by("other", F.when(F.col("side") == 0, F.struct("at", "tie"))).alias("other"))
    within = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each slice, so its size is bounded by the number of partitions.
    filled = (sliced.join(F.broadcast(_carried(ends, "other")), "slice")
              .withColumn("other", F.coalesce(F.last("other", ignorenulls=True).over(within), "carried")))
    return filled.where("side = 1").select("row.*", F.col("other").alias(name))


def _row_before(sliced: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``before``, the ``order`` columns of the row before in the whole line."""
    place = F.struct(*order)
    ends = sliced.groupBy("slice").agg(F.max(place).alias("last"))
    before = F.coalesce(F.lag(place).over(Window.partitionBy("slice").orderBy(*order)), "carried")
    return sliced.join(F.broadcast(_carried(ends, "last")), "slice").withColumn("before", before).drop("carried")


def _same_keys(keys: list[str]) -> Column:
    """Whether the row before has equal keys; NULLs count as equal."""
    return reduce(Column.__and__, [F.col("before")[key].eqNullSafe(F.col(key)) for key in keys], F.col("before").isNotNull())


def with_previous(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Adds ``previous``: the ``order`` columns of the row before among rows with equal keys, NULL for the first."""
    line = _row_before(in_slices(df, [*keys, *order]), [*keys, *order])
    previous = F.struct(*(F.col("before")[c].alias(c) for c in order))
    return line.withColumn("previous", F.when(_same_keys(keys), previous)).drop("before", "slice")


def runs(df: DataFrame, keys: list[str], opens: Callable[[Column], Column],
         totals: dict[str, tuple[Callable[[Column], Column], Column]], time: str = "timestamp", tie: str = "id") -> DataFrame:
    """``keys``, ``started`` and the ``totals`` of every run of neighbouring rows.

    Rows with equal keys (NULLs count as equal) are taken in the order of ``time`` and
    ``tie``. A row opens a new run if ``opens`` holds for the time of the row before it.
    Each total is an aggregate that can be applied to its own results, such as a sum
    or a maximum, and its input: a run that lies in several slices is counted in each
    and put together at the end.
    """
    order = [*keys, time, tie]
    sliced = in_slices(df.select(*order, *(c.alias(f"total_{n}") for n, (_, c) in totals.items())), order)
    within = Window.partitionBy("slice").orderBy(*order)
    opened = ~_same_keys(keys) | opens(F.col("before")[time])
    marked = (_row_before(sliced, order).withColumn("opened", F.when(opened, F.col(time)))
              .withColumn("started", F.last("opened", ignorenulls=True).over(within)))
    # What belongs to a run of an earlier slice has no start yet.
    parts = written(marked.groupBy("slice", *keys, "started").agg(
        *(total(F.col(f"total_{n}")).alias(n) for n, (total, _) in totals.items())), "run-parts")
    latest = parts.groupBy("slice").agg(F.max(F.when(F.col("started").isNotNull(), F.struct(*keys, "started"))).alias("run"))
    whole = parts.join(F.broadcast(_carried(latest, "run")), "slice").withColumn("started", F.coalesce("started", "carried.started"))
    return whole.groupBy(*keys, "started").agg(*(total(F.col(n)).alias(n) for n, (total, _) in totals.items()))
