"""Old documents, moved out of the live table.

The rows are copied first. One record then makes them appear in the archive and
disappear from the live table, so each row is in exactly one of the two at any
time, wherever a move stops. Files of the live table stay until it is compacted.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.sources.parts import PartTable
from gaugeline.sources.store import MOVED_FOLDER, MetricsStore, highest_id


def archive(store: MetricsStore) -> PartTable:
    """The archive beside the store's metrics."""
    return PartTable(store.spark, store.path("archive"), schemas.METRICS, f"{store.metrics_path}/{MOVED_FOLDER}")


def move_old(store: MetricsStore, cutoff: str) -> int:
    """Move metrics rows with a timestamp up to ``cutoff`` to the archive; gives their number.

    A second call moves only what has come since. Ids stay, and later rows get higher ones.
    """
    through = highest_id(store.spark, [store.metrics_path])
    old = store.metrics().where(F.col("timestamp") <= F.lit(cutoff).cast("timestamp_ntz"))
    record = archive(store).add(old, cutoff=cutoff, through=through)
    return record["rows"] if record else 0
