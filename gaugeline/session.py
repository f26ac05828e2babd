"""Session settings and shared folders.

Everything here reads the session first and only fills in what is unset, so a
cluster's own configuration always wins.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Settings the jobs rely on. Timestamps are UTC wall-clock values, so the
# session zone must be UTC for parsing offsets and formatting months.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Store timestamps with min/max statistics so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or get) a session with the settings this library expects."""
    builder = SparkSession.builder.master(master).appName("gaugeline")
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**DEFAULT_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a distributed file system path). Only a
    local-mode session, such as a test, falls back to a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running gaugeline jobs")
    root = tempfile.mkdtemp(prefix="gaugeline-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


# Streams keep their state in at least this many partitions, also where few cores are known yet.
LEAST_STATE_PARTITIONS = 16


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with state in about two partitions for each core, or fewer if the session says so.

    Every micro-batch opens and saves each partition of the state, however few rows it
    has, and every task reports on all of them. A checkpoint keeps the number it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/work/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared root and read them back.

    Later steps then see the same rows, even if an executor is lost, and don't compute them again.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
