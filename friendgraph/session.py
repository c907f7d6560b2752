"""Spark session settings and shared storage locations.

The jobs are plain DataFrame plans; the settings here only make the
physical plan scale: adaptive query execution re-plans joins at run time
(broadcast when a side turns out small, splits skewed partitions), and
the session time zone is pinned to UTC so timestamps mean the same on
every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # hash instead of sort only where every partition to be hashed is this small
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "friendgraph",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and saved stages.

    Iterative jobs cut their lineage there and multi-stage jobs save their
    intermediate results there, so a lost executor never forces a replay
    from the raw input. The folder must be on storage every executor sees.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return root.rstrip("/")


def has_checkpoint_root(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def save_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write a table once below the checkpoint root and read it back, so later steps start from it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_saved(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run got from `fresh_path` and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
