"""Session settings and shared scratch locations.

Every job calls :func:`prepare` first: it pins the session time zone to UTC
(all event times are UTC epoch milliseconds) and turns on adaptive query
execution, so Spark re-plans joins from runtime sizes, splits skewed join
partitions and coalesces small shuffle partitions. Shuffles start with many
partitions, so that large inputs get more tasks instead of larger ones.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Shuffle partitions before small ones are coalesced; Spark's writers buffer whole tasks above 200.
SHUFFLE_PARTITIONS = 200

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on and return the session."""
    for key, value in _DEFAULTS.items():
        spark.conf.set(key, value)
    start = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", start)
    # by default every path gets a listing task of its own, thousands for small files
    tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and lineage cuts.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    private folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="starforge-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch path and read it back, so that several
    uses of it compute it once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
