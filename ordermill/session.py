"""Session settings, shared scratch locations and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on; a cluster's own values for the rest are kept.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An order with very many lines is split over tasks even where its lines
    # are collapsed after the join; only then are they shuffled once more.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Stream state (line de-duplication, running totals) kept on local disk
    # and checkpointed incrementally, instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Largest row count a lookup table may have and still be broadcast.
BROADCAST_ROW_LIMIT = 200_000


def get_session(app_name: str = "ordermill") -> SparkSession:
    """The active session, or a new one with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only where neither is set, a folder under the session's warehouse is
    chosen and registered as the checkpoint folder; the warehouse lives on
    the same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    """A fresh table name, for runs that must not meet earlier runs' tables."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it is small.

    Larger inputs are returned unmarked and join by shuffle; adaptive
    execution may still broadcast them when their runtime size allows.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism if it has fewer partitions.

    For CPU-heavy per-row work (parsing text lines) on inputs that arrive in
    few splits. Inputs already split at least that finely are returned
    unchanged, so large scans pay no extra shuffle. Only for plain scans:
    counting the partitions of a shuffled frame would run its shuffles.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
