"""Spark session construction and the shared working folder."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every lakeward job expects: UTC wall clock, adaptive execution with
# skew-join splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keys seen by long-running streams live on disk, not on executor heaps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeward",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for lakeward jobs.

    ``master`` is only set when given, so on a cluster the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; dates and month buckets are UTC in every job."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, saved schemas, tables and event logs live below it,
    so every executor and a restarted driver see the same state.  Only a local
    session without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="lakeward-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder below the checkpoint root that no earlier run has used."""
    return "/".join([checkpoint_root(spark), "lakeward", purpose, uuid.uuid4().hex])


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextlib.contextmanager
def _at_most(spark: SparkSession, setting: str, cap: int):
    """Cap a numeric session setting within the block; the previous value is restored afterwards."""
    before = spark.conf.get(setting, None)
    if before is None or int(before) > cap:
        spark.conf.set(setting, str(cap))
    try:
        yield
    finally:
        if before is not None:
            spark.conf.set(setting, before)
        else:
            spark.conf.unset(setting)


def listing_parallelism(spark: SparkSession):
    """Size the parallel listing of explicit file paths to the cluster.

    Reading a micro-batch of thousands of landed files lists each path; by
    default Spark starts up to 10,000 tiny listing tasks for that, which costs
    more than the listing.  Within the block the task count is capped at twice
    the default parallelism; the previous setting is restored afterwards.
    """
    return _at_most(spark, LISTING_PARALLELISM, max(2 * spark.sparkContext.defaultParallelism, 8))


def state_partitions(spark: SparkSession):
    """Size the state of streams started within the block to the cluster.

    Each micro-batch opens and commits every state partition, however few rows it
    brings, and each of those tasks reports on all partitions to the driver.  So a
    batch's fixed cost grows with the square of their number; one a core keeps all
    cores busy.  A checkpoint keeps the number that it was started with.
    """
    return _at_most(spark, SHUFFLE_PARTITIONS, max(spark.sparkContext.defaultParallelism, 8))
