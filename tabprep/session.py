"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the operators are designed around. AQE re-plans joins at runtime
# (broadcasting small sides it has measured) and splits skewed join partitions;
# the session time zone is pinned so day boundaries are UTC. Stream
# de-duplication keeps every record key it has seen (a re-delivered export can
# arrive at any time), so state lives in RocksDB, on disk, not in executor heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tabprep", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write materialised intermediate tables and their outputs below it, so
    lost executors never lose more than a stage. The folder must be set on the
    session (``spark.checkpoint.dir``); nothing falls back to a local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running this job"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tabprep/{job}/{uuid.uuid4().hex}"


def write_through(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Later steps start from the written table, read only the columns they use, and
    Spark knows its size, so it broadcasts the table in joins exactly when it is small.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Parquet packs records to a twentieth of their size in memory, so a task that sorts what it reads needs short input.
BYTES_PER_TASK = "16m"


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change session settings for the jobs that run inside.

    They belong to the session, so enter this before jobs run side by side, not in them.
    """
    usual = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


@contextmanager
def long_tables(spark: SparkSession, bytes_per_task: str = BYTES_PER_TASK) -> Iterator[None]:
    """Let jobs that run inside read files in short tasks, whatever the table's length, and write smaller files."""
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task, "spark.sql.parquet.compression.codec": "zstd"}):
        yield


def side_by_side(*jobs: Callable[[], Any]) -> list:
    """Run jobs that don't depend on each other at the same time; their results, in order.

    Jobs over distinct values or fitted state are small, and one at a time would leave most cores idle.
    """
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [f.result() for f in [pool.submit(inherit(job)) for job in jobs]]
