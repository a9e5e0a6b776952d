"""Spreading small, CPU-heavy row sets over every task slot.

Several operators run expensive per-row work (fuzzy matching, the Unicode
fold, text encoders, PCA projection) on the distinct values of a column
instead of on every row. Those distinct sets are small in bytes, so adaptive
execution coalesces the shuffle that produced them into one or two
partitions and a single task would do all the work. Hash-repartitioning them
by value to at least as many partitions as other shuffles have spreads that work over every core;
a repartition with an explicit number is kept as is by adaptive execution,
and hashing by value keeps task retries deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def task_slots(df: DataFrame) -> int:
    """The session's shuffle partitions, or its cores where they are more.

    Under dynamic allocation only a few cores may be registered when a job starts.
    """
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` (all columns when none are given) into ``task_slots`` partitions."""
    return df.repartition(task_slots(df), *(cols or df.columns))
