"""Exact de-duplication of texts in three combining stages.

Copies are first combined within each task, then within salted groups, then over
all salts. Every stage groups by digest and whole text, so only texts that are
really equal are combined, and a text with very many copies never meets in one
task row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.storage import table

SALTS = 16


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _keys(content: Column) -> list[Column]:
    return [F.sha2(content, 256).alias("digest"), F.xxhash64(content).alias("check")]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """``id``, ``keep_id`` (smallest id of its equal texts), ``group_size``, ``kept`` and ``digest`` of every row.

    Rows that repeat the smallest id and its text are all marked kept. Rows without
    an id are never kept unless their whole group has none.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"))
    salted = (rows.select("id", "content", *_keys(F.col("content")),
                          (F.spark_partition_id() % salts).alias("salt"))
              .groupBy("digest", "check", "content", "salt")
              .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (salted.groupBy("digest", "check", "content")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .drop("content"))
    return (rows.select("id", *_keys(F.col("content"))).join(groups, ["digest", "check"])
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the document that stays of those with equal text."""
    return duplicate_groups(table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
