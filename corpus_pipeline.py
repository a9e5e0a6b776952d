"""Corpus pipeline: from raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, as a written table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import exact, packing, quality, simhash, toxicity
from tabprep.llm.storage import materialise, table
from tabprep.llm.vocabulary import Vocabulary, vocabulary_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are likelier ordinary than toxic; null and empty texts are ordinary."""
    model = toxicity.learn(docs, table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are likelier good than poor; null texts count as empty. Without labels, all stay."""
    model = quality.learn(docs, table(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) >= 0.5)


def keep_one(docs: DataFrame, kept_ids: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``kept_ids`` selects, given ``doc_id`` and ``text`` with an id that no two rows share.

    That id is the place in the written table, after ``doc_id``, so of equal texts the
    smallest document stays; rows without an id come last. All columns stay, whatever their names.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    kept = kept_ids(docs.select(place.alias("doc_id"), "text")).select(F.col("id").alias("kept"))
    rows = docs.select(place.alias("place"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return rows.join(kept, rows.place == kept.kept, "left_semi").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with equal text. Null texts count as empty, and one empty text stays."""
    return keep_one(docs, lambda rows: exact.duplicate_groups(rows).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with nearly equal fingerprints. Null texts count as empty, like above."""
    return keep_one(docs, lambda rows: simhash.near_duplicate_groups(rows).filter("id = component"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, Vocabulary(spark, vocabulary_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
