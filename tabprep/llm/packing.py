"""Packing of tokenised documents into sequences of fixed length.

Best fit runs over the histogram of piece lengths, whose size depends on the
sequence length only. It plans runs of slots: so many pieces of one length go to
consecutive sequences. Each piece then takes the slot of its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabprep.llm.storage import materialise, table
from tabprep.llm.vocabulary import Vocabulary, vocabulary_file

ROWS_PER_SHARD = 200_000


class Run(NamedTuple):
    """``pieces`` pieces of ``length``, by rank from ``first_rank``, ``per_sequence`` to each sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_runs(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Best fit, longest pieces first, over counts of pieces by length."""
    runs: list[Run] = []
    free: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), sorted
    opened = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(free, (length, -1, -1))
            if at < len(free):
                room, first, n = free.pop(at)
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = min(room // length, left)
            used = min(n, left // each)
            runs.append(Run(length, rank, used * each, first, each, capacity - room))
            for rest in ((room - each * length, first, used), (room, first + used, n - used)):
                if rest[0] and rest[2]:
                    insort(free, rest)
            left -= used * each
            rank += used * each
    return runs


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The pieces of every document's ids, ``end_id`` last: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents of over ``capacity`` ids are cut. All pieces but the first then
    have ``capacity`` ids. A null text counts as empty: its piece holds ``end_id``.
    """

    @pandas_udf("array<struct<start:long,length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.encoding()
        for texts in batches:
            found = []
            for text in texts:
                ids = np.array([*encoder.encode_ordinary(text or ""), end_id], dtype="<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity), len(ids)]
                found.append([{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                              for a, b in zip(cuts, cuts[1:])])
            yield pd.Series(found)

    return (docs.select(F.col(id_col).alias("id"), pieces(F.col(text_col)).alias("pieces"))
            .select("id", F.posexplode_outer("pieces").alias("piece", "at")).select("id", "piece", "at.*"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with columns ``id``, ``piece`` and ``length``) with their ``sequence_id`` and ``offset``.

    ``pieces`` is read several times, so it should be a written table. Ranks within a
    length are counted in shards first, so a length that many pieces share is spread
    over tasks.
    """
    spark = pieces.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-pieces.count() // ROWS_PER_SHARD))
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))
    counts = sharded.groupBy("length", "shard").count()
    by_shard = Window.partitionBy("length").orderBy("shard")
    bases = counts.withColumn("base", F.sum("count").over(by_shard) - F.col("count")).drop("count")
    # At most ``capacity`` rows, however many pieces there are.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        plan_runs(histogram, capacity), "run_length long, first_rank long, pieces long, first_sequence long, "
        "per_sequence long, run_offset long")
    in_shard = Window.partitionBy("length", "shard").orderBy("id", "piece", "start", "ids_crc32")
    ranked = (sharded.withColumn("local", F.row_number().over(in_shard) - 1).join(bases, ["length", "shard"])
              .withColumn("rank", F.col("base") + F.col("local")))
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (nth >= 0)
                        & (nth < F.col("pieces")))
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("run_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    pieces = materialise(token_pieces(docs, vocabulary, end_id, capacity), "packing")
    return pack(pieces, capacity).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies when all documents are packed into sequences of 1024 tokens."""
    vocabulary = Vocabulary(spark, vocabulary_file("byte_bpe_50k.json"))
    return pack_documents(table(spark, root, "documents"), vocabulary)
