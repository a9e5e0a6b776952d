"""SimHash near-duplicates, found by multi-index hashing.

Fingerprints are cut into as many segments as the index has tables. Two
fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits // tables`` bits in one segment or another, so looking up the small
Hamming ball around each segment finds every such pair. Each match is then
verified over all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabprep.llm.components import connected_components
from tabprep.llm.storage import materialise, table

HASH_SEED = 42
BITS = 64
# The eight bits of every byte value, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space after lower-casing A-Z. Fewer words than
    a shingle count as one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text_col: str, shingle_words: int, out_col: str) -> DataFrame:
    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(out_col, fingerprint(F.col(text_col)))


def close_pairs(prints: DataFrame, max_bits: int = 3, tables: int = 2) -> DataFrame:
    """All pairs ``a``, ``b`` of the distinct values of ``prints`` (one long column) within ``max_bits`` bits."""
    width = BITS // tables
    radius = max_bits // tables
    ball = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    prints = prints.toDF("print").distinct()
    segments = prints.select("print", F.posexplode(F.array(*[
        F.shiftrightunsigned("print", i * width).bitwiseAND((1 << width) - 1) for i in range(tables)]))
        .alias("part", "segment"))
    # Of two segments that differ, the smaller one looks up the larger one.
    probes = (segments.withColumn("flips", F.explode(F.array(*[F.lit(b).cast("long") for b in ball])))
              .select(F.col("print").alias("a"), "part", F.col("segment").bitwiseXOR(F.col("flips")).alias("sought"),
                      F.col("segment").alias("own"))
              .filter("sought >= own"))
    return (probes.join(segments.select(F.col("part").alias("in_part"), "segment", F.col("print").alias("b")),
                        (F.col("part") == F.col("in_part")) & (F.col("sought") == F.col("segment"))
                        & ((F.col("own") != F.col("sought")) | (F.col("a") < F.col("b")))
                        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` (smallest id reachable over links) of every row.

    Rows link if their fingerprints differ in at most ``max_bits`` bits. Null and
    empty texts have fingerprint 0 and link like any other. Repeated rows stay.
    """
    rows = with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text",
                            shingle_words, "fingerprint").select("id", "fingerprint")
    rows = materialise(rows, "simhash")
    smallest = rows.groupBy("fingerprint").agg(F.min("id").alias("low"))
    groups = connected_components(close_pairs(rows.select("fingerprint"), max_bits))
    linked = smallest.join(groups, smallest.fingerprint == groups.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    lowest = linked.groupBy("component").agg(F.min("low").alias("lowest"))
    named = linked.join(lowest, "component").select("fingerprint", F.col("lowest").alias("component"))
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document, and the smallest document of its near-duplicate group."""
    return near_duplicate_groups(table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
