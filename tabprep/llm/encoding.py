"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding.

A long text is cut into chunks that overlap. The chunks are pre-tokenised in
parallel. A chunk starts in the middle of a word, so its first boundaries may be
wrong; from the first boundary that it shares with the chunk before it, both see
the same pre-tokens. The text is cut there, and the pieces are encoded in
parallel. Boundaries after white space are no cuts: how white space is split
depends on whether a word follows. Where an overlap holds no such boundary (one
word longer than the overlap), the two chunks are joined again and encoded as one
piece, so the ids always equal those of encoding the text at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tabprep.llm.storage import table
from tabprep.llm.vocabulary import SPLIT_PATTERN, Vocabulary, vocabulary_file

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
# A match that ends this close to a chunk's end could have gone on.
LOOK_AHEAD = 4
# Ids are handed on in batches of about this many, however long the texts are.
BATCH_TOKENS = 250_000


def encode(vocabulary: Vocabulary, text: Column) -> Column:
    """Token ids of ``text`` (null: none), encoded at once."""

    @pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.encoding()
        for texts in batches:
            done, tokens = [], 0
            for text in texts:
                done.append(np.array(encoder.encode_ordinary(text or ""), dtype=np.int32))
                tokens += len(done[-1])
                if tokens >= BATCH_TOKENS:
                    yield pd.Series(done)
                    done, tokens = [], 0
            yield pd.Series(done, dtype=object)

    return ids(text)


def decode(vocabulary: Vocabulary, ids: Column) -> Column:
    """The bytes that ``ids`` stand for; they need not be valid UTF-8."""

    @pandas_udf("binary")
    def content(rows: pd.Series) -> pd.Series:
        encoder = vocabulary.encoding()
        return rows.map(lambda ids: b"" if ids is None else encoder.decode_bytes(ids.tolist()), na_action=None)

    return content(ids)


@pandas_udf(StringType())
def ids_sha256(ids: pd.Series) -> pd.Series:
    """Hex digest of the ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda r: hashlib.sha256(np.asarray(r, dtype="<u4").tobytes()).hexdigest())


def _chunks(chunk_chars: int, overlap_chars: int):
    @pandas_udf("array<string>")
    def chunks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [t[i:i + chunk_chars + overlap_chars]
                                    for i in range(0, max(1, len(t)), chunk_chars)])
    return chunks


def _seams(chunk_chars: int, overlap_chars: int):
    """Boundaries to cut at in the overlap at a chunk's head, and in the one at its tail, from each overlap's start."""

    @pandas_udf("head array<int>, tail array<int>")
    def seams(chunks: pd.Series) -> pd.DataFrame:
        pattern = regex.compile(SPLIT_PATTERN)
        heads, tails = [], []
        for chunk in chunks:
            starts = np.fromiter((m.start() for m in pattern.finditer(chunk)
                                  if not chunk[m.start() - 1:m.start()].isspace()), dtype=np.int32)
            starts = starts[(starts <= len(chunk) - LOOK_AHEAD)]
            heads.append(starts[(starts > 0) & (starts < overlap_chars)])
            tails.append(starts[starts > chunk_chars] - chunk_chars)
        return pd.DataFrame({"head": heads, "tail": tails})
    return seams


def text_pieces(chunks: DataFrame, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Overlapping chunks (``row``, ``pos``, ``source``, ``chunk``) stitched to pieces that can be encoded on their own.

    Returns ``row``, ``piece`` (in order), ``source`` (of the row's first chunk) and ``text``.
    """
    order = Window.partitionBy("row").orderBy("pos")
    cuts = (chunks.withColumn("seams", _seams(chunk_chars, overlap_chars)(F.col("chunk")))
            .withColumn("cut", F.when(F.col("pos") == 0, F.lit(0)).otherwise(
                F.array_min(F.array_intersect(F.lag("seams.tail").over(order), F.col("seams.head")))))
            .withColumn("begin", F.coalesce("cut", F.lit(0)))
            .withColumn("end", F.lead("begin").over(order) + chunk_chars)
            .withColumn("piece", F.count("cut").over(order)))
    part = F.substring(F.col("chunk"), F.col("begin") + 1, F.coalesce(F.col("end"), F.length("chunk")) - F.col("begin"))
    return (cuts.withColumn("part", part).groupBy("row", "piece")
            .agg(F.first("source", ignorenulls=True).alias("source"),
                 F.sort_array(F.collect_list(F.struct("pos", "part"))).alias("parts"))
            .select("row", "piece", "source", F.array_join(F.col("parts.part"), "").alias("text")))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with the token ids of its texts in ``ids_col`` (replaced if it exists).

    A null text counts as empty and has no ids. Repeated rows stay. All other
    columns are kept, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    is_long = F.length(text) > chunk_chars
    whole = docs.filter(~is_long).withColumn(ids_col, encode(vocabulary, F.col(text_col)))

    names = docs.columns
    rows = docs.filter(is_long).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("source"),
        _chunks(chunk_chars, overlap_chars)(F.col(text_col)).alias("chunks"))
    # The source row travels with its first chunk only.
    chunks = (rows.select("row", "source", F.posexplode_outer("chunks").alias("pos", "chunk"))
              .withColumn("source", F.when(F.col("pos") == 0, F.col("source")))
              .repartition("row", "pos"))
    pieces = text_pieces(chunks, chunk_chars, overlap_chars).withColumn("ids", encode(vocabulary, F.col("text")))
    stitched = (pieces.groupBy("row")
                .agg(F.first("source", ignorenulls=True).alias("source"),
                     F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
                .select("source.*", F.flatten("pieces.ids").alias("all_ids" if ids_col in names else ids_col)))
    if ids_col in names:
        stitched = stitched.select(*[F.col("all_ids" if c == ids_col else f"`{c}`").alias(c) for c in names])
    return whole.unionByName(stitched)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the digests of both.

    A document whose ``decoded_sha256`` is the digest of its text came back unchanged.
    """
    vocabulary = Vocabulary(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    docs = table(spark, root, "documents").select("doc_id", "text")
    ids = F.col("token_ids")
    return encode_texts(docs, vocabulary).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), ids_sha256(ids).alias("ids_sha256"),
        F.sha2(decode(vocabulary, ids), 256).alias("decoded_sha256"))
