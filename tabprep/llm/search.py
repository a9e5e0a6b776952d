"""Exact top-k search by inner product: columnar branch and bound.

Candidates lie in vertical layout, one row per dimension. Scores grow by one block of
dimensions at a time. What the dimensions left can still add or take away is at most
the product of both vectors' remaining lengths. Candidates that cannot reach a query's
k best any more are dropped, and the next block is read for the others only.

Queries are broadcast in parts of bounded size; each part passes over all candidates
once, so candidates are never shuffled or paired up in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.integers import NO_ID, is_finite, scaled
from tabprep.llm.storage import materialise, table
from tabprep.operators.spread import spread
from tabprep.session import scratch_path

# Components of queries that are broadcast at once: 16 MB.
QUERY_COMPONENTS = 1 << 21
BLOCK_DIMENSIONS = 16
TILE_QUERIES = 256
FOUND = "query_row long, query_id long, vec_row long, vec_id long, score long"


def _by_length(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, ids and vectors of each length."""
    for _, part in frame.groupby(frame.vector.map(len)):
        yield part.row.to_numpy(), part.id.to_numpy(), np.stack(part.vector.to_numpy()).astype(np.int64)


class Tile:
    """Some queries of one length and the best candidates that a task has found for them so far."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.rows, self.ids, self.vectors, self.k = rows, ids, vectors, k
        # Score, id and row of the best candidates of each query, best first.
        self.best = [np.empty((3, 0), dtype=np.int64) for _ in rows]

    def search(self, rows: np.ndarray, ids: np.ndarray, columns: np.ndarray) -> None:
        """Take in the candidates whose vectors are the columns of ``columns``."""
        width = min(len(columns), self.vectors.shape[1])
        queries, columns = self.vectors[:, :width], columns[:width]
        largest = int(np.abs(queries).max(initial=0)) * int(np.abs(columns).max(initial=0)) * width
        # Sums below 2**53 are exact in floating point, where products are much faster.
        kind, rounding = (np.float64, 1.0) if largest < 2**53 else (np.int64, 4096.0)
        queries, columns = queries.astype(kind), columns.astype(kind)
        starts = range(0, max(1, width), BLOCK_DIMENSIONS)
        rest = [(np.linalg.norm(queries[:, s:].astype(float), axis=1), np.linalg.norm(columns[s:].astype(float), axis=0))
                for s in starts]
        first = queries[:, :BLOCK_DIMENSIONS] @ columns[:BLOCK_DIMENSIONS]
        for i, own in enumerate(self.rows):
            alive = np.flatnonzero(rows != own)
            scores = first[i][alive]
            for start, (left, right) in list(zip(starts, rest))[1:]:
                mass = left[i] * right[alive] * (1 + 1e-9) + rounding
                keep = np.flatnonzero(scores + mass >= self._least(i, scores - mass))
                alive = alive[keep]
                block = slice(start, start + BLOCK_DIMENSIONS)
                scores = scores[keep] + queries[i, block] @ columns[block, alive]
            keep = np.flatnonzero(scores >= self._least(i, scores))
            found = np.stack([scores[keep].astype(np.int64), ids[alive[keep]], rows[alive[keep]]])
            found = np.concatenate([self.best[i], found], axis=1)
            self.best[i] = found[:, np.lexsort((found[2], found[1], -found[0]))[:self.k]]

    def _least(self, i: int, low: np.ndarray) -> float:
        """A score that the k best of query ``i`` are sure to reach; ``low`` are lower bounds of new candidates."""
        if self.best[i].shape[1] == self.k:
            return self.best[i][0, -1]
        return np.partition(low, -self.k)[-self.k] if len(low) >= self.k else -np.inf

    def found(self) -> pd.DataFrame:
        sizes = [b.shape[1] for b in self.best]
        score, ids, rows = np.concatenate(self.best, axis=1)
        return pd.DataFrame({"query_row": np.repeat(self.rows, sizes), "query_id": np.repeat(self.ids, sizes),
                             "vec_row": rows, "vec_id": ids, "score": score})


def _search(queries, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles = [Tile(*(x[i:i + TILE_QUERIES] for x in part), k)
                 for part in _by_length(queries.value) for i in range(0, len(part[0]), TILE_QUERIES)]
        for batch in batches:
            for rows, ids, vectors in _by_length(batch):
                columns = np.ascontiguousarray(vectors.T)
                for tile in tiles:
                    tile.search(rows, ids, columns)
        for tile in tiles:
            yield tile.found()
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding", query_components: int = QUERY_COMPONENTS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, for vectors turned
    into integers by ``scale``. A row is no candidate for itself, but rows that repeat its
    id are. Ties go to the smaller id; rows without an id come last. Vectors that are null
    or hold null or non-finite components take no part. Of vectors of different lengths,
    the shorter one counts as filled up with zeros. Queries with fewer than ``k``
    candidates get all of them. Other columns are ignored.
    """
    spark, vector = vectors.sparkSession, F.col(vector_col)
    rows = vectors.filter(is_finite(vector)).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), scaled(vector, scale).alias("vector"))
    rows = materialise(spread(rows, "row"), "search")
    queries, candidates = rows.filter("asks").drop("asks"), rows.drop("asks")
    components = queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    parts = -(-components // query_components) or 1
    out = scratch_path(spark, "search")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "vec_row")
    for part in range(parts):
        asked = spark.sparkContext.broadcast(
            queries.filter(F.pmod(F.xxhash64("row"), F.lit(parts)) == part).toPandas())
        (candidates.mapInPandas(_search(asked, k), FOUND)
         .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
         .write.mode("append").parquet(out))
    known = [F.when(F.col(c) != NO_ID, F.col(c)).alias(c) for c in ("query_id", "vec_id")]
    return spark.read.schema(f"{FOUND}, rank int").parquet(out).select(known[0], "rank", known[1], "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return top_k(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
