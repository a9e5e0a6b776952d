"""Near-duplicate vectors, found over an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of codewords is a cell
of the product grid. A vector lies in the cell of its nearest codewords and visits
the cells nearest to it, in the order of the multi-sequence traversal. How many
it visits is calibrated: enough to meet the target recall for vectors exactly as
similar as the threshold. Vectors that meet in a cell are compared in full.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabprep.llm.components import connected_components
from tabprep.llm.storage import materialise, table

SAMPLE_ROWS = 8_192  # vectors that the codebooks are fitted on; all vectors are indexed
ROWS_PER_CELL = 64
MAX_CODEWORDS = 1_024
TILE_ROWS = 512


class MultiIndex(NamedTuple):
    left: np.ndarray
    right: np.ndarray
    visits: int

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of rows to the codewords of both halves."""
        half = self.left.shape[1]
        return tuple(((book * book).sum(1) - 2 * part @ book.T)
                     for book, part in ((self.left, unit[:, :half]), (self.right, unit[:, half:])))

    def nearest_cells(self, unit: np.ndarray, visits: int | None = None) -> list[list[int]]:
        """The cells that each row visits, its own first."""
        left, right = self.distances(unit)
        orders = np.argsort(left, axis=1, kind="stable"), np.argsort(right, axis=1, kind="stable")
        return [traverse(a, b, i, j, visits or self.visits) for a, b, i, j in zip(left, right, *orders)]


def traverse(left: np.ndarray, right: np.ndarray, by_left: np.ndarray, by_right: np.ndarray, n: int) -> list[int]:
    """The ``n`` cells with the smallest sum of distances, nearest first."""
    a, b = left[by_left], right[by_right]
    cells, heap, seen = [], [(a[0] + b[0], 0, 0)], {(0, 0)}
    while heap and len(cells) < n:
        _, i, j = heapq.heappop(heap)
        cells.append(int(by_left[i]) * len(right) + int(by_right[j]))
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (a[x] + b[y], x, y))
    return cells


def _codebook(points: np.ndarray, size: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    book = points[random.choice(len(points), size, replace=False)]
    for _ in range(rounds):
        own = ((book * book).sum(1) - 2 * points @ book.T).argmin(1)
        n = np.bincount(own, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, own, points)
        book = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], book)
    return book


def fit_index(sample: np.ndarray, rows: int, threshold: float, target_recall: float, seed: int = 0) -> MultiIndex:
    """Codebooks from a sample of unit vectors, sized so that cells of ``rows`` vectors stay small."""
    random = np.random.default_rng(seed)
    half = max(1, sample.shape[1] // 2)
    size = int(min(MAX_CODEWORDS, len(sample), max(1, round((rows / ROWS_PER_CELL) ** 0.5))))
    index = MultiIndex(_codebook(sample[:, :half], size, random), _codebook(sample[:, half:], size, random), 1)
    # Turn each sampled vector away to the threshold, and see how far down its list the turned one lies.
    sample = sample[:2_000]
    noise = random.standard_normal(sample.shape)
    noise -= (noise * sample).sum(1)[:, None] * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
    turned = index.distances(threshold * sample + (1 - threshold**2) ** 0.5 * noise)
    own = index.distances(sample)
    at = [d.argmin(1) for d in turned]
    reach = own[0][np.arange(len(sample)), at[0]] + own[1][np.arange(len(sample)), at[1]]
    ranks = np.array([np.searchsorted(np.sort(np.add.outer(a, b), axis=None), r, "right")
                      for a, b, r in zip(*own, reach)]) if size <= 64 else np.array([
                          sum(np.searchsorted(np.sort(b), r - a, "right")) for a, b, r in zip(*own, reach)])
    return index._replace(visits=int(np.quantile(ranks, target_recall, method="higher")) or 1)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _smallest_reachable(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that rows and columns of a link matrix reach within it."""
    top = np.iinfo(np.int64).max
    while True:
        to_left = np.minimum(left, np.where(linked, right[None, :], top).min(1, initial=top))
        to_right = np.minimum(right, np.where(linked, to_left[:, None], top).min(0, initial=top))
        if (to_left == left).all() and (to_right == right).all():
            return left, right
        left, right = to_left, to_right


def _compare_tile(threshold: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        """Links between the visitors and the members of a cell: counts, and one edge per vector."""
        visitors, members = tile[tile.visiting], tile[~tile.visiting]
        if visitors.empty or members.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []}).astype("int64")
        linked = _unit(visitors.vector) @ _unit(members.vector).T >= threshold
        v, m = visitors.node.to_numpy(), members.node.to_numpy()
        linked &= v[:, None] != m[None, :]
        rows, columns = linked.any(1), linked.any(0)
        linked, visitors, members, v, m = linked[rows][:, columns], visitors[rows], members[columns], v[rows], m[columns]
        if not len(v):
            return pd.DataFrame({"node": [], "links": [], "other": []}).astype("int64")
        # A member that visits the visitor's own cell finds this link there itself.
        finds = np.array([np.isin(visitors.home, cells) for cells in members.cells]).T
        by_visitor = linked @ members.copies.to_numpy()
        by_member = (linked & ~finds).T @ visitors.copies.to_numpy()
        low_v, low_m = _smallest_reachable(linked, v, m)
        return pd.DataFrame({"node": np.concatenate([v, m]), "links": np.concatenate([by_visitor, by_member]),
                             "other": np.concatenate([low_v, low_m])})
    return compare


def _found_links(classes: DataFrame, n: int, threshold: float, target_recall: float) -> DataFrame:
    """``node``, ``links`` and one ``other`` node for the ``n`` distinct vectors of one length, several rows a node."""
    share = min(1.0, SAMPLE_ROWS / n)
    sample = classes.filter(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < share * 1_000_000).select("vector")
    sample = sample.limit(2 * SAMPLE_ROWS).toPandas() if share < 1 else classes.select("vector").toPandas()
    index = fit_index(_unit(sample.vector), n, threshold, target_recall)

    @pandas_udf("array<int>")
    def cells(batch: pd.Series) -> pd.Series:
        return pd.Series([np.array(c, dtype=np.int32) for c in index.nearest_cells(_unit(batch))])

    placed = materialise(classes.select("node", "copies", "vector", cells("vector").alias("cells"))
                         .withColumn("home", F.get("cells", F.lit(0))), "vectors")
    members = placed.select(F.col("home").alias("cell"), "node", "copies", "vector", "home", "cells")
    visitors = placed.select(F.explode("cells").alias("cell"), "node", "copies", "vector", "home",
                             F.lit(None).cast("array<int>").alias("cells"))
    # Full cells are compared in tiles, so no task gets more than two tiles' sides of rows at a time.
    sizes = (members.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("member_tiles"))
             .join(visitors.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("visitor_tiles")), "cell"))

    def tiled(side: DataFrame, own: str, other: str, visiting: bool) -> DataFrame:
        own_tile = F.pmod(F.xxhash64("node"), F.col(f"{own}_tiles"))
        return (side.join(sizes, "cell")
                .select("*", own_tile.alias(own), F.explode(F.sequence(F.lit(0), F.col(f"{other}_tiles") - 1)).alias(other))
                .select("cell", "member", "visitor", "node", "copies", "vector", "home", "cells", F.lit(visiting).alias("visiting")))

    return materialise(
        tiled(members, "member", "visitor", False).union(tiled(visitors, "visitor", "member", True))
        .groupBy("cell", "member", "visitor")
        .applyInPandas(_compare_tile(threshold), "node long, links long, other long"), "vectors")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95, target_recall: float = 0.99) -> DataFrame:
    """``id``, ``n_links`` and ``component`` (smallest id reachable over links) of every row.

    Two rows link if their cosine, in double precision, is at least ``threshold``.
    Equal vectors are compared once and counted as often as they occur. Vectors of each
    length have an index of their own, since vectors of different lengths have no cosine.
    Vectors without a direction link with nothing. A row without links is its own component.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.filter(comparable(F.col("vector")))
    classes = materialise(
        usable.groupBy("vector").agg(F.min("id").alias("low"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    # Vectors that no other one equals in length have nothing to link with.
    lengths = classes.groupBy(F.size("vector").alias("length")).count().filter("count > 1").collect()
    found = vectors.sparkSession.createDataFrame([], "node long, links long, other long")
    for length, n in lengths:
        found = found.union(_found_links(classes.filter(F.size("vector") == length), n, threshold, target_recall))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "other"))
    nodes = (classes.join(counts, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = nodes.groupBy("component").agg(F.min("low").alias("lowest"))
    named = nodes.join(lowest, "component").select(
        F.col("vector").alias("of_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "lowest")
    linked = usable.join(named, F.col("vector") == F.col("of_vector")).select(
        "id", F.col("links").alias("n_links"), F.col("lowest").alias("component"))
    alone = rows.filter(~comparable(F.col("vector"))).select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone)


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one that stays of its group."""
    return near_duplicate_vectors(table(spark, root, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
