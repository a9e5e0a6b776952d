"""Vector compression by product codes, with exact integer codebooks.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in a codebook. The parts are sorted along a Hilbert curve and stored in flat
blocks, so a block's vectors lie close together. Each block keeps its bounding box and
its sums. In every round, distances from the box to the entries give a shortlist: an
entry that is farther from all of the box than another one can't be the nearest. A
block with one entry on its list adds its stored sums; the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabprep.llm.integers import is_finite, scaled
from tabprep.llm.storage import materialise, table

BLOCK_ROWS = 256
BLOCKS = ("width int, part int, rows array<long>, points array<long>, low array<long>, high array<long>, "
          "sums array<long>")
# Codebooks by the width of a part: an array of parts x entries x components.
Books = dict[int, np.ndarray]


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve through a grid of ``bits`` bits per dimension; ``points`` is n x dimensions."""
    axes = list(points.T.astype(np.int64))
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            # Turn the curve's first axis over in the upper half, and swap axes in the lower one.
            upper = (axis >> level) & 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(1, bits):
        turned ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> level) & 1
    return key


def _curve_places(parts: int, low: int, high: int):
    """For each vector, the place of each of its parts on the curve through the box from ``low`` to ``high``."""

    @pandas_udf("array<long>")
    def places(vectors: pd.Series) -> pd.Series:
        found = pd.Series(index=vectors.index, dtype=object)
        for length, group in vectors.groupby(vectors.map(len)):
            width = length // parts
            # A key has 63 bits; the first dimensions of wide parts are enough to sort by.
            used = min(width, 21)
            bits = min(16, 63 // used)
            points = np.stack(group.to_numpy()).reshape(-1, width)[:, :used]
            keys = hilbert_keys((points - low) * ((1 << bits) - 1) // max(1, high - low), bits)
            found[group.index] = list(keys.reshape(-1, parts))
        return found

    return places


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Flat blocks of the sorted parts."""
    for batch in batches:
        blocks = []
        for (width, part), group in batch.groupby(["width", "part"]):
            points, rows = np.stack(group.point.to_numpy()), group.row.to_numpy()
            for i in range(0, len(rows), BLOCK_ROWS):
                own = points[i:i + BLOCK_ROWS]
                blocks.append((width, part, rows[i:i + BLOCK_ROWS], own.ravel(), own.min(0), own.max(0), own.sum(0)))
        yield pd.DataFrame(blocks, columns=["width", "part", "rows", "points", "low", "high", "sums"])


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Entries that may be nearest to a point of the box, ties included, in ascending order."""
    nearest = np.maximum(0, np.maximum(low - entries, entries - high))
    farthest = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((nearest**2).sum(1) <= (farthest**2).sum(1).min())


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest entry, the lower one in a tie, and their squared distance."""
    distances = ((points[:, None, :] - entries) ** 2).sum(2)
    own = distances.argmin(1)
    return own, distances[np.arange(len(points)), own]


def _sums(books: Books):
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many parts each entry got in this task, and their sums."""
        # The last component counts the parts.
        totals = {width: np.zeros((*book.shape[:2], width + 1), dtype=np.int64) for width, book in books.items()}
        for batch in batches:
            for b in batch.itertuples():
                entries, total = books[b.width][b.part], totals[b.width][b.part]
                short = shortlist(b.low, b.high, entries)
                if len(short) == 1:
                    total[short[0]] += np.append(b.sums, len(b.rows))
                else:
                    points = b.points.reshape(-1, b.width)
                    own, _ = _nearest(points, entries[short])
                    chosen = (own == np.arange(len(short))[:, None]).astype(np.int64)
                    total[short] += np.column_stack([chosen @ points, chosen.sum(1)])
        for width, total in totals.items():
            part, entry, place = np.nonzero(total)
            yield pd.DataFrame({"width": width, "part": part, "entry": entry, "place": place, "total": total[part, entry, place]})
    return sums


def _codes(books: Books):
    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The entry of each part, and its squared distance."""
        for batch in batches:
            for b in batch.itertuples():
                entries = books[b.width][b.part]
                short = shortlist(b.low, b.high, entries)
                own, distances = _nearest(b.points.reshape(-1, b.width), entries[short])
                yield pd.DataFrame({"row": b.rows, "part": b.part, "entry": short[own], "distance": distances})
    return codes


def _first_books(vectors: DataFrame, parts: int, entries: int) -> Books:
    """Codebooks of the vectors with the smallest ids, a bounded number for each length."""
    order = Window.partitionBy("width").orderBy(F.col("id").asc_nulls_last(), "vector")
    first = (vectors.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= entries)
             .select("width", "place", "vector").toPandas().sort_values("place"))
    return {int(width): np.stack(own.vector.to_numpy()).reshape(len(own), parts, width).transpose(1, 0, 2)
            for width, own in first.groupby("width")}


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, Books]:
    """Codes of all vectors, and the codebooks they refer to.

    Returns ``id``, ``label``, ``width`` (components of a part), ``code`` (an entry number
    per part) and ``error`` (squared distance of the vector to what its code stands for),
    for vectors turned into integers by ``scale``. Vectors that are null or hold null or
    non-finite components are dropped. Repeated rows are coded each on their own. Other
    columns are ignored. Vectors are filled up with zeros to a multiple of ``parts``;
    those of different lengths have codebooks of their own, which all tasks get, so a
    table should hold few lengths.
    """
    vector = scaled(F.col(vector_col), scale)
    size = F.greatest(F.ceil(F.size(vector) / parts), F.lit(1)) * parts
    rows = vectors.filter(is_finite(F.col(vector_col))).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.concat(vector, F.array_repeat(F.lit(0).cast("long"), (size - F.size(vector)).cast("int"))).alias("vector"))
    rows = materialise(rows.withColumn("width", (F.size("vector") / parts).cast("int")), "codes")
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    books = _first_books(rows, parts, entries)

    width = F.col("width")
    points = (rows.withColumn("places", _curve_places(parts, low or 0, high or 0)("vector"))
              .select("row", "width", "vector", F.posexplode("places").alias("part", "place"))
              .select("row", "width", "part", "place", F.slice("vector", F.col("part") * width + 1, width).alias("point")))
    # The row number keeps many equal vectors from ending up in one range.
    blocks = materialise(points.orderBy("width", "part", "place", "row").mapInPandas(_to_blocks, BLOCKS), "codes")

    for _ in range(rounds):
        # At most one row per component of the codebooks.
        found = (blocks.mapInPandas(_sums(books), "width int, part int, entry int, place int, total long")
                 .groupBy("width", "part", "entry", "place").agg(F.sum("total").alias("total")).toPandas())
        for width, own in found.groupby("width"):
            total = np.zeros((*books[width].shape[:2], width + 1), dtype=np.int64)
            total[own.part, own.entry, own.place] = own.total
            count = total[..., -1:]
            books[width] = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books[width])

    codes = (blocks.mapInPandas(_codes(books), "row long, part int, entry int, distance long").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("part", "entry")))["entry"].alias("code"),
                  F.sum("distance").alias("error")))
    return rows.select("row", "id", "label", "width").join(codes, "row").drop("row"), books


def book_digest(book: np.ndarray) -> str:
    """Hex digest of all components by part, entry and place, as decimals with commas between."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and its codebooks' digest."""
    codes, books = compress(table(spark, root, "embeddings"))
    codes = materialise(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digests = spark.createDataFrame([(w, book_digest(b)) for w, b in books.items()], "width int, codebooks_sha256 string")
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).join(F.broadcast(digests), "width")
            .select(F.col("id").alias("vec_id"),
                    F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
                    "error", "label_error", "codebooks_sha256"))
