"""Comma-list labels: explode, count entities per label, top-k, whole-cell fixes.

Counting distinct entities per label first reduces the rows to distinct
(entity, label) pairs, which Spark does with a partial aggregation before the
shuffle; a patient with a huge number of rows contributes one pair per label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.text import trim_ws


def explode_labels(df: DataFrame, column: str, keep: Sequence[str], lower: bool = True,
                   drop_empty: bool = True, label: str = "label", with_pos: bool = False) -> DataFrame:
    """One row per item of a comma-list cell, trimmed (and lower-cased).

    Null cells give no rows. Dropped empty items keep their position numbering.
    """
    exploded = df.select(*keep, F.posexplode(F.split(F.col(column), ",")).alias("pos", "_item"))
    item = trim_ws(F.col("_item"))
    if lower:
        item = F.lower(item)
    out = exploded.select(*keep, *(["pos"] if with_pos else []), item.alias(label))
    if drop_empty:
        out = out.where(F.col(label) != "")
    return out


def label_prevalence(pairs: DataFrame, label: str, entity: str, out: str = "patients") -> DataFrame:
    """Distinct entities per label."""
    return pairs.groupBy(label).agg(F.count_distinct(entity).alias(out))


def label_prevalence_by_group(pairs: DataFrame, label: str, entity: str, group: str,
                              out: str = "patients") -> DataFrame:
    """Entities per (label, group); an entity with several group values counts under the smallest."""
    per_entity = pairs.groupBy(entity, label).agg(F.min(group).alias(group))
    return per_entity.groupBy(label, group).agg(F.count(F.lit(1)).alias(out))


def pair_prevalence(df: DataFrame, pair: Sequence[str], label: str, out: str = "pairs") -> DataFrame:
    """Distinct ``pair`` combinations per label."""
    return df.select(*pair, label).distinct().groupBy(label).agg(F.count(F.lit(1)).alias(out))


def top_k(counts: DataFrame, label: str, count_col: str, k: int = 30) -> DataFrame:
    """The k labels with the largest counts, ties broken by label; adds ``rank`` 1..k."""
    top = counts.orderBy(F.desc(count_col), F.asc(label)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(label))
    return top.select(F.row_number().over(w).alias("rank"), label, count_col)


def keep_top_labels(pairs: DataFrame, top: DataFrame, label: str) -> DataFrame:
    """Rows whose label is in ``top`` (at most k rows, so broadcasting it is bounded)."""
    return pairs.join(F.broadcast(top.select(label)), on=label, how="left_semi")


def replace_values(df: DataFrame, column: str, fixes: DataFrame) -> DataFrame:
    """Exact whole-cell replacement from a table (source, target) in one pass; other values pass through."""
    known = fixes.select(F.col("source").alias("__source"), F.col("target").alias("__target")).distinct()
    joined = df.join(known, df[column] == known["__source"], "left")
    return joined.select(*[F.coalesce("__target", column).alias(c) if c == column else F.col(c) for c in df.columns])
