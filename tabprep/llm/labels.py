"""Labelled documents: folds, and bounded samples to learn from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, the same in every run and table."""
    return F.crc32(doc_id.cast("string")) % folds


# Characters of a labelled text that are learned from, and the passages that longer texts give.
SAMPLE_CHARS, PASSAGES = 16_384, 16


def passages(text: Column, chars: int = SAMPLE_CHARS, n: int = PASSAGES) -> Column:
    """``text``, or ``n`` passages taken evenly from it, together about ``chars`` long, if it is longer."""
    step = F.floor((F.length(text) - chars // n) / (n - 1)).cast("int")
    taken = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.substring(text, i * step + 1, F.lit(chars // n)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(taken, "\n"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id",
                    text_col: str = "text") -> pd.DataFrame:
    """Up to ``per_class`` documents of label 0 and as many of label 1: ``text`` and ``label``, in a fixed mixed order.

    ``label`` is a column of ``labels``; rows without a label or document are left out. An
    id that is labelled both ways counts as 1. Each id gives one text, the first in
    code-point order. Very long texts give passages only, so what reaches the driver has
    a fixed bound.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna().groupBy("id").agg(
        F.max("label").alias("label"))
    mixed = F.xxhash64("id")
    chosen = known.filter("label = 1").orderBy(mixed, "id").limit(per_class).union(
        known.filter("label = 0").orderBy(mixed, "id").limit(per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    found = (texts.select("id", "label", passages(F.col("text")).alias("text")).groupBy("id", "label").agg(F.min("text").alias("text"))
             .select(mixed.alias("order"), "id", "label", "text").toPandas())
    return found.sort_values(["order", "id"])[["text", "label"]].reset_index(drop=True)
