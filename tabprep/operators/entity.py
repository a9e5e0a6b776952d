"""Entity-level operators: first rows, first non-null values, value unions, concatenation.

Record order is explicit: every operator takes the order columns (by default
``file_id, row_num``) and resolves "first" with ``min`` over a struct led by
those columns. ``min`` is a declarative aggregate, so Spark combines it
map-side before the shuffle and a patient holding a large share of the rows
costs one partial row per partition, not one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.session import write_through

DEFAULT_ORDER = ("file_id", "row_num")


def order_struct(order: Sequence[str] = DEFAULT_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per combination of ``keys``, nulls being equal, for tables in which few rows repeat one.

    Only the keys of all rows are shuffled. Whole rows are, too, if their key is repeated.
    """
    repeated = df.groupBy(*keys).count().where("count > 1").select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    repeated = write_through(repeated, "copies")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys])
    return df.join(repeated, same, "left_anti").union(df.join(repeated, same, "left_semi").dropDuplicates(list(keys)))


def first_row_per_key(df: DataFrame, key: str, columns: Sequence[str] | None = None,
                      order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Each key's first whole row in record order, its own nulls included."""
    columns = [c for c in (columns or df.columns) if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in columns])
    return (df.groupBy(key).agg(F.min(packed).alias("_first"))
            .select(key, *[F.col("_first")[c].alias(c) for c in (*order, *columns)]))


def entity_first_non_null(df: DataFrame, key: str, columns: Sequence[str],
                          order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One row per key with each column's first non-null value, chosen per column."""
    aggs = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("v")))).alias(c)
        for c in columns
    ]
    return df.groupBy(key).agg(*aggs).select(key, *[F.col(c)["v"].alias(c) for c in columns])


def fill_from_reference(df: DataFrame, reference: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Fill nulls from a one-row-per-key table; columns absent on either side are skipped.

    The reference grows with the number of entities, so it is joined, not
    broadcast by force; AQE broadcasts it when it measures it small and splits
    skewed key partitions otherwise.
    """
    cols = [c for c in columns if c in df.columns and c in reference.columns]
    ref = reference.select(key, *[F.col(c).alias(f"__ref_{c}") for c in cols])
    joined = df.join(ref, on=key, how="left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"__ref_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def entity_value_union(df: DataFrame, key: str, columns: Sequence[str],
                       order: Sequence[str] = DEFAULT_ORDER, sep: str = ",") -> DataFrame:
    """One row per key: each column's distinct non-null whole cells joined in first-seen order.

    Cells are compared exactly and not split. Null when the key has no
    non-null cell. Work is two aggregations: first position per (key, column,
    cell), combined map-side, then one ordered join of every column per key; a
    key's group holds only its distinct cells.
    """
    stacked = df.select(
        key, *order,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns])).alias("_kv"),
    ).select(key, *order, "_kv.column_name", "_kv.cell")
    firsts = stacked.groupBy(key, "column_name", "cell").agg(F.min(order_struct(order)).alias("_pos"))
    cells = {c: F.array_sort(F.collect_list(F.when((F.col("column_name") == c) & F.col("cell").isNotNull(), F.struct("_pos", "cell"))))
             for c in columns}
    return firsts.groupBy(key).agg(*[cells[c].alias(c) for c in columns]).select(
        key, *[F.when(F.size(c) > 0, F.array_join(F.transform(c, lambda x: x["cell"]), sep)).alias(c) for c in columns])


def group_concat(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str] = DEFAULT_ORDER,
                 null_as: str | None = None, sep: str = ",", block_rows: int = 4096) -> DataFrame:
    """Per group, the values of all its rows joined in record order, repeats kept.

    Concatenation runs in two levels so no task gathers a large group's rows:
    blocks of ``block_rows`` consecutive rows (by the last order column within
    the first ones) are joined first, then the blocks are joined in order.
    Adds ``n_rows``, the number of rows joined.
    """
    *outer, inner = order
    val = F.coalesce(F.col(value), F.lit(null_as)) if null_as is not None else F.col(value)
    blocks = (
        df.select(*keys, *outer, F.col(inner), val.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, *outer, F.floor(F.col(inner) / block_rows).alias("_blk"))
        .agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(inner), F.col("_v")))), lambda x: x["_v"]), sep).alias("_chunk"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return blocks.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(*[F.col(o) for o in outer], F.col("_blk"), F.col("_chunk")))), lambda x: x["_chunk"]),
            sep,
        ).alias("joined"),
        F.sum("_n").alias("n_rows"),
    )
