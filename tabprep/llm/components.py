"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.storage import materialise


def _to_smallest(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours that ``keep`` selects to the smallest node of each neighbourhood, itself included.

    The smallest neighbour comes from an aggregate, so a node with very many
    links is combined before the shuffle, and the join that follows can be split.
    """
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = pairs.join(smallest, "a").filter(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    return linked.union(own).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (two columns, of any names).

    Alternates two steps until nothing changes: link all larger neighbours to the
    smallest one, then all smaller ones. Every round is written to the checkpoint
    folder. Nodes without a link to another node are not returned; links with a
    null end are ignored.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, before = materialise(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        # Large steps leave every link pointing from the larger node to the smaller one.
        edges = materialise(_to_smallest(large, F.lit(True)), "components")
