"""Groups of entities that can't be told apart: k-anonymity by repeated cuts.

All entities start in one group. Each round cuts every group in two where the smaller part
is largest, until no cut leaves ``k`` entities on both sides. Work is on the distinct
combinations of values with their counts, so it doesn't grow with hot combinations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.session import write_through


def anonymous_groups(df: DataFrame, number: str, texts: Sequence[str], k: int) -> DataFrame:
    """Each combination of values in ``df``, its number of rows ``n`` and its ``group`` (text) of at least ``k`` rows.

    A cut parts the rows up to some value of ``number`` from those above it, or the rows with
    one value of a text column from those with others. Values must not be null. A table with
    fewer than ``k`` rows stays one group.
    """
    combinations = df.groupBy(number, *texts).agg(F.count(F.lit(1)).alias("n")).withColumn("group", F.lit(""))
    combinations = write_through(combinations, "anonymity")
    in_column = Window.partitionBy("group", "column")
    while True:
        values = F.explode(F.array(
            F.struct(F.lit(number).alias("column"), F.col(number).alias("upto"), F.lit(None).cast("string").alias("text")),
            *[F.struct(F.lit(c).alias("column"), F.lit(None).cast("long").alias("upto"), F.col(c).alias("text")) for c in texts]))
        sizes = combinations.select("group", "n", values.alias("v")).groupBy("group", "v.column", "v.upto", "v.text").agg(F.sum("n").alias("n"))
        part = F.when(F.col("column") == number, F.sum("n").over(in_column.orderBy("upto"))).otherwise(F.col("n"))
        cuts = (sizes.withColumn("part", part).withColumn("smaller", F.least("part", F.sum("n").over(in_column) - F.col("part")))
                .where(F.col("smaller") >= k).groupBy("group").agg(F.max(F.struct("smaller", "column", "upto", "text")).alias("cut")))
        is_parted = F.when(F.col("cut.column") == number, F.col(number) <= F.col("cut.upto"))
        for c in texts:
            is_parted = is_parted.when(F.col("cut.column") == c, F.col(c) == F.col("cut.text"))
        side = F.when(is_parted, "1").when(~is_parted, "0").otherwise("")
        before = combinations
        combinations = write_through(before.join(cuts, "group", "left").select(
            number, *texts, "n", F.concat("group", side).alias("group"), F.col("cut").isNotNull().alias("is_cut")), "anonymity")
        if combinations.where("is_cut").isEmpty():
            return before.drop("is_cut")
