"""Profiles and distributions as aggregate jobs.

Exact quantiles use Spark's ``percentile`` over pre-aggregated value counts
(its buffer holds one entry per distinct value), and kernel densities are sums
over distinct values times grid points, so their cost follows the number of
distinct values rather than rows. Approximate variants use sketches
(HyperLogLog++ and the Greenwald-Khanna summary behind ``percentile_approx``)
that merge map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQRT_2PI = math.sqrt(2 * math.pi)


def value_key(field: T.StructField) -> Column:
    """A string that is equal exactly when two values of the column are equal."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def stack(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), value: Column | None = None) -> DataFrame:
    """Long form (keep..., column_name, value) with string values."""
    fields = {f.name: f for f in df.schema.fields}
    pairs = [F.struct(F.lit(c).alias("column_name"), value_key(fields[c]).alias("value")) for c in columns]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("_kv")).select(*keep, "_kv.column_name", "_kv.value")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, row count, null count and exact distinct non-null count."""
    counts = stack(df, df.columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    prof = counts.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("value").alias("n_distinct"),
    )
    return prof.join(_types(df), "column_name").select("column_name", "data_type", "n_rows", "n_null", "n_distinct")


def _types(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows = [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, data_type string, column_pos int")


def approx_table_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Like :func:`table_profile` but distinct counts by HyperLogLog++ in one pass, no shuffle of values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f"_null_{f.name}"),
                 F.approx_count_distinct(f.name, rsd).alias(f"_dist_{f.name}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").alias("n_rows"), F.col(f"_null_{f.name}").alias("n_null"),
                 F.col(f"_dist_{f.name}").alias("n_distinct_approx"))
        for f in df.schema.fields]))
    return one.select(rows.alias("r")).select("r.*")


def classify_columns(profile: DataFrame, cat_th: int = 10, car_th: int = 40, exclude: Sequence[str] = ()) -> DataFrame:
    """Role per column: 'cardinal' (string, distinct > car_th), 'categorical' (other strings, and
    non-strings with distinct < cat_th), else 'numeric'."""
    is_string = F.col("data_type") == "string"
    role = (F.when(is_string & (F.col("n_distinct") > car_th), "cardinal")
            .when(is_string, "categorical")
            .when(F.col("n_distinct") < cat_th, "categorical")
            .otherwise("numeric"))
    return profile.where(~F.col("column_name").isin(list(exclude))).select("column_name", role.alias("role"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(value, n) for a numeric column: the pre-aggregated form quantiles and densities use."""
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, probs: Sequence[float], groups: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles at position p * (n - 1) from (groups..., v, n) counts."""
    q = F.percentile(F.col("v"), [float(p) for p in probs], F.col("n"))
    return counts.groupBy(*groups).agg(q.alias("q"))


def numeric_summary(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """count, mean, sample std, min, max and interpolated quantiles, one row per statistic."""
    c = F.col(column)
    stats = df.agg(F.count(c).cast("double").alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                   F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"),
                   F.percentile(c, [float(p) for p in probs]).alias("q"))
    names = ["count", "mean", "std", "min", "max"]
    rows = [F.struct(F.lit(n).alias("statistic"), F.col(n).alias("value")) for n in names]
    rows += [F.struct(F.lit(f"q{p:g}").alias("statistic"), F.col("q")[i].alias("value")) for i, p in enumerate(probs)]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed; empty bins appear with n = 0.

    A constant column is widened to [v - 0.5, v + 0.5].
    """
    c = F.col(column).cast("double")
    lo, hi = df.agg(F.min(c), F.max(c)).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    raw = F.floor((c - F.lit(lo)) / F.lit(w)).cast("int")
    # Correct floating-point edge cases so bin i is exactly lo + i*w <= x < lo + (i+1)*w.
    b = F.when(c < F.lit(lo) + raw * F.lit(w), raw - 1).when(c >= F.lit(lo) + (raw + 1) * F.lit(w), raw + 1).otherwise(raw)
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
    counts = df.where(c.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    empty = spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.lit(0).cast("bigint").alias("n"))
    full = counts.unionByName(empty).groupBy("bin").agg(F.sum("n").alias("n"))
    return full.select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
                       (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"), "n")


def grouped_density(counts: DataFrame, stats: DataFrame, groups: Sequence[str], points: int) -> DataFrame:
    """Gaussian KDE per group on ``points`` evenly spaced x from x_lo to x_hi, ends included.

    ``counts`` is (groups..., v, n); ``stats`` is one row per group with x_lo, x_hi, bandwidth h
    and n_total. Each distinct value adds ``n * phi((x - v) / h)`` to every point of its group. A group whose values are all equal has
    no bandwidth: its points all lie on that value, with a null density.
    """
    groups = list(groups)
    j = counts.join(stats, on=groups)
    pts = j.select(*groups, "v", "n", "x_lo", "x_hi", "h", "n_total",
                   F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("x_lo") + F.col("point") * (F.col("x_hi") - F.col("x_lo")) / F.lit(points - 1)
    z = F.try_divide(x - F.col("v"), F.col("h"))
    pts = pts.withColumn("x", x).withColumn("_c", F.col("n") * F.exp(-0.5 * z * z))
    return pts.groupBy(*groups, "point", "x", "h", "n_total").agg(F.sum("_c").alias("_s")).select(
        *groups, "point", "x", F.try_divide("_s", F.col("n_total") * F.col("h") * F.lit(SQRT_2PI)).alias("density"))


def density_on_points(counts: DataFrame, lo: float, hi: float, h: float, n_total: int, points: int) -> DataFrame:
    """Gaussian KDE of (v, n) counts on ``points`` evenly spaced x from lo to hi, ends included."""
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    pts = counts.select("v", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    contrib = F.col("n") * F.exp(-0.5 * z * z)
    return pts.groupBy("point").agg(F.sum(contrib).alias("_s")).select(
        "point", (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("_s") / F.lit(n_total * h * SQRT_2PI)).alias("density"))


def box_stats(long: DataFrame, groups: Sequence[str], value: str = "v") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per group."""
    counts = long.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    quart = exact_quantiles(counts, [0.25, 0.5, 0.75], groups).select(
        *groups, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    j = counts.join(quart, on=list(groups))
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = (F.col("v") >= lo_f) & (F.col("v") <= hi_f)
    return j.groupBy(*groups).agg(
        F.sum("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("v"))).cast("double").alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).cast("double").alias("whisker_hi"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def iqr_fences(quantile_lo: Column, quantile_hi: Column, k: float = 1.5) -> tuple[Column, Column]:
    iqr = quantile_hi - quantile_lo
    return quantile_lo - k * iqr, quantile_hi + k * iqr


def share_of_total(counts: DataFrame, partition: Sequence[str], n: str = "n", pct: str = "pct") -> DataFrame:
    """Add 100 * n / (sum of n within ``partition``) to an aggregated (small) table."""
    w = Window.partitionBy(*partition)
    return counts.withColumn(pct, F.lit(100.0) * F.col(n) / F.sum(n).over(w))
