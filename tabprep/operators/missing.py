"""Missing-data analysis as aggregate jobs.

Every test statistic is built from one pass of counts, means and variances;
the per-pair arithmetic then runs on a table with one row per column pair.
P-values come from the regularized incomplete gamma and beta functions of the
Commons Math library that ships with Spark, called through ``reflect``:

* chi-square upper tail: ``Q(dof / 2, x / 2)``;
* Student t, two-sided: ``I(dof / (dof + t^2); dof / 2, 1 / 2)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    q = F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                  (dof / 2.0).cast("double"), (stat / 2.0).cast("double"))
    return q.cast("double")


def student_t_two_sided(t: Column, dof: Column) -> Column:
    x = (dof / (dof + t * t)).cast("double")
    p = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                  x, (dof / 2.0).cast("double"), F.lit(0.5).cast("double"))
    return p.cast("double")


def _unpivot_one_row(one: DataFrame, structs: list[Column]) -> DataFrame:
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def missing_table(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Columns with nulls: null count and percent of rows (half-even rounding), largest first."""
    one = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_m_{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m_{i}").alias("n_miss"), F.col("_n").alias("_n"))
            for i, c in enumerate(df.columns)]
    long = _unpivot_one_row(one, rows).where(F.col("n_miss") > 0)
    return long.select("column_name", "n_miss", F.bround(F.lit(100.0) * F.col("n_miss") / F.col("_n"), decimals).alias("ratio"))


def nullity_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per set of null columns (names joined by ',' in column order), with present-column count."""
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    n_present = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    return df.groupBy(pattern.alias("pattern"), n_present.cast("int").alias("n_present")).agg(F.count(F.lit(1)).alias("n_rows"))


def shift_values(df: DataFrame, numeric: Sequence[str]) -> dict[str, float]:
    """The rounded mean of each numeric column over all rows (0 when it has no value).

    Moments are accumulated around it, so columns with a large offset and a
    small spread (such as ids) keep their precision.
    """
    if not numeric:
        return {}
    row = df.agg(*[F.round(F.avg(o)).alias(o) for o in numeric]).first()
    return {o: float(row[o]) if row[o] is not None else 0.0 for o in numeric}


def null_pattern_stats(df: DataFrame, numeric: Sequence[str] = (), shifts: dict[str, float] | None = None) -> DataFrame:
    """One row per combination of null flags (``_null_0`` ...) with its row count and, for each
    numeric column, the count, mean (minus its shift) and sum of squared deviations of its
    non-null values.

    The number of null patterns is bounded by the nullable columns, not by the
    data size, and Spark combines the groups map-side: every missingness
    statistic below is derived from this small table.
    """
    flags = [F.col(c).isNull().alias(f"_null_{i}") for i, c in enumerate(df.columns)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    shifts = shifts or {}
    for j, o in enumerate(numeric):
        x = F.col(o) - F.lit(shifts.get(o, 0.0)) if o in shifts else F.col(o)
        aggs += [F.count(o).alias(f"_n_{j}"), F.avg(x).alias(f"_m_{j}"), (F.var_pop(x) * F.count(o)).alias(f"_q_{j}")]
    return df.groupBy(*flags).agg(*aggs)


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of null indicators per column pair (table order), skipping never- or always-null columns."""
    cols = df.columns
    stats = null_pattern_stats(df)
    pairs = [F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.lit(i * len(cols) + j).alias("_ord"),
                      F.col(f"_null_{i}").cast("long").alias("fa"), F.col(f"_null_{j}").cast("long").alias("fb"))
             for i in range(len(cols)) for j in range(i + 1, len(cols))]
    long = stats.select("_rows", F.explode(F.array(*pairs)).alias("p")).select("_rows", "p.*")
    sums = long.groupBy("col_a", "col_b", "_ord").agg(
        F.sum("_rows").alias("n"), F.sum(F.col("fa") * F.col("_rows")).alias("sa"),
        F.sum(F.col("fb") * F.col("_rows")).alias("sb"), F.sum(F.col("fa") * F.col("fb") * F.col("_rows")).alias("sab"))
    n, sa, sb, sab = (F.col(c).cast("double") for c in ("n", "sa", "sb", "sab"))
    usable = (F.col("sa") > 0) & (F.col("sa") < F.col("n")) & (F.col("sb") > 0) & (F.col("sb") < F.col("n"))
    corr = (n * sab - sa * sb) / F.sqrt((n * sa - sa * sa) * (n * sb - sb * sb))
    return sums.where(usable).select("col_a", "col_b", corr.alias("corr"))


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))]


def missing_chi2(df: DataFrame, others: Sequence[str] | None = None) -> DataFrame:
    """Chi-square test of each column's null flag against each other string column's values.

    Rows where the other column is null are ignored. A pair is tested only
    when its table has both flag values and at least two categories; with one
    degree of freedom the Yates continuity correction is applied.
    """
    cols = df.columns
    others = list(others) if others is not None else _string_columns(df)
    flags = [F.col(c).isNull().cast("long").alias(f"_f{i}") for i, c in enumerate(cols)]
    stacked = df.select(*flags, F.explode(F.array(*[F.struct(F.lit(o).alias("other"), F.col(o).alias("v")) for o in others])).alias("kv")) \
        .where(F.col("kv.v").isNotNull())
    cells = stacked.groupBy(F.col("kv.other").alias("other"), F.col("kv.v").alias("v")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"_f{i}").alias(f"k{i}") for i in range(len(cols))])
    long = cells.select("other", "v", "n", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"k{i}").alias("k"))
                                                              for i, c in enumerate(cols)])).alias("ck")) \
        .select("other", "v", "n", "ck.column_name", "ck.k").where(F.col("column_name") != F.col("other"))
    totals = long.groupBy("column_name", "other").agg(
        F.sum("n").alias("n_total"), F.sum("k").alias("n_null"), F.count(F.lit(1)).alias("n_cat"))
    totals = totals.where((F.col("n_null") > 0) & (F.col("n_null") < F.col("n_total")) & (F.col("n_cat") >= 2))
    # One row per column pair: bounded by the number of columns squared.
    j = long.join(F.broadcast(totals), on=["column_name", "other"])
    total, r1, n, k = (F.col(c).cast("double") for c in ("n_total", "n_null", "n", "k"))
    e1, e0 = r1 * n / total, (total - r1) * n / total
    yates = F.col("n_cat") == 2

    def term(o, e):
        d = F.abs(o - e)
        d = F.when(yates, d - F.least(F.lit(0.5), d)).otherwise(d)
        return d * d / e

    j = j.withColumn("_t", term(k, e1) + term(n - k, e0))
    stats = j.groupBy("column_name", "other", "n_cat").agg(F.sum("_t").alias("statistic"))
    dof = (F.col("n_cat") - 1).cast("bigint")
    return stats.select("column_name", "other", "statistic", dof.alias("dof"),
                        chi2_upper_tail(F.col("statistic"), dof.cast("double")).alias("p_value"))


def missing_welch(df: DataFrame, others: Sequence[str] | None = None) -> DataFrame:
    """Welch t-test of each other integer column between rows where a column is null and where it is present.

    Needs at least two values on each side. Per-side counts, means and
    variances are merged exactly from the null-pattern groups: the mean is
    the count-weighted mean, and the squared deviations add each group's own
    plus ``n_g * (mean_g - mean)^2``, which stays accurate for large values.
    """
    cols = df.columns
    others = list(others) if others is not None else _integer_columns(df)
    stats = null_pattern_stats(df, others, shift_values(df, others))
    parts = [F.struct(F.lit(c).alias("column_name"), F.lit(o).alias("other"), F.col(f"_null_{i}").alias("side"),
                      F.col(f"_n_{j}").alias("n"), F.col(f"_m_{j}").alias("m"), F.col(f"_q_{j}").alias("q"))
             for i, c in enumerate(cols) for j, o in enumerate(others) if o != c]
    long = stats.select(F.explode(F.array(*parts)).alias("p")).select("p.*").where(F.col("n") > 0)
    keys = ["column_name", "other", "side"]
    means = long.groupBy(*keys).agg(F.sum("n").alias("n_side"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mean"))
    dev = long.join(means, keys).withColumn("_d", F.col("q") + F.col("n") * (F.col("m") - F.col("mean")) ** 2)
    sides = dev.groupBy(*keys, "n_side", "mean").agg(F.sum("_d").alias("ss"))
    sides = sides.select(*keys, F.col("n_side").alias("n"), "mean", (F.col("ss") / (F.col("n_side") - 1)).alias("var"))
    one = sides.where("side").select("column_name", "other", F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("var").alias("s1"))
    zero = sides.where("NOT side").select("column_name", "other", F.col("n").alias("n0"), F.col("mean").alias("m0"), F.col("var").alias("s0"))
    both = one.join(zero, ["column_name", "other"]).where((F.col("n1") >= 2) & (F.col("n0") >= 2))
    a, b = F.col("s1") / F.col("n1"), F.col("s0") / F.col("n0")
    se2 = a + b
    t = F.when(se2 > 0, (F.col("m1") - F.col("m0")) / F.sqrt(se2))
    dof = F.when(se2 > 0, se2 * se2 / (a * a / (F.col("n1") - 1) + b * b / (F.col("n0") - 1)))
    out = both.select("column_name", "other", t.alias("t"), dof.alias("dof"))
    return out.select("column_name", "other", "t", "dof",
                      F.when(F.col("t").isNotNull(), student_t_two_sided(F.col("t"), F.col("dof"))).alias("p_value"))


def missingness_screen(df: DataFrame, chi2: DataFrame, welch: DataFrame) -> DataFrame:
    """Per column: type, number of tests run for it and the smallest defined p-value."""
    spark = df.sparkSession
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string")
    tests = chi2.select("column_name", "p_value").unionByName(welch.select("column_name", "p_value"))
    per = tests.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.min(F.when(~F.isnan("p_value"), F.col("p_value"))).alias("min_p"))
    return types.join(per, "column_name", "left").select(
        "column_name", "data_type", F.coalesce("n_tests", F.lit(0)).cast("bigint").alias("n_tests"), "min_p")
