"""Profiling jobs over the treatment records: column profiles and roles, age
distributions, outlier fences, category counts and shares, crosstabs.

"First record" of a patient means its first row in ascending (file_id, row_num).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import profile as P
from tabprep.operators.entity import first_row_per_key
from tabprep.sources.tables import RECORDS_SCHEMA, read_records

SUMMARY_PROBS = [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]
QUANTILE_PAIRS = [("0.25/0.75", 0.25, 0.75), ("0.15/0.85", 0.15, 0.85)]
DEMOGRAPHIC = ["sex", "blood_group", "nationality", "department"]
VALUE_COUNT_COLUMNS = ["sex", "blood_group", "nationality", "department", "treatment", "sessions", "duration"]
COLUMNS = [f.name for f in RECORDS_SCHEMA.fields]
TYPE_NAMES = {f.name: f.dataType.simpleString() for f in RECORDS_SCHEMA.fields}


def first_records(spark: SparkSession, root: str, columns=("age", *DEMOGRAPHIC)) -> DataFrame:
    return first_row_per_key(read_records(spark, root), "patient_id", list(columns))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column: type, row count, null count, exact distinct non-null count."""
    return P.table_profile(read_records(spark, root))


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{TYPE_NAMES[c]}' AS data_type, count(*) AS n_rows, "
    f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM treatment_records"
    for c in COLUMNS)


def approx_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Table profile with HyperLogLog++ distinct counts (about 2 % standard error), one pass."""
    return P.approx_table_profile(read_records(spark, root))


def classify_columns(spark: SparkSession, root: str, cat_th: int = 10, car_th: int = 40) -> DataFrame:
    """Role per column (except patient_id): categorical, cardinal or numeric."""
    return P.classify_columns(P.table_profile(read_records(spark, root)), cat_th, car_th, exclude=["patient_id"])


CLASSIFY_COLUMNS_SQL = f"""
WITH prof AS ({TABLE_PROFILE_SQL})
SELECT column_name, CASE WHEN data_type = 'string' AND n_distinct > 40 THEN 'cardinal'
  WHEN data_type = 'string' THEN 'categorical' WHEN n_distinct < 10 THEN 'categorical' ELSE 'numeric' END AS role
FROM prof WHERE column_name <> 'patient_id'
"""


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, max and quantiles of age over all rows."""
    return P.numeric_summary(read_records(spark, root), "age", SUMMARY_PROBS)


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS statistic, CAST({e} AS DOUBLE) AS value FROM treatment_records" for n, e in
     [("count", "count(age)"), ("mean", "avg(age)"), ("std", "stddev_samp(age)"), ("min", "min(age)"), ("max", "max(age)")]]
    + [f"SELECT 'q{p:g}', quantile_cont(age, {p}) FROM treatment_records" for p in SUMMARY_PROBS])


def histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width age bins over all records and over patients' first records."""
    records = read_records(spark, root)
    by_rows = P.histogram(records, "age", bins).select(F.lit("records").alias("basis"), "*")
    by_patients = P.histogram(first_records(spark, root, ["age"]), "age", bins).select(F.lit("patients").alias("basis"), "*")
    return by_rows.unionByName(by_patients).select("basis", F.col("bin").cast("int"), "bin_lo", "bin_hi", "n")


def _histogram_sql(basis: str, source: str) -> str:
    return f"""
SELECT '{basis}' AS basis, CAST(b.i AS INTEGER) AS bin, lo + b.i * w AS bin_lo, lo + (b.i + 1) * w AS bin_hi,
  (SELECT count(*) FROM {source} s WHERE
     CAST(s.age AS DOUBLE) >= lo + b.i * w AND (CAST(s.age AS DOUBLE) < lo + (b.i + 1) * w OR (b.i = 19 AND s.age <= hi))) AS n
FROM (SELECT CASE WHEN max(age) = min(age) THEN min(age) - 0.5 ELSE CAST(min(age) AS DOUBLE) END AS lo,
             CASE WHEN max(age) = min(age) THEN max(age) + 0.5 ELSE CAST(max(age) AS DOUBLE) END AS hi
      FROM {source}) st, LATERAL (SELECT (st.hi - st.lo) / 20 AS w) ww, range(20) b(i)"""


_FIRSTS = "(SELECT * FROM treatment_records QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY file_id, row_num) = 1)"
HISTOGRAM_SQL = _histogram_sql("records", "treatment_records") + "\nUNION ALL" + _histogram_sql("patients", _FIRSTS)


def density_curve(spark: SparkSession, root: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian KDE of age on 200 points from min to max, scaled to the 20-bin histogram's counts."""
    records = read_records(spark, root)
    n, s, lo, hi = records.agg(F.count("age"), F.stddev_samp("age"), F.min("age"), F.max("age")).first()
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, y double")
    h = s * n ** (-1 / 5)
    dens = P.density_on_points(P.value_counts(records, "age"), float(lo), float(hi), h, n, points)
    return dens.select(F.col("point").cast("int"), "x", (F.col("density") * F.lit(n * (hi - lo) / bins)).alias("y"))


DENSITY_CURVE_SQL = """
WITH st AS (SELECT count(age) AS n, stddev_samp(age) AS s, min(age) AS lo, max(age) AS hi FROM treatment_records),
bw AS (SELECT *, s * pow(n, -0.2) AS h FROM st),
vc AS (SELECT age AS v, count(*) AS c FROM treatment_records GROUP BY age),
grid AS (SELECT i AS point, lo + i * (hi - lo) / 199.0 AS x FROM bw, range(200) t(i))
SELECT CAST(point AS INTEGER) AS point, x,
  sum(c * exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 20 AS y
FROM grid, vc, bw GROUP BY point, x, n, h, hi, lo
"""


def _stack_first(spark: SparkSession, root: str, columns) -> DataFrame:
    firsts = first_records(spark, root)
    return firsts.select("age", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("grp"))
                                                    for c in columns])).alias("kv")).select("kv.column_name", "kv.grp", F.col("age").alias("v"))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of patient age (first records) per demographic group; null groups dropped."""
    long = _stack_first(spark, root, DEMOGRAPHIC).where(F.col("grp").isNotNull())
    out = P.box_stats(long, ["column_name", "grp"])
    return out.select("column_name", "grp", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


BOX_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, g.grp, g.n, g.q1, g.median, g.q3,
  CAST((SELECT min(age) FROM {_FIRSTS} f WHERE f.{c} = g.grp AND f.age >= g.q1 - 1.5 * (g.q3 - g.q1) AND f.age <= g.q3 + 1.5 * (g.q3 - g.q1)) AS DOUBLE) AS whisker_lo,
  CAST((SELECT max(age) FROM {_FIRSTS} f WHERE f.{c} = g.grp AND f.age >= g.q1 - 1.5 * (g.q3 - g.q1) AND f.age <= g.q3 + 1.5 * (g.q3 - g.q1)) AS DOUBLE) AS whisker_hi,
  (SELECT count(*) FROM {_FIRSTS} f WHERE f.{c} = g.grp AND (f.age < g.q1 - 1.5 * (g.q3 - g.q1) OR f.age > g.q3 + 1.5 * (g.q3 - g.q1))) AS n_outliers
FROM (SELECT {c} AS grp, count(*) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM {_FIRSTS} WHERE {c} IS NOT NULL GROUP BY {c}) g""" for c in DEMOGRAPHIC)


def violin_stats(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """KDE of patient age by sex on 100 points reaching two bandwidths past the data, with quartiles."""
    long = first_records(spark, root, ["age", "sex"]).where(F.col("sex").isNotNull() & F.col("age").isNotNull())
    counts = long.groupBy("sex", F.col("age").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("sex").agg(
        F.sum("n").alias("n_total"),
        F.min("v").alias("_min"), F.max("v").alias("_max"),
        F.percentile(F.col("v"), [0.25, 0.5, 0.75], F.col("n")).alias("_q"),
    )
    sd = long.groupBy("sex").agg(F.stddev_samp("age").alias("s"))
    stats = stats.join(sd, "sex").where(F.col("n_total") >= 2)
    h = F.col("s") * F.pow(F.col("n_total"), F.lit(-0.2))
    stats = stats.select("sex", "n_total", h.alias("h"), (F.col("_min") - 2 * h).alias("x_lo"),
                         (F.col("_max") + 2 * h).alias("x_hi"), F.col("_q")[0].alias("q1"),
                         F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    dens = P.grouped_density(counts, stats.select("sex", "x_lo", "x_hi", "h", "n_total"), ["sex"], points)
    return dens.join(stats.select("sex", "q1", "median", "q3"), "sex").select(
        "sex", F.col("point").cast("int"), "x", "density", "q1", "median", "q3")


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Age fences (q_lo - 1.5 IQR, q_hi + 1.5 IQR) for the 0.25/0.75 and 0.15/0.85 quantile pairs."""
    records = read_records(spark, root)
    probs = [p for _, lo, hi in QUANTILE_PAIRS for p in (lo, hi)]
    q = P.exact_quantiles(P.value_counts(records, "age"), probs)
    rows = []
    for i, (name, _, _) in enumerate(QUANTILE_PAIRS):
        lo_q, hi_q = F.col("q")[2 * i], F.col("q")[2 * i + 1]
        low, up = P.iqr_fences(lo_q, hi_q)
        rows.append(F.struct(F.lit(name).alias("q_pair"), lo_q.alias("q_lo"), hi_q.alias("q_hi"),
                             low.alias("low_limit"), up.alias("up_limit")))
    return q.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


IQR_FENCES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS q_pair, q_lo, q_hi, q_lo - 1.5 * (q_hi - q_lo) AS low_limit, q_hi + 1.5 * (q_hi - q_lo) AS up_limit
FROM (SELECT quantile_cont(age, {lo}) AS q_lo, quantile_cont(age, {hi}) AS q_hi FROM treatment_records)""" for name, lo, hi in QUANTILE_PAIRS)


def outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per quantile pair: rows with age strictly outside the fences, and whether there are any."""
    fences = {r.q_pair: (r.low_limit, r.up_limit) for r in iqr_fences(spark, root).collect()}
    records = read_records(spark, root)
    aggs = [F.count_if((F.col("age") < F.lit(lo)) | (F.col("age") > F.lit(up))).alias(f"_{i}")
            for i, (lo, up) in enumerate(fences[name] for name, _, _ in QUANTILE_PAIRS)]
    counts = records.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("q_pair"), F.col(f"_{i}").alias("n_outliers"), (F.col(f"_{i}") > 0).alias("has_outliers"))
            for i, (name, _, _) in enumerate(QUANTILE_PAIRS)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


OUTLIER_ROWS_SQL = f"""
WITH f AS ({IQR_FENCES_SQL})
SELECT f.q_pair, count(r.age) AS n_outliers, count(r.age) > 0 AS has_outliers
FROM f LEFT JOIN treatment_records r ON r.age < f.low_limit OR r.age > f.up_limit GROUP BY f.q_pair
"""


def approx_age_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Age quantiles with rank error at most n / accuracy (Greenwald-Khanna summary, mergeable)."""
    probs = [0.05, 0.1, 0.15, 0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 0.99]
    q = read_records(spark, root).agg(F.percentile_approx("age", probs, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))).alias("r")) \
        .select(F.col("r.p").alias("p"), F.col("r.value").cast("bigint").alias("value"))


def approx_patients_by_treatment(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Rows (exact) and distinct patients (HyperLogLog++) per (treatment, department), null department a group."""
    return read_records(spark, root).groupBy("treatment", "department").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("patient_id", rsd).alias("patients_approx"))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per categorical column, rows per non-null value and their share of all rows."""
    long = P.stack(read_records(spark, root), VALUE_COUNT_COLUMNS)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return P.share_of_total(counts, ["column_name"]).where(F.col("value").isNotNull())


VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM treatment_records) AS pct "
    f"FROM treatment_records WHERE {c} IS NOT NULL GROUP BY {c}" for c in VALUE_COUNT_COLUMNS)


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Patients per sex and per blood group from first records, null as its own bucket."""
    long = P.stack(first_records(spark, root, ["sex", "blood_group"]), ["sex", "blood_group"])
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return P.share_of_total(counts, ["column_name"])


CATEGORY_SHARE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM {_FIRSTS}) AS pct "
    f"FROM {_FIRSTS} GROUP BY {c}" for c in ["sex", "blood_group"])


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Patients per value: sex, blood group, nationality from first records; department from all records."""
    firsts = P.stack(first_records(spark, root, ["sex", "blood_group", "nationality"]), ["sex", "blood_group", "nationality"])
    first_counts = firsts.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("patients"))
    dept = read_records(spark, root).select("patient_id", F.col("department").alias("value")).distinct()
    dept_counts = dept.groupBy("value").agg(F.count(F.lit(1)).alias("patients")).select(
        F.lit("department").alias("column_name"), "value", "patients")
    return first_counts.unionByName(dept_counts)


ENTITY_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS patients FROM {_FIRSTS} GROUP BY {c}"
     for c in ["sex", "blood_group", "nationality"]]
    + ["SELECT 'department', department, count(*) FROM (SELECT DISTINCT patient_id, department FROM treatment_records) GROUP BY department"])


def crosstab_counts(spark: SparkSession, root: str) -> DataFrame:
    """Two-way counts behind the demographic charts, in long form."""
    firsts = first_records(spark, root, ["sex", "blood_group", "nationality"])
    records = read_records(spark, root)

    def pairs(df, name, a, b):
        return df.groupBy(F.col(a).alias("a"), F.col(b).alias("b")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("pair"), "a", "b", "n")

    return (pairs(firsts.where(F.col("sex").isNotNull()), "blood_group_x_sex", "blood_group", "sex")
            .unionByName(pairs(firsts, "nationality_x_sex", "nationality", "sex"))
            .unionByName(pairs(firsts, "nationality_x_blood_group", "nationality", "blood_group"))
            .unionByName(pairs(records.where(F.col("department").isNotNull() & F.col("sex").isNotNull()),
                               "department_x_sex", "department", "sex")))


CROSSTAB_COUNTS_SQL = f"""
SELECT 'blood_group_x_sex' AS pair, blood_group AS a, sex AS b, count(*) AS n FROM {_FIRSTS} WHERE sex IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'nationality_x_sex', nationality, sex, count(*) FROM {_FIRSTS} GROUP BY 2, 3
UNION ALL SELECT 'nationality_x_blood_group', nationality, blood_group, count(*) FROM {_FIRSTS} GROUP BY 2, 3
UNION ALL SELECT 'department_x_sex', department, sex, count(*) FROM treatment_records
  WHERE department IS NOT NULL AND sex IS NOT NULL GROUP BY 2, 3
"""

