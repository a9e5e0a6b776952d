"""Missing-data jobs over the treatment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators import missing as M
from tabprep.operators.entity import first_row_per_key
from tabprep.sources.tables import RECORDS_SCHEMA, read_records

NULLABLE = ["sex", "blood_group", "chronic", "department", "allergy", "diagnosis", "sites"]
COLUMNS = [f.name for f in RECORDS_SCHEMA.fields]


def missing_table(spark: SparkSession, root: str) -> DataFrame:
    """Columns with missing values: null count and percent of rows."""
    return M.missing_table(read_records(spark, root))


MISSING_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_miss, "
    f"round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS ratio FROM treatment_records HAVING count(*) > count({c})"
    for c in COLUMNS)


def nullity_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Rows per combination of missing cells across the nullable columns."""
    return M.nullity_patterns(read_records(spark, root), NULLABLE)


NULLITY_PATTERNS_SQL = f"""
SELECT concat_ws(',', {', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in NULLABLE)}) AS pattern,
  CAST({' + '.join(f'CAST({c} IS NOT NULL AS INTEGER)' for c in NULLABLE)} AS INTEGER) AS n_present, count(*) AS n_rows
FROM treatment_records GROUP BY ALL
"""


def nullity_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation between null indicators of column pairs."""
    return M.nullity_correlation(read_records(spark, root))


NULLITY_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr(CAST({a} IS NULL AS DOUBLE), CAST({b} IS NULL AS DOUBLE)) AS corr "
    f"FROM treatment_records HAVING count({a}) BETWEEN 1 AND count(*) - 1 AND count({b}) BETWEEN 1 AND count(*) - 1"
    for i, a in enumerate(COLUMNS) for b in COLUMNS[i + 1:])


def missing_chi2(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square tests of each column's missingness against each other string column."""
    return M.missing_chi2(read_records(spark, root))


def missing_welch(spark: SparkSession, root: str) -> DataFrame:
    """Welch t-tests of each integer column between rows where another column is missing and present."""
    return M.missing_welch(read_records(spark, root))


def missingness_screen(spark: SparkSession, root: str) -> DataFrame:
    """Per column, the number of missingness tests and the smallest p-value."""
    records = read_records(spark, root)
    return M.missingness_screen(records, M.missing_chi2(records), M.missing_welch(records))


def entity_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of patients whose first record lacks sex."""
    firsts = first_row_per_key(read_records(spark, root), "patient_id", ["sex"])
    return firsts.agg(F.count_if(F.col("sex").isNull()).alias("n_missing"), F.count(F.lit(1)).alias("n_patients")) \
        .select("n_missing", "n_patients", (F.col("n_missing") / F.col("n_patients")).alias("rate"))


_FIRSTS = "(SELECT * FROM treatment_records QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY file_id, row_num) = 1)"
ENTITY_MISSING_RATE_SQL = f"""
SELECT count(*) FILTER (WHERE sex IS NULL) AS n_missing, count(*) AS n_patients,
       count(*) FILTER (WHERE sex IS NULL) / count(*) AS rate FROM {_FIRSTS}
"""


def distribution_by_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Sex shares of patients' first records, split by whether blood group is missing."""
    firsts = first_row_per_key(read_records(spark, root), "patient_id", ["sex", "blood_group"])
    counts = firsts.where(F.col("sex").isNotNull()).groupBy(
        F.col("blood_group").isNull().alias("blood_group_missing"), "sex").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("blood_group_missing", "sex",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("blood_group_missing"))).alias("share"))


DISTRIBUTION_BY_MISSINGNESS_SQL = f"""
SELECT blood_group IS NULL AS blood_group_missing, sex,
       count(*) / sum(count(*)) OVER (PARTITION BY blood_group IS NULL) AS share
FROM {_FIRSTS} WHERE sex IS NOT NULL GROUP BY 1, 2
"""
