"""Jobs that tell whether fitted state still serves: drift between exports, and how well mode fills restore known cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators.entity import drop_copies
from tabprep.operators.timeline import over_other_rows
from tabprep.plans.records import KEY, distinct_records
from tabprep.session import write_through
from tabprep.sources.tables import read_records, read_table

DRIFT_COLUMNS = ["sex", "blood_group", "nationality", "department", "treatment", "sessions", "duration"]


def export_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each workbook's values depart from those of all earlier workbooks, per column.

    ``distance`` is the total variation distance between the shares of the values, null
    included; ``n_unseen`` counts records with a value that no earlier workbook has.
    """
    records = distinct_records(read_records(spark, root).select(*KEY, *DRIFT_COLUMNS))
    cells = records.select("file_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DRIFT_COLUMNS])).alias("cell"))
    counts = write_through(cells.groupBy("file_id", "cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
                           .join(read_table(spark, root, "export_files").select("file_id", "exported_at"), "file_id"), "drift")
    order = ["exported_at", "file_id"]
    # Every record has one value in each column, so one column gives the sizes of the workbooks.
    sizes = counts.where(F.col("column_name") == DRIFT_COLUMNS[0]).groupBy(*order).agg(F.sum("n").alias("size"))
    sizes = over_other_rows(sizes, [], order, {"earlier_size": ("sum", F.col("size"))}).where("earlier_size > 0")
    # Keys can't be null, so a null value is marked by a flag.
    values = counts.select(*order, "column_name", F.col("value").isNull().alias("missing"), F.coalesce("value", F.lit("")).alias("value"), "n")
    values = over_other_rows(values, ["column_name", "missing", "value"], order, {"earlier": ("sum", F.col("n"))})
    shared = F.least(F.col("n") / F.col("size"), F.col("earlier") / F.col("earlier_size"))
    return values.join(sizes, order).groupBy("file_id", "column_name").agg(
        F.greatest(F.lit(0.0), 1 - F.sum(shared)).alias("distance"),
        F.sum(F.when((F.col("earlier") == 0) & ~F.col("missing"), F.col("n")).otherwise(0)).alias("n_unseen"))


EXPORT_DRIFT_SQL = f"""
WITH recs AS (SELECT DISTINCT file_id, row_num, {', '.join(DRIFT_COLUMNS)} FROM treatment_records),
files AS (SELECT file_id, row_number() OVER (ORDER BY exported_at, file_id) AS pos FROM export_files
          WHERE file_id IN (SELECT file_id FROM recs)),
cells AS ({' UNION ALL '.join(f"SELECT pos, file_id, '{c}' AS column_name, {c} AS value FROM recs JOIN files USING (file_id)" for c in DRIFT_COLUMNS)}),
counts AS (SELECT column_name, value, pos, count(*) AS n FROM cells GROUP BY ALL),
vocabulary AS (SELECT DISTINCT column_name, value FROM counts),
grid AS (
  SELECT f.pos, f.file_id, v.column_name, v.value, coalesce(c.n, 0) AS n,
         coalesce(sum(c.n) OVER (PARTITION BY v.column_name, v.value ORDER BY f.pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM files f CROSS JOIN vocabulary v
  LEFT JOIN counts c ON c.pos = f.pos AND c.column_name = v.column_name AND c.value IS NOT DISTINCT FROM v.value),
shares AS (SELECT *, n / sum(n) OVER w AS share, earlier / sum(earlier) OVER w AS earlier_share
           FROM grid WHERE pos > 1 WINDOW w AS (PARTITION BY pos, column_name))
SELECT file_id, column_name, sum(abs(share - earlier_share)) / 2 AS distance,
       CAST(coalesce(sum(n) FILTER (WHERE earlier = 0 AND value IS NOT NULL), 0) AS BIGINT) AS n_unseen
FROM shares GROUP BY file_id, column_name
"""


def imputation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per treatment, how many known diagnoses, departments and sites a mode fill learned from other patients restores.

    Values are ranked once per group. Without a patient's own records, the most frequent
    value is either the first in that ranking which the patient doesn't have, or one that
    the patient has, less the patient's own cells. So no ranking is made per patient, and
    no task holds more than the distinct values of a group.
    """
    records = drop_copies(read_records(spark, root).select(*KEY, "patient_id", "treatment", "diagnosis", "department", "sites"), KEY)
    # What a fill is looked up by besides the treatment: for sites the diagnosis, else nothing.
    given = {"diagnosis": F.lit(""), "department": F.lit(""), "sites": F.col("diagnosis")}
    cells = records.select("patient_id", "treatment", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), by.alias("given"), F.col(c).alias("value")) for c, by in given.items()])).alias("cell"))
    group = ["column_name", "treatment", "given"]
    held = write_through(cells.where("cell.value IS NOT NULL").groupBy("patient_id", "treatment", *[f"cell.{c}" for c in ("column_name", "given", "value")])
                         .agg(F.count(F.lit(1)).alias("n")), "backtest")
    ranked = write_through(
        held.where("given IS NOT NULL").groupBy(*group, "value").agg(F.sum("n").alias("total"))
        .withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("total"), "value"))), "backtest")
    own = Window.partitionBy(*group, "patient_id")
    # The patient's ranks go 1, 2, 3 ... up to the first value that the patient doesn't have.
    held = (held.join(ranked, [*group, "value"], "left").withColumn("place", F.row_number().over(own.orderBy("rank")))
            .withColumn("free", (1 + F.count_if(F.col("rank") == F.col("place")).over(own)).cast("int"))
            .withColumn("reduced", F.min(F.when(F.col("total") > F.col("n"), F.struct((F.col("n") - F.col("total")).alias("less"), "value"))).over(own)))
    others = ranked.select(*group, F.col("rank").alias("free"), F.struct((-F.col("total")).alias("less"), "value").alias("other"))
    fill = F.least("reduced", "other")["value"]
    return (held.join(others, [*group, "free"], "left").withColumn("fill", fill).groupBy("column_name", "treatment")
            .agg(F.sum("n").alias("n_known"), F.sum(F.when(F.col("fill").isNotNull(), F.col("n")).otherwise(0)).alias("n_filled"),
                 F.sum(F.when(F.col("fill") == F.col("value"), F.col("n")).otherwise(0)).alias("n_right")))


IMPUTATION_BACKTEST_SQL = """
WITH recs AS (SELECT DISTINCT file_id, row_num, patient_id, treatment, diagnosis, department, sites FROM treatment_records),
cells AS (
  SELECT 'diagnosis' AS column_name, patient_id, treatment, '' AS given, diagnosis AS value FROM recs
  UNION ALL SELECT 'department', patient_id, treatment, '', department FROM recs
  UNION ALL SELECT 'sites', patient_id, treatment, diagnosis, sites FROM recs),
held AS (SELECT *, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
totals AS (SELECT column_name, treatment, given, value, sum(n) AS total FROM held WHERE given IS NOT NULL GROUP BY ALL),
patients AS (SELECT DISTINCT column_name, treatment, given, patient_id FROM held),
fills AS (
  SELECT p.column_name, p.treatment, p.given, p.patient_id, arg_min(t.value, (coalesce(h.n, 0) - t.total, t.value)) AS fill
  FROM patients p JOIN totals t USING (column_name, treatment, given)
  LEFT JOIN held h USING (column_name, treatment, given, patient_id, value)
  WHERE t.total > coalesce(h.n, 0) GROUP BY ALL)
SELECT column_name, treatment, CAST(sum(n) AS BIGINT) AS n_known,
       CAST(coalesce(sum(n) FILTER (WHERE fill IS NOT NULL), 0) AS BIGINT) AS n_filled,
       CAST(coalesce(sum(n) FILTER (WHERE fill = value), 0) AS BIGINT) AS n_right
FROM held LEFT JOIN fills USING (column_name, treatment, given, patient_id) GROUP BY ALL
"""
