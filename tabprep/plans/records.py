"""Per-patient and per-record jobs: first values, backfill, unions, modes, sentinels,
de-duplication and provenance checks.

Per-record outputs have one row per distinct record (file_id, row_num): rows
equal in those two columns are full copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.entity import (entity_first_non_null as first_non_null, entity_value_union as value_union,
                                      fill_from_reference as fill_reference, first_row_per_key as first_rows,
                                      group_concat as concat_group, order_struct)
from tabprep.operators.impute import ModeCascade, drop_rows_all_null as drop_all_null
from tabprep.operators.impute import fill_constant as fill_sentinels
from tabprep.operators.impute import fill_group_mode as fill_mode
from tabprep.operators.impute import group_mode as mode_table
from tabprep.session import long_tables, write_through
from tabprep.sources.tables import CONTENT_COLUMNS, DATA_COLUMNS, content_digest, read_records, read_table

KEY = ["file_id", "row_num"]
PROFILE_COLUMNS = ["sex", "blood_group", "chronic", "allergy"]
# Sentinels the preparation recipe writes into remaining nulls.
SENTINELS = {"chronic": "Yok", "allergy": "Yok", "department": "diğer", "sites": "diğer",
             "sex": "diğer", "blood_group": "diğer", "diagnosis": "eksik_tanı"}
# The recipe's mode cascade: (filled column, group keys), each learned on the previous step's output.
CASCADE_STEPS = [("diagnosis", ("treatment",)), ("department", ("treatment",)),
                 ("sites", ("diagnosis", "treatment")), ("sites", ("patient_id", "treatment"))]


def distinct_records(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(KEY)


def entity_first_non_null(spark: SparkSession, root: str) -> DataFrame:
    """One row per patient with the first non-null sex, blood group, diseases and allergies."""
    return first_non_null(read_records(spark, root), "patient_id", PROFILE_COLUMNS)


def _first_non_null_sql(col: str) -> str:
    return f"arg_min({col}, (file_id, row_num)) FILTER (WHERE {col} IS NOT NULL) AS {col}"


ENTITY_FIRST_NON_NULL_SQL = f"""
SELECT patient_id, {', '.join(_first_non_null_sql(c) for c in PROFILE_COLUMNS)}
FROM treatment_records GROUP BY patient_id
"""


def patient_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose records disagree on sex, blood group or nationality, with the first known value
    and the number of records that hold another one."""
    records = distinct_records(read_records(spark, root))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in ("sex", "blood_group", "nationality")]))
    values = (records.select("patient_id", *KEY, pairs.alias("kv")).where("kv.value IS NOT NULL")
              .groupBy("patient_id", "kv.column_name", "kv.value")
              .agg(F.min(F.struct(*KEY)).alias("first"), F.count(F.lit(1)).alias("n")))
    return (values.groupBy("patient_id", "column_name")
            .agg(F.min(F.struct("first", "value", "n")).alias("known"), F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n"))
            .where("n_values > 1")
            .select("patient_id", "column_name", F.col("known.value").alias("first_value"), "n_values",
                    (F.col("n") - F.col("known.n")).alias("other_records")))


PATIENT_ATTRIBUTE_CONFLICTS_SQL = """
WITH recs AS (SELECT DISTINCT file_id, row_num, patient_id, sex, blood_group, nationality FROM treatment_records),
long AS (SELECT patient_id, file_id, row_num, 'sex' AS column_name, sex AS value FROM recs
         UNION ALL SELECT patient_id, file_id, row_num, 'blood_group', blood_group FROM recs
         UNION ALL SELECT patient_id, file_id, row_num, 'nationality', nationality FROM recs),
known AS (SELECT *, first_value(value) OVER (PARTITION BY patient_id, column_name ORDER BY file_id, row_num) AS first
          FROM long WHERE value IS NOT NULL)
SELECT patient_id, column_name, first AS first_value, count(DISTINCT value) AS n_values,
       count(*) FILTER (WHERE value <> first) AS other_records
FROM known GROUP BY ALL HAVING count(DISTINCT value) > 1
"""


def fill_from_reference(spark: SparkSession, root: str) -> DataFrame:
    """Each record's missing profile values backfilled from its patient's first known values."""
    records = distinct_records(read_records(spark, root))
    reference = first_non_null(records, "patient_id", PROFILE_COLUMNS)
    return fill_reference(records, reference, "patient_id", PROFILE_COLUMNS).select(*KEY, *PROFILE_COLUMNS)


FILL_FROM_REFERENCE_SQL = f"""
WITH ref AS ({ENTITY_FIRST_NON_NULL_SQL}),
recs AS (SELECT DISTINCT file_id, row_num, patient_id, sex, blood_group, chronic, allergy FROM treatment_records)
SELECT r.file_id, r.row_num, {', '.join(f'coalesce(r.{c}, ref.{c}) AS {c}' for c in PROFILE_COLUMNS)}
FROM recs r LEFT JOIN ref USING (patient_id)
"""


def entity_value_union(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, the distinct chronic and allergy cells joined in first-seen order."""
    return value_union(read_records(spark, root), "patient_id", ["chronic", "allergy"])


def _union_sql(col: str) -> str:
    return f"""(SELECT patient_id, string_agg({col}, ',' ORDER BY pos) AS {col} FROM (
      SELECT patient_id, {col}, min((file_id, row_num)) AS pos FROM treatment_records
      WHERE {col} IS NOT NULL GROUP BY patient_id, {col}) GROUP BY patient_id)"""


ENTITY_VALUE_UNION_SQL = f"""
SELECT p.patient_id, c.chronic, a.allergy
FROM (SELECT DISTINCT patient_id FROM treatment_records) p
LEFT JOIN {_union_sql('chronic')} c USING (patient_id)
LEFT JOIN {_union_sql('allergy')} a USING (patient_id)
"""


def first_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's first whole record, its own nulls included."""
    cols = ["age", "sex", "blood_group", "nationality", "department"]
    return first_rows(read_records(spark, root), "patient_id", cols).select("patient_id", *KEY, *cols)


FIRST_ROW_PER_KEY_SQL = """
SELECT patient_id, file_id, row_num, age, sex, blood_group, nationality, department FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY file_id, row_num) AS rn FROM treatment_records)
WHERE rn = 1
"""


def group_concat(spark: SparkSession, root: str) -> DataFrame:
    """Per (patient, sex), the chronic cells of all rows in record order, null as 'yok'."""
    records = read_records(spark, root).where(F.col("sex").isNotNull())
    return concat_group(records, ["patient_id", "sex"], "chronic", null_as="yok").select("patient_id", "sex", "joined", "n_rows")


GROUP_CONCAT_SQL = """
SELECT patient_id, sex, string_agg(coalesce(chronic, 'yok'), ',' ORDER BY file_id, row_num) AS joined,
       count(*) AS n_rows
FROM treatment_records WHERE sex IS NOT NULL GROUP BY patient_id, sex
"""


def group_mode(spark: SparkSession, root: str) -> DataFrame:
    """Modal diagnosis per treatment, counting every row."""
    return mode_table(read_records(spark, root), ["treatment"], "diagnosis")


GROUP_MODE_SQL = """
WITH counts AS (SELECT treatment, diagnosis, count(*) AS n FROM treatment_records GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY treatment ORDER BY (diagnosis IS NULL), n DESC, diagnosis) AS rn
           FROM counts)
SELECT treatment, diagnosis AS mode_value, CASE WHEN diagnosis IS NULL THEN NULL ELSE n END AS mode_count
FROM ranked WHERE rn = 1
"""


def fill_group_mode(spark: SparkSession, root: str) -> DataFrame:
    """Missing departments filled with the modal department of the record's treatment."""
    records = read_records(spark, root)
    modes = mode_table(records, ["treatment"], "department")
    return fill_mode(distinct_records(records), modes, ["treatment"], "department").select(*KEY, "department")


def _mode_cte(name: str, source: str, keys: list[str], value: str) -> str:
    k = ", ".join(keys)
    return f"""{name} AS (SELECT {k}, {value} AS mode_value FROM (
      SELECT {k}, {value}, row_number() OVER (PARTITION BY {k} ORDER BY count(*) DESC, {value}) AS rn
      FROM {source} WHERE {value} IS NOT NULL GROUP BY {k}, {value}) WHERE rn = 1)"""


FILL_GROUP_MODE_SQL = f"""
WITH {_mode_cte('modes', 'treatment_records', ['treatment'], 'department')},
recs AS (SELECT DISTINCT file_id, row_num, treatment, department FROM treatment_records)
SELECT r.file_id, r.row_num, coalesce(r.department, m.mode_value) AS department
FROM recs r LEFT JOIN modes m USING (treatment)
"""


def fill_mode_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Four chained mode fills (diagnosis, department, sites twice), learned and applied on all rows."""
    records = read_records(spark, root)
    cascade = ModeCascade(CASCADE_STEPS).fit(records)
    return distinct_records(cascade.transform(records)).select(*KEY, "diagnosis", "department", "sites")


def _cascade_sql() -> str:
    ctes, source = [], "treatment_records"
    cols = "file_id, row_num, patient_id, treatment, diagnosis, department, sites"
    ctes.append(f"s0 AS (SELECT {cols} FROM treatment_records)")
    for i, (value, keys) in enumerate(CASCADE_STEPS, start=1):
        prev = f"s{i - 1}"
        ctes.append(_mode_cte(f"m{i}", prev, list(keys), value))
        on = " AND ".join(f"p.{k} = m.{k}" for k in keys)
        sel = ", ".join(f"coalesce(p.{c}, m.mode_value) AS {c}" if c == value else f"p.{c}"
                        for c in cols.split(", "))
        ctes.append(f"s{i} AS (SELECT {sel} FROM {prev} p LEFT JOIN m{i} m ON {on})")
    last = f"s{len(CASCADE_STEPS)}"
    return "WITH " + ",\n".join(ctes) + f"\nSELECT DISTINCT file_id, row_num, diagnosis, department, sites FROM {last}"


FILL_MODE_CASCADE_SQL = _cascade_sql()


def drop_rows_all_null(spark: SparkSession, root: str) -> DataFrame:
    """Records that have body sites or a diagnosis (or both)."""
    return distinct_records(drop_all_null(read_records(spark, root), ["sites", "diagnosis"])).select(*KEY)


DROP_ROWS_ALL_NULL_SQL = """
SELECT DISTINCT file_id, row_num FROM treatment_records WHERE sites IS NOT NULL OR diagnosis IS NOT NULL
"""


def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    """Remaining nulls replaced by the recipe's sentinels."""
    cols = ["sex", "blood_group", "chronic", "department", "allergy", "diagnosis", "sites"]
    filled = fill_sentinels(read_records(spark, root).select(*KEY, *cols), SENTINELS)
    return distinct_records(filled)


FILL_CONSTANT_SQL = f"""
SELECT DISTINCT file_id, row_num,
  {', '.join(f"coalesce({c}, '{SENTINELS[c]}') AS {c}" for c in ["sex", "blood_group", "chronic", "department", "allergy", "diagnosis", "sites"])}
FROM treatment_records
"""


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records without patient id and provenance, exact duplicates removed, first kept.

    Tasks sort whole records to group them, so the result is written while files are read in short tasks.
    """
    records = read_records(spark, root)
    grouped = records.groupBy(*DATA_COLUMNS).agg(F.min(order_struct(KEY)).alias("_first"))
    with long_tables(spark):
        return write_through(grouped.select(
            F.col("_first.file_id").alias("first_file_id"), F.col("_first.row_num").alias("first_row_num"), *DATA_COLUMNS), "distinct_rows")


DISTINCT_ROWS_SQL = f"""
SELECT min({{'f': file_id, 'r': row_num}}).f AS first_file_id, min({{'f': file_id, 'r': row_num}}).r AS first_row_num,
       {', '.join(DATA_COLUMNS)}
FROM treatment_records GROUP BY {', '.join(DATA_COLUMNS)}
"""


def dedupe_reexported_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per group of content copies: the first record, and how many rows the group holds."""
    records = read_records(spark, root).select(*KEY, content_digest().alias("content"))
    grouped = records.groupBy("content").agg(F.min(order_struct(KEY)).alias("_first"), F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(F.col("_first.file_id").alias("file_id"), F.col("_first.row_num").alias("row_num"), "n_copies")


DEDUPE_REEXPORTED_ROWS_SQL = f"""
SELECT min({{'f': file_id, 'r': row_num}}).f AS file_id, min({{'f': file_id, 'r': row_num}}).r AS row_num, count(*) AS n_copies
FROM treatment_records GROUP BY {', '.join(CONTENT_COLUMNS)}
"""


def reexport_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, how many of its records repeat the content of a record in an earlier workbook.

    Records are counted per (content, workbook); a content group's rows in any
    workbook after the group's first workbook are repeats. A group holds one
    entry per workbook, so even a heavily repeated content stays small.
    """
    return _reexport_counts(distinct_records(read_records(spark, root).select(*KEY, content_digest().alias("content"))))


def _reexport_counts(records: DataFrame) -> DataFrame:
    # Per content group: for each workbook, its record count; a workbook's records repeat earlier
    # content exactly when some smaller file_id holds the same content.
    per_file = records.groupBy("content", "file_id").agg(F.count(F.lit(1)).alias("_n"))
    first = per_file.groupBy("content").agg(F.min("file_id").alias("_first"),
                                            F.collect_list(F.struct("file_id", "_n")).alias("_files"))
    exploded = first.select("_first", F.explode("_files").alias("f")).select("_first", "f.file_id", "f._n")
    return exploded.groupBy("file_id").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("file_id") > F.col("_first"), F.col("_n")).otherwise(0)).alias("n_repeats"),
    )


REEXPORT_OVERLAP_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM treatment_records),
firsts AS (SELECT *, min(file_id) OVER (PARTITION BY {', '.join(CONTENT_COLUMNS)}) AS first_file FROM recs)
SELECT file_id, count(*) AS n_rows, count(*) FILTER (WHERE file_id > first_file) AS n_repeats
FROM firsts GROUP BY file_id
"""


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per export workbook: its records, how many were recorded before its period, and the worst lateness."""
    files = read_table(spark, root, "export_files").select("file_id", "period_start")
    records = distinct_records(read_records(spark, root).select(*KEY, "recorded_at"))
    joined = files.join(records, on="file_id", how="left")
    late_us = F.unix_micros(F.col("period_start")) - F.unix_micros(F.col("recorded_at"))
    is_late = F.col("recorded_at") < F.col("period_start")
    return joined.groupBy("file_id").agg(
        F.count("row_num").alias("n_rows"),
        F.count_if(is_late).alias("n_late"),
        F.max(F.when(is_late, F.floor(late_us / F.lit(86_400_000_000)))).cast("bigint").alias("max_late_days"),
    )


LATE_ROWS_BY_FILE_SQL = """
WITH recs AS (SELECT DISTINCT file_id, row_num, recorded_at FROM treatment_records)
SELECT f.file_id, count(r.row_num) AS n_rows,
       count(*) FILTER (WHERE r.recorded_at < f.period_start) AS n_late,
       max(floor((epoch_us(f.period_start) - epoch_us(r.recorded_at)) / 86400000000))
         FILTER (WHERE r.recorded_at < f.period_start)::BIGINT AS max_late_days
FROM export_files f LEFT JOIN recs r USING (file_id) GROUP BY f.file_id
"""
