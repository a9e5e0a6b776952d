"""Label reports over the comma-list columns of the treatment records.

Each job states its label rules; all count distinct patients (or distinct
patient-diagnosis pairs) per label after reducing rows to distinct pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.text import normalize_text, split_labels, trim_ws
from tabprep.operators.fuzzy import apply_canonical, canonical_values
from tabprep.operators.impute import fill_group_mode, group_mode
from tabprep.operators.labels import (explode_labels, keep_top_labels as keep_top, label_prevalence,
                                      label_prevalence_by_group, pair_prevalence, replace_values, top_k)
from tabprep.operators.similar import similar_pairs
from tabprep.operators.spread import spread
from tabprep.plans.sqltext import lower_sql, trim_sql
from tabprep.session import write_through
from tabprep.sources.tables import read_records, read_table

def fixed_diagnoses(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Distinct diagnosis cells (``raw``) folded, null as 'bilinmiyor', then fixed as whole cells (``replaced``)."""
    values = spread(records.select(F.col("diagnosis").alias("raw")).distinct())
    folded = values.select("raw", F.coalesce(normalize_text(F.col("raw")), F.lit("bilinmiyor")).alias("replaced"))
    return replace_values(folded, "replaced", fixes.where("column_name = 'diagnosis'"))


def diagnosis_top_labels_after_mode_fill(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Fill missing diagnoses with their treatment's modal diagnosis (else 'eksik_tanı'),
    then rank diagnosis labels by distinct patients and keep the top ``k``."""
    records = read_records(spark, root).select("patient_id", "treatment", "diagnosis")
    modes = group_mode(records, ["treatment"], "diagnosis")
    filled = fill_group_mode(records, modes, ["treatment"], "diagnosis")
    filled = filled.select("patient_id", F.coalesce("diagnosis", F.lit("eksik_tanı")).alias("diagnosis"))
    pairs = explode_labels(filled.distinct(), "diagnosis", ["patient_id"])
    return top_k(label_prevalence(pairs, "label", "patient_id"), "label", "patients", k)


DIAGNOSIS_TOP_LABELS_AFTER_MODE_FILL_SQL = f"""
WITH counts AS (
  SELECT treatment, diagnosis, count(*) AS n FROM treatment_records
  WHERE diagnosis IS NOT NULL GROUP BY treatment, diagnosis),
modes AS (
  SELECT treatment, diagnosis AS mode_value FROM (
    SELECT *, row_number() OVER (PARTITION BY treatment ORDER BY n DESC, diagnosis) AS rn FROM counts)
  WHERE rn = 1),
filled AS (
  SELECT r.patient_id, coalesce(r.diagnosis, m.mode_value, 'eksik_tanı') AS diagnosis
  FROM treatment_records r LEFT JOIN modes m ON r.treatment = m.treatment),
items AS (SELECT patient_id, unnest(string_split({lower_sql('diagnosis')}, ',')) AS item FROM filled),
labels AS (SELECT patient_id, {trim_sql('item')} AS label FROM items),
counted AS (SELECT label, count(DISTINCT patient_id) AS patients FROM labels WHERE label <> '' GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, label) AS INTEGER) AS rank, label, patients
FROM counted ORDER BY patients DESC, label LIMIT 30
"""


def chronic_label_pairs(records: DataFrame) -> DataFrame:
    """(patient_id, sex, label) for chronic cells: null as 'yok', lower-cased, trimmed, empties kept."""
    cells = records.where(F.col("sex").isNotNull()).select(
        "patient_id", "sex", F.coalesce("chronic", F.lit("yok")).alias("chronic")).distinct()
    return explode_labels(cells, "chronic", ["patient_id", "sex"], lower=True, drop_empty=False)


def chronic_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per chronic-disease label; no disease counts as 'yok'."""
    pairs = chronic_label_pairs(read_records(spark, root))
    return label_prevalence(pairs, "label", "patient_id")


CHRONIC_PREVALENCE_SQL = f"""
WITH items AS (
  SELECT patient_id, unnest(string_split({lower_sql("coalesce(chronic, 'yok')")}, ',')) AS item
  FROM treatment_records WHERE sex IS NOT NULL)
SELECT {trim_sql('item')} AS label, count(DISTINCT patient_id) AS patients FROM items GROUP BY 1
"""


def label_prevalence_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Chronic-disease prevalence by sex; a patient counts once per label, under the smallest sex."""
    pairs = chronic_label_pairs(read_records(spark, root))
    return label_prevalence_by_group(pairs, "label", "patient_id", "sex").select("label", "sex", "patients")


LABEL_PREVALENCE_BY_SEX_SQL = f"""
WITH items AS (
  SELECT patient_id, sex, unnest(string_split({lower_sql("coalesce(chronic, 'yok')")}, ',')) AS item
  FROM treatment_records WHERE sex IS NOT NULL),
per AS (SELECT patient_id, {trim_sql('item')} AS label, min(sex) AS sex FROM items GROUP BY 1, 2)
SELECT label, sex, count(*) AS patients FROM per GROUP BY label, sex
"""


def allergy_prevalence(spark: SparkSession, root: str, threshold: float = 80) -> DataFrame:
    """Distinct patients per cleaned allergy label (fuzzy-matched, then folded); none counts as 'yok'."""
    records = read_records(spark, root).where(F.col("sex").isNotNull()).select("patient_id", "allergy")
    terms = read_table(spark, root, "allergy_terms")
    # Written, so that Spark knows it to be small and doesn't gather the records by cell: most patients share a few cells.
    mapping = write_through(canonical_values(records, "allergy", terms, threshold, normalize=True), "allergies")
    cleaned = apply_canonical(records, "allergy", mapping)
    cells = cleaned.select("patient_id", F.coalesce("allergy", F.lit("yok")).alias("allergy")).distinct()
    pairs = explode_labels(cells, "allergy", ["patient_id"], lower=False, drop_empty=False)
    return label_prevalence(pairs, "label", "patient_id")


def sessions_by_diagnosis_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (patient, diagnosis cell) pairs per prescribed session count."""
    records = read_records(spark, root).where(F.col("sex").isNotNull() & F.col("diagnosis").isNotNull())
    rows = records.select("patient_id", "diagnosis", trim_ws(F.col("sessions")).alias("sessions"))
    return pair_prevalence(rows, ["patient_id", "diagnosis"], "sessions")


SESSIONS_BY_DIAGNOSIS_PREVALENCE_SQL = f"""
SELECT {trim_sql('sessions')} AS sessions, count(DISTINCT (patient_id, diagnosis)) AS pairs
FROM treatment_records WHERE sex IS NOT NULL AND diagnosis IS NOT NULL GROUP BY 1
"""


def sites_by_diagnosis_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (patient, diagnosis cell) pairs per body-site label; unknown sites as 'Bilinmiyor'."""
    records = read_records(spark, root).where(F.col("sex").isNotNull() & F.col("diagnosis").isNotNull())
    cells = records.select("patient_id", "diagnosis", F.coalesce("sites", F.lit("Bilinmiyor")).alias("sites")).distinct()
    labels = explode_labels(cells, "sites", ["patient_id", "diagnosis"], lower=False, drop_empty=False, label="site")
    return pair_prevalence(labels, ["patient_id", "diagnosis"], "site")


SITES_BY_DIAGNOSIS_PREVALENCE_SQL = f"""
WITH items AS (
  SELECT patient_id, diagnosis, unnest(string_split(coalesce(sites, 'Bilinmiyor'), ',')) AS item
  FROM treatment_records WHERE sex IS NOT NULL AND diagnosis IS NOT NULL)
SELECT {trim_sql('item')} AS site, count(DISTINCT (patient_id, diagnosis)) AS pairs FROM items GROUP BY 1
"""


def diagnosis_label_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(patient_id, label) for diagnosis cells: folded, null as 'bilinmiyor', fixed, split, trimmed."""
    records = read_records(spark, root).where(F.col("sex").isNotNull()).select("patient_id", "diagnosis").distinct()
    mapping = fixed_diagnoses(records, read_table(spark, root, "label_fixes")).withColumnRenamed("replaced", "fixed")
    cells = records.join(mapping, on=records["diagnosis"].eqNullSafe(mapping["raw"]), how="left").select("patient_id", "fixed")
    return explode_labels(cells.distinct(), "fixed", ["patient_id"], lower=False, drop_empty=True).distinct()


def top_diagnoses(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The ``k`` diagnosis labels held by most patients after folding and fixing labels."""
    pairs = diagnosis_label_pairs(spark, root)
    return top_k(label_prevalence(pairs, "label", "patient_id"), "label", "patients", k)


def keep_top_labels(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Distinct (patient, diagnosis label) rows whose label is among the top ``k`` by patients."""
    pairs = diagnosis_label_pairs(spark, root)
    top = top_k(label_prevalence(pairs, "label", "patient_id"), "label", "patients", k)
    return keep_top(pairs, top, "label").select("patient_id", "label")


def label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chronic and allergy labels with the rows and patients carrying each.

    A row holding a label twice counts once; repeated copies of a row each count.
    """
    records = read_records(spark, root).select("patient_id", "chronic", "allergy")
    stacked = records.select(
        "patient_id",
        F.explode(F.array(F.struct(F.lit("chronic").alias("column_name"), F.col("chronic").alias("cell")),
                          F.struct(F.lit("allergy").alias("column_name"), F.col("allergy").alias("cell")))).alias("kv"),
    ).select("patient_id", "kv.column_name", "kv.cell").where(F.col("cell").isNotNull())
    per_row = stacked.select("patient_id", "column_name", F.array_distinct(split_labels(F.col("cell"))).alias("labels"))
    exploded = per_row.select("patient_id", "column_name", F.explode("labels").alias("label"))
    return exploded.groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("patient_id").alias("patients"))


LABEL_VOCABULARY_SQL = f"""
WITH stacked AS (
  SELECT patient_id, 'chronic' AS column_name, chronic AS cell, file_id, row_num FROM treatment_records
  UNION ALL
  SELECT patient_id, 'allergy', allergy, file_id, row_num FROM treatment_records),
numbered AS (SELECT *, row_number() OVER () AS rid FROM stacked WHERE cell IS NOT NULL),
items AS (SELECT rid, patient_id, column_name, unnest(string_split(cell, ',')) AS item FROM numbered),
labels AS (SELECT DISTINCT rid, patient_id, column_name, {trim_sql(lower_sql('item'))} AS label FROM items)
SELECT column_name, label, count(*) AS records, count(DISTINCT patient_id) AS patients
FROM labels WHERE label <> '' GROUP BY column_name, label
"""


def misspelt_label_candidates(spark: SparkSession, root: str, threshold: float = 85) -> DataFrame:
    """Pairs of similar disease, allergy or diagnosis labels: likely misspellings, for drawing up the label fixes.

    ``label`` is the one that fewer patients have, so likelier the misspelt one (in a tie, the later by code point).
    """
    columns = ["chronic", "allergy", "diagnosis"]
    cells = read_records(spark, root).select("patient_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns])).alias("kv")).distinct()
    held = cells.select("patient_id", "kv.column_name", F.explode(split_labels(F.col("kv.cell"))).alias("text"))
    labels = write_through(held.groupBy("column_name", "text").agg(F.count_distinct("patient_id").alias("patients")), "labels")
    pairs = similar_pairs(labels, None, threshold, ["column_name"])
    both = (pairs.join(labels.select("column_name", "text", F.struct("patients", F.col("text").alias("label")).alias("a")), ["column_name", "text"])
            .join(labels.select("column_name", F.col("text").alias("other"), F.struct("patients", F.col("text").alias("label")).alias("b")),
                  ["column_name", "other"]))
    # ``a`` comes first by code point, so it is the label only if fewer patients have it.
    fewer = F.col("a.patients") < F.col("b.patients")
    label, similar = F.when(fewer, F.col("a")).otherwise(F.col("b")), F.when(fewer, F.col("b")).otherwise(F.col("a"))
    return both.select("column_name", label["label"].alias("label"), similar["label"].alias("similar_label"), "similarity",
                       label["patients"].alias("patients"), similar["patients"].alias("similar_patients"))


def cooccurring_conditions(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Pairs of chronic diseases and diagnoses that patients have together more often than chance would give.

    Both of a pair must be held by ``min_share`` of all patients. So must each of them alone,
    which leaves few conditions; patients with the same ones are counted before pairs are made.
    """
    columns = ["chronic", "diagnosis"]
    records = read_records(spark, root)
    cells = records.select("patient_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns])).alias("kv")).distinct()
    labels = cells.select("patient_id", "kv.column_name", F.explode(split_labels(F.col("kv.cell"))).alias("label"))
    fixes = read_table(spark, root, "label_fixes").select("column_name", F.col("source").alias("label"), "target").distinct()
    held = write_through(labels.join(fixes, ["column_name", "label"], "left")
                         .select("patient_id", "column_name", F.coalesce("target", "label").alias("label")).distinct(), "conditions")
    n = records.agg(F.count_distinct("patient_id")).first()[0]
    counts = held.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") / n >= min_share)
    condition = F.struct("column_name", "label", "patients").alias("condition")
    sets = (held.join(counts, ["column_name", "label"]).groupBy("patient_id").agg(F.sort_array(F.collect_list(condition)).alias("conditions"))
            .groupBy("conditions").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("n", "conditions", F.posexplode("conditions").alias("pos", "a"))
             .select("n", "a", F.explode(F.slice("conditions", F.col("pos") + 2, F.size("conditions"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("patients_both")))
    together, apart = F.col("patients_both") * n, F.col("a.patients") * F.col("b.patients")
    return pairs.where((F.col("patients_both") / n >= min_share) & (together > apart)).select(
        F.col("a.column_name").alias("column_a"), F.col("a.label").alias("label_a"),
        F.col("b.column_name").alias("column_b"), F.col("b.label").alias("label_b"),
        F.col("a.patients").alias("patients_a"), F.col("b.patients").alias("patients_b"), "patients_both", (together / apart).alias("lift"))


COOCCURRING_CONDITIONS_SQL = f"""
WITH items AS (
  SELECT patient_id, 'chronic' AS column_name, unnest(string_split({lower_sql('chronic')}, ',')) AS item FROM treatment_records
  UNION ALL SELECT patient_id, 'diagnosis', unnest(string_split({lower_sql('diagnosis')}, ',')) FROM treatment_records),
labels AS (SELECT DISTINCT patient_id, column_name, {trim_sql('item')} AS label FROM items),
held AS (SELECT DISTINCT patient_id, l.column_name, coalesce(f.target, label) AS label
         FROM labels l LEFT JOIN label_fixes f ON f.column_name = l.column_name AND f.source = label WHERE label <> ''),
counts AS (SELECT column_name, label, count(*) AS patients FROM held GROUP BY ALL),
pairs AS (SELECT a.column_name AS column_a, a.label AS label_a, b.column_name AS column_b, b.label AS label_b, count(*) AS patients_both
          FROM held a JOIN held b ON a.patient_id = b.patient_id AND (a.column_name, a.label) < (b.column_name, b.label) GROUP BY ALL)
SELECT column_a, label_a, column_b, label_b, a.patients AS patients_a, b.patients AS patients_b, patients_both,
       patients_both * n / (a.patients * b.patients) AS lift
FROM pairs JOIN counts a ON a.column_name = column_a AND a.label = label_a
JOIN counts b ON b.column_name = column_b AND b.label = label_b, (SELECT count(DISTINCT patient_id) AS n FROM treatment_records)
WHERE patients_both * 100 >= n AND patients_both * n > a.patients * b.patients
"""
