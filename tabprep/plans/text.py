"""Text jobs: each maps the distinct values of a column to their cleaned form.

Working on distinct values keeps the Python fold and the similarity join off
the per-row path; a record table picks the results up with a join on the raw
value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.text import clean_text as clean_text_col
from tabprep.functions.text import normalize_text as normalize_col
from tabprep.functions.text import is_unit_number, parse_unit_int, split_labels as split_labels_col
from tabprep.operators.fuzzy import canonical_items, canonical_values, match_tokens
from tabprep.operators.labels import explode_labels as explode_items
from tabprep.operators.spread import spread
from tabprep.plans.labels import fixed_diagnoses
from tabprep.plans.sqltext import WS, lower_sql, trim_sql
from tabprep.sources.tables import read_records, read_table

FUZZY_THRESHOLD = 85


def _stacked_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct (column_name, raw) over several columns, null included."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])).alias("kv")) \
        .select("kv.column_name", "kv.raw").distinct()


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Distinct allergy cells folded: NFKD, combining marks removed, lower-cased, trimmed."""
    values = spread(read_records(spark, root).select(F.col("allergy").alias("raw")).distinct())
    return values.select("raw", normalize_col(F.col("raw")).alias("normalized"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Distinct diagnosis, treatment and sites values prepared for embedding."""
    values = _stacked_values(read_records(spark, root), ["diagnosis", "treatment", "sites"])
    return values.select("column_name", "raw", clean_text_col(F.col("raw")).alias("cleaned"))


_NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_\s\x{0B}\x{85}\x{1C}-\x{1F}\p{Z}]"
CLEAN_TEXT_SQL = f"""
WITH vals AS (
  SELECT DISTINCT 'diagnosis' AS column_name, diagnosis AS raw FROM treatment_records
  UNION SELECT DISTINCT 'treatment', treatment FROM treatment_records
  UNION SELECT DISTINCT 'sites', sites FROM treatment_records)
SELECT column_name, raw,
  {trim_sql(f"regexp_replace(regexp_replace({lower_sql('coalesce(raw, chr(0)[1:0])')}, '{_NOT_WORD_OR_SPACE}', ' ', 'g'), '{WS}+', ' ', 'g')")} AS cleaned
FROM vals
"""


def split_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chronic and allergy cells parsed to arrays of trimmed lower-case labels."""
    values = _stacked_values(read_records(spark, root), ["chronic", "allergy"])
    return values.select("column_name", "raw", split_labels_col(F.col("raw")).alias("labels"))


def explode_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per diagnosis label of each distinct record, with its item position."""
    records = read_records(spark, root).select("file_id", "row_num", "diagnosis").dropDuplicates(["file_id", "row_num"])
    out = explode_items(records, "diagnosis", ["file_id", "row_num"], with_pos=True)
    return out.select("file_id", "row_num", F.col("pos").cast("int").alias("pos"), "label")


EXPLODE_LABELS_SQL = f"""
WITH recs AS (SELECT DISTINCT file_id, row_num, string_split(diagnosis, ',') AS items
              FROM treatment_records WHERE diagnosis IS NOT NULL),
items AS (SELECT file_id, row_num, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item FROM recs)
SELECT file_id, row_num, CAST(pos AS INTEGER) AS pos, {trim_sql(lower_sql('item'))} AS label
FROM items WHERE {trim_sql('item')} <> ''
"""


def replace_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct diagnosis cells folded (null as 'bilinmiyor'), then fixed by whole-cell replacement."""
    return fixed_diagnoses(read_records(spark, root), read_table(spark, root, "label_fixes"))


def fuzzy_vocab_match(spark: SparkSession, root: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Each distinct allergy token with the first vocabulary term reaching the similarity threshold."""
    return match_tokens(read_records(spark, root), "allergy", read_table(spark, root, "allergy_terms"), threshold)


def fuzzy_canonicalize(spark: SparkSession, root: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Each distinct allergy cell rewritten token by token with its vocabulary matches."""
    out = canonical_values(read_records(spark, root), "allergy", read_table(spark, root, "allergy_terms"), threshold)
    return out.select("raw", F.col("cleaned").alias("canonical"))


def fuzzy_canonicalize_items(spark: SparkSession, root: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Each distinct allergy cell as its comma items, each swapped for its vocabulary match."""
    return canonical_items(read_records(spark, root), "allergy", read_table(spark, root, "allergy_terms"), threshold)


def clean_allergies(spark: SparkSession, root: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Each distinct allergy cell fuzzy-canonicalized and then folded."""
    terms = read_table(spark, root, "allergy_terms")
    return canonical_values(read_records(spark, root), "allergy", terms, threshold, normalize=True)


def parse_duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct duration texts with their integer minutes, a validity flag and row counts."""
    counts = read_records(spark, root).groupBy("duration").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("duration", parse_unit_int(F.col("duration")).alias("minutes"),
                         is_unit_number(F.col("duration")).alias("valid"), "n_rows")


PARSE_DURATION_MINUTES_SQL = f"""
WITH c AS (SELECT duration, count(*) AS n_rows FROM treatment_records GROUP BY duration),
p AS (SELECT *, {trim_sql("replace(duration, 'Dakika', '')")} AS rest FROM c)
SELECT duration,
  CASE WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS INTEGER) END AS minutes,
  coalesce(regexp_full_match(rest, '[0-9]+'), false) AS valid,
  n_rows
FROM p
"""
