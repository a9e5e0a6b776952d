"""Declared schemas and readers for the record and parameter tables.

Every reader passes a declared schema, so no job infers types from the data
and a drifting export fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORDS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("age", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("blood_group", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("chronic", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("allergy", T.StringType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("treatment", T.StringType()),
    T.StructField("sessions", T.StringType()),
    T.StructField("sites", T.StringType()),
    T.StructField("duration", T.StringType()),
])

# Columns that carry a record's content (everything but its provenance).
CONTENT_COLUMNS = [f.name for f in RECORDS_SCHEMA.fields if f.name not in ("file_id", "row_num")]
# Content without the entity id: what de-duplication compares.
DATA_COLUMNS = [c for c in CONTENT_COLUMNS if c not in ("patient_id", "recorded_at")]

EXPORT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("period_start", T.TimestampType()),
    T.StructField("period_end", T.TimestampType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

ALLERGY_TERMS_SCHEMA = T.StructType([
    T.StructField("term_pos", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

SESSION_CODES_SCHEMA = T.StructType([
    T.StructField("sessions", T.StringType()),
    T.StructField("code", T.IntegerType()),
])

LABEL_FIXES_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
])

ONEHOT_BASELINES_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("baseline", T.StringType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "treatment_records": RECORDS_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
    "allergy_terms": ALLERGY_TERMS_SCHEMA,
    "session_codes": SESSION_CODES_SCHEMA,
    "label_fixes": LABEL_FIXES_SCHEMA,
    "onehot_baselines": ONEHOT_BASELINES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "treatment_records")


def content_digest() -> Column:
    """16 bytes of SHA-256 over a record's content, so that grouping by content moves and sorts short rows.

    Every value goes in with its length, and a null as a mark of its own, so different contents never give the same bytes.
    """
    texts = [(F.unix_micros(c) if c == "recorded_at" else F.col(c)).cast("string") for c in CONTENT_COLUMNS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a parameter table after proving it is small.

    Parameter tables (vocabularies, code maps, fix lists) become literals in
    expressions; a table that has grown past ``max_rows`` is rejected instead
    of being pulled through the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it must stay a small parameter table")
    return rows
