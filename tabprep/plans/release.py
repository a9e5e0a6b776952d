"""Release of patient data outside the clinic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.anonymity import anonymous_groups
from tabprep.operators.entity import entity_first_non_null, first_row_per_key
from tabprep.session import scratch_path, write_through
from tabprep.sources.tables import read_records

TEXTS = ["sex", "blood_group", "nationality"]
UNKNOWN = "diğer"


def anonymous_patients(records: DataFrame, k: int = 10) -> DataFrame:
    """One row per patient with values that at least ``k`` patients share; none if there are fewer patients.

    ``age_lo`` and ``age_hi`` span the ages of the patient's group. A text value is null
    unless the whole group has it. ``group_id`` is the group's smallest patient id.
    """
    known = entity_first_non_null(records, "patient_id", ["sex", "blood_group"]).fillna(UNKNOWN)
    patients = write_through(first_row_per_key(records, "patient_id", ["age", "nationality"]).join(known, "patient_id")
                             .select("patient_id", "age", *TEXTS), "patients")
    grouped = write_through(patients.join(anonymous_groups(patients, "age", TEXTS, k), ["age", *TEXTS]), "patients")
    shared = [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in TEXTS]
    groups = (grouped.groupBy("group").agg(F.min("patient_id").alias("group_id"), F.min("age").alias("age_lo"), F.max("age").alias("age_hi"),
                                           *shared, F.count(F.lit(1)).alias("size")).where(F.col("size") >= k))
    return grouped.select("patient_id", "group").join(groups, "group").select("patient_id", "group_id", "age_lo", "age_hi", *TEXTS)


def anonymize_patients(spark: SparkSession, root: str) -> DataFrame:
    """Write patient demographics in which every patient shares all values with at least nine others.

    The written release has no ids and is sorted by its values, so that the order of its
    rows tells nothing either. Returns the same rows with patient and group for checking.
    """
    patients = write_through(anonymous_patients(read_records(spark, root)), "patients")
    released = patients.drop("patient_id", "group_id")
    released.orderBy(*released.columns).write.parquet(scratch_path(spark, "release"))
    return patients
