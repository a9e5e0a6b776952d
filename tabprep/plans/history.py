"""Jobs along each patient's timeline: features from earlier visits, and ages repaired from neighbouring records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators.timeline import over_other_rows
from tabprep.plans.profiling import IQR_FENCES_SQL, iqr_fences
from tabprep.plans.records import KEY, distinct_records
from tabprep.session import write_through
from tabprep.sources.tables import CONTENT_COLUMNS, content_digest, read_records

DAY_MICROS = 86_400_000_000
# A patient with more records than this is followed day by day, by several tasks.
LONG_TIMELINE = 100_000


def patient_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What each visit's patient did before it: features for predicting the session count that never look ahead.

    Records with equal content are one visit. Visits at the same moment don't see each other.
    """
    records = read_records(spark, root).select(*KEY, "patient_id", "recorded_at", "treatment", "sessions", content_digest().alias("content")) \
        .dropna(subset=["patient_id", "recorded_at", "treatment"])
    # Few patients have a timeline too long for one task.
    long = write_through(records.groupBy("patient_id").count().where(F.col("count") > LONG_TIMELINE).select("patient_id"), "history")
    return (_short_timelines(records.join(long, "patient_id", "left_anti"))
            .unionByName(_long_timelines(records.join(long, "patient_id", "left_semi"))))


def _visits(records: DataFrame) -> DataFrame:
    """One row per content, named by its first record."""
    return (records.groupBy("patient_id", "recorded_at", "treatment", "sessions", "content").agg(F.min(F.struct(*KEY)).alias("first"))
            .select("first.*", "patient_id", "recorded_at", "treatment", "sessions"))


def _short_timelines(records: DataFrame) -> DataFrame:
    """History features of patients whose records fit in one task: each record is shuffled once, to its patient."""
    patient = Window.partitionBy("patient_id")
    visits = _visits(records.repartition("patient_id")).withColumn("at", F.unix_micros("recorded_at"))
    treated = Window.partitionBy("patient_id", "treatment").orderBy("at")
    earlier = patient.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (visits.withColumn("prior_same_treatment", F.rank().over(treated).cast("long") - 1)
            .withColumn("is_first", (F.row_number().over(treated) == 1).cast("long"))
            .withColumn("prior_visits", F.count(F.lit(1)).over(earlier))
            .withColumn("prior_treatments", F.coalesce(F.sum("is_first").over(earlier), F.lit(0)))
            # Of the visits at the latest moment, the smallest session value counts.
            .withColumn("least", F.min("sessions").over(Window.partitionBy("patient_id", "at")))
            .withColumn("last", F.max(F.struct("at", "least")).over(earlier))
            .select(*KEY, "patient_id", "prior_visits", "prior_same_treatment", "prior_treatments",
                    F.floor((F.col("at") - F.col("last.at")) / DAY_MICROS).alias("days_since_last"), F.col("last.least").alias("last_sessions")))


def _long_timelines(records: DataFrame) -> DataFrame:
    """The same features by way of daily totals, so that no task holds all visits of a patient."""
    visits = write_through(_visits(records), "history")
    treated = (visits.groupBy("patient_id", "treatment", "recorded_at")
               .agg(F.count(F.lit(1)).alias("n"), F.min("sessions").alias("sessions")))
    treated = write_through(over_other_rows(treated, ["patient_id", "treatment"], ["recorded_at"],
                                            {"prior_same_treatment": ("sum", F.col("n"))}), "history")
    moments = treated.groupBy("patient_id", "recorded_at").agg(
        F.sum("n").alias("n"), F.count_if(F.col("prior_same_treatment") == 0).alias("new_treatments"), F.min("sessions").alias("sessions"))
    moments = over_other_rows(moments, ["patient_id"], ["recorded_at"], {
        "prior_visits": ("sum", F.col("n")), "prior_treatments": ("sum", F.col("new_treatments")),
        "last": ("max", F.struct("recorded_at", "sessions"))}).drop("sessions")
    since = F.unix_micros("recorded_at") - F.unix_micros("last.recorded_at")
    return (visits.drop("sessions").join(treated.drop("n", "sessions"), ["patient_id", "treatment", "recorded_at"])
            .join(moments, ["patient_id", "recorded_at"])
            .select(*KEY, "patient_id", "prior_visits", "prior_same_treatment", "prior_treatments",
                    F.floor(since / DAY_MICROS).alias("days_since_last"), F.col("last.sessions").alias("last_sessions")))


PATIENT_HISTORY_FEATURES_SQL = f"""
WITH visits AS (
  SELECT min({{'f': file_id, 'r': row_num}}) AS k, {', '.join(CONTENT_COLUMNS)} FROM treatment_records GROUP BY ALL)
SELECT v.k.f AS file_id, v.k.r AS row_num, v.patient_id, count(p.patient_id) AS prior_visits,
       count(*) FILTER (WHERE p.treatment = v.treatment) AS prior_same_treatment,
       count(DISTINCT p.treatment) AS prior_treatments,
       CAST(floor((epoch_us(v.recorded_at) - epoch_us(max(p.recorded_at))) / {DAY_MICROS}) AS BIGINT) AS days_since_last,
       arg_min(p.sessions, (-epoch_us(p.recorded_at), p.sessions)) AS last_sessions
FROM visits v LEFT JOIN visits p ON p.patient_id = v.patient_id AND p.recorded_at < v.recorded_at
GROUP BY v.k, v.patient_id, v.recorded_at
"""


def repair_outlier_ages(spark: SparkSession, root: str) -> DataFrame:
    """Ages outside the quartile fences, replaced by the patient's age in the nearest record with a sound one.

    Null if the patient has no sound age. In a tie the earlier record counts, then the smaller age.
    """
    low, up = iqr_fences(spark, root).where("q_pair = '0.25/0.75'").select("low_limit", "up_limit").first()
    records = distinct_records(read_records(spark, root).select(*KEY, "patient_id", "recorded_at", "age"))
    records = write_through(records.withColumn("sound", F.col("age").between(low, up)), "ages")
    outliers = records.where("NOT sound")
    # Few patients have an outlier, so only their timelines are searched.
    moments = (records.join(outliers.select("patient_id").distinct(), "patient_id", "left_semi")
               .groupBy("patient_id", "recorded_at").agg(F.min(F.when(F.col("sound"), F.col("age"))).alias("own")))
    known = F.when(F.col("own").isNotNull(), F.struct("recorded_at", "own"))
    before = over_other_rows(moments, ["patient_id"], ["recorded_at"], {"before": ("max", known)})
    around = over_other_rows(before, ["patient_id"], ["recorded_at"], {"after": ("min", known)}, later=True)
    at = F.unix_micros("recorded_at")
    is_before_nearer = at - F.unix_micros("before.recorded_at") <= F.unix_micros("after.recorded_at") - at
    nearest = F.when(is_before_nearer, F.col("before.own")).otherwise(F.coalesce("after.own", "before.own"))
    repaired = (outliers.join(around, ["patient_id", "recorded_at"])
                .select(*KEY, "age", F.coalesce("own", nearest).alias("repaired_age")))
    return records.where("sound").select(*KEY, "age", F.col("age").alias("repaired_age")).union(repaired)


REPAIR_OUTLIER_AGES_SQL = f"""
WITH fences AS (SELECT low_limit, up_limit FROM ({IQR_FENCES_SQL}) WHERE q_pair = '0.25/0.75'),
recs AS (SELECT DISTINCT file_id, row_num, patient_id, recorded_at, age, age BETWEEN low_limit AND up_limit AS sound
         FROM treatment_records, fences)
SELECT o.file_id, o.row_num, o.age,
       CASE WHEN o.sound THEN o.age
            ELSE arg_min(s.age, (abs(epoch_us(s.recorded_at) - epoch_us(o.recorded_at)), s.recorded_at, s.age)) END AS repaired_age
FROM recs o LEFT JOIN recs s ON NOT o.sound AND s.sound AND s.patient_id = o.patient_id
GROUP BY o.file_id, o.row_num, o.age, o.sound
"""
