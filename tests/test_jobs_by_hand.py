"""Jobs on a few records made up for these tests, with answers worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.functions.text import clean_text
from tabprep.operators import missing
from tabprep.plans import  labels, profiling
from tabprep.sources.tables import ALLERGY_TERMS_SCHEMA, LABEL_FIXES_SCHEMA, RECORDS_SCHEMA, read_records

TIME = dt.datetime(2024, 3, 1, 9, 15, 30, 123456)


def record(row, patient, sex, age, allergy, diagnosis, sites="bel"):
    return (1, row, patient, TIME, age, sex, "A Rh+", "Türkiye", None, "fizik, 2", allergy, diagnosis, "masaj", "5 Seans", sites, "20 Dakika")


RECORDS = [
    record(1, 1, "Kadın", 30, "Pollen", "Sag"),
    record(2, 1, "Kadın", 31, None, "Bel, Boyun", 'a "b",\n\tğ​'),
    record(3, 2, "Erkek", 40, "polen,toz", None, ""),
    record(4, 3, None, 70, "toz", "bel", " x "),
    record(5, 2, "Erkek", 99, " Toz", "bel", None),
    record(6, 5, "Kadın", 30, None, None),
    record(7, 6, "Erkek", 50, None, None),
]


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("clinic"))
    spark.createDataFrame(RECORDS, RECORDS_SCHEMA).write.parquet(f"{root}/treatment_records.parquet")
    spark.createDataFrame([(2, "toz"), (1, "polen")], ALLERGY_TERMS_SCHEMA).write.parquet(f"{root}/allergy_terms.parquet")
    spark.createDataFrame([("diagnosis", "sag", "sağ"), ("allergy", "bel", "x")], LABEL_FIXES_SCHEMA).write.parquet(f"{root}/label_fixes.parquet")
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_allergy_prevalence(spark, clinic):
    assert rows(labels.allergy_prevalence(spark, clinic)) == [("polen", 2), ("toz", 1), ("yok", 3)]


def test_top_diagnoses(spark, clinic):
    assert rows(labels.top_diagnoses(spark, clinic)) == [(1, "bilinmiyor", 3), (2, "bel", 2), (3, "boyun", 1), (4, "sağ", 1)]
    assert rows(labels.keep_top_labels(spark, clinic, k=2)) == [(1, "bel"), (2, "bel"), (2, "bilinmiyor"), (5, "bilinmiyor"), (6, "bilinmiyor")]


def test_violin_stats_beside_a_group_of_equal_ages(spark, clinic):
    men = sorted((r for r in profiling.violin_stats(spark, clinic).collect() if r.sex == "Erkek"), key=lambda r: r.point)
    h = math.sqrt(50) * 2 ** -0.2
    assert [r.point for r in men] == list(range(100))
    assert (men[0].x, men[99].x) == pytest.approx((40 - 2 * h, 50 + 2 * h))
    assert (men[0].q1, men[0].median, men[0].q3) == (42.5, 45, 47.5)
    exact = sum(math.exp(-(((men[0].x - v) / h) ** 2) / 2) for v in (40, 50)) / (2 * h * math.sqrt(2 * math.pi))
    assert men[0].density == pytest.approx(exact)


def test_missingness_screen(spark):
    """The worked tests: counts 10, 20, 20, 10 give p = 0.0201, and 1, 2, 3 against 2, 4, 6, 8 give p = 0.0999."""
    cells = [("x", None)] * 10 + [("y", None)] * 20 + [("x", "v")] * 20 + [("y", "v")] * 10
    ages = {0: 1, 1: 2, 2: 3, 30: 2, 31: 4, 32: 6, 33: 8}
    df = spark.createDataFrame([(*c, ages.get(i)) for i, c in enumerate(cells)], "site string, note string, age long")
    got = {r.column_name: r for r in missing.missingness_screen(df, missing.missing_chi2(df), missing.missing_welch(df)).collect()}
    assert (got["site"].data_type, got["site"].n_tests, got["site"].min_p) == ("string", 0, None)
    assert (got["note"].n_tests, round(got["note"].min_p, 4)) == (2, 0.0201)
    assert (got["age"].data_type, got["age"].n_tests) == ("bigint", 1)
    only_ages = df.select("note", "age")
    row = missing.missingness_screen(only_ages, missing.missing_chi2(only_ages), missing.missing_welch(only_ages)).where("column_name = 'note'").first()
    assert (row.n_tests, round(row.min_p, 4)) == (1, 0.0999)


def test_approximate_patients_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r.treatment, r.department): (r.n, r.patients) for r in read_records(spark, root).groupBy("treatment", "department").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("patients")).collect()}
    got = {(r.treatment, r.department): (r.n_rows, r.patients_approx) for r in profiling.approx_patients_by_treatment(spark, root).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: n for k, (n, _) in exact.items()}
    close = [abs(got[k][1] - patients) <= 0.05 * patients for k, (_, patients) in exact.items()]
    assert sum(close) >= 0.95 * len(close)
