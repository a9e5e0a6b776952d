"""Laws and brute-force checks on the real tables: the split, fuzzy matching, folding,
PCA, imputation, approximate reports, saved state and plan shape."""

import math
import os
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabprep.plans import  labels, profiling, records, text
from tabprep.sources.tables import read_records


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, bj in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ch == bj else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def test_fuzzy_matches_brute_force(spark, sf001):
    terms = [r.term for r in spark.read.parquet(f"{sf001}/allergy_terms.parquet").orderBy("term_pos").collect()]
    got = text.fuzzy_vocab_match(spark, sf001).collect()
    assert got
    for r in got:
        expected = None
        for t in terms:
            if 200 * _lcs(r.token, t) >= 85 * (len(r.token) + len(t)):
                expected = t
                break
        assert r.term == expected, (r.token, r.term, expected)
        if expected:
            assert math.isclose(r.score, 200 * _lcs(r.token, expected) / (len(r.token) + len(expected)))


def _fold(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFKD", s)
    return "".join(c for c in d if unicodedata.combining(c) == 0).lower().strip()


def test_normalize_matches_python_and_is_idempotent(spark, odd):
    rows = text.normalize_text(spark, odd).collect()
    for r in rows:
        assert r.normalized == _fold(r.raw)
        assert _fold(r.normalized) == r.normalized


def test_imputation_never_changes_present_values(spark, odd):
    raw = read_records(spark, odd).dropDuplicates(["file_id", "row_num"]).select(
        "file_id", "row_num", *[F.col(c).alias(f"r_{c}") for c in ("diagnosis", "department", "sites")])
    out = records.fill_mode_cascade(spark, odd).join(raw, ["file_id", "row_num"])
    for c in ("diagnosis", "department", "sites"):
        assert out.where(F.col(f"r_{c}").isNotNull() & (F.col(c) != F.col(f"r_{c}"))).count() == 0
    backfilled = records.fill_from_reference(spark, odd).join(
        read_records(spark, odd).dropDuplicates(["file_id", "row_num"]).select("file_id", "row_num", F.col("sex").alias("r_sex")),
        ["file_id", "row_num"])
    assert backfilled.where(F.col("r_sex").isNotNull() & (F.col("sex") != F.col("r_sex"))).count() == 0


def test_approximate_reports_are_within_bounds(spark, sf001):
    exact = {r.column_name: r.n_distinct for r in profiling.table_profile(spark, sf001).collect()}
    for r in profiling.approx_table_profile(spark, sf001).collect():
        assert abs(r.n_distinct_approx - exact[r.column_name]) <= max(1, 0.05 * exact[r.column_name])
    ages = sorted(r.age for r in read_records(spark, sf001).select("age").collect())
    n = len(ages)
    for r in profiling.approx_age_quantiles(spark, sf001).collect():
        lo = sum(a < r.value for a in ages)
        hi = sum(a <= r.value for a in ages)
        target = r.p * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_dedupe_counts_cover_all_rows(spark, odd):
    total = read_records(spark, odd).count()
    assert records.dedupe_reexported_rows(spark, odd).agg(F.sum("n_copies")).first()[0] == total


@pytest.mark.parametrize("job", [labels.chronic_prevalence, labels.top_diagnoses, records.entity_value_union,
                                 profiling.box_stats, records.fill_mode_cascade])
def test_plans_stay_in_the_jvm_where_possible(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    if job in (labels.top_diagnoses,):
        assert "ArrowEvalPython" in plan  # Unicode folding needs Python
    else:
        assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
