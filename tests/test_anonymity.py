"""Anonymous groups keep their laws: large enough, apart from each other, and not to be cut any further."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabprep.plans.release import TEXTS, anonymize_patients, anonymous_patients
from tabprep.sources.tables import read_records


def check_laws(members, k):
    """``members``: (age, sex, blood group, nationality) of the patients of each group."""
    for own in members:
        assert len(own) >= k
        parts = [[m[0] <= age for m in own] for age in {m[0] for m in own}]
        parts += [[m[i] == value for m in own] for i in (1, 2, 3) for value in {m[i] for m in own}]
        assert all(min(sum(p), len(own) - sum(p)) < k for p in parts)
    spans = [(min(m[0] for m in own), max(m[0] for m in own), *({m[i] for m in own} for i in (1, 2, 3))) for own in members]
    for a, b in combinations(spans, 2):
        assert a[1] < b[0] or b[1] < a[0] or any(not a[i] & b[i] for i in (2, 3, 4))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_laws_hold(spark, data_dir, tables):
    records = read_records(spark, f"{data_dir}/{tables}")
    known = {}
    for r in records.select("patient_id", "file_id", "row_num", "age", *TEXTS).distinct().orderBy("file_id", "row_num").collect():
        own = known.setdefault(r.patient_id, {"age": r.age, "nationality": r.nationality, "sex": None, "blood_group": None})
        for c in ("sex", "blood_group"):
            own[c] = r[c] if own[c] is None else own[c]
    groups = {}
    rows = anonymize_patients(spark, f"{data_dir}/{tables}").collect()
    assert sorted(r.patient_id for r in rows) == sorted(known)
    for r in rows:
        own = known[r.patient_id]
        groups.setdefault(r.group_id, []).append((own["age"], *("diğer" if own[c] is None else own[c] for c in TEXTS)))
    check_laws(list(groups.values()), 10)
    for r in rows:
        own = groups[r.group_id]
        assert (r.age_lo, r.age_hi) == (min(m[0] for m in own), max(m[0] for m in own))
        assert [r[c] for c in TEXTS] == [own[0][i] if len({m[i] for m in own}) == 1 else None for i in (1, 2, 3)]


def test_too_few_patients(spark, data_dir):
    records = read_records(spark, f"{data_dir}/odd")
    few = records.join(records.select("patient_id").distinct().orderBy("patient_id").limit(9), "patient_id")
    assert anonymous_patients(few).count() == anonymous_patients(records.where(F.lit(False))).count() == 0
