"""The similarity join against comparing all pairs."""

import random

import pytest
from tabprep.plans.labels import misspelt_label_candidates
from tabprep.sources.tables import read_records


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, bj in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ch == bj else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def _similar(a, b, threshold):
    return bool(a and b) and 200 * _lcs(a, b) >= threshold * (len(a) + len(b))


def _misspelt_words(seed, n=60):
    """Made-up words, each with some misspelt forms; some are long, some have marks outside the BMP."""
    rng = random.Random(seed)
    words = set()
    for _ in range(n):
        word = [rng.choice("abcdeğıİ ,😀") for _ in range(rng.choice([1, 2, 4, 6, 9, 14, 90]))]
        for _ in range(4):
            words.add("".join(word))
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 2)] = rng.choices("abcde", k=rng.randint(0, 2))
            word = word or ["a"]
    return sorted(words)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_misspelt_labels(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    patients = {}
    for r in read_records(spark, root).select("patient_id", "chronic", "allergy", "diagnosis").distinct().collect():
        for column in ("chronic", "allergy", "diagnosis"):
            for item in (r[column] or "").split(","):
                if item.strip():
                    patients.setdefault((column, item.strip().lower()), set()).add(r.patient_id)
    counts = {k: len(v - {None}) for k, v in patients.items()}
    want = set()
    for (column, a), n in counts.items():
        for (other, b), m in counts.items():
            if column == other and a != b and (n, b) < (m, a) and _similar(a, b, 85):
                want.add((column, a, b, 200 * _lcs(a, b) / (len(a) + len(b)), n, m))
    got = [tuple(r) for r in misspelt_label_candidates(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want and want
