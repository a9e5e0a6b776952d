"""Runs of repeated words against trying every period at every place."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm.runs import Group, periodic_runs, run_digests


def every_run(words, least=6, repeats=4):
    """Start, length and smallest period of each longest stretch whose words recur a period later."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(least, repeats * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((*place, period) for place, period in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_text(random):
    """Words of a small vocabulary, with some passages that repeat, some of them within others."""
    words = random.integers(0, random.integers(1, 6), random.integers(0, 60)).tolist()
    for _ in range(random.integers(0, 4)):
        passage = random.integers(0, random.integers(1, 5), random.integers(1, 7)).tolist() * int(random.integers(2, 9))
        at = int(random.integers(0, len(words) + 1))
        words[at:at] = passage[:int(random.integers(1, len(passage) + 1))]
    return [str(w) for w in words]


@pytest.mark.parametrize("least,repeats", [(6, 4), (1, 3), (9, 3), (4, 5)])
def test_every_run_is_found(least, repeats):
    random = np.random.default_rng(least)
    for _ in range(150):
        texts = [made_up_text(random) for _ in range(random.integers(1, 6))]
        group = Group(least, repeats)
        for i, words in enumerate(texts):
            group.add(i, [w.encode() for w in words])
        got = {i: list(map(tuple, own.T.tolist())) for i, own in group.runs().items()}
        assert got == {i: runs for i, words in enumerate(texts) if (runs := every_run(words, least, repeats))}


def test_odd_texts(spark):
    random = np.random.default_rng(9)
    texts = [None, "", " \n", "a", "la " * 6, "la " * 5, "É\tÉ\x0bÉ É É É É É É", "one two three " * 30_000, "x" * 300_000,
             *[" ".join(made_up_text(random)) for _ in range(200)]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs string")
    got = docs.withColumn("found", periodic_runs(F.col("text"))).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        words = (r.text or "").encode().split()
        runs = list(zip(r.found.starts, r.found.lengths, r.found.periods))
        if r.doc_id == 7:
            assert (runs, r.found.collapsed) == ([(0, 90_000, 3)], "one two three")
        else:
            assert runs == every_run(words) and r.found.collapsed == collapsed([w.decode() for w in words], runs)


def test_longest_run_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "b " * 7 + "c d " * 4 + "e " * 8), (2, "b b"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(rows[1])[1:6] == (3, 7, 8, 2, 4000)
    assert tuple(rows[2])[1:6] == tuple(rows[None])[1:6] == (0, None, None, None, None)
    assert run_digests(docs.filter("false")).count() == 0
