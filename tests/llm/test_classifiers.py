"""Held-out accuracy of the classifiers, and their scores for odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import quality, toxicity
from tabprep.llm.labels import PASSAGES, SAMPLE_CHARS, labelled_sample


@pytest.mark.parametrize("scores,label,least", [(quality.quality_scores, "quality", 0.95),
                                                (toxicity.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_dir, scores, label, least):
    root = f"{data_dir}/sf0.1"
    got = scores(spark, root)
    assert got.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    held = got.filter("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert (held.predicted == held[label]).mean() >= least
    ranks = held.score.rank()
    ones = held[label] == 1
    area = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert area >= 0.93


# Made-up words stand for toxic ones here.
def labelled(spark, n=120):
    random = np.random.default_rng(1)
    plain = ["".join(random.choice(list("aeioulnrst"), 5)) for _ in range(400)]
    rows = []
    for i in range(n):
        words = list(random.choice(plain, 60))
        if i % 2:
            words[i % 50:i % 50 + 2] = ["zwakkig", "bwopper"]
        rows.append((i, " ".join(words), i % 2, (i + 1) % 2))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


ODD = [(1, None), (2, ""), (3, "!!! ..."), (4, "zwakkigs " + "x" * 200_000), (4, "zwakkigs " + "x" * 200_000)]


def test_toxicity_of_odd_rows(spark):
    rows = labelled(spark)
    model = toxicity.fit_toxicity(rows, rows)
    odd = spark.createDataFrame([(i, t, "clash") for i, t in ODD], "doc_id long, text string, score string")
    got = [r.s for r in odd.withColumn("s", toxicity.toxicity(model, F.col("text"))).collect()]
    assert len(got) == 5 and max(got[:3]) < 0.5 <= min(got[3:])


def test_quality_of_odd_rows(spark):
    rows = labelled(spark)
    model = quality.fit_quality(rows, rows)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    got = [r.s for r in odd.withColumn("s", model.score(F.col("text"))).collect()]
    assert got[0] == got[1] and got[3] == got[4] and all(0 <= s <= 1 for s in got)


def test_without_labels(spark):
    rows = labelled(spark)
    none = rows.filter("false")
    assert toxicity.fit_toxicity(rows, none) is None
    assert {r.s for r in rows.select(toxicity.toxicity(None, F.col("text")).alias("s")).collect()} == {0.0}
    assert {r.s for r in rows.select(quality.fit_quality(rows, none).score(F.col("text")).alias("s")).collect()} == {0.5}


def test_toxic_phrase_of_ordinary_words(spark):
    """Every word of the made-up phrase is common in ordinary texts too; only together they are toxic."""
    random = np.random.default_rng(7)
    plain = ["".join(random.choice(list("aeioulnrst"), 5)) for _ in range(200)]

    def texts(n, first):
        rows = []
        for i in range(first, first + n):
            words = list(random.choice(plain, 80))
            if i % 2:
                words[i % 70:i % 70] = plain[:4]
            rows.append((i, " ".join(words), i % 2))
        return spark.createDataFrame(rows, "doc_id long, text string, toxic int")

    train, held_out = texts(600, 0), texts(200, 1000)
    model = toxicity.fit_toxicity(train, train)
    got = held_out.withColumn("score", toxicity.toxicity(model, F.col("text"))).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in got]) >= 0.95


def test_classes_that_do_not_differ(spark):
    rows = spark.createDataFrame([(i, "one two three four", i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows, rows)
    assert model is not None
    assert max(r.s for r in rows.select(toxicity.toxicity(model, F.col("text")).alias("s")).collect()) < 0.5


def test_sample_is_bounded_and_has_one_row_for_each_document(spark):
    long = " ".join(map(str, range(60_000)))
    docs = spark.createDataFrame([(1, long), (1, long), (2, "b"), (2, "a"), (3, None), (4, "x"), (None, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    got = labelled_sample(docs, labels, "toxic", 10)
    assert sorted((len(t), n) for t, n in zip(got.text, got.label)) == [(0, 0), (1, 1), (SAMPLE_CHARS + PASSAGES - 1, 1)]
    taken = next(t for t in got.text if len(t) > 1).split("\n")
    assert all(t in long for t in taken) and taken[0] == long[:1024] and long.index(taken[-1]) > len(long) - 1100
    assert labelled_sample(docs, labels.filter("false"), "toxic", 10).empty
    assert labelled_sample(docs.filter("false"), labels, "toxic", 10).empty
