"""The pipeline as a whole: what each stage keeps."""

import pytest

import corpus_pipeline
from tabprep.llm.storage import materialise


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf001), "test")
        assert docs.columns == columns
        counts.append(docs.count())
        assert counts[-1] <= counts[-2]
    assert docs.count() == docs.select("doc_id").distinct().count()
    kept = docs.join(labels, "doc_id")
    assert kept.filter("toxic = 1 or quality = 0").count() <= 0.05 * kept.count()
    assert kept.filter("toxic = 0 and quality = 1").count() >= 0.5 * labels.filter("toxic = 0 and quality = 1").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == counts[-1]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark, stage):
    rows = [(2, "one text twice"), (2, "one text twice"), (None, "no id at all"), (None, "no id at all"),
            (None, "some have an id"), (7, "some have an id"), (5, "some have an id"), (2, "same id but another text")]
    docs = materialise(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "test")
    got = stage(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[0], rows[2], rows[6], rows[7]]))


def test_columns_of_any_name_and_empty_tables(spark, sf001):
    rows = [(1, "one text", "a", 1, 2), (2, "one text", "b", 3, 4), (3, None, None, None, None), (4, "", "c", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, id int, kept int")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        got = stage(spark, materialise(docs, "test"), sf001)
        assert got.columns == docs.columns
        assert sorted(map(tuple, got.collect())) == [rows[0], rows[2]]
    empty = materialise(docs.filter("false"), "test")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, empty, sf001)
        assert got.columns == docs.columns and got.count() == 0
    assert corpus_pipeline.pack(spark, empty, sf001).count() == 0
