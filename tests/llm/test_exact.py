"""Exact de-duplication against grouping in a dictionary."""

import hashlib
import re

import pytest

from tabprep.llm.exact import duplicate_groups, exact_duplicates


def expected(docs):
    groups = {}
    for i, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents(spark, data_dir, tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").collect()]
    assert sorted(map(tuple, exact_duplicates(spark, f"{data_dir}/{tables}").collect())) == expected(docs)


def test_odd_texts(spark):
    docs = [(5, None), (4, ""), (3, " "), (2, "\n\t"), (9, "a  b"), (8, "a\x0bb"), (8, "a b"), (7, "a b"), (6, "x" * 300_000)]
    docs += [(100 + i, "same") for i in range(500)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, digest string, salt int")
    assert sorted(map(tuple, duplicate_groups(table.repartition(7)).collect())) == expected(docs)
    assert duplicate_groups(table.filter("false")).count() == 0
