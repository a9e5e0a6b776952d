"""Top-k search against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm.search import nearest_vectors, top_k


def all_scores(rows, asks, k, scale=256):
    fine = [(i, [int(np.floor(float(x) * scale)) for x in v]) for i, v in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, v in fine), default=0)
    matrix = np.array([v + [0] * (width - len(v)) for _, v in fine], dtype=np.int64)
    want = []
    for at, (i, _) in enumerate(fine):
        if asks(i):
            scores = matrix @ matrix[at]
            best = sorted((-int(s), j if j is not None else 1 << 63) for n, (s, (j, _)) in enumerate(zip(scores, fine)) if n != at)[:k]
            want += [(i, rank, j if j < 1 << 63 else None, -s) for rank, (s, j) in enumerate(best, 1)]
    return sorted(map(str, want))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_embeddings(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = sorted(str(tuple(r)) for r in nearest_vectors(spark, root).collect())
    assert got == all_scores(rows, lambda i: i is not None and i % 50 == 0, 5)


@pytest.mark.parametrize("components", [1 << 21, 500])
def test_odd_vectors(spark, components):
    random = np.random.default_rng(1)
    rows = [(i, random.standard_normal(40).tolist()) for i in range(400)]
    rows += [(500 + i, [3.0] * 40) for i in range(300)]  # ties
    rows += [(600, [3.0] * 40), (600, [3.0] * 40), (None, [9.0] * 40), (None, None), (700, None), (701, [None] * 40), (702, []),
             (703, [float("nan")] * 40), (704, [-float("inf")]), (705, [5.0, -5.0]), (706, [1e4] * 30), (750, [1e4] * 30)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int").repartition(5)
    got = top_k(vectors, F.col("vec_id") % 50 == 0, 7, query_components=components).collect()
    assert sorted(str(tuple(r)) for r in got) == all_scores(rows, lambda i: i is not None and i % 50 == 0, 7)


def test_few_candidates_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k(vectors, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 131072), (1, 1, 0, 131072)]
    assert top_k(vectors.filter("vec_id = 0"), F.lit(True)).count() == 0
    assert top_k(vectors.filter("false"), F.lit(True)).count() == 0
