"""Codebooks and codes against plain rounds over all vectors."""

import hashlib

import numpy as np
import pytest

from tabprep.llm.codes import compress, hilbert_keys, shortlist, vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Rows are (id, label, vector); vectors have one length."""
    kept = [r for r in rows if r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    points = np.floor(np.array([r[2] for r in kept], dtype=float) * 4096).astype(np.int64).reshape(len(kept), parts, -1)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0], points[i].tolist()))[:entries]
    books, own = points[first].transpose(1, 0, 2), None
    for last in range(rounds + 1):
        distances = ((points[:, :, None, :] - books) ** 2).sum(3)
        own = distances.argmin(2)
        if last < rounds:
            books = np.array([[points[own[:, p] == e, p].sum(0) // n if (n := (own[:, p] == e).sum()) else books[p][e]
                               for e in range(books.shape[1])] for p in range(parts)])
    errors = distances.min(2).sum(1)
    by_label = {}
    for r, e in zip(kept, errors.tolist()):
        by_label[r[1]] = by_label.get(r[1], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted(str((r[0], bytes(o.tolist()).hex(), e, by_label[r[1]], digest)) for r, o, e in zip(kept, own, errors.tolist()))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_embeddings(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    assert sorted(str(tuple(r)) for r in vector_codes(spark, root).collect()) == plain_codes(rows)


def test_odd_vectors(spark):
    random = np.random.default_rng(3)
    same = random.standard_normal(16).tolist()
    rows = [(i, "a", random.integers(-2, 3, 16).astype(float).tolist()) for i in range(300)]
    rows += [(1000 + i, None, same) for i in range(700)] + [(5, "b", same), (5, "b", same), (None, None, same)]
    odd = [(2000, "a", None), (2001, "a", [None] * 16), (2002, "a", [float("nan")] * 16), (2003, "a", []), (2004, "a", [1.0] * 3)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label string, embedding array<double>, part int")
    codes, books = compress(vectors.repartition(5))
    got = codes.collect()
    assert set(books) == {1, 2} and len(got) == len(rows) + 2
    plain = [eval(r) for r in plain_codes(rows)]
    assert sorted(str((r.id, bytes(r.code).hex(), r.error)) for r in got if r.width == 2) == sorted(str(r[:3]) for r in plain)
    assert sorted(r.error for r in got if r.width == 1) == [0, 0]
    assert compress(vectors.filter("false"))[0].count() == 0


@pytest.mark.parametrize("dimensions,bits", [(1, 5), (2, 4), (3, 3), (8, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    keys = hilbert_keys(grid, bits)
    assert sorted(keys.tolist()) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_shortlist_holds_every_nearest_entry():
    random = np.random.default_rng(6)
    for _ in range(200):
        points, entries = random.integers(-9, 10, (20, 3)), random.integers(-9, 10, (6, 3))
        distances = ((points[:, None] - entries) ** 2).sum(2)
        nearest = set(np.nonzero(distances == distances.min(1)[:, None])[1].tolist())
        assert nearest <= set(shortlist(points.min(0), points.max(0), entries).tolist())
