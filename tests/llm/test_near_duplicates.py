"""Near-duplicate operators against comparisons of all pairs."""

import re

import numpy as np
import pytest
import xxhash

from brute import components
from tabprep.llm.components import connected_components
from tabprep.llm.simhash import close_pairs, fingerprint_groups, near_duplicate_groups, simhash
from tabprep.llm.vectors import linked_vectors, near_duplicate_vectors


def test_components_of_chains_stars_and_loops(spark):
    random = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(200, 400)] + [(7, 7), (None, 3), (900, 901), (901, 900)]
    links += [(int(a) + 1000, int(b) + 1000) for a, b in random.integers(0, 300, (200, 2))]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == components({n for link in real for n in link}, real)


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", "  \n", "One", "one two", "A b\tc\x0bD É x", "ab " * 500, "é ß 日本 x" * 9])
def test_fingerprint(text):
    assert simhash(text, 3) == plain_simhash(text)


@pytest.mark.parametrize("max_bits,tables", [(3, 2), (3, 4), (5, 2)])
def test_close_pairs_are_all_found(spark, max_bits, tables):
    random = np.random.default_rng(5)
    prints = {0, (1 << 63) - 1, -1, -(1 << 63)}
    for start in random.integers(-(1 << 62), 1 << 62, 40).tolist():
        for _ in range(6):
            flips = random.choice(64, random.integers(0, 7), replace=False)
            prints.add(int(np.int64(np.uint64(start & (2**64 - 1)) ^ np.uint64(sum(1 << int(f) for f in flips)))))
    got = {frozenset((r.a, r.b)) for r in close_pairs(
        spark.createDataFrame([(p,) for p in prints], "p long"), max_bits, tables).collect()}
    ordered = sorted(prints)
    assert got == {frozenset((a, b)) for i, a in enumerate(ordered) for b in ordered[i + 1:]
                   if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fingerprint_groups_of_documents(spark, data_dir, tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").collect()]
    prints = {}
    for i, t in docs:
        prints.setdefault(plain_simhash(t), []).append(i)
    keys = list(prints)
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:] if (a ^ b).bit_count() <= 3]
    of, low = components(keys, links), {}
    for p in keys:
        low[of[p]] = min([low.get(of[p], 1 << 62), *(i for i in prints[p] if i is not None)])
    want = sorted((i, f"{p:016x}", low[of[p]]) for p, ids in prints.items() for i in ids)
    assert sorted(map(tuple, fingerprint_groups(spark, f"{data_dir}/{tables}").collect())) == want


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string, component long")).count() == 0


def all_pairs(rows, threshold):
    fine = [(i, np.array(v, float)) for i, v in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v in fine])
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    return [i for i, _ in fine], linked


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_vectors_of_tables(spark, data_dir, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    ids, linked = all_pairs(rows, 0.95)
    got = linked_vectors(spark, f"{data_dir}/{tables}").collect()
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got)
    assert 0.97 * linked.sum() <= found <= linked.sum()
    of = components({i for i, _ in rows}, [(ids[a], ids[b]) for a, b in np.argwhere(linked)])
    assert np.mean([of[r.vec_id] == r.component_id for r in got]) >= 0.99


def test_large_group_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    centre = random.standard_normal(16)
    rows = [(i, (centre + 0.02 * random.standard_normal(16)).tolist()) for i in range(1500)]
    rows += [(i, random.standard_normal(16).tolist()) for i in range(2000, 2600)]
    rows += [(3000 + i, [1.0] + [0.0] * 15) for i in range(30)]
    rows += [(4000, None), (4001, [0.0] * 16), (4002, [None] + [1.0] * 15), (4003, [float("nan")] * 16),
             (4004, [float("inf")] * 16), (4005, []), (4006, [1.0, 2.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, component long")
    got = {r.id: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links == 1499 and got[i].component == 0 for i in range(1500))
    assert all(got[i].n_links == 29 and got[i].component == 3000 for i in range(3000, 3030))
    assert all(got[i].n_links == 0 and got[i].component == i for i in range(4000, 4007))


def test_vectors_of_several_lengths(spark):
    random = np.random.default_rng(8)
    rows = []
    for length in (2, 5, 12):
        for centre in random.standard_normal((20, length)):
            rows += [(len(rows) + i, (centre + 0.1 * random.standard_normal(length)).tolist()) for i in range(4)]
    rows += [(900, [1.0]), (901, [2.0] * 3)]
    want_links, links = {}, []
    for length in {len(v) for _, v in rows}:
        ids, linked = all_pairs([r for r in rows if len(r[1]) == length], 0.95)
        want_links |= dict(zip(ids, linked.sum(1).tolist()))
        links += [(ids[a], ids[b]) for a, b in np.argwhere(linked)]
    of = components([i for i, _ in rows], links)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.id: (r.n_links, r.component) for r in near_duplicate_vectors(vectors, target_recall=1.0).collect()} == {
        i: (n, of[i]) for i, n in want_links.items()}


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
