"""Packing: every id of every document once, gapless sequences, close to the fewest possible."""

import zlib

import numpy as np
import pytest

from tabprep.llm.packing import pack_documents, packed_sequences, plan_runs
from tabprep.llm.vocabulary import Vocabulary, vocabulary_file


def check_sequences(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents(spark, data_dir, tables):
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("doc_id", "text").collect()
    rows = packed_sequences(spark, f"{data_dir}/{tables}").collect()
    encoder = Vocabulary(spark, vocabulary_file("byte_bpe_50k.json")).encoding()
    want = []
    for r in docs:
        ids = np.array([*encoder.encode_ordinary(r.text or ""), 2], dtype="<u4")
        end, pieces = len(ids), []
        while end > 0:
            pieces.append((max(0, end - 1024), end))
            end -= 1024
        want += [(r.doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(reversed(pieces))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    assert check_sequences(rows, 1024) <= 1.01 * -(-sum(r.length for r in rows) // 1024) + 1


def test_one_common_length_and_no_documents(spark):
    vocabulary = Vocabulary(spark, vocabulary_file("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, "one two", 1) for i in range(1000)] + [(1000, None, 1)],
                                 "doc_id long, text string, length int")
    rows = pack_documents(docs, vocabulary, capacity=10).collect()
    assert len(rows) == 1001 and check_sequences(rows, 10) == 334
    assert pack_documents(docs.filter("false"), vocabulary).count() == 0


def test_plan_covers_each_rank_once():
    random = np.random.default_rng(0)
    for _ in range(50):
        histogram = {int(n): int(random.integers(1, 900)) for n in random.integers(1, 65, 20)}
        runs = plan_runs(histogram, 64)
        for length, count in histogram.items():
            own = sorted((r.first_rank, r.pieces) for r in runs if r.length == length)
            assert [a for a, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist() and sum(n for _, n in own) == count
