"""Chunked encoding equals encoding each text at once, and decoding gives the text back."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabprep.llm.encoding import decode, encode_texts, text_pieces, token_digests
from tabprep.llm.vocabulary import Vocabulary, read_ranks, vocabulary_file

# Made-up texts that are awkward to cut: long words, long white space, contractions, marks outside the BMP.
TEXTS = [None, "", " ", "one", "it's they're we'll 'd", "a" * 300, " " * 300 + "x", "\n \t" * 90, "x" * 99 + " " + "y" * 99,
         "naïve 日本語 😀😀 ½ é <|endoftext|> " * 12, "word " * 200, "123 456,789.0!! ?? " * 30, "''''re'll" * 40]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, vocabulary_file("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("chunk,overlap", [(40, 20), (64, 8), (7, 5), (100_000, 10)])
def test_chunked_ids_equal_whole_ids(spark, vocabulary, chunk, overlap):
    docs = spark.createDataFrame([(i, t, -i) for i, t in enumerate(TEXTS + TEXTS)], "row long, text string, piece long")
    got = (encode_texts(docs, vocabulary, chunk_chars=chunk, overlap_chars=overlap)
           .withColumn("back", decode(vocabulary, F.col("token_ids"))).collect())
    assert len(got) == 2 * len(TEXTS)
    for r in got:
        text = (TEXTS + TEXTS)[r["row"]] or ""
        assert r["token_ids"] == vocabulary.encoding().encode_ordinary(text), text[:50]
        assert bytes(r["back"]) == text.encode() and r["piece"] == -r["row"]


def test_random_texts(spark, vocabulary):
    random = np.random.default_rng(0)
    parts = ["a", "bc", " ", "  ", "\n", "'s", "'", "12", "!", "é", "日", "😀", "defghijklmnop", "...", "\t"]
    texts = ["".join(random.choice(parts, random.integers(20, 90))) for _ in range(600)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for chunk, overlap in ((9, 6), (17, 16), (30, 12)):
        got = {r.text: r.token_ids for r in encode_texts(docs, vocabulary, chunk_chars=chunk, overlap_chars=overlap).collect()}
        assert got == {t: vocabulary.encoding().encode_ordinary(t) for t in texts}


def test_pieces_go_on_after_a_long_word(spark):
    text = "word " * 2_000 + "x" * 5_000 + " word" * 4_000
    chunks = [(0, i // 2_000, None, text[i:i + 2_500]) for i in range(0, len(text), 2_000)]
    pieces = text_pieces(spark.createDataFrame(chunks, "row long, pos int, source int, chunk string"), 2_000, 500).orderBy("piece").collect()
    assert "".join(p.text for p in pieces) == text
    assert len(pieces) >= len(chunks) - 4 and max(len(p.text) for p in pieces) <= 10_000


def test_blank_lines_at_every_offset_of_a_chunk(spark, vocabulary):
    texts = ["x" * i + "word\n\nword  word\n\n\nword" * 3 for i in range(16)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.token_ids for r in encode_texts(docs, vocabulary, chunk_chars=16, overlap_chars=12).collect()}
    assert got == {t: vocabulary.encoding().encode_ordinary(t) for t in texts}


def test_ids_column_replaces_one_of_that_name(spark, vocabulary):
    docs = spark.createDataFrame([("old", "ab " * 50), ("old", "b")], "token_ids string, text string")
    got = encode_texts(docs, vocabulary, chunk_chars=20, overlap_chars=10)
    assert sorted(got.columns) == ["text", "token_ids"]
    assert {r["text"]: r["token_ids"] for r in got.collect()} == {
        t: vocabulary.encoding().encode_ordinary(t) for t in ("ab " * 50, "b")}


def test_empty_table(spark, vocabulary):
    assert encode_texts(spark.createDataFrame([], "text string"), vocabulary).count() == 0


def test_both_files_hold_the_same_vocabulary():
    assert read_ranks(vocabulary_file("byte_bpe_50k.json")) == read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))


def test_ids_equal_those_of_the_tokenizers_library(spark, vocabulary, sf001):
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(150).collect()] + TEXTS[1:]
    for text in texts:
        assert reader.encode(text, add_special_tokens=False).ids == vocabulary.encoding().encode_ordinary(text)


def test_documents_come_back_unchanged(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.sha2("text", 256).alias("sha"))
    got = token_digests(spark, sf001).join(docs, "doc_id")
    assert got.count() == docs.count() == got.filter("decoded_sha256 = sha").count()


def test_digests_of_ids(spark, vocabulary, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    ids = [vocabulary.encoding().encode_ordinary(r.text or "") for r in docs]
    want = [(r.doc_id, len(i), hashlib.sha256(np.array(i, dtype="<u4").tobytes()).hexdigest()) for r, i in zip(docs, ids)]
    assert sorted(tuple(r)[:3] for r in token_digests(spark, f"{data_dir}/odd").collect()) == sorted(want)
