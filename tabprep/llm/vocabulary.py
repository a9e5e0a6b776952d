"""Byte-level BPE vocabularies, loaded once and shared with the executors."""

from __future__ import annotations

import base64
import hashlib
import json
import os

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The split pattern that these vocabularies were learned with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_built: dict[str, tiktoken.Encoding] = {}


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in of every byte in a ``tokenizer.json``.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a ``.tiktoken`` rank file or a byte-level ``tokenizer.json``.

    Special tokens are left out, so their strings in a text are ordinary text.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", []) if t.get("special")}
    alphabet = _byte_alphabet()
    return {bytes(alphabet[c] for c in token): i
            for token, i in content["model"]["vocab"].items() if token not in special}


class Vocabulary:
    """A vocabulary that tasks can use: broadcast once, built once per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        ranks = read_ranks(path)
        self.key = hashlib.sha256(repr(sorted(ranks.items(), key=lambda x: x[1])).encode()).hexdigest()
        self.ranks: Broadcast = spark.sparkContext.broadcast(ranks)

    def encoding(self) -> tiktoken.Encoding:
        if self.key not in _built:
            _built[self.key] = tiktoken.Encoding(
                "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks.value, special_tokens={})
        return _built[self.key]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
