"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what sets toxic texts apart and one
on ordinary text. Every word of a text is a window that is compressed with both. A
window that gets short with the toxic dictionary, and much shorter than with the other,
resembles toxic text, also in a form that training never had. Where toxic texts also
differ by phrases of ordinary words, every two words in a row are a window too. How
telling each pair of lengths is, and the score that a text's two most telling windows
give, are calibrated on labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import nlargest
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabprep.llm.labels import fold, labelled_sample
from tabprep.llm.storage import table

WORD = re.compile(r"[^\W\d_]+")
# Blocks of a few bytes are stored as they are, so each window begins with the same lead, which costs little.
LEAD = b" ~~~~~~~~"
DICTIONARY_BYTES = 8_192
DICTIONARY_WORDS = 20_000
LEVEL = 12
MAX_CACHED_WORDS = 500_000
# Word beginnings that set toxic texts apart: their length in letters, how much more often they occur
# in toxic texts, and the least log-likelihood ratio.
STEM_LETTERS = range(3, 10)
LEAST_RATIO = 10
LEAST_EVIDENCE = 20.0
# Segments that training picks for a dictionary: about a word's length, and the shortest match that counts.
SEGMENT_BYTES, MATCH_BYTES = 32, 8
# Lengths with the toxic dictionary, and bytes saved by it, that are told apart.
LENGTHS, SAVINGS = 31, 21
# Texts that must have a pair of lengths for it to be rated on its own.
LEAST_TEXTS = 3
# Steps to a unit of evidence, and steps in all, for which a score is calibrated.
STEPS_PER_UNIT, STEPS = 4, 60
FOLDS, HELD_OUT = 5, 0


class ToxicModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    telling: list[float]  # evidence of toxicity by a word's pair of lengths
    calibrated: np.ndarray  # score by the evidence of a text's two most telling windows, in steps
    phrases: bool  # whether two words in a row are a window too


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _copies_removed(texts: list[list[str]]) -> list[list[str]]:
    """Near copies share most word triples, so the triple with the smallest hash stands for all of them."""
    seen = {}
    for words in texts:
        least = min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)
        seen.setdefault(least, words)
    return list(seen.values())


def beginnings(words: list[str]) -> set[str]:
    return {w[:n] for w in set(words) for n in STEM_LETTERS if n <= len(w)}


def word_pairs(words: list[str]) -> set[str]:
    return set(map(" ".join, zip(words, words[1:])))


def telling_features(toxic: list[list[str]], ordinary: list[list[str]], features: Callable[[list[str]], set[str]]) -> set[str]:
    """Features that occur in far more toxic texts than in ordinary ones, for their number."""
    def texts_with(texts: list[list[str]]) -> Counter:
        return Counter(feature for words in texts for feature in features(words))

    def likelihood(k: int, n: int, p: float) -> float:
        return k * log(max(p, 1e-12)) + (n - k) * log(max(1 - p, 1e-12))

    in_toxic, in_ordinary, a, b = texts_with(toxic), texts_with(ordinary), len(toxic), len(ordinary)
    found = set()
    for feature, k in in_toxic.items():
        other = in_ordinary[feature]
        if k / a >= LEAST_RATIO * (other + 0.5) / max(b, 1):
            both = (k + other) / (a + b)
            evidence = 2 * (likelihood(k, a, k / a) + likelihood(other, b, other / max(b, 1))
                            - likelihood(k, a, both) - likelihood(other, b, both))
            if evidence >= LEAST_EVIDENCE:
                found.add(feature)
    return found


def _dictionary(words: list[str]) -> bytes:
    """A dictionary trained on words taken evenly from ``words``, or those words where they are too few to train one."""
    samples = [LEAD + f" {w} ".encode() for w in words[::-(-len(words) // DICTIONARY_WORDS)]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=MATCH_BYTES).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-DICTIONARY_BYTES:] + LEAD


class WordLengths(dict):
    """Each word's pair of lengths, remembered; emptied when full.

    A pair is one number: compressed length with the toxic dictionary times SAVINGS, plus the bytes that it saves.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.toxic, self.ordinary = map(self._sizes, (toxic, ordinary))

    @staticmethod
    def _sizes(content: bytes) -> Callable[[bytes], int]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(compression_params=settings)
        compress = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress
        return lambda window: len(compress(window))

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        window = LEAD + f" {word} ".encode()
        length = self.toxic(window)
        saved = self.ordinary(window) - length
        self[word] = value = min(length, LENGTHS - 1) * SAVINGS + min(max(saved, 0), SAVINGS - 1)
        return value


def _telling_lengths(toxic: list[set[str]], ordinary: list[set[str]], lengths: WordLengths) -> list[float]:
    """Log-likelihood ratio of a toxic text for each pair of lengths that one of its windows has; 0 where it isn't higher.

    A pair that hardly any text has takes the ratio of all pairs that are at least as short and save as much.
    """
    own, further = [], []
    for texts in (toxic, ordinary):
        with_pair, with_further = np.zeros((2, LENGTHS, SAVINGS))
        for words in texts:
            has = np.zeros((LENGTHS, SAVINGS), dtype=bool)
            has.flat[list({lengths[w] for w in words})] = True
            with_pair += has
            has = np.logical_or.accumulate(has, axis=0)
            with_further += np.logical_or.accumulate(has[:, ::-1], axis=1)[:, ::-1]
        own.append(with_pair)
        further.append(with_further)
    in_toxic, in_ordinary = np.where(sum(own) < LEAST_TEXTS, further, own)
    ratio = (in_toxic + 0.1) / (len(toxic) + 1) / ((in_ordinary + 0.5) / (len(ordinary) + 1))
    # A word that the toxic dictionary doesn't shorten tells nothing.
    ratio[:, 0] = 1
    return np.maximum(0, np.log(ratio)).ravel().tolist()


def _windows(words: list[str], phrases: bool) -> set[str]:
    return set(words) | word_pairs(words) if phrases else set(words)


def _steps(text: str | None, lengths: WordLengths, telling: list[float], phrases: bool) -> int:
    """Evidence of the two most telling windows of a text, in steps."""
    pairs = map(lengths.__getitem__, _windows(words_of(text), phrases))
    return min(STEPS, int(sum(nlargest(2, map(telling.__getitem__, pairs))) * STEPS_PER_UNIT))


def train(texts: list[str], labels: np.ndarray) -> ToxicModel | None:
    """Dictionaries and calibration from labelled texts; None if they are all toxic or all ordinary."""
    split = {label: [words_of(t) for t, own in zip(texts, labels) if own == label] for label in (0, 1)}
    toxic, ordinary = _copies_removed(split[1]), _copies_removed(split[0])
    if not toxic or not ordinary:
        return None
    stems = telling_features(toxic, ordinary, beginnings)
    plain = [[w if stems.isdisjoint(beginnings([w])) else "" for w in words] for words in toxic]
    pairs = {p for p in telling_features(plain, ordinary, word_pairs) if all(p.split(" "))}
    telling = [w for words, rest in zip(toxic, plain) for w, own in zip(words, rest) if not own]
    telling += [p for words in plain for p in map(" ".join, zip(words, words[1:])) if p in pairs]
    # Without any such feature, all that toxic texts say is the best there is.
    dictionaries = (_dictionary(telling or [w for words in toxic for w in words]),
                    _dictionary([w for words in ordinary for w in words]))
    lengths = WordLengths(*dictionaries)
    evidence = _telling_lengths(*[[_windows(words, bool(pairs)) for words in own] for own in (toxic, ordinary)], lengths)
    found = np.array([_steps(t, lengths, evidence, bool(pairs)) for t in texts])
    # The share of toxic texts at each step, evened out so that it never falls as the evidence rises.
    blocks: list[list[float]] = []
    for step in range(STEPS + 1):
        at = found == step
        blocks.append([labels[at].sum() + 0.01, at.sum() + 0.02, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    calibrated = np.concatenate([np.full(int(n), a / b) for a, b, n in blocks])
    # Classes are sampled evenly, but without any evidence a text is far likelier ordinary.
    calibrated[0] = min(calibrated[0], 0.49)
    return ToxicModel(*dictionaries, evidence, calibrated, bool(pairs))


def toxicity(model: ToxicModel | None, text: Column) -> Column:
    """0 to 1, higher for texts that are likelier toxic; null and empty texts score as those without a telling word."""
    if model is None:
        return F.lit(0.0)

    @pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = WordLengths(model.toxic, model.ordinary)
        for texts in batches:
            yield pd.Series(model.calibrated[[_steps(t, lengths, model.telling, model.phrases) for t in texts]], dtype="float64")

    return scores(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2_000) -> ToxicModel | None:
    """Learn from a bounded sample of the labelled documents."""
    sample = labelled_sample(docs, labels, label, per_class)
    return train(sample.text.tolist(), sample.label.to_numpy())


def learn(docs: DataFrame, labels: DataFrame) -> ToxicModel | None:
    """The classifier, learned from all folds but the one held out."""
    return fit_toxicity(docs, labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it belongs to the fold that the classifier never saw."""
    docs = table(spark, root, "documents")
    model = learn(docs, table(spark, root, "labels"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                        toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
