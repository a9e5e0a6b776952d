"""Passages that repeat the same words over and over, found in a compressed form of the text.

Re-Pair replaces repeated pairs of neighbouring symbols by new symbols, round by round,
until no pair repeats. The rest is joined in plain pairs, so in the end one symbol stands
for each stretch of text. Every place between two words is the middle of exactly one
symbol. Runs across a symbol's middle are sought once, wherever and however often the
symbol occurs, and then carried over to all its places. A run lies whole in the smallest
symbol that holds it, so the longest of overlapping finds are the runs.

Each pair of neighbours in a run of ``r`` repeats occurs at least ``r - 1`` times in its
document. So documents are first cut where a rarer pair stands, and only the stretches
that are left are compressed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Words of stretches that are compressed together, and places and periods that are tried together.
GROUP_WORDS = 250_000
GROUP_TRIALS = 2_000_000


class Grammar(NamedTuple):
    """Rules by number; symbols below ``first`` are words, rule ``i`` is symbol ``first + i``.

    A rule stands for the words from ``start`` to ``end`` of the text, where it occurred
    first, and joins ``left`` and ``right`` at ``middle``.
    """

    first: int
    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    roots: np.ndarray  # one symbol for each stretch


def _mixed(keys: np.ndarray) -> np.ndarray:
    mixed = (keys ^ (keys >> 29)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed >> np.uint64(8)


def _best_pairs(keys: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Places of repeated pairs that are more frequent than the pairs they overlap.

    Counts are compared by their binary length and ties are broken by a hash, so a
    constant share of the pairs goes in each round. Of a pair that overlaps itself,
    as in ``a a a a``, every second one is taken.
    """
    found, own, n = np.unique(keys[open_], return_inverse=True, return_counts=True)
    rank = np.empty(len(found), dtype=np.int64)
    rank[np.lexsort((_mixed(found), np.frexp(n)[1]))] = np.arange(len(found))
    # A border, closed places and pairs that occur once rank below all others.
    ranks = np.full(len(keys) + 2, -1, dtype=np.int64)
    ranks[1:-1][open_] = np.where(n > 1, rank, -1)[own]
    places = np.arange(len(ranks))
    changes = np.append(True, ranks[1:] != ranks[:-1])
    begin = np.maximum.accumulate(np.where(changes, places, 0))
    last = np.minimum.accumulate(np.where(np.append(changes[1:], True), places, len(ranks))[::-1])[::-1]
    best = (ranks >= 0) & ((places - begin) % 2 == 0)
    best[1:-1] &= (ranks > ranks[begin - 1])[1:-1] & (ranks > ranks[np.minimum(last + 1, len(ranks) - 1)])[1:-1]
    return np.flatnonzero(best) - 1


def compress(text: np.ndarray, starts: np.ndarray) -> Grammar:
    """Re-Pair of the word numbers in ``text``, whose stretches begin at ``starts``."""
    first = int(text.max()) + 1
    symbols, begins = text.astype(np.int64), np.arange(len(text))
    ends = begins + 1
    stretch = np.zeros(len(text), dtype=np.int64)
    stretch[starts[1:]] = 1
    stretch = np.cumsum(stretch)
    known: dict[int, int] = {}
    rules = []
    repeated = True
    while len(symbols) > len(starts):
        open_ = stretch[1:] == stretch[:-1]
        keys = symbols[:-1] << 32 | symbols[1:]
        at = _best_pairs(keys, open_) if repeated else np.empty(0, dtype=np.int64)
        if len(at):
            pairs, place, own = np.unique(keys[at], return_index=True, return_inverse=True)
            new = np.array([known.get(key, -1) for key in pairs.tolist()])
            fresh = new < 0
            new[fresh] = len(known) + np.arange(fresh.sum())
            known.update(zip(pairs[fresh].tolist(), new[fresh].tolist()))
            place, new = at[place[fresh]], new[own]
        else:
            # No pair repeats any more: each symbol at an even place is joined with the one after it.
            repeated = False
            offset = np.arange(len(symbols)) - np.searchsorted(stretch, stretch)
            place = at = np.flatnonzero(open_ & (offset[:-1] % 2 == 0))
            new = sum(len(left) for left, *_ in rules) + np.arange(len(at))
        rules.append((symbols[place], symbols[place + 1], begins[place], ends[place], ends[place + 1]))
        symbols[at], ends[at] = first + new, ends[at + 1]
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols, begins, ends, stretch = (x[stays] for x in (symbols, begins, ends, stretch))
    columns = [np.concatenate(c) for c in zip(*rules)] if rules else [np.empty(0, dtype=np.int64)] * 5
    return Grammar(first, *columns, symbols)


class Extensions:
    """How far two places of a text agree, from names for all its pieces of 1, 2, 4, ... words."""

    def __init__(self, text: np.ndarray, longest: int):
        self.names = [text]
        while (width := 1 << len(self.names)) <= longest:
            names, half = self.names[-1].astype(np.int64), width // 2
            self.names.append(np.unique(names[:-half] << 32 | names[half:], return_inverse=True)[1].astype(np.int32))

    def agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` (included) on, up to ``most``; backwards if ``step`` is -1."""
        n = np.zeros_like(a)
        for level in reversed(range(len(self.names))):
            width, names = 1 << level, self.names[level]
            # Twice, since a piece may be up to twice as long as what is left to the longest one.
            for _ in range(2 if level == len(self.names) - 1 else 1):
                fits = np.flatnonzero(n + width <= most)
                shift = n[fits] if step > 0 else -n[fits] - width + 1
                n[fits] += width * (names[a[fits] + shift] == names[b[fits] + shift])
        return n


def _runs_of_rules(text: np.ndarray, grammar: Grammar, least: int, repeats: int) -> np.ndarray:
    """Rule, start, end and period of the runs across each rule's middle, within what the rule stands for."""
    rules = np.flatnonzero(grammar.end - grammar.start >= least)
    periods = (grammar.end - grammar.start)[rules] // repeats
    found = [np.empty((4, 0), dtype=np.int64)]
    extensions = None
    for rules, periods in _groups(rules, periods):
        rule = np.repeat(rules, periods)
        period = np.arange(len(rule)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
        low, middle, high = grammar.start[rule], grammar.middle[rule], grammar.end[rule]
        # With three periods or more, one side of the middle has so many words that both words beside it occur
        # again one period on or back.
        after = np.minimum(middle + period, len(text) - 1)
        before = np.maximum(middle - period, 1)
        beside = text[middle - 1], text[middle]
        ahead = (middle + period < high) & (text[after - 1] == beside[0]) & (text[after] == beside[1])
        back = (middle - period > low) & (text[before - 1] == beside[0]) & (text[before] == beside[1])
        chosen = np.concatenate([np.flatnonzero(ahead), np.flatnonzero(back)])
        if not len(chosen):
            continue
        anchor = np.concatenate([middle[ahead] - 1, (middle - period)[back] - 1])
        rule, period, low, high = rule[chosen], period[chosen], low[chosen], high[chosen]
        extensions = extensions or Extensions(text, int((grammar.end - grammar.start).max()))
        end = anchor + period + extensions.agree(anchor, anchor + period, high - anchor - period, 1)
        start = anchor + 1 - extensions.agree(anchor, anchor + period, anchor - low + 1, -1)
        runs = np.stack([rule, start, end, period])[:, end - start >= np.maximum(least, repeats * period)]
        found.append(_smallest_periods(runs))
    return np.concatenate(found, axis=1)


def _groups(rules: np.ndarray, periods: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rules in groups with a bounded number of periods to try, single large rules aside."""
    group = np.cumsum(periods) // GROUP_TRIALS
    for cut in np.split(np.arange(len(rules)), np.flatnonzero(np.diff(group)) + 1):
        yield rules[cut], periods[cut]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs that differ in their period only, the one with the smallest."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(0))[:runs.shape[1]]]


def find_runs(text: np.ndarray, starts: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Start, end and period of all runs in the stretches of ``text``, by start and period."""
    grammar = compress(text, starts)
    rule, start, end, period = _runs_of_rules(text, grammar, least, repeats)
    order = np.argsort(rule, kind="stable")
    rule, start, end, period = rule[order], start[order], end[order], period[order]
    places = [np.empty((3, 0), dtype=np.int64)]
    symbols, begins = grammar.roots, starts
    while len(rule) and len(symbols):
        own = symbols - grammar.first
        large = own >= 0
        large[large] = (grammar.end - grammar.start)[own[large]] >= least
        own, begins = own[large], begins[large]
        first, last = np.searchsorted(rule, own), np.searchsorted(rule, own, "right")
        n = last - first
        which = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        shift = np.repeat(begins - grammar.start[own], n)
        places.append(np.stack([start[which] + shift, end[which] + shift, period[which]]))
        symbols = np.concatenate([grammar.left[own], grammar.right[own]])
        begins = np.concatenate([begins, begins + grammar.middle[own] - grammar.start[own]])
    start, end, period = np.concatenate(places, axis=1)
    # Of the finds with one period, those that lie in another are parts of a run.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(text) + 1))
    whole = np.append(True, (end + period * (len(text) + 1))[1:] > reach[:-1])[:len(end)]
    runs = _smallest_periods(np.stack([np.zeros_like(start), start, end, period])[:, whole])[1:]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _stretches(words: np.ndarray, least: int, repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches of a document in which every pair of neighbours is frequent enough to be part of a run."""
    _, own, n = np.unique(words, return_inverse=True, return_counts=True)
    frequent = n[own] >= repeats
    both = np.flatnonzero(frequent[1:] & frequent[:-1])
    if len(both) < least - 1:
        return
    _, pairs, n = np.unique(own[both] * len(own) + own[both + 1], return_inverse=True, return_counts=True)
    both = both[n[pairs] >= repeats - 1]
    for part in np.split(both, np.flatnonzero(np.diff(both) > 1) + 1):
        if len(part) >= least - 1:
            yield int(part[0]), int(part[-1]) + 2


class Group:
    """Stretches of some documents that are searched together."""

    def __init__(self, least: int, repeats: int):
        self.least, self.repeats = max(least, repeats), repeats
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.parts: list[np.ndarray] = []
        self.origins: list[tuple[int, int]] = []
        self.size = 0

    def add(self, document: int, words: list[bytes]) -> None:
        numbers = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        for start, end in _stretches(numbers, self.least, self.repeats):
            self.parts.append(numbers[start:end])
            self.origins.append((document, start))
            self.size += end - start

    def runs(self) -> dict[int, np.ndarray]:
        """Start, length and period of the runs of each document that has any."""
        if not self.parts:
            return {}
        starts = np.cumsum([0, *map(len, self.parts)])[:-1]
        text = np.unique(np.concatenate(self.parts), return_inverse=True)[1].astype(np.int32)
        start, end, period = find_runs(text, starts, self.least, self.repeats)
        stretch = np.searchsorted(starts, start, "right") - 1
        document, first = np.array(self.origins).T
        runs = np.stack([start - starts[stretch] + first[stretch], end - start, period])
        of = document[stretch]
        return {int(d): runs[:, of == d] for d in np.unique(of)}


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are not in a run, or in the first period of every run that holds them."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    start, length, period = runs
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return b" ".join(w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside)


def periodic_runs(text: Column, least: int = 6, repeats: int = 4) -> Column:
    """The runs of a text, and the text without repeats: ``starts``, ``lengths``, ``periods``, ``collapsed``.

    Words are separated by ASCII white space. A run is a longest stretch of consecutive
    words in which words a period apart are equal, for its smallest period; it has at
    least ``least`` words and ``repeats`` (three or more) periods. Runs come by start, then period.
    ``collapsed`` keeps the words outside of runs and each run's first period, joined by
    single spaces. Null and empty texts have no runs and collapse to an empty text.
    """
    if repeats < 3:
        raise ValueError("runs have at least three repeats")

    @pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            group, found, collapsed = Group(least, repeats), {}, []
            for i, t in enumerate(texts):
                words = (t or "").encode().split()
                collapsed.append(b" ".join(words))
                if len(words) >= least:
                    group.add(i, words)
                if group.size >= GROUP_WORDS:
                    found |= group.runs()
                    group = Group(least, repeats)
            found |= group.runs()
            for i, own in found.items():
                collapsed[i] = _without_repeats(collapsed[i].split(), own)
            none = np.empty((3, 0), dtype=np.int64)
            starts, lengths, periods = zip(*(found.get(i, none) for i in range(len(texts)))) if len(texts) else ((), (), ())
            yield pd.DataFrame({"starts": starts, "lengths": lengths, "periods": periods,
                                "collapsed": [c.decode() for c in collapsed]})

    return runs(text)


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = docs.select(F.col(id_col).alias("doc_id"), periodic_runs(F.col(text_col)).alias("found")).select(
        "doc_id", "found.collapsed", F.arrays_zip(
            F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period")).alias("runs"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
