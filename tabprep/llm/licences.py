"""Licence statements in texts, found by diagonal voting.

All rolling word pairs of the texts are joined by hash to their positions in the
templates. A statement lines up with its template on one diagonal (text position
minus template position). Matches are counted by diagonal, neighbouring diagonals
are merged so that a word more or less does no harm to a sentence, and the merged
spans are verified by how much of the template they cover. Names must match in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.storage import table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# More names, which must match word for word too: one word tells many of them apart.
NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license gpl version 2": "gpl-2.0",
    "the general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license gpl version 3": "gpl-3.0",
    "the general public license version 3": "gpl-3.0",
}
# Sentences that stand in one licence only, matched with small changes, in any order, and their labels.
STATEMENTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions": "bsd",
    "nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind": "apache-2.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "altered source versions must be plainly marked as such and must not be misrepresented as being the original software": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
# Pairs of these words are so frequent in any text that sentences are matched without them.
EVERYDAY_WORDS = {"a", "and", "by", "for", "in", "is", "it", "not", "of", "on", "or", "the", "this", "to", "with"}
# Diagonals of a sentence this close are merged, and this share of its word pairs must match.
MERGE_WORDS = 2
COVERAGE = 0.8


def _template_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of every template: a fixed table of some hundred rows."""
    rows = []
    for phrases, base, exact in ((PHRASES, True, True), (NAMES, False, True), (STATEMENTS, False, False)):
        for phrase, label in phrases.items():
            words = phrase.split()
            pairs = [(at, *pair) for at, pair in enumerate(zip(words, words[1:])) if exact or not EVERYDAY_WORDS.issuperset(pair)]
            rows += [(a, b, phrase, label, base, exact, at, len(pairs)) for at, a, b in pairs]
    return (spark.createDataFrame(rows, "first_in string, second_in string, template string, label string, "
                                        "base boolean, exact boolean, template_at int, template_pairs int")
            .withColumn("pair_hash", F.xxhash64("first_in", "second_in")))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words`` and the ``spans`` of every row of ``docs``.

    A span has ``start`` (in words, from 0), ``template``, ``label``, ``base`` (it is one
    of ``PHRASES``, word for word) and ``coverage``. Null and empty texts have no words
    and no spans. Repeated rows are scanned each on their own.
    """
    # Lower-casing other letters too changes neither the number of words nor where these templates match.
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), F.lit(0))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words.alias("words"))
    pairs = (rows.select("row", "id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(
                 F.arrays_zip(F.col("words").alias("first"),
                              F.slice("words", F.lit(2), F.size("words")).alias("second"))).alias("at", "pair"))
             .select("row", "id", "n_words", "at", "pair.first", "pair.second"))
    # The last word has no pair: its row stands for the document, so that none gets lost.
    hits = (pairs.withColumn("hash", F.xxhash64("first", "second"))
            .join(F.broadcast(_template_pairs(docs.sparkSession)),
                  (F.col("hash") == F.col("pair_hash")) & (F.col("first") == F.col("first_in"))
                  & (F.col("second") == F.col("second_in")), "left")
            .filter(F.col("template").isNotNull() | F.col("second").isNull()))
    votes = (hits.withColumn("diagonal", F.col("at") - F.col("template_at"))
             .groupBy("row", "id", "n_words", "template", "label", "base", "exact", "template_pairs", "diagonal")
             .agg(F.collect_set("template_at").alias("covered")))
    # Phrases and names must match in full on their own diagonal; statements may move over a few.
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > MERGE_WORDS)
    merged = (votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
              .groupBy("row", "id", "n_words", "template", "label", "base", "exact", "template_pairs", "span")
              .agg(F.min("diagonal").alias("start"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n_covered")))
    coverage = F.col("n_covered") / F.col("template_pairs")
    found = F.when(F.when(F.col("exact"), coverage == 1).otherwise(coverage >= COVERAGE),
                   F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), "template", "label", "base",
                            coverage.alias("coverage")))
    return merged.groupBy("row", "id", "n_words").agg(F.sort_array(F.collect_list(found)).alias("spans")).drop("row")


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names, and where the plain phrases stand."""
    base = F.filter("spans", lambda s: s["base"])

    def names(spans):
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return scan_licences(table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["coverage"]), F.lit(0.0)).alias("score"))
