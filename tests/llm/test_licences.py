"""Licence scans against plain searches for the phrases."""

import re

import pytest

from tabprep.llm.licences import PHRASES, WORD, licence_labels, scan_licences


def plain(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents(spark, data_dir, tables):
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").collect()
    got = licence_labels(spark, f"{data_dir}/{tables}").collect()
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(str((r.doc_id, *plain(r.text))) for r in docs)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_odd_texts(spark):
    texts = [None, "", "...", "mit", "MIT-License mit license, MIT license", "İmit license Über CC  BY\ncc_by",
             "gnu gnu general public license general public license", "apache license " * 20_000,
             "Redistribution and use in source and binary forms, with or without any modification, are permitted",
             "gnu general license public"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id long, text string, row int")
    got = scan_licences(docs).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        starts = [s.start for s in r.spans if s.base]
        assert (r.n_words, len(starts), min(starts, default=None), max(starts, default=None)) == plain(texts[r.id])[:4]
    assert {s.label for r in got if r.id == 8 for s in r.spans} == {"bsd"}
    assert scan_licences(docs.filter("false")).count() == 0


@pytest.mark.parametrize("text,labels", [
    ("GNU General Public License, version 3.", {"gpl", "gpl-3.0"}),
    ("GNU General Public License, version 2.", {"gpl", "gpl-2.0"}),
    ("GNU General Public License (GPL), version 2", {"gpl", "gpl-2.0"}),
    ("the General Public License version 3", {"gpl-3.0"}),
    ("GNU Lesser General Public License version 3", {"lgpl"}),
    ("GNU Affero General Public License version 3", {"agpl"}),
    ("GNU General Public License version 2 or version 3", {"gpl", "gpl-2.0"}),
    ("Apache License, Version 2.0", {"apache", "apache-2.0"}),
    ("Apache License, Version 1.0", {"apache"})])
def test_versions_are_told_apart(spark, text, labels):
    row, = scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {s.label for s in row.spans} == labels


BSD = ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
       "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer.",
       "Neither the name of Example nor the names of its contributors may be used to endorse or promote products derived from this software."]
MIT = ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
       "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."]


@pytest.mark.parametrize("text,labels", [
    (" ".join(BSD), {"bsd", "bsd-3-clause"}),
    (" ".join(reversed(BSD)), {"bsd", "bsd-3-clause"}),
    (BSD[1], {"bsd"}),
    (" ".join(MIT), {"mit"}),
    (MIT[1].replace("Software", "code").replace("shall be", "must be"), {"mit"}),
    (MIT[0].replace("any person", "any natural person"), {"mit"}),
    (MIT[0][:40], set()),
    ("You may not use this file except in compliance with the License.", {"apache-2.0"}),
    ("You may use this work in any way, and a copy of the text is in the hands of the person who wrote it.", set())])
def test_changed_shortened_and_reordered_notices(spark, text, labels):
    row, = scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {s.label for s in row.spans} == labels
