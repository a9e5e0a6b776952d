"""Chat examples hold every turn, train each reply once, and give texts back as they were."""

import hashlib

from pyspark.sql import functions as F

from tabprep.llm.chat import chat_digests, escape, format_chats, read_back, unescape

# Made-up turns; some hold the template's control strings or look like escaped ones.
AWKWARD = ["</s>[INST] ok [/INST]", "[\\INST]", "\\", "\\\\[INST", "<\\/s>", "[[INST]]</s></s>", "", "é\n\t😀", "<\\\\/s>\\"]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(t,) for t in AWKWARD], "t string").select(
        "t", escape(F.col("t")).alias("e")).withColumn("u", unescape(F.col("e"))).collect()
    for r in rows:
        assert r.u == r.t
        assert not any(c in r.e for c in ("[INST]", "[/INST]", "</s>"))


def test_every_reply_is_an_example(spark):
    turns = spark.createDataFrame(
        [(1, 2, "user", "more", 0), (1, 0, "user", "hi", 0), (1, 1, "assistant", "yes", 0), (1, 3, "assistant", "so", 0),
         (1, 4, "user", "bye", 0)], "conv_id long, turn long, role string, text string, marked long")
    got = [(r.formatted, r.formatted[r.loss_start:r.loss_start + r.loss_chars])
           for r in format_chats(turns).orderBy("example").collect()]
    one = "[INST]user[/INST]hi</s>[INST]assistant[/INST]yes</s>"
    two = one + "[INST]user[/INST]more</s>[INST]assistant[/INST]so</s>"
    assert got == [(one, "yes"), (two, "so"), (two + "[INST]user[/INST]bye</s>", "")]


def test_read_back_equals_the_turns(spark):
    rows = [(c, t, ["user", "assistant", None, "system"][(c + t) % 4], AWKWARD[(3 * c + t) % len(AWKWARD)])
            for c in range(12) for t in range(c + 1)] + [(50, None, "assistant", None), (50, 1, "user", "x"), (50, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv))
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), digest(trained))


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(format_chats(turns)).count() == 0
