"""Chat formatting: every assistant turn becomes an example of its own.

An example holds all turns up to its reply, and only the reply is trained. Turns
after a conversation's last assistant turn form a last example with nothing to
train, so that the examples hold every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn reads [INST]role[/INST]text</s>.
OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Double each backslash, and put one behind the first character of each control string.

    No control string is left in the result, and ``unescape`` gives the text back.
    """
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in (OPEN, MIDDLE, CLOSE):
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    for control in (OPEN, MIDDLE, CLOSE):
        text = F.replace(text, F.lit(f"{control[0]}\\{control[1:]}"), F.lit(control))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 0), ``formatted``, ``loss_start``, ``loss_chars``.

    The reply to train is ``loss_chars`` characters from ``loss_start`` (from 0) on.
    Turns are put in order of ``turn_col``, nulls first, then of role and text;
    repeated turns stay. Null roles and texts count as empty. Other columns are
    ignored. No turns give no examples.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    chats = (turns.groupBy(F.col(conv_col).alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.struct(
                 F.col(turn_col).alias("turn"), filled[0].alias("role"), filled[1].alias("text")))).alias("turns")))
    marked = chats.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(
            F.lit(OPEN), escape(t["role"]), F.lit(MIDDLE), escape(t["text"]), F.lit(CLOSE))).alias("marked"),
        F.transform("turns", lambda t: F.when(
            t["role"] == TRAINED_ROLE, F.length(escape(t["text"])))).alias("replies"))
    ends = F.filter(F.sequence(F.lit(1), F.size("replies")),
                    lambda n: F.get("replies", n - 1).isNotNull() | (n == F.size("replies")))
    return (marked.select("conv_id", "marked", "replies", F.posexplode(ends).alias("example", "n"))
            .select("conv_id", "example", F.array_join(F.slice("marked", F.lit(1), F.col("n")), "").alias("formatted"),
                    F.coalesce(F.get("replies", F.col("n") - 1), F.lit(0)).alias("loss_chars"))
            .select("conv_id", "example", "formatted",
                    (F.length("formatted") - len(CLOSE) - F.col("loss_chars")).alias("loss_start"), "loss_chars"))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: its turns, and all text under the loss mask.

    Returns ``conv_id``, ``turns`` (array of role and text), ``trained`` (text) and
    ``formatted_chars`` over all its examples.
    """
    trained = unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_chars")))
    grouped = (examples.withColumn("trained", trained).groupBy("conv_id")
               .agg(F.max_by("formatted", "example").alias("longest"),
                    F.array_join(F.sort_array(F.collect_list(F.struct("example", "trained")))["trained"], "")
                    .alias("trained"),
                    F.sum(F.length("formatted")).cast("long").alias("formatted_chars")))
    # Every turn ends with the closing mark, so the last part is empty.
    parts = F.split("longest", CLOSE)
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(OPEN) + 1, 2**31 - 1), MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(p, MIDDLE, -1)).alias("text")))
    return grouped.select("conv_id", turns.alias("turns"), "trained", "formatted_chars")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and return, per conversation, digests of what the examples hold."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
