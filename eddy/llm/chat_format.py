"""Chat transcripts as training examples, one for every assistant turn.

A conversation is formatted once, as one transcript in which control strings
mark the turns.  An example is a prefix of it: everything before an assistant
turn is context, and only that reply is trained on.  Examples are therefore
kept as places in the transcript, and their texts are cut out when read; a
conversation of n turns takes n turns of space, not n squared.

Control strings inside roles and texts are broken up reversibly, so no text can
open or close a turn.  Everything here is a column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that chat templates use as marks; texts may hold them only broken up.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """Break up control strings: their first character is followed by ``\\z``, a backslash becomes ``\\b``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\z{c[1:]}")), CONTROL, text)


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(F.replace(text, F.lit("\\z"), F.lit("")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One transcript a conversation, with the places of its assistant replies.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are put
    in the order of ``turn`` (NULL first), equal ones by role and text; repeated
    rows stay.  NULL roles and texts count as empty.  Returns ``conv_id``,
    ``transcript`` and ``replies``, an array of ``start`` (characters before the
    reply) and ``length``.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    parts = whole.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("reply"))).alias("parts"))
    transcript = F.concat_ws("", F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))))
    places = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("replies")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["reply"], F.concat(done["replies"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
            .otherwise(done["replies"]).alias("replies")),
        lambda done: done["replies"])
    return parts.select("conv_id", transcript.alias("transcript"), places.alias("replies"))


def reply_examples(formatted: DataFrame) -> DataFrame:
    """One row for every assistant turn, with all that came before it as context.

    Returns ``conv_id``, ``example`` (from 0), ``context`` and ``reply``, both
    as in the transcript; only ``reply`` is to be trained on.  Conversations
    without an assistant turn give no rows.
    """
    rows = formatted.select("conv_id", "transcript", F.posexplode("replies").alias("example", "place"))
    return rows.select(
        "conv_id", "example", F.expr("substring(transcript, 1, place.start)").alias("context"),
        F.expr("substring(transcript, place.start + 1, place.length)").alias("reply"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript as an array of ``role`` and ``text``."""
    turns = F.split(transcript, r"<\|turn\|>")  # the first piece lies before the first turn
    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold when read back.

    Returns a row for every conversation: ``conv_id``, ``n_turns``,
    ``turns_sha256`` (of role, newline, text, newline for every turn),
    ``loss_chars`` and ``loss_sha256`` (of all trained replies in order, as
    written by the assistant) and ``formatted_chars``.
    """
    formatted = format_conversations(turns)
    replies = reply_examples(formatted).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("example", unescape(F.col("reply")).alias("reply")))).alias("said"))
    loss = F.coalesce(F.concat_ws("", F.col("said.reply")), F.lit(""))
    read = formatted.select("conv_id", "transcript", read_turns(F.col("transcript")).alias("read"))
    lines = F.concat_ws("", F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    # a conversation without an id has replies too
    replies = replies.withColumnRenamed("conv_id", "reply_conv_id")
    return read.join(replies, F.col("conv_id").eqNullSafe(F.col("reply_conv_id")), "left").select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("transcript").cast("long").alias("formatted_chars"))
