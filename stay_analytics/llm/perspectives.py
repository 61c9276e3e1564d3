"""Dialogues of several parties, rendered once for each of them.

Every participant of a dialogue takes the assistant's place in turn: their own
turns are the assistant's and are marked for training, all others become turns
of named users.  ``system`` turns stay what they are and are nobody's part.

A dialogue is rendered in parts of ``part_turns`` consecutive turn numbers, so
that no task holds an unbounded dialogue; the parts of a speaker joined in order
are the whole dialogue.

Defined results for odd input: repeated rows count once; turns with equal
numbers follow each other by role and text; a null turn number comes first, in a
part of its own (-1); a null text is empty; a null role is the participant
``unknown``; a row without a dialogue id is a dialogue of its own; further input
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
OPEN, CLOSE, END = "<|", "|>\n", "\n<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a turn's header."""
    return F.replace(text, F.lit(OPEN), F.lit("< |"))


def _rendered(turn: Column, speaker: Column) -> Column:
    """Header, content and training mark of one turn as ``speaker`` sees it."""
    role = F.when(turn.role == SYSTEM, SYSTEM).when(turn.role == speaker, "assistant").otherwise("user")
    name = F.when(role == "user", F.concat(F.lit(" name="), turn.role)).otherwise("")
    return F.struct(
        F.concat(F.lit(OPEN), role, name, F.lit(CLOSE)).alias("header"),
        turn.text.alias("content"),
        (role == "assistant").alias("trained"),
    )


def _spans(messages: Column) -> Column:
    """Character ranges of the contents to train on."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(seen: Column, message: Column) -> Column:
        begin = seen.at + F.length(message.header)
        end = begin + F.length(message.content)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(END)).alias("at"),
            F.when(message.trained, F.concat(seen.spans, span)).otherwise(seen.spans).alias("spans"),
        )

    return F.aggregate(messages, start, add, lambda seen: seen.spans)


def rotate_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """One row per dialogue, speaker and part, from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``trained`` lists the character ranges of ``rendered`` that the speaker said.
    """
    rows = turns.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("alone"),
        "turn",
        _plain(F.coalesce("role", F.lit("unknown"))).alias("role"),
        _plain(F.coalesce("text", F.lit(""))).alias("text"),
    ).distinct()
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("part")
    parts = rows.groupBy("conv_id", "alone", part).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    speakers = rows.where(F.col("role") != SYSTEM).select(
        F.col("conv_id").alias("of_conv"), F.col("alone").alias("of_alone"), F.col("role").alias("speaker")
    )
    same = F.col("conv_id").eqNullSafe(F.col("of_conv")) & F.col("alone").eqNullSafe(F.col("of_alone"))
    seen = parts.join(speakers.distinct(), same).withColumn(
        "messages", F.transform("turns", lambda turn: _rendered(turn, F.col("speaker")))
    )
    text = F.transform("messages", lambda m: F.concat(m.header, m.content, F.lit(END)))
    return seen.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(text, "").alias("rendered"),
        _spans(F.col("messages")).alias("trained"),
    )
