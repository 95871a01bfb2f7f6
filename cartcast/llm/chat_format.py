"""Format conversations as training text with a mask of what a model learns to say.

A run of adjacent turns of one role is written as

    <|start|>role<|message|>text<|next|>text<|end|>

so that merged turns can still be told apart. `<|` inside roles and texts is written
`<||`, which no marker contains, and so the writing can always be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learnt_role: str = LEARNT_ROLE
) -> DataFrame:
    """One row per conversation: conv_col, segments array<struct<text, learnt>>, formatted string.

    `formatted` is the segments joined; those with `learnt` set are the loss mask and hold
    exactly the (escaped) texts of `learnt_role`. Turns go by turn number, null first, ties
    by role and text; repeated rows stay repeated. Null roles and texts count as empty.
    Rows without a conversation id form one conversation. Other columns are not carried. A
    conversation is one document, so its turns meet in one task.
    """
    text_of = lambda name: F.coalesce(F.col(name), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), text_of(role_col).alias("role"), text_of(text_col).alias("text"))
    ordered = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.array_sort(F.array_agg(turn)).alias("turns"))

    def written(turn: Column, i: Column) -> Column:
        """A marker, which also closes the run before where the role changes, and the text."""
        goes_on = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        opening = F.concat(F.when(i > 0, F.lit("<|end|>\n")).otherwise(""), F.lit("<|start|>"), escape(turn["role"]), F.lit("<|message|>"))
        marker = F.struct(F.when(goes_on, F.lit("<|next|>")).otherwise(opening).alias("text"), F.lit(False).alias("learnt"))
        return F.array(marker, F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learnt_role).alias("learnt")))

    closing = F.array(F.struct(F.lit("<|end|>\n").alias("text"), F.lit(False).alias("learnt")))
    segments = ordered.select("conv", F.concat(F.flatten(F.transform("turns", written)), closing).alias("segments"))
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return segments.select(F.col("conv").alias(conv_col), "segments", formatted.alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back from its text: array<struct<role, text>>."""
    runs = F.filter(F.split(formatted, r"<\|start\|>"), lambda run: run != "")
    parts = F.transform(runs, lambda run: F.split(run, r"<\|(?:message|next|end)\|>"))
    turn = lambda role: lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.flatten(F.transform(parts, lambda p: F.transform(F.slice(p, 2, F.size(p) - 2), turn(F.get(p, F.lit(0))))))


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: unescape(s["text"])), "")
