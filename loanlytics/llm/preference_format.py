"""Preference examples: a shared prompt and two masked completions.

A chosen and a rejected conversation usually start with the same turns. Those
form the prompt, rendered once; what follows on either side is a completion.
Turns are compared by number with grouping and joins on (pair, turn), so even
a conversation that holds a large part of all turns is never gathered in one
place. The result has one row per rendered turn; a trainer reads a pair's
``prompt`` rows and then its ``chosen`` or its ``rejected`` rows by turn.

Defined results: repeated turns count once; several texts under one turn
number belong to that turn and are all rendered, in the order of role and
text; null roles and texts are equal to each other and render as empty; turns
without a pair or number are compared like others, a null number first. A pair
that lacks one side is all completion, equal sides are all prompt, and an empty
table gives an empty result. Other columns of the input play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opens and closes a rendered turn.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def render_turn(role: Column, text: Column) -> Column:
    """A turn in chat markup; marks inside the text are broken up so that they stay text."""
    plain = F.coalesce(text, F.lit(""))
    for mark in (TURN_START, TURN_END):
        plain = F.replace(plain, F.lit(mark), F.lit(mark.replace("|", " | ")))
    return F.concat(F.lit(TURN_START), F.coalesce(role, F.lit("")), F.lit("\n"), plain, F.lit(TURN_END + "\n"))


def format_preferences(turns: DataFrame, pair: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text", is_chosen: str = "is_chosen", trained_role: str = "assistant") -> DataFrame:
    """Rendered turns of preference pairs: (pair, part, turn, role, rendered, is_trained).

    ``turns`` holds both sides of each pair, told apart by the boolean column
    ``is_chosen`` (null: rejected). ``part`` is prompt, chosen or rejected.
    ``is_trained`` masks the loss: only completions' turns of ``trained_role``
    count in training.
    """
    sides = turns.select(turns[pair].alias("pair"), turns[turn].alias("turn"), turns[role].alias("role"),
                         turns[text].alias("text"), F.coalesce(turns[is_chosen], F.lit(False)).alias("chosen"))
    distinct = sides.groupBy("pair", "turn", "role", "text").agg(
        F.max("chosen").alias("in_chosen"), F.max(~F.col("chosen")).alias("in_rejected"))
    number = F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2 ** 63)))
    # the first turn at which the sides differ; null where they never do
    parting = distinct.groupBy("pair").agg(
        F.min(F.when(~(F.col("in_chosen") & F.col("in_rejected")), number)).alias("parting"))
    parted = distinct.alias("t").join(parting.alias("p"), F.col("t.pair").eqNullSafe(F.col("p.pair")))
    shared = F.col("parting").isNull() | (number < F.col("parting"))
    part = F.explode(F.when(shared, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected"))))))
    return parted.select(
        F.col("t.pair").alias(pair), part.alias("part"), F.col("turn").alias(turn), F.col("role").alias(role),
        render_turn(F.col("role"), F.col("text")).alias("rendered"),
    ).withColumn("is_trained", (F.col("part") != "prompt") & F.coalesce(F.col(role) == trained_role, F.lit(False)))
