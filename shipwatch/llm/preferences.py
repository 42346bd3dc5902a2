"""Formatting preference pairs: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>{role}\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many leading turns two conversations share; nulls equal nulls."""
    same = F.zip_with(chosen, rejected, lambda a, b: F.when(a.isNull() | b.isNull(), False).otherwise(a.eqNullSafe(b)))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(chosen)).cast("int")


def _heading(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _render(turns: Column) -> Column:
    """Turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        _heading(t), F.coalesce(t["text"], F.lit("")), F.lit(TURN_END))), "")


def _completion(turns: Column, trained_role: str) -> Column:
    """Turns as segments of text; ``trained`` marks those that count for the loss."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_heading(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(F.coalesce(t["text"], F.lit("")), F.lit(TURN_END)).alias("text"),
                 F.coalesce(t["role"] == trained_role, F.lit(False)).alias("trained")))))


def format_preferences(pairs: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Replace the columns chosen and rejected (arrays of structs of role and text) by training columns.

    ``prompt`` renders the longest common run of leading turns once, and
    ``prompt_turns`` counts them.  ``chosen`` and ``rejected`` hold what
    follows as segments of text with a flag ``trained``: replies of
    ``trained_role`` with their end mark are trained, headings and the turns
    of others are masked.  Segments join up to the rendered conversation.  A
    null conversation counts as an empty one, a null role or text as an empty
    string; equal conversations have empty completions.  Other columns stay.
    """
    turns = "array<struct<role: string, text: string>>"
    empty = F.array().cast(turns)
    chosen, rejected = (F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
                                   empty) for c in ("chosen", "rejected"))
    whole = pairs.withColumns({"chosen": chosen, "rejected": rejected}).withColumn(
        "prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    after = {c: F.slice(c, F.col("prompt_turns") + 1, F.size(c)) for c in ("chosen", "rejected")}
    return whole.withColumns({"prompt": _render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))),
                              **{c: _completion(rest, trained_role) for c, rest in after.items()}})
