"""Preference pairs for training: a shared prompt and two masked completions.

The longest common prefix of turns of a chosen and a rejected conversation is rendered
once as the prompt.  What follows in each is its completion, cut into segments of which
only the assistant's count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _completion(turns: Column) -> Column:
    """Segments of text with their loss mask."""
    return F.transform(turns, lambda t: F.struct(_text(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("train")))


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Gather a table of turns (key, turn, role, text) into one array of turns each, in order."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy(key).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                                  .alias("turns"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Format ``pairs`` with columns chosen and rejected, arrays of turns (role, text).

    Adds n_shared (turns of the prompt), prompt, chosen_completion and
    rejected_completion (arrays of text and train).  Null conversations count as empty.
    Turns are equal if role and text are, nulls included.  Equal conversations have
    two empty completions.  Other columns stay; those of the same names are replaced.
    """
    turns = "array<struct<role:string,text:string>>"
    chosen, rejected = (F.coalesce(F.col(c).cast(turns), F.array().cast(turns)) for c in ("chosen", "rejected"))
    least = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first_difference = F.array_position(F.slice(same, 1, least), False)
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(least).cast("int")
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.size(c))  # the turns after the prompt
    return (pairs.withColumn("n_shared", shared)
            .withColumn("prompt", F.array_join(F.transform(F.slice(chosen, 1, F.col("n_shared")), _text), ""))
            .withColumn("chosen_completion", _completion(rest(chosen)))
            .withColumn("rejected_completion", _completion(rest(rejected))))
