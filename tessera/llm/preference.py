"""Preference pairs as one prompt and two masked completions.

The turns that a chosen and a rejected conversation share at their start are
rendered once as the prompt. What follows is rendered for each side, with the
character spans of its assistant turns as the loss mask: only those are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"


def _plain(text: Column) -> Column:
    """``text`` with a space inside any turn marker, so that it cannot open or end a turn."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1|>")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(TURN_END))


def render(turns: Column) -> Column:
    """The text of an array of (role, text) turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t), F.lit("\n"))), "")


def assistant_spans(turns: Column) -> Column:
    """Where the assistant's words and their end markers lie in the text that
    :func:`render` gives: an array of (start, end), in code points, end exclusive."""
    grown = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(_header(t)) + F.length(_body(t)) + 1).alias("at"),
            F.when(t["role"] == ASSISTANT, F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(_header(t))).alias("start"),
                (done["at"] + F.length(_header(t)) + F.length(_body(t))).alias("end"))))
            .otherwise(done["spans"]).alias("spans")))
    return grown["spans"]


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair_id of ``turns`` (pair_id, side, turn, role, text), where
    side is 'chosen' or 'rejected': pair_id, shared_turns, prompt, chosen,
    chosen_mask, rejected, rejected_mask.

    Turns are ordered by turn, then role and text; a NULL turn comes first, and
    an exact repeat of a turn counts once. NULL text is empty and a NULL role is
    'unknown'. Where one side is a start of the other, or both are equal, its
    completion and mask are empty. A pair without turns on one side has no
    prompt: the other side is all completion. Rows without a pair_id or with
    another side are left out. A conversation becomes one row by nature, so
    its length, not the number of conversations, bounds a task's memory.
    """
    turn = F.struct("turn", _plain(F.coalesce("role", F.lit("unknown"))).alias("role"), _plain(F.col("text")).alias("text"))
    of = lambda side: F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))
    pairs = (turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected"))
             .groupBy("pair_id").agg(of("chosen").alias("_c"), of("rejected").alias("_r")))
    same = F.zip_with("_c", "_r", lambda c, r: F.coalesce((c["role"] == r["role"]) & (c["text"] == r["text"]), F.lit(False)))
    # The place of the first difference; arrays of different lengths differ at the shorter one's end.
    differ = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("_n", F.when(differ == 0, F.size("_c")).otherwise(differ - 1))
    rest = lambda side: F.slice(F.col(side), F.col("_n") + 1, F.greatest(F.size(side) - F.col("_n"), F.lit(0)))
    return pairs.select("pair_id", F.col("_n").alias("shared_turns"),
                        render(F.slice("_c", F.lit(1), F.col("_n"))).alias("prompt"),
                        render(rest("_c")).alias("chosen"), assistant_spans(rest("_c")).alias("chosen_mask"),
                        render(rest("_r")).alias("rejected"), assistant_spans(rest("_r")).alias("rejected_mask"))
