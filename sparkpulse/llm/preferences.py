"""Preference pairs for training: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order; exact repeats of a turn count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias(name))


def _rendered(turn: Column, start: str, end: str) -> Column:
    return F.concat(F.lit(start), turn["role"], F.lit("\n"), turn["text"], F.lit(end))


def _completion(turns: Column, shared: Column, start: str, end: str) -> Column:
    """The turns after the shared ones as pieces of text, marked where the loss applies."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(F.transform(rest, lambda x: F.array(
        F.struct(F.concat(F.lit(start), x["role"], F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(x["text"], F.lit(end)).alias("text"), (x["role"] == TRAINED_ROLE).alias("trained")),
    )))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, start: str = "<|turn|>", end: str = "<|end|>\n") -> DataFrame:
    """Pairs the chosen and the rejected version of each conversation.

    Both tables hold turns: ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. The longest run of equal first turns is rendered once
    as ``prompt``. Returns ``conv_id``, ``shared_turns``, ``prompt`` and, as
    ``chosen`` and ``rejected``, the turns after it: arrays of (text, trained)
    where only what the assistant says is ``trained``. Conversations found in
    one table only, or without an id, make no pair; two equal versions share
    all turns and leave empty completions. A null text is empty, a null role is
    ``unknown``, and turns with the same number follow by role and text.
    """
    pairs = _conversations(chosen, "a").join(_conversations(rejected, "b"), "conv_id")
    equal = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differs = F.array_position(equal, False).cast("int")
    return pairs.withColumn("shared_turns", F.when(differs == 0, F.size("a")).otherwise(differs - 1)).select(
        "conv_id", "shared_turns",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), lambda x: _rendered(x, start, end)), "").alias("prompt"),
        _completion(F.col("a"), F.col("shared_turns"), start, end).alias("chosen"),
        _completion(F.col("b"), F.col("shared_turns"), start, end).alias("rejected"),
    )
