"""Preference formatting: prompt, chosen and rejected completion of conversation pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written, and who writes what the model should learn.
TURN_FORMAT = "<|%s|>\n%s<|end|>\n"
LEARNED_ROLE = "assistant"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row for each conversation, its turns in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy(F.col("conv_id").alias(f"{name}_id")).agg(F.array_sort(F.collect_list(turn)).alias(name))


def _written(turn: Column) -> Column:
    return F.format_string(TURN_FORMAT, turn["role"], turn["text"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Turn pairs of conversations into training examples.

    Both tables have ``conv_id, turn, role, text``; a pair shares its
    ``conv_id`` (null pairs with null), and one without a partner gives no
    example. The longest run of leading turns that are equal in role and text
    is the prompt, written once. What follows on each side is a list of
    ``text, learn``: the written turn, and whether the loss counts it, which it
    does for the assistant's. Null roles and texts are empty ones. Turns of
    equal number are ordered by role and text. If one side is the start of the
    other, its completion is empty.

    Returns ``conv_id, n_common, prompt, chosen, rejected``.
    """
    pairs = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), F.col("chosen_id").eqNullSafe(F.col("rejected_id")))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, False)
    common = pairs.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("n_common") + 1, F.size(side))
        return F.transform(rest, lambda t: F.struct(_written(t).alias("text"), (t["role"] == LEARNED_ROLE).alias("learn")))

    return common.select(
        F.col("chosen_id").alias("conv_id"), "n_common",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_common")), _written), "").alias("prompt"),
        completion("chosen").alias("chosen"), completion("rejected").alias("rejected"))
