"""Preference pairs as training examples.

A chosen and a rejected conversation mostly begin alike. What they share is rendered
once as the prompt; what follows is rendered for each of them, in segments that say
whether a model trains on them: it does on what the assistant says, not on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before and after each turn.
BEFORE, AFTER = "<|{role}|>\n", "<|end|>\n"


def preference_examples(
    turns: DataFrame, pair: str = "pair_id", side: str = "side", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per pair of conversations, from one row per turn.

    ``side`` is ``chosen`` or ``rejected``. Returns the pair's id, ``prompt`` (the
    longest common run of first turns), ``prompt_turns``, and ``chosen`` and
    ``rejected``: arrays of ``text`` and ``trained``. Joined to the prompt, the texts of
    either array give that whole conversation.

    Turns go by their number, then role and text; a repeated row is a turn of its own. A null
    text is empty, a null role is ``user``, and a turn without a number comes first.
    A pair that lacks one side has no common turns and an empty array for that side;
    alike conversations leave two empty arrays. Rows with another side or without a
    pair id are passed over.
    """
    said = turns.select(
        F.col(pair).alias("pair"),
        F.col(side).alias("side"),
        F.struct(
            F.col(turn).alias("turn"), F.coalesce(role, F.lit("user")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
        ).alias("said"),
    ).where("pair IS NOT NULL AND side IN ('chosen', 'rejected')")
    sides = said.groupBy("pair").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("side") == s, F.col("said")))).alias(s) for s in ("chosen", "rejected")]
    )
    alike = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(alike, F.lit(False)).cast("int")
    split = sides.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")))
    return split.select(
        F.col("pair").alias(pair),
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), _rendered), "").alias("prompt"),
        "prompt_turns",
        *[_completion(s).alias(s) for s in ("chosen", "rejected")],
    )


def _before(said: Column) -> Column:
    return F.replace(F.lit(BEFORE), F.lit("{role}"), said["role"])


def _rendered(said: Column) -> Column:
    return F.concat(_before(said), said["text"], F.lit(AFTER))


def _completion(side: str) -> Column:
    """Segments of the turns after the prompt: the mark of the speaker, then what is said."""
    rest = F.slice(F.col(side), F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))

    def segments(said: Column) -> Column:
        return F.array(
            F.struct(_before(said).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(said["text"], F.lit(AFTER)).alias("text"), (said["role"] == "assistant").alias("trained")),
        )

    return F.flatten(F.transform(rest, segments))
