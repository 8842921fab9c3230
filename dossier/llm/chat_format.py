"""Format pairs of conversations, one chosen and one rejected, for preference training.

Both conversations of a pair begin alike. Their longest common prefix of turns is rendered once as
the prompt; what each says after it becomes its completion, in parts that are trained on or masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}\n<|end|>\n"
TRAINED_ROLE = "assistant"


def _rendered(turns: Column) -> Column:
    """Turns as text, each between its role's marker and the end marker."""
    before, between, after = TURN.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    return F.transform(
        turns, lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))
    )


def _completion(turns: Column, prefix: Column) -> Column:
    """The turns after the prefix as (text, trained); only the assistant's are trained on."""
    rest = F.slice(turns, prefix + 1, F.greatest(F.size(turns) - prefix, F.lit(0)))
    return F.transform(
        F.arrays_zip(_rendered(rest).alias("text"), rest.alias("turn")),
        lambda p: F.struct(p["text"].alias("text"), (p["turn"]["role"] == TRAINED_ROLE).alias("trained")),
    )


def format_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair with its shared prompt and both completions.

    `turns` has a row for each turn: pair_id, side (`chosen` or `rejected`), turn, role, text. A
    missing role or text counts as empty. Turns are ordered by number, equal numbers by role and
    text; exact copies of a turn count once. Where one conversation is the beginning of the other,
    the prompt leaves out its last turn, so that neither completion is empty; equal conversations
    give equal completions and `differs` false. A pair with only one side has no comparison and is
    not returned. Rows without a pair or turn number are left out; further columns are ignored.
    """
    clean = turns.where("pair_id IS NOT NULL AND turn IS NOT NULL").select(
        "pair_id",
        "side",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)
    pairs = clean.groupBy("pair_id").agg(side("chosen"), side("rejected")).where("size(chosen) > 0 AND size(rejected) > 0")
    spoken = lambda name: F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = pairs.select("pair_id", spoken("chosen").alias("chosen"), spoken("rejected").alias("rejected"))

    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.transform(F.slice(F.arrays_zip("chosen", "rejected"), F.lit(1), shorter), lambda z: z["chosen"] == z["rejected"])
    first_difference = F.array_position(same, False).cast("int")
    prefix = F.when(first_difference > 0, first_difference - 1).otherwise(shorter - 1)
    return pairs.withColumn("prefix_turns", prefix).select(
        "pair_id",
        "prefix_turns",
        F.array_join(_rendered(F.slice("chosen", F.lit(1), F.col("prefix_turns"))), "").alias("prompt"),
        _completion(F.col("chosen"), F.col("prefix_turns")).alias("chosen"),
        _completion(F.col("rejected"), F.col("prefix_turns")).alias("rejected"),
        (F.col("chosen") != F.col("rejected")).alias("differs"),
    )
