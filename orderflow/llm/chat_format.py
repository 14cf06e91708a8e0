"""Training texts from logged conversations.

Chat services log a conversation again after every turn, so most logged conversations are
the beginning of a longer one. A rolling hash of each conversation's turns identifies all its
beginnings; conversations that are the beginning of another one, or repeat one, are dropped,
and the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.joins import join_ids
from orderflow.session import written

BLOCK_TURNS = 256


def _turn(column: str = "turn") -> F.Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(-1))


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, a, b, last): the hash (a, b) of all turns up to and with ``turn``.

    The hash sums 32-bit halves of the turns' own hashes, so it needs no fixed row order and
    is summed in blocks of ``BLOCK_TURNS`` turns: a very long conversation is spread.
    """
    own = F.xxhash64(_turn(), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    turns = (conversations.select("conv_id", _turn().alias("turn"), own.alias("h")).distinct()
             .groupBy("conv_id", "turn")
             .agg(F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias("a"),
                  F.sum(F.shiftrightunsigned("h", 32)).alias("b"))
             .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS)))
    turns = written(turns, "turns")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (turns.groupBy("conv_id", "block").agg(F.sum("a").alias("ba"), F.sum("b").alias("bb"),
                                                    F.max("turn").alias("end"))
              .select(F.col("conv_id").alias("c"), F.col("block").alias("k"),
                      F.coalesce(F.sum("ba").over(before), F.lit(0)).alias("pa"),
                      F.coalesce(F.sum("bb").over(before), F.lit(0)).alias("pb"),
                      F.max("end").over(Window.partitionBy("conv_id")).alias("end")))
    within = Window.partitionBy("conv_id", "block").orderBy("turn")
    sums = turns.select("conv_id", "block", "turn", F.sum("a").over(within).alias("a"), F.sum("b").over(within).alias("b"))
    return (sums.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("k")))
            .select("conv_id", "turn", (F.col("a") + F.col("pa")).alias("a"), (F.col("b") + F.col("pb")).alias("b"),
                    (F.col("turn") == F.col("end")).alias("last")))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The conv_id of each conversation that no other continues; of equal ones the smallest."""
    prefixes = written(turn_prefixes(conversations), "prefixes")
    continued = prefixes.where("NOT last").select("turn", "a", "b").distinct()
    whole = prefixes.where("last").groupBy("turn", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(continued, ["turn", "a", "b"], "left_anti").select("conv_id")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text): the maximal conversations as ChatML.

    Needs conv_id, turn, role and text. A conversation is one row per ``BLOCK_TURNS`` turn
    numbers, part 0 first, so its length is not bounded by one row. Rows that repeat count
    once; several texts under one turn number follow in order of role and text. A NULL turn
    comes before all others, a NULL role is ``unknown``, a NULL text is empty, and rows
    without a conv_id are left out. Markers inside a text are broken up with a space, so
    that a text cannot open or close a turn.
    """
    named = conversations.where("conv_id IS NOT NULL")
    kept = written(maximal_conversations(named), "maximal")
    turn = F.struct(_turn().alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    parts = (join_ids(named, kept, "conv_id")
             .groupBy("conv_id", F.greatest(F.floor(_turn() / BLOCK_TURNS), F.lit(0)).alias("part"))
             .agg(F.sort_array(F.collect_set(turn)).alias("turns")))
    rendered = F.transform("turns", lambda t: F.concat(
        F.lit("<|im_start|>"), F.replace(t["role"], F.lit("<|"), F.lit("< |")), F.lit("\n"),
        F.replace(t["text"], F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n")))
    return parts.select("conv_id", "part", F.size("turns").alias("n_turns"),
                        F.array_join(rendered, "").alias("text"))
