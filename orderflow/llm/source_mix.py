"""Mixing sources to target weights in blocks of equally many words.

Each source gets a target number of words from its weight. Targets are turned into whole
blocks by Sainte-Lague apportionment: blocks go one by one to the source with the highest
quotient target / (2 * blocks so far + 1). A source's blocks are then apportioned to its
shards in the same way. What its target has above or below its blocks is settled in its largest
shard, so a source smaller than a block gets its share as well. Each shard takes its words from
its documents in a seeded order. The outcome is a small plan with one row per source, shard and length class, so
documents are never moved to apply it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.joins import checked_broadcast
from orderflow.session import written

# Rows of a source that one task can sort; only larger sources are split, so that a small one
# is not scattered over shards that hold less than a document's share of it.
SHARD_ROWS = 500_000
WEIGHTS = (5, 2, 1)
_CELL = ["source", "mix_shard"]


def word_count(text: F.Column) -> F.Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the group's ``seats`` dealt by highest quotients.

    votes / (2k + 1) is a party's quotient for its seat k + 1; ties go to the higher votes,
    then to the first in order of all columns. Every party starts with its votes rounded to
    whole seats, which is right up to half a seat per party, and the few seats that are
    missing or too many are settled on the quotients themselves.
    """
    whole = Window.partitionBy(*group)
    share = F.try_divide(F.col(votes) * F.col(seats), F.sum(votes).over(whole))
    based = (parties.withColumn("_base", F.coalesce(F.floor(share + 0.5), F.lit(0)))
             .withColumn("_gap", F.when(F.sum(votes).over(whole) > 0, F.col(seats) - F.sum("_base").over(whole))
                         .otherwise(0).cast("long")))
    last = F.when(F.col("_gap") > 0, F.col("_base") + F.col("_gap") - 1).otherwise(F.col("_base") - 1)
    first = F.when(F.col("_gap") > 0, F.col("_base")).otherwise(F.greatest(F.lit(0), F.col("_base") + F.col("_gap")))
    steps = F.when((F.col("_gap") != 0) & (last >= first), F.sequence(first, last))
    quotient = F.col(votes) / (2 * F.col("_seat") + 1) * F.signum("_gap")
    order = [F.desc("_quotient"), F.desc(votes), *(F.asc_nulls_last(c) for c in parties.columns)]
    dealt = (based.select("*", F.explode_outer(steps).alias("_seat")).withColumn("_quotient", quotient)
             .withColumn("_rank", F.row_number().over(whole.orderBy(F.col("_seat").isNull(), *order))))
    moved = F.when(F.col("_seat").isNotNull() & (F.col("_rank") <= F.abs("_gap")), F.signum("_gap")).otherwise(0)
    return (dealt.groupBy(*parties.columns, "_base").agg(F.sum(moved).alias("_moved"))
            .select(*parties.columns, (F.col("_base") + F.col("_moved")).cast("long").alias("quota")))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code point order, NULL last, weigh 5, 2, 1, 5, 2, 1, ... and divide ``share``
    times all words. No target exceeds ``most`` times its source; what is cut goes to the
    others by weight, again and again, until none is above. In order of cap per weight the
    capped sources come first, so one running sum finds the level at which that ends.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    by_room = everything.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - earlier) / rest
    open_level = F.when(level < F.col("cap") / F.col("weight"), level)
    return (capped.withColumn("_open", open_level).withColumn("_level", F.max("_open").over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("_level") * F.col("weight")), "cap").alias("target")))


def mix_rows(docs: DataFrame, seed: int, block_words: int) -> DataFrame:
    """``docs`` with what the plan looks at: mix_size, shard, length class and seeded order."""
    large = (docs.groupBy(F.col("source").alias("_large"))
             .agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("_shards")).where("_shards > 1"))
    large = checked_broadcast(written(large, "large-sources"))
    shards = F.coalesce("_shards", F.lit(1))
    return (docs.join(large, F.col("source").eqNullSafe(F.col("_large")), "left")
            .withColumn("mix_size", word_count(F.col("text")))
            .withColumn("mix_shard", F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), shards))
            .drop("_large", "_shards")
            .withColumn("mix_long", F.col("mix_size") > block_words)
            .withColumn("mix_order", F.xxhash64(F.lit(seed), "text", "doc_id")))


def mix_plan(rows: DataFrame, block_words: int, targets: DataFrame) -> DataFrame:
    """(source, mix_shard, mix_long, passes, cut): a row is taken ``passes`` times, and once
    more if its mix_order is at most ``cut``.

    Documents longer than a block are chosen first and the shorter ones fill what is left,
    so a shard misses its words by about half a short document, or half a long one where the
    short ones do not suffice.
    """
    cells = rows.groupBy(*_CELL).agg(F.sum("mix_size").alias("votes"))
    blocks = (F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)
    seats = apportion(targets.withColumn("one", F.lit(0)).withColumn("seats", F.round(blocks)),
                      ["one"], "target", "seats").select("source", "target", F.col("quota").alias("seats"))
    quotas = apportion(cells.join(seats, cells["source"].eqNullSafe(seats["source"]))
                       .select(cells["source"], "mix_shard", "votes", "seats", "target"), ["source"], "votes", "seats")
    largest = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("votes"), "mix_shard")) == 1
    quotas = quotas.withColumn("odd", F.when(largest, F.col("target") - F.col("seats") * block_words).otherwise(0.0))
    words = F.greatest(F.lit(0.0), F.least(F.col("quota") * block_words + F.col("odd"), 2 * F.col("votes")))
    passes = F.coalesce(F.floor(words / F.when(F.col("votes") > 0, F.col("votes"))), F.lit(0))
    quotas = written(quotas.withColumn("passes", passes)
                     .withColumn("rest", words - F.col("passes") * F.col("votes")), "quotas")
    order = Window.partitionBy(*_CELL, "mix_long").orderBy("mix_order")
    slim = rows.select(*_CELL, "mix_size", "mix_long", "mix_order")
    sums = (slim.withColumn("until", F.sum("mix_size").over(order.rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("middle", F.col("until") - F.col("mix_size") / 2))
    both = (slim.groupBy(*_CELL).agg(F.coalesce(F.sum(F.when(F.col("mix_long"), F.col("mix_size"))), F.lit(0))
                                     .alias("long_words")))
    same_cell = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["mix_shard"] == b["mix_shard"])
    placed = written(sums.join(checked_broadcast(quotas), same_cell(sums, quotas))
                     .select(sums["source"], sums["mix_shard"], "mix_size", "mix_long", "mix_order", "middle",
                             "passes", "rest", "votes"), "placed")
    share = both.join(quotas, same_cell(both, quotas)).select(
        both["source"], both["mix_shard"],
        (F.col("rest") * F.col("long_words") / F.greatest("votes", F.lit(1))).alias("for_long"))
    longs = placed.where("mix_long")
    longs = (longs.join(share, same_cell(longs, share)).where("middle <= for_long")
             .groupBy(longs["source"], longs["mix_shard"])
             .agg(F.max("mix_order").alias("cut"), F.sum("mix_size").alias("long_taken")))
    longs = written(longs, "long-cuts")
    shorts = placed.where("NOT mix_long")
    shorts = (shorts.join(longs, same_cell(shorts, longs), "left")
              .where(F.col("middle") <= F.col("rest") - F.coalesce("long_taken", F.lit(0)))
              .groupBy(shorts["source"], shorts["mix_shard"]).agg(F.max("mix_order").alias("cut")))
    cuts = (longs.select(*_CELL, F.lit(True).alias("mix_long"), "cut")
            .unionByName(shorts.select(*_CELL, F.lit(False).alias("mix_long"), "cut")))
    classes = quotas.select(*_CELL, "passes", F.explode(F.array(F.lit(True), F.lit(False))).alias("mix_long"))
    return written(classes.join(cuts, same_cell(classes, cuts) & (classes["mix_long"] == cuts["mix_long"]), "left")
                   .select(classes["source"], classes["mix_shard"], classes["mix_long"], "passes", "cut"), "plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (from ``mix_rows``) with ``mix_copies``: how many times the mix takes each, 0 to 2."""
    plan = checked_broadcast(plan.select(*(F.col(c).alias(f"_{c}") for c in plan.columns)))
    match = (F.col("source").eqNullSafe(F.col("_source")) & (F.col("mix_shard") == F.col("_mix_shard"))
             & (F.col("mix_long") == F.col("_mix_long")))
    more = F.coalesce((F.col("mix_order") <= F.col("_cut")).cast("int"), F.lit(0))
    return (rows.join(plan, match, "left")
            .withColumn("mix_copies", F.least(F.coalesce("_passes", F.lit(0)) + more, F.lit(2)))
            .drop(*plan.columns))


def mix_sources(docs: DataFrame, seed: int = 17, block_words: int = 1000) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (all in words).

    ``docs`` needs doc_id, text and source. NULL and empty texts have size 0 and add nothing;
    rows that repeat are taken alike. The same rows and seed give the same mix.
    """
    slim = docs.select(F.col("doc_id").cast("long"), "text", "source")
    rows = written(mix_rows(slim, seed, block_words).drop("text"), "mix-rows")
    targets = written(source_targets(rows.groupBy("source").agg(F.sum("mix_size").alias("source_size"))), "targets")
    taken = with_copies(rows, mix_plan(rows, block_words, targets))
    aims = checked_broadcast(targets.withColumnRenamed("source", "_source"))
    return (taken.join(aims, taken["source"].eqNullSafe(F.col("_source")), "left")
            .select("doc_id", F.col("mix_size").alias("size"), "source_size", "target",
                    (F.col("mix_size") * F.col("mix_copies")).alias("taken")))
