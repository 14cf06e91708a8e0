"""Benchmark items that documents contain, also with other numbers, names or units.

Texts are turned into templates: numbers, names inside a sentence and units of measure become
typed placeholders. Windows of template words are joined by hash between the benchmark and the
documents. Windows that match word for word always count. Others count only if their
placeholders are filled consistently: throughout an aligned run of windows, each of their item
values stands for one value of the document. That finds an item whose figures were changed
without taking every text of the same form. Names are told by their capital, so items are also looked for
with their names as plain words, as copies in all capitals or in lower case have them. In scripts
without spaces every character counts as a word.

Items too short for a window, or with too few plain words in each, are matched as a whole: a
document contains them if all their words follow each other in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.joins import checked_broadcast, join_ids
from orderflow.session import written

WINDOW_WORDS = 8
# Words in a window that must not be placeholders.
PLAIN_WORDS = 5
# Share of an item's windows that a document must contain.
CONTAINED = 0.3
UNITS = ("km cm mm kg mg g lb lbs oz ml km/h mph hours hour minutes minute seconds second days day weeks week "
         "months month years year meters metres miles feet inches dollars euros cents percent").split()
# Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]"
_NAME, _NUMBER, _UNIT = "@name", "@number", "@unit"


def template_words(text: F.Column) -> F.Column:
    """The words of a text in lower case; a capitalised word inside a sentence keeps a mark."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[0-9])[.,](?=[0-9])", "")
    marked = F.regexp_replace(joined, r"(?<=[\p{L}\p{N},;:] )(?=\p{Lu}\p{Ll})", "@")
    marked = F.regexp_replace(marked, _UNSPACED, " $0 ")
    return F.filter(F.split(F.lower(marked), r"[^\p{L}\p{N}@]+"), lambda w: w != "")


def template(words: F.Column) -> F.Column:
    """The words with names, numbers and units replaced by their kind."""
    return F.transform(words, lambda w: F.when(F.startswith(w, F.lit("@")), _NAME)
                       .when(F.ascii(w).between(48, 57), _NUMBER).when(w.isin(UNITS), _UNIT).otherwise(w))


def bare_words(text: F.Column) -> F.Column:
    """The words of a text in lower case, numbers without separators."""
    return F.filter(F.transform(template_words(text), lambda w: F.replace(w, F.lit("@"), F.lit(""))), lambda w: w != "")


def _windows(words: str, length: int = WINDOW_WORDS) -> F.Column:
    """(at, h) for each window of ``length`` words: its place and the hash of its words."""
    places = F.sequence(F.lit(1), F.size(words) - (length - 1))
    return F.when(F.size(words) >= length, F.transform(places, lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice(words, i, F.lit(length))).alias("h"))))


def _slots(words: str, kinds: str, at: F.Column) -> F.Column:
    """The values of a window's placeholders, in order."""
    pairs = F.arrays_zip(F.slice(words, at, F.lit(WINDOW_WORDS)).alias("w"),
                         F.slice(kinds, at, F.lit(WINDOW_WORDS)).alias("k"))
    return F.transform(F.filter(pairs, lambda p: p["k"].isin(_NAME, _NUMBER, _UNIT)), lambda p: p["w"])


def _line(words: str) -> F.Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def whole_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id): documents in which all words of an item (item_id, words) follow each other.

    Documents are searched for the hashes of the items' first words, ``WINDOW_WORDS`` at most,
    and those with a match are compared in full.
    """
    head = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    items = written(items.where(head > 0).select("item_id", _line("words").alias("line"), head.alias("length"),
                                                 F.xxhash64(F.slice("words", F.lit(1), head)).alias("h")), "whole-items")
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    if not lengths:
        return items.select(F.lit(None).cast("long").alias("doc_id"), "item_id")
    words = texts.select("doc_id", bare_words(F.col("text")).alias("words"))
    starts = F.flatten(F.array_compact(F.array(*(_windows("words", n) for n in lengths))))
    likely = written(words.select("doc_id", F.explode(F.array_distinct(F.transform(starts, lambda w: w["h"]))).alias("h"))
                     .join(checked_broadcast(items.select("h", "item_id")), "h")
                     .select("doc_id", "item_id").distinct(), "likely-whole")
    lines = (join_ids(texts, written(likely.select("doc_id").distinct(), "whole-ids"), "doc_id")
             .withColumn("words", bare_words(F.col("text"))).select("doc_id", _line("words").alias("text_line")))
    return (lines.join(likely, "doc_id").join(items.select("item_id", "line"), "item_id")
            .where(F.contains("text_line", F.col("line"))).select("doc_id", "item_id").distinct())


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. matched_windows of the
    item's item_windows occur in the document, at least ``CONTAINED`` of them; ``changed``
    says that a number, name or unit differs. Items of fewer than ``WINDOW_WORDS`` words, or
    without a window of ``PLAIN_WORDS`` plain words, have one window, the whole item, and are
    found only as exact copies, however common their words are. NULL and empty texts contain
    nothing; rows that repeat an id count as one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    plain = lambda w: F.size(F.filter(F.slice("kinds", w["at"], F.lit(WINDOW_WORDS)),
                                      lambda k: ~k.isin(_NAME, _NUMBER, _UNIT)))
    parsed = (benchmark.where("item_id IS NOT NULL").select("item_id", "text", template_words(F.col("text")).alias("words"))
              .withColumn("kinds", template(F.col("words")))
              .withColumn("windows", F.filter(_windows("kinds"), lambda w: plain(w) >= PLAIN_WORDS)))
    whole = whole_items(texts, parsed.where("windows IS NULL OR size(windows) = 0")
                        .select("item_id", bare_words(F.col("text")).alias("words")))
    unnamed = (parsed.withColumn("words", F.transform("words", lambda w: F.ltrim(w, F.lit("@"))))
               .withColumn("kinds", template(F.col("words"))).withColumn("places", F.transform("windows", lambda w: w["at"]))
               .withColumn("windows", F.filter(F.array_except(_windows("kinds"), "windows"),
                                               lambda w: F.array_contains("places", w["at"]))).drop("places"))
    items = written(parsed.unionByName(unnamed).select("item_id", "words", "kinds", F.explode("windows").alias("w")).select(
        "item_id", F.col("w.at").alias("item_at"), F.col("w.h").alias("h"),
        _slots("words", "kinds", F.col("w.at")).alias("item_slots")), "item-windows")
    wanted = checked_broadcast(written(items.select("h").distinct(), "item-hashes"))

    # Documents are searched by hash alone; words and places are worked out for those with a match.
    searched = texts.select("doc_id", template(template_words(F.col("text"))).alias("kinds"))
    hits = written(searched.select("doc_id", F.explode(_windows("kinds")).alias("w"))
                   .select("doc_id", F.col("w.h").alias("h")).join(wanted, "h", "left_semi")
                   .groupBy("doc_id", "h").agg(F.count(F.lit(1)).alias("times")), "hits")
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    likely = (hits.join(items.select("h", "item_id", "item_at"), "h").groupBy("doc_id", "item_id")
              .agg(F.countDistinct("item_at").alias("n")).join(sizes, "item_id")
              .where(F.col("n") >= CONTAINED * F.col("item_windows")).select("doc_id", "item_id"))
    likely = written(likely, "likely")
    found = (join_ids(texts, written(likely.select("doc_id").distinct(), "ids"), "doc_id")
             .withColumn("words", template_words(F.col("text"))).withColumn("kinds", template(F.col("words")))
             .select("doc_id", "words", "kinds", F.explode(_windows("kinds")).alias("w"))
             .select("doc_id", F.col("w.at").alias("at"), F.col("w.h").alias("h"),
                     _slots("words", "kinds", F.col("w.at")).alias("slots"))
             .join(items, "h").join(likely, ["doc_id", "item_id"], "left_semi")
             .withColumn("shift", F.col("at") - F.col("item_at")))
    found = written(found.select("doc_id", "item_id", "shift", "item_at", "slots", "item_slots"), "matches")
    run = ["doc_id", "item_id", "shift"]
    pairs = found.select(*run, F.explode(F.arrays_zip("item_slots", "slots")).alias("s"))
    torn = (pairs.groupBy(*run, F.col("s.item_slots").alias("value"))
            .agg(F.min("s.slots").alias("least"), F.max("s.slots").alias("most")).where("least != most")
            .groupBy(*run).agg(F.collect_set("value").alias("torn")))
    verbatim = F.col("slots") == F.col("item_slots")
    consistent = F.col("torn").isNull() | ~F.arrays_overlap("item_slots", "torn")
    partly = (found.join(torn, run, "left").groupBy("doc_id", "item_id", "item_at")
              .agg(F.max(verbatim | consistent).alias("counts"), F.min(~verbatim).alias("changed"))
              .groupBy("doc_id", "item_id")
              .agg(F.count_if("counts").alias("matched_windows"), F.max("changed").alias("changed"))
              .join(sizes, "item_id").where(F.col("matched_windows") >= CONTAINED * F.col("item_windows"))
              .select("doc_id", "item_id", "matched_windows", "item_windows", "changed"))
    copied = whole.select("doc_id", "item_id", F.lit(1).cast("long").alias("matched_windows"),
                          F.lit(1).cast("long").alias("item_windows"), F.lit(False).alias("changed"))
    return partly.unionByName(copied)
