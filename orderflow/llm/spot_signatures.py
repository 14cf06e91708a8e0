"""Document fingerprints from spot signatures.

Very common words hold no content but stand everywhere in running text, so they serve as
anchors: the content words that follow each one form a chain, and a document's distinct
chains are its signatures. Where no anchor comes for long, as in tables and other languages,
further chains start at words chosen by their hash, so every word counts wherever it stands.
Headers, menus and reordered sentences change few of the chains. The
fingerprint lists the hashes of all signatures in order, so two fingerprints are equal only if
all signatures are, and how alike two texts are follows from their fingerprints.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.joins import checked_broadcast
from orderflow.session import written

# Common words of English, French, Spanish and German.
ANCHORS = ("a an and are at by for from in is it of on or that the this to was with "
           "au dans des du elle est et la le les par pour que qui une "
           "al con del el en las los no por se su un y "
           "das den der die ein für ich im ist mit nicht und von zu").split()
# Words that a chain has at least, unless an anchor or the end comes earlier.
CHAIN_WORDS = 3
# After those, one in so many different words starts the next chain.
START_EVERY = 4
GROUP_ROWS = 2000
_KNOTS = 256
# Marks in place of an anchor and before a word that may start a chain.
_CUT, _START = "\u0001", "\u0002"
_CHAIN = rf"(?<![^ ])[^ {_CUT}]++(?: [^ {_CUT}]++){{{CHAIN_WORDS - 1}}}[^{_CUT}{_START}]*+"


def signatures(text: F.Column) -> F.Column:
    """The distinct chain hashes of a text; its beginning counts as an anchor as well."""
    marked = F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.when(w.isin(*ANCHORS), _CUT)
                         .when(F.hash(w) % START_EVERY == 0, F.concat(F.lit(_START), w)).otherwise(w))
    cut = F.regexp_replace(F.array_join(marked, " "), _CHAIN, "$0" + _CUT)
    chains = F.transform(F.split(F.translate(cut, _START, ""), _CUT), lambda chain: F.trim(chain))
    return F.array_distinct(F.transform(F.filter(chains, lambda chain: chain != ""), lambda chain: F.hash(chain)))


def sketch(text: F.Column) -> F.Column:
    """The signatures of a text, in order (NULL: none)."""
    return F.array_sort(signatures(F.coalesce(text, F.lit(""))))


def fingerprint(made: F.Column) -> F.Column:
    """A sketch as text: its hashes, eight hexadecimal digits each."""
    return F.array_join(F.transform(made, lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """Jaccard similarity of two sketches. Two empty ones are alike (1)."""
    shared, sizes = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(sizes == 0, 1.0).otherwise(shared / F.greatest(sizes - shared, F.lit(1)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the next one's text, by descending doc_id.

    The last one is followed by the first. Documents are dealt into ranges of doc_id of about
    ``GROUP_ROWS``, and the first document of a range is also sent to the range before it, so
    texts move once and no task sorts more than a range. Rows with the same doc_id follow each
    other in order of text; a NULL doc_id counts as the smallest.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    about = rows.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(
        "doc_id", [i / _KNOTS for i in range(_KNOTS + 1)], 10_000).alias("knots")).first()
    knots = sorted(set(about["knots"] or [0]))
    steps = math.ceil(max(1, about["n"]) / GROUP_ROWS / max(1, len(knots) - 1))
    known = F.array(*map(F.lit, knots))
    at = F.greatest(F.size(F.filter(known, lambda k: k <= F.col("doc_id"))), F.lit(1))
    low, high = F.element_at(known, at), F.element_at(known, F.least(at + 1, F.lit(len(knots))))
    part = F.floor((F.col("doc_id") - low).cast("double") / F.greatest(high - low, F.lit(1)) * steps)
    group = F.coalesce(at * steps + F.greatest(F.lit(0), F.least(part, F.lit(steps - 1))), F.lit(0)).cast("long")
    rows = rows.withColumn("group", group)

    tops = rows.groupBy("group").agg(F.max("doc_id").alias("top"))
    order = Window.partitionBy(F.lit(0)).orderBy("group")
    ends = Window.partitionBy(F.lit(0))
    guests = written(tops.select("top", F.col("group").alias("home"), F.coalesce(
        F.lead("group").over(order), F.min("group").over(ends)).alias("also")), "range-tops")
    guests = checked_broadcast(guests)
    match = F.col("doc_id").eqNullSafe(F.col("top")) & (F.col("group") == F.col("home"))
    places = F.array_compact(F.array(
        F.struct(F.col("group").alias("at"), F.lit(False).alias("guest")),
        F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("at"), F.lit(True).alias("guest")))))
    placed = rows.join(guests, match, "left").select("doc_id", "text", F.explode(places).alias("p"))
    inside = Window.partitionBy("p.at").orderBy("p.guest", F.desc_nulls_last("doc_id"), "text")
    return (placed.withColumn("next_text", F.lead("text").over(inside)).where("NOT p.guest")
            .select("doc_id", "text", "next_text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, and how far an edit and another text change it.

    ``docs`` needs doc_id and text; a NULL text counts as empty. The edited text has its last
    half replaced by the beginning of the next document by descending doc_id. near_edited and
    near_next are the likeness of the text to the edited one and to the next document's.
    """
    rows = with_next_text(docs).withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half))
    made = (rows.withColumn("edited", edited)
            .select("doc_id", F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256"),
                    sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("changed"),
                    sketch(F.col("next_text")).alias("other")))
    own, changed, other = F.col("own"), F.col("changed"), F.col("other")
    return made.select("doc_id", "n_chars", "edited_sha256", fingerprint(own).alias("fingerprint"),
                       fingerprint(changed).alias("edited_fingerprint"),
                       likeness(own, changed).alias("near_edited"), likeness(own, other).alias("near_next"))
