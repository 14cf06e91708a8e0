"""Near-duplicate documents by a MinHash inverted join.

Each document's set of word shingles is summarised by a MinHash signature of
``COORDINATES`` values. Documents are posted under each (coordinate, value) pair of
their signature, and two documents that collide on enough coordinates are candidates.
Two steps keep the posting lists short without losing a candidate:

* prefix: a pair that collides ``MATCHES`` times also collides outside the
  ``MATCHES - 1`` most common pairs of either document, so those are not posted. This is
  what keeps a passage shared by many otherwise different documents out of the join.
* skip: the first pass compares each posting list only with its hub, the document whose
  pairs are the most common ones: among edited copies, that is the text they come from. What
  that already connects is skipped by the second pass, which compares the documents of a hub
  across groups only.

Both passes decide on the two full shingle sets, and connected documents form a group. Documents with equal shingle sets are merged before anything is joined.

``MATCHES`` of ``COORDINATES`` is missed by a pair at the threshold of 0.8 with a
probability of about one in a million, and by closer pairs far less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.joins import join_ids
from orderflow.llm.text_kernels import in_chunks, mix, shingle_sets
from orderflow.operators.components import connected_components
from orderflow.session import written

COORDINATES = 32
MATCHES = 14
BLOCK_DOCS = 256
_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SUMMARY = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Two documents are
    linked when 100 * |common shingles| >= percent * |all their shingles|; component_id is
    the smallest doc_id reachable over links and ``kept`` marks the document that carries
    it. NULL, empty and blank texts have no shingles and are linked with nothing. Rows that
    repeat a doc_id stay as rows; where their texts differ, one of them stands for all. A NULL
    doc_id is never linked and is kept.
    ``percent`` below 80 raises an error, because the signature is sized for 80 and more.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            yield _summaries(batch["doc_id"], shingle_sets(batch["text"], shingle_words))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = written(texts.mapInArrow(summarise, _SUMMARY), "signatures")
    equal_sets = ["n_shingles", "set_a", "set_b"]
    distinct = written(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(equal_sets)
                       .agg(F.min("doc_id").alias("rep"), F.any_value("signature").alias("signature")),
                       "distinct-sets")
    links = _links(distinct, texts, shingle_words, percent)
    groups = connected_components(links)
    by_set = (distinct.join(groups, distinct["rep"] == groups["node"], "left")
              .select(*equal_sets, F.coalesce("component", "rep").alias("component_id")))
    found = (rows.drop("signature").join(by_set, equal_sets, "left")
             .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                                F.coalesce("component_id", "doc_id"))))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _summaries(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    signature = np.zeros((len(sets), COORDINATES), np.uint32)
    totals = np.zeros((2, len(sets)), np.uint64)
    if len(full):
        for k, factor in enumerate(_MULTIPLIERS):
            signature[full, k] = np.minimum.reduceat(flat * factor, starts) >> np.uint64(32)
        totals[0, full] = np.add.reduceat(flat, starts)
        totals[1, full] = np.add.reduceat(mix(flat), starts)
    values = pa.array(signature.view(np.int32).ravel())
    offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES)
    return pa.record_batch(
        [ids, pa.array(sizes), *(pa.array(t.view(np.int64)) for t in totals),
         pa.ListArray.from_arrays(offsets, values)],
        ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _links(distinct: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(src, dst) links between distinct shingle sets that connect all that are similar."""
    postings = written(_postings(distinct), "postings")
    rank = F.struct("weight", -F.col("doc"))
    hubs = (postings.groupBy("k", "value").agg(F.max_by("doc", rank).alias("hub"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").drop("n"))
    to_hubs = (postings.join(hubs, ["k", "value"])
               .where("doc <> hub").select(F.col("hub").alias("src"), F.col("doc").alias("dst")).distinct())
    first = _confirmed(to_hubs, distinct, texts, shingle_words, percent)
    groups = connected_components(first)
    members = to_hubs.select(F.col("src").alias("hub"), F.col("dst").alias("doc")).unionByName(
        to_hubs.select(F.col("src").alias("hub"), F.col("src").alias("doc")).distinct())
    members = written(members.join(groups, members["doc"] == groups["node"], "left")
                      .select("hub", "doc", F.coalesce("component", "doc").alias("component")), "hub-members")
    return first.unionByName(_across_groups(members, texts, shingle_words, percent))


def _across_groups(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(src, dst) links between documents of one hub that the first pass left in different groups.

    The documents of a hub are dealt into blocks and compared block against block inside tasks,
    so neither a group nor its pairs ever become rows of one task.
    """
    open_hubs = (members.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("a"),
                                            F.max("component").alias("b")).where("n > 2 AND a <> b"))
    blocks = F.ceil(F.col("n") / BLOCK_DOCS).cast("int")
    placed = (members.join(open_hubs.select("hub", blocks.alias("blocks")), "hub")
              .withColumn("own", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc", "component"))
    placed = written(placed, "blocks")
    sets = _full_sets(placed.select("doc"), texts, shingle_words)

    def compare(table: pa.Table) -> pa.Table:
        docs, groups = (table[c].to_numpy() for c in ("doc", "component"))
        own = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in own])
        _, number, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(own)), sizes), times[number] > 1
        row, column = row[shared], (np.cumsum(times > 1) - 1)[number[shared]]
        common = np.zeros((len(own), len(own)), np.float32)
        order = np.argsort(column, kind="stable")
        for part in np.split(order, np.searchsorted(column[order], np.arange(4096, column.max(initial=0) + 1, 4096))):
            held = np.zeros((len(own), 4096), np.float32)
            held[row[part], column[part] % 4096] = 1
            common += held @ held.T
        alike = 100 * common >= percent * (sizes[:, None] + sizes - common)
        a, b = np.nonzero(alike & (groups[:, None] != groups))
        one_each = np.unique(np.column_stack([a, groups[b]]), axis=0, return_index=True)[1]
        return pa.table({"src": docs[a[one_each]], "dst": docs[b[one_each]]})

    found = placed.join(sets, placed["doc"] == sets["id"]).select("hub", "i", "j", "doc", "component", "shingles")
    return written(found.groupBy("hub", "i", "j").applyInArrow(compare, "src long, dst long"), "links-across")


def _postings(distinct: DataFrame) -> DataFrame:
    """(k, value, doc, weight): each set under its pairs, without its ``MATCHES - 1`` most common
    ones; weight is how common its pairs are in all."""
    pairs = distinct.select(F.col("rep").alias("doc"), F.posexplode("signature").alias("k", "value"))
    shared = pairs.groupBy("k", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = (pairs.join(shared, ["k", "value"]).groupBy("doc")
              .agg(F.sort_array(F.collect_list(F.struct("n", "k", "value"))).alias("p")))
    prefix = F.slice("p", F.lit(1), F.size("p") - (MATCHES - 1))
    weight = F.aggregate("p", F.lit(0).cast("long"), lambda total, pair: total + pair["n"])
    return (ranked.where(F.size("p") >= MATCHES).select("doc", weight.alias("weight"), F.explode(prefix).alias("p"))
            .select("p.k", "p.value", "doc", "weight"))


def _confirmed(pairs: DataFrame, distinct: DataFrame, texts: DataFrame, shingle_words: int,
               percent: int) -> DataFrame:
    """The pairs that collide often enough and whose full shingle sets are similar enough."""
    signs = distinct.select("rep", "signature", "n_shingles")
    a, b = (signs.select(F.col("rep").alias(end), F.col("signature").alias(f"s_{end}"),
                         F.col("n_shingles").alias(f"n_{end}")) for end in ("src", "dst"))
    collisions = F.size(F.filter(F.zip_with("s_src", "s_dst", lambda x, y: x == y), lambda same: same))
    smaller, larger = F.least("n_src", "n_dst"), F.greatest("n_src", "n_dst")
    candidates = written(pairs.join(a, "src").join(b, "dst")
                         .where((100 * smaller >= percent * larger) & (collisions >= MATCHES))
                         .select("src", "dst"), "candidates")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    sets = _full_sets(candidates.select(F.explode(F.array("src", "dst")).alias("doc")), texts, shingle_words)
    full = (candidates.join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("x")), "src")
            .join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("y")), "dst"))
    return written(full.select("src", "dst", "x", "y").mapInArrow(compare, "src long, dst long"), "links")


def _full_sets(docs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """(id, shingles): the sorted shingle hashes of the documents in column ``doc``."""

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(batch["text"], shingle_words)]
            yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    ids = written(docs.select(F.col("doc").alias("doc_id")).distinct(), "ids")
    return written(join_ids(texts, ids, "doc_id").mapInArrow(to_sets, "id long, shingles binary")
                   .dropDuplicates(["id"]), "shingle-sets")
