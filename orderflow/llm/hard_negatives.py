"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Rows are dealt to blocks of bounded size and every anchor visits every block. A first visit finds
each anchor's best rows of its own label, the positives. Each positive accepts negatives up to its
own score, so the positives' scores cut the score axis into disjoint slots. On the second visit a
block keeps the best few negatives of each slot. The windows of the positives overlap, but each is
answered by the slots from its own downwards, so no row is compared or kept once per positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import written

# Vector components that a task holds at once (8 bytes each), and scores it computes at once.
BLOCK_VALUES = 8_000_000
SCORE_VALUES = 2_000_000

Pick = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of whole numbers, floor(scale * x), per vector; short vectors are filled with 0."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = values
    return filled


def _stacked(parts: list[np.ndarray]) -> np.ndarray:
    width = max(p.shape[1] for p in parts)
    return np.concatenate([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts])


def _first_of_each(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows in order of id; of rows that share an id, the one with the smallest label and vector."""
    order = np.lexsort((labels, ids))
    ids, labels, rows = ids[order], labels[order], rows[order]
    same = np.flatnonzero((ids[1:] == ids[:-1]) & (labels[1:] == labels[:-1]))
    for at in same:
        if tuple(rows[at]) < tuple(rows[at + 1]):
            rows[at + 1] = rows[at]
    if len(same):
        last = np.append((ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]), True)
        ids, labels, rows = ids[last], labels[last], rows[last]
    first = np.append(True, ids[1:] != ids[:-1])[:len(ids)]
    return ids[first], labels[first], rows[first]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the highest first, of equal ones the earliest first."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def _visit(rows: DataFrame, anchors: DataFrame, blocks: int, scale: int, pick: Pick) -> DataFrame:
    """(anchor_id, slot, vec_id, score): what ``pick`` keeps of each block for each anchor.

    ``pick`` gets an anchor's scores, whether each row has the anchor's label (2 for the anchor
    itself) and the anchor's limits; it returns places and slots. Anchors stream past a block.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, held = None, [], None
        for batch in batches:
            numbers = batch["block"].to_numpy() * 2 + batch["is_anchor"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(batch)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                piece = batch.slice(start, stop - start)
                ids, labels = piece["vec_id"].to_numpy(), piece["label"].to_numpy()
                matrix = _matrix(piece["vector"], scale)
                if block != numbers[start] // 2:
                    block, parts, held = numbers[start] // 2, [], None
                if numbers[start] % 2 == 0:
                    parts.append((ids, labels, matrix))
                    continue
                if held is None and parts:
                    held = _first_of_each(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
                                          _stacked([p[2] for p in parts]))
                    parts = []
                if held is not None:
                    yield from compare(held, ids, labels, matrix, piece["limits"])

    def compare(held, ids, labels, matrix, limits) -> Iterator[pa.RecordBatch]:
        row_ids, row_labels, rows = held
        width = min(rows.shape[1], matrix.shape[1])
        step = max(1, SCORE_VALUES // len(row_ids))
        for start in range(0, len(ids), step):
            scores = np.clip(matrix[start:start + step, :width] @ rows[:, :width].T, -2.0**62, 2.0**62)
            found = []
            for i, own in enumerate(scores, start):
                kind = (row_labels == labels[i]).astype(np.int8)
                kind[row_ids == ids[i]] = 2
                places, slots = pick(own, kind, np.array(limits[i].as_py(), np.float64))
                found.append((np.full(len(places), ids[i]), slots, row_ids[places], own[places].astype(np.int64)))
            yield pa.record_batch([np.concatenate(c) for c in zip(*found)], ["anchor_id", "slot", "vec_id", "score"])

    deal = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    dealt = rows.select(deal.alias("block"), F.lit(0).alias("is_anchor"), "vec_id", "label", "vector",
                        F.array().cast("array<long>").alias("limits"))
    everywhere = anchors.select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
                                F.lit(1).alias("is_anchor"), "vec_id", "label", "vector", "limits")
    return (dealt.unionByName(everywhere).repartition(blocks, "block").sortWithinPartitions("block", "is_anchor")
            .mapInArrow(score, "anchor_id long, slot long, vec_id long, score long"))


def _positives(k: int) -> Pick:
    def pick(scores, kind, limits):
        own = np.flatnonzero(kind == 1)
        places = own[_best(scores[own], k)]
        return places, np.zeros(len(places), np.int64)
    return pick


def _negatives(k: int, share: int) -> Pick:
    def pick(scores, kind, limits):
        # A positive below 0 accepts nothing: share percent of its score is more than the score.
        least = limits[limits >= 0].min(initial=np.inf)
        near = np.flatnonzero((kind == 0) & (100 * scores >= share * least) & (scores <= limits.max(initial=-np.inf)))
        slots = len(limits) - np.searchsorted(limits[::-1], scores[near])
        kept = [near[slots == s][_best(scores[near[slots == s]], k)] for s in np.unique(slots)]
        places = np.concatenate([np.zeros(0, np.int64), *kept])
        return places, len(limits) - np.searchsorted(limits[::-1], scores[places])
    return pick


def _top(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best of each group over all blocks; tasks drop the others before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", rank).where(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        share: int = 80, scale: int = 256) -> DataFrame:
    """One row per anchor, positive and hard negative: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` needs vec_id, label and embedding; ``anchors`` is a condition on vec_id. A score is
    the inner product of two vectors whose components are floor(scale * x). An anchor's positives are
    its ``positives`` best other rows of the same label, and each gets the first ``negatives`` rows of
    other labels that score between ``share`` percent of the positive's score and that score. Equal
    scores are ordered by vec_id.

    Rows without an id, a label or a vector, or with a component that is NULL or not finite, take no
    part. Of rows that share a vec_id, the one with the smallest label and then vector counts. Vectors
    of unequal length are compared as if filled with 0. Scores are exact up to 2^53.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(sound)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector")))
    size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = 1 + size[0] * max(size[1] or 1, 1) // BLOCK_VALUES
    chosen = written(rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("vec_id", "row.*", F.array().cast("array<long>").alias("limits")), "anchors")

    best = _top(_visit(rows, chosen, blocks, scale, _positives(positives)), positives, "anchor_id")
    ranked = F.sort_array(F.collect_list(F.struct("place", F.col("vec_id").alias("id"), "score")))
    mates = written(best.groupBy("anchor_id").agg(ranked.alias("mates")), "positives")
    limited = (chosen.drop("limits").join(mates, F.col("vec_id") == F.col("anchor_id"))
               .select("vec_id", "label", "vector", F.col("mates.score").alias("limits")))

    kept = _top(_visit(rows, limited, blocks, scale, _negatives(negatives, share)), negatives, "anchor_id", "slot")
    order = F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("id"), "slot")
    slots = kept.groupBy("anchor_id").agg(F.sort_array(F.collect_list(order)).alias("found"))
    # Slots come in order of score, so the first few from a positive's slot on are the best in its window.
    window = F.expr(f"slice(filter(found, f -> f.slot > mate), 1, {negatives})")
    return (mates.join(slots, "anchor_id").select("anchor_id", "found", F.posexplode("mates").alias("mate", "positive"))
            .select("anchor_id", "positive", F.posexplode(window).alias("at", "negative"))
            .select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
                    F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    (-F.col("negative.below")).alias("negative_score"))
            .where(100 * F.col("negative_score") >= share * F.col("positive_score")))
