"""Toxicity scores from two Kneser-Ney language models, one per class.

The models count stems, the first letters of each word, so an insult counts with any ending. Toxic
and ordinary texts have their own counts, each lowered by a discount. What the discount frees goes to
a backoff that both classes share, by how many different texts hold a stem: where a class has seen
too little of an expression, the two models agree and the comparison says nothing.

A text's evidence is its log-likelihood under the toxic model less that under the ordinary one, by
length, once for its few most telling words and once for the whole text: a long text may be toxic in
a single sentence. A logistic curve fitted on labelled texts that the counts have not seen turns both
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.joins import checked_broadcast
from orderflow.llm.text_kernels import in_chunks, text_bytes
from orderflow.session import written

STEM_BYTES = 5
DISCOUNT = 4
# The words that stand for a text's worst passage.
TELLING_WORDS = 3
# Neutral words added to each text, so that a few words are no strong evidence.
NEUTRAL_WORDS = 10
# Stems that every task holds (16 bytes each), the most frequent ones. Texts look up the others by a join.
RESIDENT_STEMS = 4_000_000
_STEP = 0.02
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True


@dataclass
class ToxicityModel:
    """Evidence per resident stem, in order of stem, the table of the others, and the logistic curve."""

    stems: np.ndarray
    evidence: np.ndarray
    others: DataFrame | None = None
    curve: list[float] = field(default_factory=lambda: [1.0, 0.0, 0.0])


def text_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(stems, bounds): text i has ``stems[bounds[i]:bounds[i + 1]]``, one per word, as numbers.

    Words are runs of letters, in which A-Z count as a-z and every other character beyond ASCII as a
    letter. In scripts without spaces each character starts a word.
    """
    data, offsets = text_bytes(texts)
    data = np.append(_LOWER[data], np.zeros(STEM_BYTES, np.uint8))
    letter = _LETTER[data]
    opens = letter.copy()
    opens[1:] &= ~letter[:-1]
    opens |= (data >= 0xE3) & (data < 0xF8)
    opens[offsets[:-1]] = letter[offsets[:-1]]
    starts = np.flatnonzero(opens)
    bounds = np.searchsorted(starts, offsets)
    ends = np.repeat(offsets[1:], np.diff(bounds))
    stems, inside = np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
    for i in range(STEM_BYTES):
        inside &= letter[starts + i] & (starts + i < ends)
        stems = stems * 256 + data[starts + i] * inside
    return stems, bounds


def stem_counts(texts: DataFrame) -> DataFrame:
    """(stem, toxic, ordinary, texts): uses in each class and the number of texts, over all ``texts`` (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            stems, bounds = text_stems(batch["text"])
            rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            keys, place = np.unique(stems, return_inverse=True)
            once = np.unique(place * len(batch) + rows) // len(batch)
            uses = np.bincount(place, minlength=len(keys))
            bad = np.bincount(place[toxic == 1], minlength=len(keys))
            yield pa.record_batch([keys, bad, uses - bad, np.bincount(once, minlength=len(keys))],
                                  ["stem", "toxic", "ordinary", "texts"])

    counts = texts.select("text", F.col("toxic").cast("int")).mapInArrow(count, "stem long, toxic long, ordinary long, texts long")
    return counts.groupBy("stem").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "texts")))


def stem_evidence(counts: DataFrame) -> DataFrame:
    """(stem, n, evidence): the log-likelihood ratio of each stem that has any evidence.

    A stem that neither class has more often than the discount, or not at all, has none.
    """
    classes = ("toxic", "ordinary")
    sums = counts.agg(F.sum("texts").alias("texts"), *(F.sum(c).alias(c) for c in classes),
                      *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"freed_{c}") for c in classes)).first()
    backoff = F.col("texts") / sums["texts"]
    # Each likelihood is divided by the weight of its backoff, so unseen stems have a ratio of 1.
    likelihood = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0)) / sums[f"freed_{c}"] + backoff for c in classes}
    return (counts.where(f"toxic > {DISCOUNT} OR ordinary > {DISCOUNT}")
            .select("stem", (F.col("toxic") + F.col("ordinary")).alias("n"),
                    F.log(likelihood["toxic"] / likelihood["ordinary"]).alias("evidence")))


def fit_toxicity(texts: DataFrame) -> ToxicityModel | None:
    """Fit on ``texts`` (text, toxic 0/1, calibrate boolean); None unless both classes occur.

    Rows to calibrate on set the logistic curve, the others make the counts. All rows count; the
    driver sees at most ``RESIDENT_STEMS`` stems.
    """
    counts = written(stem_counts(texts.where("NOT calibrate AND toxic IN (0, 1)")), "stem-counts")
    if not counts.agg(F.sum("toxic") * F.sum("ordinary")).first()[0]:
        return None
    entries = written(stem_evidence(counts), "stem-evidence")
    # At most 64 sizes: stems used 1 time, 2 to 3 times, 4 to 7 times, and so on.
    steps = entries.groupBy(F.floor(F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    held = np.cumsum([step["count"] for step in steps]) <= RESIDENT_STEMS
    least = min([2 ** step["step"] for step, resident in zip(steps, held) if resident], default=2**62)
    frequent = entries.where(F.col("n") >= least).toPandas().sort_values("stem")
    model = ToxicityModel(frequent["stem"].to_numpy(np.int64), frequent["evidence"].to_numpy(float),
                          None if all(held) else entries.where(F.col("n") < least))
    seen = with_evidence(texts.where("calibrate AND toxic IN (0, 1)").select("text", "toxic"), model)
    bars = (seen.groupBy(*(F.round(F.col(c) / _STEP).alias(c) for c in ("telling", "whole")), "toxic")
            .agg(F.count(F.lit(1)).alias("n")).toPandas())
    if bars["toxic"].nunique() == 2:
        model.curve = _logistic(bars[["telling", "whole"]].to_numpy(float) * _STEP, bars["toxic"].to_numpy(float),
                                bars["n"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> list[float]:
    """Slopes and offset of a slightly regularised logistic curve, by Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.01 * w
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
    return w.tolist()


def _resident(model: ToxicityModel, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(evidence, known) of each stem among those that every task holds."""
    if not len(model.stems):
        return np.zeros(len(stems)), np.zeros(len(stems), bool)
    at = np.minimum(np.searchsorted(model.stems, stems), len(model.stems) - 1)
    known = model.stems[at] == stems
    return np.where(known, model.evidence[at], 0.0), known


def _looked_up(rows: DataFrame, others: DataFrame, shared) -> DataFrame:
    """(row_key, found): the evidence of each text's stems that are not resident, once per use.

    No stem is frequent here, as the frequent ones are resident.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            stems, bounds = text_stems(batch["text"])
            rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
            rare = ~_resident(shared.value, stems)[1]
            yield pa.record_batch([batch["row_key"].take(pa.array(rows[rare])), stems[rare]], ["row_key", "stem"])

    asked = rows.dropDuplicates(["row_key"]).select("row_key", "text").mapInArrow(ask, "row_key long, stem long")
    return asked.join(others, "stem").groupBy("row_key").agg(F.collect_list("evidence").alias("found"))


def with_evidence(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``rows`` but ``text``, and the evidence by length of its most ``telling`` words and of the ``whole``."""
    shared = rows.sparkSession.sparkContext.broadcast(ToxicityModel(model.stems, model.evidence))
    kept = [c for c in rows.columns if c != "text"]
    types = dict(rows.dtypes)
    if model.others is None:
        rows = rows.withColumn("found", F.lit(None).cast("array<double>"))
    else:
        rows = rows.withColumn("row_key", F.xxhash64("text"))
        rows = rows.join(_looked_up(rows, model.others, shared), "row_key", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            stems, bounds = text_stems(batch["text"])
            evidence, _ = _resident(shared.value, stems)
            telling, whole = np.zeros(len(batch)), np.zeros(len(batch))
            for i, (start, stop, found) in enumerate(zip(bounds[:-1], bounds[1:], batch["found"].to_pylist())):
                own = evidence[start:stop]
                if found:
                    # Those found elsewhere stand at 0 here.
                    own = np.concatenate([np.delete(own, np.flatnonzero(own == 0)[:len(found)]), found])
                most = np.partition(own, -TELLING_WORDS)[-TELLING_WORDS:] if len(own) > TELLING_WORDS else own
                telling[i], whole[i] = most.sum() / TELLING_WORDS, own.sum() / (len(own) + NEUTRAL_WORDS)
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(telling), pa.array(whole)], [*kept, "telling", "whole"])

    fields = ", ".join([*(f"`{c}` {types[c]}" for c in kept), "telling double", "whole double"])
    return rows.select(*kept, "text", "found").mapInArrow(score, fields)


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic. The labels of held-out documents
    are not used. A NULL or empty text has no evidence and gets the score of the curve at 0;
    without labels of both classes every score is 0. Rows that repeat are scored alike, and a
    document with contradictory labels counts as toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id")))
    known = written(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels")
    texts = (docs.select("doc_id", "text").join(checked_broadcast(known), "doc_id")
             .select("text", "toxic", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("calibrate")))
    model = fit_toxicity(texts)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    if model is None:
        return rows.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    telling, whole, offset = model.curve
    curve = 1 / (1 + F.exp(-(telling * F.col("telling") + whole * F.col("whole") + offset)))
    return (with_evidence(rows, model).select("doc_id", "held_out", curve.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
