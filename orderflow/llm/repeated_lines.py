"""Removal of lines that many documents share, such as menus, notices and licence lines.

A line is looked up by a 128-bit hash of its key. The hashes of lines that several documents hold
are dealt to shards. Each shard numbers its hashes by a minimal perfect hash, and plain arrays hold,
at a line's number, a fingerprint, how many documents have the line and which is the first. That is
about 21 bytes a line, so documents can ask the arrays where they are read, and no line is joined.

The arrays of the most frequent lines, ``RESIDENT_LINES`` at most, go to every task. A corpus with more
repeated lines asks for the others in their shards, where no line is frequent enough to crowd one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.perfect_hash import PerfectHash
from orderflow.llm.text_kernels import in_chunks
from orderflow.session import written

RESIDENT_LINES = 4_000_000
SHARD_LINES = 500_000
# Distinct lines that a task counts before it passes them on.
HELD_LINES = 300_000

_HASHES = "high long, low long"


def _hashes(text: bytes, least_chars: int) -> tuple[list[bytes], list[bytes]]:
    """The lines of a text and the hash of each line's key, b"" for keys that are too short."""
    lines = text.split(b"\n")
    keys = [line.strip().lower() for line in lines]
    return lines, [hashlib.blake2b(key, digest_size=16).digest()
                   if len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode()) >= least_chars) else b""
                   for key in keys]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]


def _pairs(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def _key_pairs(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(np.uint64)


class LineArrays:
    """What is known of the repeated lines of one shard, by each line's number."""

    def __init__(self, numbers: PerfectHash, fingerprints: np.ndarray, documents: np.ndarray, first: np.ndarray):
        self.numbers, self.fingerprints, self.documents, self.first = numbers, fingerprints, documents, first

    @classmethod
    def of(cls, lines: pa.Table) -> LineArrays:
        keys = _key_pairs(lines)
        numbers, order = PerfectHash.build(keys)
        return cls(numbers, keys[order, 0], lines["documents"].to_numpy()[order].clip(max=2**32 - 1).astype(np.uint32),
                   lines["first"].to_numpy()[order])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The number of each line, -1 for those that the shard does not hold."""
        at = self.numbers.find(keys)
        known = np.flatnonzero(at >= 0)
        at[known[self.fingerprints[at[known]] != keys[known, 0]]] = -1
        return at

    def repeats(self, keys: np.ndarray, doc_ids: pa.ChunkedArray, least_documents: int) -> np.ndarray:
        """Whether each line is in enough documents, of which its own is not the first."""
        at = self.places(keys)
        known = np.flatnonzero(at >= 0)
        at, doc_ids = at[known], doc_ids.take(pa.array(known))
        other = (self.first[at] != doc_ids.fill_null(0).to_numpy()) | doc_ids.is_null().to_numpy()
        found = np.zeros(len(keys), bool)
        found[known] = (self.documents[at] >= least_documents) & other
        return found


def by_shard(arrays: dict[int, LineArrays], shards: int, keys: np.ndarray) -> Iterator[tuple[LineArrays, np.ndarray]]:
    """Each shard's arrays with the places of its lines in ``keys``."""
    shard = keys[:, 1].view(np.int64) % shards
    for number in np.unique(shard).tolist():
        if number in arrays:
            yield arrays[number], np.flatnonzero(shard == number)


def count_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """(high, low, documents, first): in how many of ``docs`` each line is, and the smallest doc_id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list] = {}

        def release() -> pa.RecordBatch:
            pairs = _pairs(list(held)).view(np.int64)
            counts = list(held.values())
            held.clear()
            return pa.record_batch([pairs[:, 0], pairs[:, 1], pa.array([c[0] for c in counts], pa.int64()),
                                    pa.array([c[1] for c in counts], pa.int64())], ["high", "low", "documents", "first"])

        for batch in in_chunks(batches, "text"):
            for doc, text in zip(batch["doc_id"].to_pylist(), _texts(batch)):
                for line in set(_hashes(text, least_chars)[1]) - {b""}:
                    seen = held.setdefault(line, [0, doc])
                    seen[0] += 1
                    if doc is not None and (seen[1] is None or doc < seen[1]):
                        seen[1] = doc
            if len(held) > HELD_LINES:
                yield release()
        if held:
            yield release()

    return (docs.mapInArrow(count, f"{_HASHES}, documents long, first long").groupBy("high", "low")
            .agg(F.sum("documents").alias("documents"), F.min("first").alias("first")))


def _shard(shards: int) -> F.Column:
    return F.pmod("low", F.lit(shards)).cast("int").alias("shard")


def resident_arrays(lines: DataFrame, shards: int) -> dict[int, LineArrays]:
    """The arrays of ``lines`` by shard, built in tasks. Pass a bounded number of lines."""

    def build(lines: pa.Table) -> pa.Table:
        made = LineArrays.of(lines)
        parts = [made.numbers.sizes, made.numbers.bits, made.fingerprints, made.documents, made.first]
        return pa.table([lines["shard"][:1], *([p.tobytes()] for p in parts)], ["shard", *"abcde"])

    rows = (lines.withColumn("shard", _shard(shards)).groupBy("shard")
            .applyInArrow(build, "shard int, a binary, b binary, c binary, d binary, e binary").collect())
    kinds = (np.int64, np.uint64, np.uint64, np.uint32, np.int64)
    found = {r["shard"]: [np.frombuffer(part, kind) for part, kind in zip(r[1:], kinds)] for r in rows}
    return {shard: LineArrays(PerfectHash(*parts[:2]), *parts[2:]) for shard, parts in found.items()}


def _asked_in_shards(docs: DataFrame, lines: DataFrame, resident: Broadcast, resident_shards: int,
                     least_chars: int, least_documents: int) -> DataFrame:
    """(row_key, gone): the hashes of the repeated ``lines`` that each row of ``docs`` loses.

    ``docs`` has row_key beside doc_id and text. Every document sends the hashes of its lines to the
    shards, without the frequent ones, which are resident; shards are as many as it takes for a
    bounded number of hashes in each.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            sent = [list(set(_hashes(text, least_chars)[1]) - {b""}) for text in _texts(batch)]
            rows = np.repeat(np.arange(len(batch)), [len(s) for s in sent])
            keys = _pairs([line for own in sent for line in own])
            rare = np.ones(len(keys), bool)
            for arrays, own in by_shard(resident.value, resident_shards, keys):
                rare[own] = arrays.places(keys[own]) < 0
            pairs, rows = keys[rare].view(np.int64), pa.array(rows[rare])
            yield pa.record_batch([pairs[:, 0], pairs[:, 1], batch["row_key"].take(rows), batch["doc_id"].take(rows)],
                                  ["high", "low", "row_key", "doc_id"])

    def answer(lines: pa.Table, asked: pa.Table) -> pa.Table:
        keys = _key_pairs(asked)
        gone = LineArrays.of(lines).repeats(keys, asked["doc_id"], least_documents)
        return pa.table([asked["row_key"].filter(pa.array(gone)), [k.tobytes() for k in keys[gone]]],
                        pa.schema([("row_key", pa.int64()), ("line", pa.binary())]))

    every = docs.agg(F.sum(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)).first()[0]
    shards = 1 + every // SHARD_LINES
    asked = docs.mapInArrow(ask, f"{_HASHES}, row_key long, doc_id long").withColumn("shard", _shard(shards))
    return (lines.withColumn("shard", _shard(shards)).groupBy("shard").cogroup(asked.groupBy("shard"))
            .applyInArrow(answer, "row_key long, line binary")
            .groupBy("row_key").agg(F.collect_set("line").alias("gone")))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and the ``kept`` text.

    ``docs`` needs doc_id, a whole number, and text. Lines end at line feeds. Their keys leave out white
    space at both ends and the case of A-Z. A key of at least ``least_chars`` characters that is in
    ``least_documents`` documents or more loses its lines everywhere but in the document with the
    smallest doc_id. The other lines stay as they are.

    A NULL or empty text is one empty line. Rows that share a doc_id are treated as the same document:
    both keep the lines they are the first to hold. A document without an id is never the first.
    """
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    repeated = written(count_lines(slim, least_chars).where((F.col("documents") >= least_documents) & F.col("first").isNotNull()),
                       "repeated-lines")
    # At most 64 sizes: lines in 2 to 3 documents, in 4 to 7, and so on.
    steps = repeated.groupBy(F.floor(F.log2("documents")).alias("step")).count().orderBy(F.desc("step")).collect()
    resident, least = 0, 2**63 - 1
    for step in steps:
        if resident + step["count"] > RESIDENT_LINES:
            break
        resident, least = resident + step["count"], 2 ** step["step"]
    everything = resident == sum(step["count"] for step in steps)
    frequent = repeated if everything else repeated.where(F.col("documents") >= least)
    shards = 1 + resident // SHARD_LINES
    shared = docs.sparkSession.sparkContext.broadcast(resident_arrays(frequent, shards))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            parts = [_hashes(text, least_chars) for text in _texts(batch)]
            asked = [(row, at) for row, (_, hashes) in enumerate(parts) for at, h in enumerate(hashes) if h]
            keys = _pairs([parts[row][1][at] for row, at in asked])
            ids = pa.chunked_array([batch["doc_id"].take(pa.array([row for row, _ in asked], pa.int64()))])
            gone = np.zeros(len(keys), bool)
            for arrays, own in by_shard(shared.value, shards, keys):
                gone[own] = arrays.repeats(keys[own], ids.take(pa.array(own)), least_documents)
            lost = [set(lines or ()) for lines in batch["gone"].to_pylist()]
            dropped = [set() for _ in parts]
            for (row, at), resident in zip(asked, gone.tolist()):
                if resident or parts[row][1][at] in lost[row]:
                    dropped[row].add(at)
            kept = [b"\n".join(line for at, line in enumerate(lines) if at not in dropped[row])
                    for row, (lines, _) in enumerate(parts)]
            yield pa.record_batch([batch["doc_id"], pa.array([len(lines) for lines, _ in parts], pa.int64()),
                                   pa.array([len(d) for d in dropped], pa.int64()), pa.array(kept, pa.string())],
                                  ["doc_id", "n_lines", "n_dropped", "kept"])

    if everything:
        slim = slim.withColumn("gone", F.lit(None).cast("array<binary>"))
    else:
        slim = slim.withColumn("row_key", F.xxhash64("doc_id", "text"))
        rare = repeated.where(F.col("documents") < least)
        slim = slim.join(_asked_in_shards(slim, rare, shared, shards, least_chars, least_documents), "row_key", "left")
    return slim.select("doc_id", "text", "gone").mapInArrow(drop, "doc_id long, n_lines long, n_dropped long, kept string")
