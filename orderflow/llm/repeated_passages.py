"""Passages that repeat an earlier document, found with suffix arrays and removed.

Every byte is removed that lies in a string of ``LENGTH`` bytes which also occurs in a document
with a smaller doc_id. Only strings that can occur twice are ever sorted:

1. Of the ``LENGTH - GRAM + 1`` grams in such a string, the one with the smallest hash is its
   anchor. Equal strings have equal anchors, so grams that anchor strings of one document
   only are out.
2. Neighbouring strings mostly have the same anchor. They are cut out together as one snippet,
   and the snippets of an anchor meet in one shard.
3. Each shard, a bounded run of snippets in order of anchor and document, gets a suffix array
   of its distinct snippets by prefix doubling: positions are ranked by their first 8, 16, 32
   and ``LENGTH`` bytes, and only positions still tied are sorted again. An anchor with more
   snippets than a shard holds runs over several; later ones look their strings up in the
   sorted strings of the earlier by binary search.

Documents equal to an earlier one are settled before all that, by two hashes of the whole text.
Repeats inside one task are settled there, and one of them stands for all in the shuffle, so a
passage that is in every document costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.joins import BROADCAST_ROWS
from orderflow.llm.text_kernels import in_chunks, mix, text_bytes
from orderflow.session import written

LENGTH = 50
GRAM = 16
_LAST = np.iinfo(np.int64).max
_LOW = np.uint64(0xFFFFFFFF)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, first byte highest."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        padded[:-width] = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
    return padded[:len(data)]


def snippets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): runs of string starts that have the same anchor, in order."""
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    head = _eights(data)
    grams = mix(head[:len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + head[8:len(data) - GRAM + 9])
    grams[grams == 0] = 1  # 0 stands for no anchor
    least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (np.minimum(least[:starts], least[span - width:span - width + starts]) & _LOW).astype(np.int64)
    inside = np.ones(starts, bool)
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    stop = inside.copy()
    stop[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
    return grams[anchor[first]], first, np.flatnonzero(stop)


def _first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, new): a stable order by ``keys`` and where a new combination begins in it."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, new


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, anchor, doc): each document's anchors. Those shared inside the batch are known to
    matter and carry ``anchor``; a row without it asks the other tasks about its key."""
    for batch in in_chunks(batches, "text"):
        data, offsets = text_bytes(batch["text"])
        anchor, first, _ = snippets(data, offsets)
        docs = batch["doc"].to_numpy(zero_copy_only=False)[np.searchsorted(offsets, first, "right") - 1]
        order, new = _first_of_each(anchor, docs)
        anchor, docs = anchor[order][new].view(np.int64), docs[order][new]
        head = np.ones(len(anchor), bool)
        head[1:] = anchor[1:] != anchor[:-1]
        many = np.diff(np.flatnonzero(np.append(head, True)))
        shared = np.repeat(many > 1, many)
        ask = head
        keys = np.concatenate([anchor[ask], mix(docs[shared].view(np.uint64)).view(np.int64)])
        known = np.concatenate([np.zeros(ask.sum(), np.int64), anchor[shared]])
        yield pa.record_batch([pa.array(keys), pa.array(known), pa.array(np.concatenate([docs[ask], docs[shared]]))],
                              ["key", "anchor", "doc"])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, anchor) of the anchors that more than one document has; rows come sorted by key."""
    last_key, last_doc, told = None, None, True
    for batch in batches:
        key, anchor, doc = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "anchor", "doc"))
        out = [(doc[anchor != 0], anchor[anchor != 0])]
        key, doc = key[anchor == 0], doc[anchor == 0]
        if len(key):
            same = np.append(key[1:] == key[:-1], False)
            shared = same.copy()
            shared[1:] |= same[:-1]
            if last_key == key[0]:
                shared[0] = True
                if not told:
                    out.append((np.array([last_doc]), np.array([last_key])))
            out.append((doc[shared], key[shared]))
            last_key, last_doc, told = key[-1], doc[-1], bool(shared[-1])
        docs, anchors = (np.concatenate(x).astype(np.int64) for x in zip(*out))
        yield pa.record_batch([pa.array(docs), pa.array(anchors)], ["doc", "anchor"])


def _cut_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc, body, start, size, snippet): the snippets of shared anchors. One that repeats a
    smaller document of the batch is settled: it has no bytes, and a key that spreads it."""
    for batch in in_chunks(batches, "text"):
        data, offsets = text_bytes(batch["text"])
        anchor, first, last = snippets(data, offsets)
        row = np.searchsorted(offsets, first, "right") - 1
        wanted = np.zeros(len(anchor), bool)
        bounds = np.searchsorted(row, np.arange(len(batch) + 1))
        for i, shared in enumerate(batch["anchors"]):
            own = slice(bounds[i], bounds[i + 1])
            wanted[own] = np.isin(anchor[own].view(np.int64), shared.values.to_numpy(zero_copy_only=False))
        anchor, first, last, row = anchor[wanted], first[wanted], last[wanted], row[wanted]
        docs, bodies = (batch[c].to_numpy(zero_copy_only=False)[row] for c in ("doc", "body"))
        raw = data.tobytes()
        pieces, keys, smallest = [], anchor.view(np.int64).copy(), {}
        for i in np.lexsort((first, docs)):
            piece = raw[first[i]:last[i] + LENGTH]
            if smallest.setdefault(piece, docs[i]) < docs[i]:
                piece, keys[i] = b"", mix(np.array([first[i] + docs[i]], np.uint64)).view(np.int64)[0]
            pieces.append((i, piece))
        yield pa.record_batch(
            [pa.array(keys), pa.array(docs), pa.array(bodies), pa.array((first - offsets[row]).astype(np.int64)),
             pa.array((last - first + 1).astype(np.int64)), pa.array([p for _, p in sorted(pieces)], pa.binary())],
            ["key", "doc", "body", "start", "size", "snippet"])


def string_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all positions by their next ``LENGTH`` bytes; equal strings have equal ranks.

    Each round doubles the length by which positions are ranked, from the ranks that the round
    before gave to both halves, and sorts only the positions that were still tied.
    """
    head = _eights(data)
    order = np.argsort(head, kind="stable")
    new = np.append(True, head[order][1:] != head[order][:-1])
    ranks = np.empty(len(data), np.int64)
    ranks[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = 8
    while known < LENGTH:
        step = min(known, LENGTH - known)
        sizes = np.bincount(ranks, minlength=len(ranks))
        tied = np.flatnonzero(sizes[ranks] > 1)
        after = np.where(tied + step < len(data), ranks[np.minimum(tied + step, len(data) - 1)], -1)
        order = np.lexsort((after, ranks[tied]))
        own, after, tied = ranks[tied][order], after[order], tied[order]
        group = np.append(True, own[1:] != own[:-1])[:len(own)]
        new = group.copy()
        new[1:] |= after[1:] != after[:-1]
        at = np.arange(len(own))
        begins = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        ranks[tied] = own + begins
        known += step
    return ranks


class _Earlier:
    """The sorted strings of the anchor at the end of the last shard, and their first documents."""

    def __init__(self) -> None:
        self.key, self.strings, self.docs = None, np.zeros(0, f"S{LENGTH + 1}"), np.zeros(0, np.int64)

    def lookup(self, strings: np.ndarray) -> np.ndarray:
        if not len(self.strings):
            return np.full(len(strings), _LAST)
        at = np.minimum(np.searchsorted(self.strings, strings), len(self.strings) - 1)
        return np.where(self.strings[at] == strings, self.docs[at], _LAST)

    def keep(self, key: int, strings: np.ndarray, docs: np.ndarray) -> None:
        if key == self.key:
            strings, docs = np.concatenate([self.strings, strings]), np.concatenate([self.docs, docs])
        self.key = key
        self.strings, place = np.unique(strings, return_inverse=True)
        self.docs = np.full(len(self.strings), _LAST)
        np.minimum.at(self.docs, place, docs)


def _strings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The strings at some positions; a last byte keeps numpy from dropping zeros at the end."""
    rows = np.ones((len(at), LENGTH + 1), np.uint8)
    rows[:, :LENGTH] = data[at[:, None] + np.arange(LENGTH)]
    return rows.view(f"S{LENGTH + 1}").ravel()


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, body, first, stop): byte ranges that repeat a smaller document; rows sorted by key and doc."""
    earlier = _Earlier()
    for batch in batches:
        key, doc, body, start, size = (
            batch[c].to_numpy(zero_copy_only=False) for c in ("key", "doc", "body", "start", "size"))
        pieces = batch["snippet"].to_pylist()
        settled = np.array([not p for p in pieces], bool)
        out = [(doc[settled], body[settled], start[settled], (start + size)[settled] + LENGTH - 1)]
        open_ = np.flatnonzero(~settled)
        if len(open_):
            key, doc, body, start, size = (x[open_] for x in (key, doc, body, start, size))
            places: dict[bytes, int] = {}
            which = np.array([places.setdefault(pieces[i], len(places)) for i in open_])
            lengths = np.array([len(p) for p in places])
            begins = np.cumsum(lengths) - lengths
            owner, keys = np.full(len(places), _LAST), np.zeros(len(places), np.int64)
            np.minimum.at(owner, which, doc)
            keys[which] = key
            data = np.frombuffer(b"".join(places), np.uint8)
            ranks = string_ranks(data)
            counts = lengths - LENGTH + 1
            at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            first_doc = np.full(len(data), _LAST)
            np.minimum.at(first_doc, ranks[at], np.repeat(owner, counts))
            first_doc = first_doc[ranks]
            at_key = np.repeat(keys, counts)
            if earlier.key == key[0]:
                mine = at[at_key == key[0]]
                first_doc[mine] = np.minimum(first_doc[mine], earlier.lookup(_strings(data, mine)))
            mine = at[at_key == key[-1]]
            earlier.keep(int(key[-1]), _strings(data, mine), first_doc[mine])
            row = np.repeat(np.arange(len(key)), size)
            step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            hit = np.append(first_doc[begins[which][row] + step] < doc[row], False)
            row, step = np.append(row, -1), np.append(step, 0)
            joined = np.append(False, hit[1:] & hit[:-1] & (row[1:] == row[:-1]))
            opens = np.flatnonzero(hit & ~joined)
            closes = np.flatnonzero(hit & ~np.append(joined[1:], False))
            out.append((doc[row[opens]], body[row[opens]], start[row[opens]] + step[opens], start[row[closes]] + step[closes] + LENGTH))
        yield pa.record_batch([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)],
                              ["doc", "body", "first", "stop"])


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without its repeated byte ranges ``cuts``."""
    for batch in in_chunks(batches, "text"):
        data, offsets = text_bytes(batch["text"])
        rows = []
        for i, cuts in enumerate(batch["cuts"]):
            own = data[offsets[i]:offsets[i + 1]]
            cover = np.zeros(len(own) + 1, np.int64)
            if cuts.is_valid and len(cuts.values):
                np.add.at(cover, cuts.values.field("first").to_numpy(), 1)
                np.add.at(cover, cuts.values.field("stop").to_numpy(), -1)
            removed = np.cumsum(cover)[:-1] > 0
            spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            rows.append((len(own), int(removed.sum()), spans, own[~removed].tobytes()))
        sizes, gone, spans, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                               pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _with(texts: DataFrame, found: DataFrame, on: list[str], keep_others: bool | None) -> DataFrame:
    """``texts`` joined with ``found``; the others stay, with NULL, if ``keep_others``. None keeps
    only the others. While few documents are found, only their texts are moved."""
    ids = found.select(*on)
    if ids.count() > BROADCAST_ROWS:
        return texts.join(found, on, {True: "left", False: "inner", None: "left_anti"}[keep_others])
    few = F.broadcast(ids)
    others = texts.join(few, on, "left_anti")
    if keep_others is None:
        return others
    joined = texts.join(few, on, "left_semi").join(found, on)
    return joined.unionByName(others, allowMissingColumns=True) if keep_others else joined


def _copies(texts: DataFrame) -> DataFrame:
    """(doc, body, cuts): documents whose whole text is that of a smaller one; cuts covers it all."""
    rows = written(texts.select("doc", "body", F.xxhash64(F.lit(1), "text").alias("body2"),
                                F.octet_length("text").cast("long").alias("size")).where(F.col("size") >= LENGTH), "texts")
    same = ["body", "body2", "size"]
    firsts = rows.groupBy(same).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    every = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("stop")))
    return written(rows.join(firsts, same).where(F.col("doc") > F.col("first"))
                   .select("doc", "body", every.alias("cuts")).dropDuplicates(["doc", "body"]), "copies")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left.

    ``docs`` needs doc_id (integer) and text, seen as UTF-8 bytes; a NULL text is empty. A string
    counts as repeated if it occurs in the input text of a document with a smaller doc_id,
    whatever was removed there. Rows that repeat a doc_id do not repeat each other, and a NULL
    doc_id counts as the largest. n_spans counts maximal removed runs.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST - 1)).alias("doc"),
                        F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("body"))
    copies = _copies(texts)
    fresh = _with(texts, copies.select("doc", "body"), ["doc", "body"], None)
    anchors = fresh.select("doc", "text").mapInArrow(_anchors, "key long, anchor long, doc long")
    shared = (anchors.repartition("key").sortWithinPartitions("key", "doc")
              .mapInArrow(_shared_anchors, "doc long, anchor long"))
    shared = written(shared.groupBy("doc").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")
    cut = (_with(fresh.select("doc", "body", "text"), shared, ["doc"], False)
           .mapInArrow(_cut_snippets, "key long, doc long, body long, start long, size long, snippet binary"))
    repeats = (cut.repartition("key").sortWithinPartitions("key", "doc")
               .mapInArrow(_repeats, "doc long, body long, first long, stop long"))
    repeats = written(repeats.groupBy("doc", "body").agg(F.collect_list(F.struct("first", "stop")).alias("cuts")).unionByName(copies), "repeats")
    return (_with(texts, repeats, ["doc", "body"], True).select("doc_id", "text", "cuts")
            .mapInArrow(_strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``without_repeats`` with the checksum of the remaining bytes in their place."""
    return without_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
