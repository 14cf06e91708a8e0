"""Stretches of a text that repeat themselves: the same few words, line or paragraph over and over.

Such stretches come from broken crawls and from models that got stuck. Words are read in order. Once
a block of 2^k words is complete, a catcher waits for it to come again 2^(k-1) + 1 to 2^k words later.
Blocks begin so often that each new word is watched by one catcher per k, so a word costs one
comparison of suffixes for every power of two. A block that comes again gives away a square, the same
words twice in a row; squares that touch are one run, which is followed to where it starts and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from orderflow.llm.text_kernels import in_chunks, mix, word_hashes

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _equal_before(words: np.ndarray, at: int, period: int) -> int:
    """How many words before ``at`` equal the word one period later, without a gap."""
    step, count = 64, 0
    while count < at:
        low = max(0, at - count - step)
        differ = np.flatnonzero(words[low:at - count] != words[low + period:at - count + period])
        if len(differ):
            return at - low - int(differ[-1]) - 1
        count, step = at - low, 2 * step
    return count


def _equal_after(words: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal the word one period earlier, without a gap."""
    step, count = 64, 0
    while at + count < len(words):
        high = min(len(words), at + count + step)
        differ = np.flatnonzero(words[at + count:high] != words[at + count - period:high - period])
        if len(differ):
            return count + int(differ[0])
        count, step = high - at, 2 * step
    return count


def find_runs(words: np.ndarray, least_periods: int = 4, least_words: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in ``words``, by start and then period.

    A run is a stretch that no neighbouring word extends, with its smallest period, of at least
    ``least_periods`` (3 or more) periods and ``least_words`` words.
    """
    if least_periods < 3:
        raise ValueError("a run must hold at least three periods")
    runs: dict[tuple[int, int], int] = {}
    suffix = words  # suffix[i] stands for the last ``size`` words up to word i
    in_run = np.zeros(len(words), np.int64)  # the number of a run through word i
    size = 1
    while least_periods * (size // 2 + 1) <= len(words):
        half = size // 2
        # The catcher that watches word i holds the block whose last word is caught[i].
        at = np.arange(size + half, len(words))
        caught = (at - half - 1) // max(half, 1) * max(half, 1)
        hits = np.flatnonzero((suffix[at] == suffix[caught]) & (caught >= size - 1))
        at, caught = at[hits], caught[hits]
        # A block and its copy within one run of a smaller period tell of that run again.
        new = (in_run[at] == 0) | (in_run[at] != in_run[caught - size + 1])
        at, period = at[new], at[new] - caught[new]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        cuts = np.flatnonzero(np.diff(period)) + 1
        for places, q in zip(np.split(at, cuts), period[np.append(0, cuts)].tolist() if len(at) else []):
            i = 0
            while i < len(places):
                end = int(places[i]) + 1
                end += _equal_after(words, end, q)
                start = int(places[i]) - q
                start -= _equal_before(words, start, q)
                i = int(np.searchsorted(places, end))
                # A stretch found before has a smaller period, of which q is a multiple.
                if end - start >= max(least_periods * q, least_words) and (start, end) not in runs:
                    runs[start, end] = q
                    in_run[start:end] = len(runs)
        longer = suffix.copy()
        longer[size:] = mix(suffix[size:] + suffix[:-size] * _ODD)
        suffix, size = longer, 2 * size
    return sorted(((start, end - start, q) for (start, end), q in runs.items()), key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, least_periods: int = 4, least_words: int = 6) -> DataFrame:
    """One row per document: doc_id, its ``runs`` and the text ``collapsed`` to their first periods.

    ``docs`` needs doc_id and text. Words are what ASCII white space separates, numbered from 0, and
    compared exactly. ``runs`` lists start, length and period in words, by start and then period (see
    ``find_runs``). ``collapsed`` has the words joined by one space, without those that lie in any run
    after its first period. A NULL or blank text has no runs and an empty ``collapsed``; rows that
    repeat are treated alike.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            hashes, bounds = word_hashes(batch["text"], fold=False)
            # A word of its own between texts keeps runs apart.
            gaps = mix(np.arange(1, len(batch) + 1, dtype=np.uint64) * _ODD)
            starts = bounds[:-1] + np.arange(len(batch))
            found = [[] for _ in range(len(batch))]
            repeats = np.zeros(len(hashes) + len(batch) + 1, np.int64)
            for start, length, q in find_runs(np.insert(hashes, bounds[1:], gaps), least_periods, least_words):
                text = int(np.searchsorted(starts, start, "right")) - 1
                found[text].append((start - int(starts[text]), length, q))
                repeats[[start + q, start + length]] += 1, -1
            dropped = np.cumsum(repeats) > 0
            texts = []
            for i, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
                words = (text or b"").split()
                if found[i]:
                    words = [w for w, d in zip(words, dropped[starts[i]:starts[i] + len(words)].tolist()) if not d]
                texts.append(b" ".join(words))
            runs = [[dict(zip(RUN.names, run)) for run in own] for own in found]
            yield pa.record_batch([batch["doc_id"], pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                                  ["doc_id", "runs", "collapsed"])

    schema = StructType([docs.schema["doc_id"], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)
