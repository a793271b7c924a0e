"""Periodic runs: stretches of words that repeat with a fixed period, as scraped menus and loops do.

Every run ends with a square -- two equal neighbouring spans -- that the next word does not
continue.  In an enhanced suffix array such a square shows inside an LCP interval: the suffix
at ``i`` and the one ``depth`` words away share the interval but not its next word.  Testing the
suffixes of all but an interval's largest child finds every square in O(n log n) steps, whatever
the number of repeats.  Rotating a square to the left gives its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLOTS_AT_ONCE = 1 << 20
RUNS_SCHEMA = ("doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
               "collapsed string")
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes of ``codes`` in order, and their ranks by the first 1, 2, 4, ... codes.

    Two positions have one rank at level ``k`` exactly if their next ``2**k`` codes are equal.
    The last code must occur only once, so that no comparison runs past the end.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    slots, keys, rank, levels = np.arange(n), codes[order], np.empty(n, np.int64), []
    while True:
        fresh = np.ones(len(slots) + 1, bool)
        fresh[1:-1] = keys[1:] != keys[:-1]
        heads = slots[np.maximum.accumulate(np.where(fresh[:-1], np.arange(len(slots)), 0))]
        rank[order[slots]] = heads
        levels.append(rank)
        slots = slots[~(fresh[:-1] & fresh[1:])]
        if not len(slots):
            return order, levels
        here = order[slots]
        keys = rank[here] * n + rank[here + (1 << len(levels) - 1)]
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys, rank = here[by_key], keys[by_key], rank.copy()


def common_length(levels: list[np.ndarray], a: np.ndarray, z: np.ndarray, back: bool = False) -> np.ndarray:
    """How many codes from ``a`` and ``z`` on (or, going back, before them) are equal; ``a`` isn't ``z``."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        step = 1 << k
        x, y = (a - length - step, z - length - step) if back else (a + length, z + length)
        fits = np.minimum(x, y) >= 0
        length[fits] += step * (levels[k][x[fits]] == levels[k][y[fits]])
    return length


def lcp_intervals(shared: np.ndarray) -> np.ndarray:
    """Rows of depth, first and end slot, and first and end slot of the largest child.

    ``shared[p]`` is the length that the suffixes in slots ``p - 1`` and ``p`` have in common.
    """
    some = np.flatnonzero(shared)
    visit = np.union1d(some, some + 1)
    closed: list[tuple[int, int, int, int, int]] = []
    depths, lefts, big_from, big_to = [0], [0], [0], [0]
    for p, depth in zip(visit.tolist(), np.append(shared, 0)[visit].tolist(), strict=True):
        left = p - 1
        while depths[-1] > depth:
            if p - left > big_to[-1] - big_from[-1]:
                big_from[-1], big_to[-1] = left, p
            left = lefts.pop()
            closed.append((depths.pop(), left, p, big_from.pop(), big_to.pop()))
        if depths[-1] < depth:
            depths.append(depth)
            lefts.append(left)
            big_from.append(left)
            big_to.append(p)
        elif p - left > big_to[-1] - big_from[-1]:
            big_from[-1], big_to[-1] = left, p
    return np.array(closed, np.int64).reshape(-1, 5)


def _spread(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the half-open spans, and the span of each."""
    size = end - first
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size - first, size), owner


def branching_squares(codes: np.ndarray, order: np.ndarray, place: np.ndarray,
                      intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next code differs from the one a period before it."""
    depth, left, right, big_from, big_to = intervals.T
    slots, owner = _spread(np.concatenate([left, big_to]), np.concatenate([big_from, right]))
    owner %= len(depth)
    i, d = order[slots], depth[owner]
    starts, periods = [], []
    for first, second in ((i, i + d), (i - d, i)):
        other = second if first is i else first
        inside = (other >= 0) & (other < len(codes))
        inside[inside] = (place[other[inside]] >= left[owner[inside]]) & (place[other[inside]] < right[owner[inside]])
        first, second, period = first[inside], second[inside], d[inside]
        ends = codes[second] != codes[second + period]
        starts.append(first[ends])
        periods.append(period[ends])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(codes: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> np.ndarray:
    """Rows of start, end and smallest period of every maximal run, by start, then period.

    A run is at least ``min_length`` codes and ``min_exponent`` (2 or more) periods long.  The last
    code must occur only once.
    """
    order, levels = suffix_array(codes)
    place = levels[-1]
    shared = np.zeros(len(codes), np.int64)
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    shared[near] = common_length(levels, order[near - 1], order[near])
    intervals = lcp_intervals(shared)
    width = (intervals[:, 2] - intervals[:, 1]) - (intervals[:, 4] - intervals[:, 3])
    parts = np.cumsum(width) // SLOTS_AT_ONCE
    found = [np.zeros((0, 3), np.int64)]
    for part in np.split(intervals, np.flatnonzero(np.diff(parts)) + 1) if len(intervals) else ():
        start, period = branching_squares(codes, order, place, part)
        end = start + 2 * period
        start = start - common_length(levels, start, start + period, back=True)
        found.append(np.unique(np.column_stack([start, end, period]), axis=0))
    runs = np.concatenate(found)
    # Squares of two, three ... periods end a run too: of one stretch, the smallest period counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(min_length, min_exponent * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _slices(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """The rows' ids and words, about :data:`SLICE_BYTES` of text at a time."""
    words, first, size = [], 0, 0
    for i, text in enumerate(texts):
        data = text.as_py() or b""
        words.append(data.split())
        size += len(data)
        if size >= SLICE_BYTES or i + 1 == len(texts):
            yield ids[first:i + 1], words
            words, first, size = [], i + 1, 0


def _collapse(docs: list[list[bytes]], min_length: int, min_exponent: int) -> list[pa.Array]:
    """Word counts, runs and collapsed texts of some documents.

    Their words form one sequence in which every document has its own codes and ends with a
    code of its own, so no run or comparison crosses from one to the next.
    """
    sizes = np.array([len(words) for words in docs])
    ends = np.cumsum(sizes + 1) - 1
    firsts = ends - sizes
    flat = [word for words in docs for word in (*words, b"")]
    codes = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    codes += np.repeat(np.arange(len(docs)), sizes + 1) * (len(flat) + 1)
    runs = find_runs(codes, min_length, min_exponent)
    owner = np.searchsorted(ends, runs[:, 0])
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    keep = np.cumsum(change) == 0
    texts = [b" ".join(words) for words in docs]
    for doc in np.unique(owner).tolist():
        texts[doc] = b" ".join(compress(docs[doc], keep[firsts[doc]:ends[doc]].tolist()))
    rows = pa.StructArray.from_arrays(
        [runs[:, 0] - firsts[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], fields=list(RUN_TYPE))
    offsets = np.searchsorted(owner, np.arange(len(docs) + 1)).astype(np.int32)
    return [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, rows),
            pa.array(texts, pa.binary()).cast(pa.string())]


def collapse_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Find the periodic runs of each document's words and keep only their first period.

    Words are what lies between ASCII white space.  A run is a stretch of words with smallest period
    ``period`` that no neighbouring word extends, at least ``min_length`` words and ``min_exponent``
    periods long; runs may overlap.  Returns a row per row: ``doc_id``, ``n_words``, ``runs`` (start
    word from 0, length and period, by start, then period) and ``collapsed``, the words outside runs
    or in their first period, joined by one blank.

    Null and blank texts have no words, no runs and an empty ``collapsed``.  Ids may be null or
    repeat; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words in _slices(batch["doc_id"], batch["text"]):
                yield pa.record_batch([ids, *_collapse(words, min_length, min_exponent)],
                                      names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
                       ).mapInArrow(run, RUNS_SCHEMA)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most periods, and checksums.

    Equal numbers of periods: the earliest run, then the smallest period.  ``exponent_milli`` is a
    thousand times length by period, rounded down; without runs the four columns are null.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words").select(
        "doc_id", "n_runs", (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("top.length * 1000 div -top.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256", "n_words")
