"""Packing of tokenised documents into training sequences of a fixed length.

Documents start in their best-fitting sequences, longest first.  Then a local
search empties sequences: it moves documents out of the least filled one, or
exchanges one for one or two for one, whenever that raises the sum of squared
fills; fuller sequences get fuller until the emptiest has nothing left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.blocks import record, stored

PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
GROUP_ROWS = 20_000
END_ID = 1


class Memo(dict):
    """What ``make`` gives for each word; starts afresh when words and values take ``most`` bytes."""

    def __init__(self, make: Callable[[bytes], bytes], most: int = 1 << 27):
        super().__init__()
        self.make, self.most, self.held = make, most, 0

    def __missing__(self, word: bytes) -> bytes:
        value = self.make(word)
        self.keep(word, value)
        return value

    def keep(self, word: bytes, value: bytes) -> None:
        size = getsizeof(word) + getsizeof(value) + 100  # with its place in the dictionary
        if self.held + size > self.most:
            self.clear()
            self.held = 0
        if size <= self.most:
            self[word] = value
            self.held += size


class WordIds(Memo):
    """Ids of single words, as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer):
        super().__init__(lambda word: self.encoded([word])[0])
        self.tokenizer = tokenizer

    def encoded(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in words], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def text(self, data: bytes) -> bytes:
        """Ids of a whole text; the words that are new are encoded together."""
        words = data.split()
        new = [x for x in dict.fromkeys(words) if x not in self]
        if new:
            for word, value in zip(new, self.encoded(new), strict=True):
                self.keep(word, value)
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The tokenizer in ``path``, word by word.

    It splits at white space before it looks for merges, so a text's ids are those of its words in turn.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    return WordIds(Tokenizer.from_file(path))


def tokenised_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None) -> DataFrame:
    """The pieces of each document: its ids and an end id, cut only where longer than ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                data = ids.text(text.as_py() or b"") + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    out.append((row, doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    row += 1
            yield record(PIECES, list(zip(*out, strict=True)) or [[]] * 6)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(run, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where the least room is left over."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room.setdefault(room - size, []).append(at)
        rooms |= 1 << (room - size)
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by moves and exchanges that raise the sum of squared fills.

    The least filled bins give first, each to the best partner among all others.  The search ends
    when no bin finds one, or when the bins are as few as their contents allow.
    """
    sizes = np.array(lengths, np.int64)
    home = np.zeros(len(sizes), np.int64)
    for number, items in enumerate(bins):
        home[items] = number
    fill = np.bincount(home, sizes, len(bins)).astype(np.int64)
    needed, better = -(-int(fill.sum()) // capacity), True
    while better:
        better = False
        for source in np.argsort(fill, kind="stable"):
            while 0 < fill[source] < capacity and np.count_nonzero(fill) > needed and (
                    found := _exchange(int(source), home, sizes, fill, capacity)):
                target, out, back = found
                home[out], home[back] = target, source
                gain = int(sizes[out].sum() - sizes[back].sum())
                fill[source] -= gain
                fill[target] += gain
                better = True
    order = np.argsort(home, kind="stable")
    return [x.tolist() for x in np.split(order, np.cumsum(np.bincount(home, minlength=len(bins)))[:-1]) if len(x)]


def _exchange(source: int, home: np.ndarray, sizes: np.ndarray, fill: np.ndarray,
              capacity: int) -> tuple[int, list[int], list[int]] | None:
    """The partner, what it takes from ``source`` and what it gives back to raise squared fills most.

    One or two items leave; for each item that may come back, or none, the longest that fit are best.
    A bin has few distinct lengths, as these add up to its capacity at most.
    """
    own = np.flatnonzero(home == source)
    length, first, count = np.unique(sizes[own], return_index=True, return_counts=True)
    one, two = np.triu_indices(len(length))
    real = (one != two) | (count[one] > 1)
    one, two = one[real], two[real]
    sums = np.concatenate([length, length[one] + length[two]])
    order = np.argsort(sums, kind="stable")
    sums = sums[order]
    partners = np.flatnonzero((fill > 0) & (fill < capacity) & (np.arange(len(fill)) != source))
    is_partner = np.zeros(len(fill), bool)
    is_partner[partners] = True
    items = np.flatnonzero(is_partner[home])
    target = np.concatenate([partners, home[items]])
    back = np.concatenate([np.zeros(len(partners), np.int64), sizes[items]])
    at = np.searchsorted(sums, capacity - fill[target] + back, side="right") - 1
    gain = np.where(at >= 0, sums[at] - back, 0)
    raised = np.where(gain > 0, gain * (fill[target] - fill[source] + gain), 0)
    if not len(raised) or raised[best := int(raised.argmax())] <= 0:
        return None
    pick = int(order[at[best]])
    if pick < len(length):
        out = [own[first[pick]]]
    else:
        i, j = one[pick - len(length)], two[pick - len(length)]
        out = [own[first[i]], own[first[j]] if i != j else own[np.flatnonzero(sizes[own] == length[i])[1]]]
    return int(target[best]), out, [] if best < len(partners) else [items[best - len(partners)]]


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens, as few as it can.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and its gapless ``offset`` there.  ``tokenizer`` is a file that every task can
    read; by default the word-level one in the folder that ``TOKENIZER_DIR`` names.  A null or
    empty text is one end token; repeated and null ids are packed like any other row.  Pieces are
    packed in random groups of about :data:`GROUP_ROWS`, each of which leaves one sequence short.
    """
    pieces = stored(tokenised_pieces(docs, capacity, tokenizer), "pieces")
    groups = -(-pieces.count() // GROUP_ROWS) or 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        lengths = table["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = (table["part"][0].as_py() << 32) | number, at
                at += lengths[item]
        return table.drop_columns(["row", "part"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    return (pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("part").applyInArrow(pack, PACKED))
