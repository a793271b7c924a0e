"""Removal of word passages that an earlier document already has.

Fixed-block anchors: each document is cut into non-overlapping blocks of about
half the shortest repeat, so every repeat holds one whole block.  All rolling
windows of that length probe the index of blocks; around the hits, repeats are
extended to their full length by comparing whole windows, and of each repeat the
document with the smallest id keeps its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm import blocks as b

OUT = "doc_id long, text string, n_words long, n_removed long"


class _Words:
    """A block's words, hashed so that any run of words compares at once."""

    def __init__(self, block: b.Block):
        self.start, self.end, last = b.word_spans(block)
        self.first = np.concatenate([[0], last[:-1]]).astype(np.int64)
        self.doc = np.repeat(np.arange(len(last)), last - self.first)
        letters = b.prefix_hash(b.LETTERS[block.text])
        self.prefix = b.prefix_hash(b.span_hash(letters, self.start, self.end))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``length`` words of one document start, and their hashes."""
        n = len(self.doc)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.doc[: n - length + 1] == self.doc[length - 1:])
        return at, b.span_hash(self.prefix, at, at + length)


def _earliest(table: pa.Table) -> pa.Table:
    """Tell each block the smallest document of its windows, where that isn't its own only one."""
    keys = [b.unpack(x.as_py(), np.uint64) for x in table["keys"]]
    vals = [b.unsqueeze(x.as_py(), 16).view(np.int64) for x in table["vals"]]
    sizes = np.cumsum([0, *map(len, keys)])
    key, val = np.concatenate(keys), np.concatenate(vals)
    order = np.argsort(key)
    head = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
    least = np.empty(len(key), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(val[order, 0], head), np.diff(np.append(head, len(key))))
    needed = least < val[:, 1]
    out = [[], [], [], []]
    for i, (a, z) in enumerate(zip(sizes, sizes[1:], strict=False)):
        if (pick := needed[a:z]).any():
            for column, x in zip(out, (table["range"][i].as_py(), table["block"][i].as_py(),
                                       b.pack(key[a:z][pick]), b.squeeze(least[a:z][pick])), strict=True):
                column.append(x)
    return pa.Table.from_batches([b.record(b.KEY_SCHEMA, out)])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per document: its ``text`` without words of any ``window`` words that also start in a
    document with a smaller ``doc_id`` (kept words joined by one space), ``n_words``, ``n_removed``.

    Words are separated by ASCII white space and compared unchanged.  Windows are judged on the
    input, so what is removed never depends on order.  Texts that are null, empty or shorter than
    a window lose nothing; rows with equal or null ids don't remove each other.
    """
    size = (window + 1) // 2
    blocks = b.to_blocks(docs)
    ranges = b.range_count(blocks)

    def anchors(block: b.Block, _: dict) -> list:
        words = _Words(block)
        at, keys = words.runs(size)
        return b.ask_shared(block, keys, (at - words.first[words.doc[at]]) % size == 0, ranges)

    def extend(block: b.Block, row: dict) -> list:
        words = _Words(block)
        at, keys = words.runs(size)
        hit = np.zeros(len(words.doc) + 1, np.int64)
        hit[at + 1] = b.shared_here(keys, words.doc[at], row["answers"], ranges)
        hits = np.cumsum(hit)
        start, keys = words.runs(window)
        near = hits[start + window - size + 1] > hits[start]
        start, keys = start[near], keys[near]
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], block.ids[words.doc[start[order]]]
        head = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        tail = np.concatenate([head[1:], [True]])[: len(keys)]
        return b.ask_values(block, keys[head], np.stack([ids[head], ids[tail]], axis=1), ranges)

    def finish(block: b.Block, row: dict) -> list:
        words = _Words(block)
        told, least = b.told_values(row["answers"])
        start, keys = words.runs(window)
        at = b.found(told, keys)
        start, at = start[at >= 0], at[at >= 0]
        start = start[least[at] < block.ids[words.doc[start]]]
        edge = np.zeros(len(words.doc) + 1, np.int64)
        edge[start] += 1
        edge[start + window] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        last = np.append(words.first[1:], len(words.doc))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.append(words.first, len(words.doc))])
        texts, data = [], block.text.tobytes()
        for i, (a, z) in enumerate(zip(block.starts, block.ends, strict=True)):
            kept = data[a:z].split()
            if removed[i]:
                kept = [kept[j] for j in np.flatnonzero(~gone[words.first[i]:last[i]])]
            texts.append(b" ".join(kept).decode("utf-8", "replace"))
        return [block.ids, texts, last - words.first, removed]

    shared = (blocks.mapInArrow(b.over_blocks(anchors, b.KEY_SCHEMA), b.KEY_SCHEMA)
              .groupBy("range").applyInArrow(b.answer_shared, b.KEY_SCHEMA))
    earliest = (b.with_answers(blocks, shared).mapInArrow(b.over_blocks(extend, b.KEY_SCHEMA), b.KEY_SCHEMA)
                .groupBy("range").applyInArrow(_earliest, b.KEY_SCHEMA))
    return (b.with_answers(blocks, earliest).mapInArrow(b.over_blocks(finish, OUT), OUT)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(int(b.NO_ID)))))
