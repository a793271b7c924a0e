"""Removal of byte strings that an earlier document already has, by sorted suffixes.

Every string of the shortest length holds an anchor: the position whose short
gram hashes lowest there, which equal strings choose alike.  Anchors whose gram
occurs in another document meet with their surroundings in one task per key
range.  There their suffixes, and the reversed text before them, are sorted by a
merge sort that compares two suffixes in logarithmic time: prefix polynomial
hashes and binary search give the common extension.  Neighbours' common lengths
then tell which strings repeat, and the smallest document of each is its source.
"""

from __future__ import annotations

from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm import blocks as b

OUT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
GRAM = 20


def _sliding(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` neighbours, in log(width) steps."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = op(values[:-step], values[step:])
        done += step
    return values


def anchor_positions(block: b.Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``length``-byte strings within documents: position, gram hash, document."""
    n, span = len(block.text), length - GRAM + 1
    doc = np.repeat(np.arange(len(block.ends)), block.ends - block.starts)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), doc
    prefix = b.prefix_hash(b.LETTERS[block.text])
    grams = b.span_hash(prefix, slice(0, n - GRAM + 1), slice(GRAM, n + 1))
    least = _sliding(np.minimum, grams, span)
    least[doc[: n - length + 1] != doc[length - 1:]] = 0
    none = np.zeros(span - 1, np.uint64)
    at = np.flatnonzero((_sliding(np.maximum, np.concatenate([none, least, none]), span) == grams) & (grams > 0))
    return at, grams[at], doc


def common_prefix(hashes: np.ndarray, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Length of the common prefix of rows i and j, up to ``limit``: binary search over prefix hashes."""
    low, high = np.zeros(len(i), np.int64), limit.astype(np.int64)
    while (low < high).any():
        mid = (low + high + 1) // 2
        same = hashes[i, mid] == hashes[j, mid]
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


def sort_suffixes(text: np.ndarray, size: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``text`` (the first ``size`` bytes of each) within their groups, and
    the common length of each with the row before it, 0 at a group's start.

    Groups are runs of equal numbers.  Python's sort is a merge sort; each comparison finds the
    common extension by binary search over prefix hashes and then checks its last bytes, so a
    hash collision can't pass unseen into the order of unequal neighbours.
    """
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.zeros((len(text), text.shape[1] + 1), np.uint64)
    np.cumsum(b.LETTERS[text] * b.powers(b.BASE, 1 << 22)[: text.shape[1]], axis=1, out=hashes[:, 1:])
    order = np.arange(len(text))
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    for a, z in zip(heads, [*heads[1:], len(text)], strict=True):
        known = [x.tolist() for x in hashes[a:z]] if z - a > 1 else []
        raw, sizes = [x.tobytes() for x in text[a:z]] if known else [], size[a:z].tolist()

        def compare(i: int, j: int, known=known, raw=raw, sizes=sizes) -> int:
            x, y, low, high = known[i], known[j], 0, min(sizes[i], sizes[j])
            limit = high
            while low < high:
                mid = (low + high + 1) // 2
                if x[mid] == y[mid]:
                    low = mid
                else:
                    high = mid - 1
            return raw[i][low] - raw[j][low] if low < limit else sizes[i] - sizes[j]

        if known:
            order[a:z] = a + np.array(sorted(range(z - a), key=cmp_to_key(compare)))
    common = np.zeros(len(text), np.int64)
    if len(text) > 1:
        i, j = order[:-1], order[1:]
        common[1:] = common_prefix(hashes, i, j, np.minimum(size[i], size[j]))
        for _ in range(2):  # verification: the claimed extension must hold byte by byte
            wrong = ((text[i] != text[j]) & (np.arange(text.shape[1]) < common[1:, None])).argmax(axis=1)
            bad = text[i, wrong] != text[j, wrong]
            common[1:] = np.where(bad & (wrong < common[1:]), wrong, common[1:])
        common[1:][group[i] != group[j]] = 0
    return order, common


def _repeats(length: int):
    """The task of one key range: for each anchor, which strings around it an earlier document has."""
    before = length - GRAM

    def marks(flat: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """For rows that share no gram with any others: a bit per string start that repeats."""
        text, left, right = flat[:, : before + length], flat[:, before + length], flat[:, before + length + 1]
        ids = np.ascontiguousarray(flat[:, -12:-4]).view(np.int64).ravel()
        # Equal surroundings are one case; copies of a passage cost no more than their count.
        whole = np.ascontiguousarray(flat[:, : before + length + 2])
        mixed = np.zeros(len(whole), np.uint64)
        for column in range(whole.shape[1]):
            mixed = (mixed + b.LETTERS[whole[:, column]]) * np.uint64(b.BASE)
            mixed ^= mixed >> np.uint64(29)
        order = np.lexsort((ids, mixed, gram))
        sorted_rows = whole[order]
        new = np.concatenate([[True], (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)])
        case = np.empty(len(order), np.int64)
        case[order] = np.cumsum(new) - 1
        pick = order[new]  # with the smallest id of its case
        group = gram[pick]
        same = group[1:] == group[:-1]
        several = np.zeros(len(pick), bool)
        several[1:] |= same
        several[:-1] |= same
        some = np.flatnonzero(several)
        p, g = pick[some], group[some]
        fresh = np.concatenate([[True], g[1:] != g[:-1]])[: len(g)]
        ahead, ahead_common = sort_suffixes(text[p, before:], right[p], g)
        back, back_common = sort_suffixes(np.ascontiguousarray(text[p, :before][:, ::-1]), left[p], g)
        mask = np.zeros(len(text), np.int64)
        for a in range(before + 1):  # the string that starts a bytes before the anchor
            source = ids[pick]
            fits = np.flatnonzero((left[p] >= a) & (right[p] >= length - a))
            if len(fits):
                kind = np.empty((2, len(p)), np.int64)
                kind[0, ahead] = np.cumsum(fresh | (ahead_common < length - a))
                kind[1, back] = np.cumsum(fresh | (back_common < a))
                both = (kind[0] * (len(p) + 1) + kind[1])[fits]
                by = np.argsort(both)
                head = np.flatnonzero(np.concatenate([[True], both[by][1:] != both[by][:-1]]))
                least = np.minimum.reduceat(ids[p[fits[by]]], head)
                source[some[fits[by]]] = np.repeat(least, np.diff(np.append(head, len(by))))
            hit = (left >= a) & (right >= length - a) & (source[case] < ids)
            mask |= hit.astype(np.int64) << a
        return mask

    def run(table: pa.Table) -> pa.Table:
        rows = [b.unsqueeze(x.as_py(), before + length + 14) for x in table["vals"]]
        sizes = np.cumsum([0, *map(len, rows)])
        flat = np.concatenate(rows)
        gram = np.zeros(len(flat), np.uint64)
        for column in range(before, before + GRAM):
            gram = (gram + b.LETTERS[flat[:, column]]) * np.uint64(b.BASE)
            gram ^= gram >> np.uint64(29)
        mask, part = np.zeros(len(flat), np.int64), gram >> np.uint64(61)
        for number in range(8):  # a few grams at a time, to bound memory
            some = np.flatnonzero(part == number)
            if len(some):
                mask[some] = marks(flat[some], gram[some])
        at = np.ascontiguousarray(flat[:, -4:]).view(np.uint32).ravel()
        out = [[], [], [], []]
        for i, (a, z) in enumerate(zip(sizes, sizes[1:], strict=False)):
            if (told := mask[a:z] != 0).any():
                for column, x in zip(out, (table["range"][i].as_py(), table["block"][i].as_py(),
                                           at[a:z][told].tobytes(), mask[a:z][told].tobytes()), strict=True):
                    column.append(x)
        return pa.Table.from_batches([b.record(b.KEY_SCHEMA, out)])

    return run


def remove_repeated_strings(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Per document: ``kept``, its UTF-8 bytes without any string of ``length`` bytes that also
    starts in a document with a smaller ``doc_id``; ``n_bytes``, ``n_removed`` and ``n_spans``.

    Strings never cross documents and are judged on the input.  ``whole_characters`` also drops
    what is left of a character that was cut.  Null and empty texts give empty bytes; rows with
    equal or null ids don't remove each other.  ``length`` may be 21 to 80.
    """
    if not GRAM < length <= 80:
        raise ValueError(f"length must be {GRAM + 1} to 80")
    before = length - GRAM
    blocks = b.to_blocks(docs)
    ranges = 4 * b.range_count(blocks)  # surroundings take more room than keys

    def anchors(block: b.Block, _: dict) -> list:
        return b.ask_shared(block, anchor_positions(block, length)[1], None, ranges)

    def surroundings(block: b.Block, row: dict) -> list:
        at, grams, doc = anchor_positions(block, length)
        shared = b.shared_here(grams, doc[at], row["answers"], ranges)
        at, grams = at[shared], grams[shared]
        order = np.argsort(grams, kind="stable")
        at, grams = at[order], grams[order]
        padded = np.concatenate([np.zeros(before, np.uint8), block.text, np.zeros(length, np.uint8)])
        text = np.lib.stride_tricks.sliding_window_view(padded, before + length)[at]
        left = np.minimum(at - block.starts[doc[at]], before)
        right = np.minimum(block.ends[doc[at]] - at, length)
        place = np.arange(before + length) - before
        text = np.where((place >= -left[:, None]) & (place < right[:, None]), text, 0).astype(np.uint8)
        vals = np.concatenate([text, np.stack([left, right], axis=1).astype(np.uint8),
                               np.ascontiguousarray(block.ids[doc[at]]).view(np.uint8).reshape(-1, 8),
                               at.astype(np.uint32).view(np.uint8).reshape(-1, 4)], axis=1)
        parts = list(b.by_range(b.place(grams, ranges)))
        return [[r for r, _ in parts], [block.block] * len(parts), [b""] * len(parts),
                [b.squeeze(vals[s]) for _, s in parts]]

    def finish(block: b.Block, row: dict) -> list:
        n = len(block.text)
        starts = np.zeros(n + length, bool)
        for told in row["answers"] or []:
            at = np.frombuffer(told["keys"], np.uint32).astype(np.int64)
            mask = np.frombuffer(told["vals"], np.int64)
            for a in range(before + 1):
                starts[at[(mask >> a) & 1 == 1] - a] = True
        count = np.concatenate([np.zeros(length, np.int64), np.cumsum(starts)[:n]])
        gone = count[length:] > count[:n]
        kept, removed, spans, data = [], [], [], block.text
        for a, z in zip(block.starts, block.ends, strict=True):
            cut = gone[a:z]
            removed.append(int(cut.sum()))
            spans.append(int(np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1)) if removed[-1] else 0)
            left = (data[a:z][~cut] if removed[-1] else data[a:z]).tobytes()
            kept.append(left.decode("utf-8", "ignore").encode() if whole_characters and removed[-1] else left)
        return [block.ids, kept, block.ends - block.starts, removed, spans]

    shared = (blocks.mapInArrow(b.over_blocks(anchors, b.KEY_SCHEMA), b.KEY_SCHEMA)
              .groupBy("range").applyInArrow(b.answer_shared, b.KEY_SCHEMA))
    repeats = (b.with_answers(blocks, shared).mapInArrow(b.over_blocks(surroundings, b.KEY_SCHEMA), b.KEY_SCHEMA)
               .groupBy("range").applyInArrow(_repeats(length), b.KEY_SCHEMA))
    return (b.with_answers(blocks, repeats).mapInArrow(b.over_blocks(finish, OUT), OUT)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(int(b.NO_ID)))))
