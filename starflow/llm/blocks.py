"""Text blocks and a compact key exchange between them.

Looking up every position of a corpus in every other document would shuffle one
row per position.  Instead documents are gathered into blocks of about a
megabyte, each block sends its distinct keys (64-bit hashes) packed by key
range, and one task per range answers every block that asked.  A key that a
million documents share is sent once per block, so common passages stay cheap.

Null text counts as empty.  A null ``doc_id`` sorts after every other id and
comes back as null.  Rows with equal ids are separate documents of equal rank.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.session import require_checkpoint_dir

BLOCK_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max
BLOCKS_PER_RANGE = 24
BLOCK_SCHEMA = "block long, ids binary, ends binary, text binary"
KEY_SCHEMA = "range int, block long, keys binary, vals binary"
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True


@dataclass
class Block:
    """Documents in ascending id order; ``ends[i]`` is where document i's bytes end."""

    block: int
    ids: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder on the storage that all executors share."""
    return f"{require_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back: lost executors never repeat the work."""
    path = scratch(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_blocks(docs: DataFrame) -> DataFrame:
    """Write whole documents (``doc_id``, ``text``) as blocks of about :data:`BLOCK_BYTES`."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, made, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

        def row() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()
            text = table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0)
            lengths = pa.compute.binary_length(text).to_numpy(zero_copy_only=False)
            return record(BLOCK_SCHEMA, [
                [first + made], [table["doc_id"].to_numpy().astype(np.int64).tobytes()],
                [np.cumsum(lengths, dtype=np.int64).tobytes()], [b"".join(text.to_pylist())]])

        for batch in batches:
            at, lengths = 0, pa.compute.binary_length(batch["text"]).to_numpy(zero_copy_only=False)
            for i, n in enumerate(lengths):
                size += int(n)
                if size >= BLOCK_BYTES:
                    held.append(batch.slice(at, i + 1 - at))
                    yield row()
                    at, made, held, size = i + 1, made + 1, [], 0
            if at < batch.num_rows:
                held.append(batch.slice(at))
        if held:
            yield row()

    return stored(docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    ).mapInArrow(gather, BLOCK_SCHEMA), "blocks")


def record(schema: str, columns: list) -> pa.RecordBatch:
    """A record batch for a DDL schema of plain types."""
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(),
             "double": pa.float64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    fields = [x.split() for x in schema.split(", ")]
    return pa.record_batch([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)],
                           names=[name for name, _ in fields])


def read_blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, dict]]:
    """Each row's block and its other columns."""
    for i in range(batch.num_rows):
        row = {name: batch[name][i] for name in batch.schema.names}
        view = {k: np.frombuffer(row.pop(k).as_buffer(), t)
                for k, t in (("ids", np.int64), ("ends", np.int64), ("text", np.uint8))}
        yield Block(row.pop("block").as_py(), **view), {k: v.as_py() for k, v in row.items()}


def range_count(blocks: DataFrame) -> int:
    """Key ranges in proportion to the corpus, so that one range always fits a task."""
    return max(1, blocks.select("block").count() // BLOCKS_PER_RANGE)


# Hashing ----------------------------------------------------------------------

BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """``h[i]`` hashes ``values[:i]`` as a polynomial modulo 2**64."""
    out = np.zeros(len(values) + 1, np.uint64)
    n = 1 << max(21, len(values).bit_length())
    np.cumsum(values * powers(BASE, n)[: len(values)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Well-mixed hashes of the spans ``start`` to ``end``; equal spans hash alike anywhere."""
    n = 1 << max(21, (len(prefix) - 1).bit_length())
    x = (prefix[end] - prefix[start]) * powers(pow(BASE, -1, 1 << 64), n + 1)[: len(prefix)][start]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_spans(block: Block, text: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every white-space-separated word, and how many words end each document."""
    ink = ~WHITE[block.text if text is None else text]
    edge = np.zeros(len(ink) + 1, bool)
    edge[block.starts[block.starts < len(ink)]] = True
    begin = ink.copy()
    begin[1:] &= ~ink[:-1] | edge[1:-1]
    close = ink.copy()
    close[:-1] &= ~ink[1:] | edge[1:-1]
    start = np.flatnonzero(begin)
    return start, np.flatnonzero(close) + 1, np.searchsorted(start, block.ends)


# Packed exchange ----------------------------------------------------------------


def pack(values: np.ndarray) -> bytes:
    """Ascending unsigned numbers as compressed byte planes of their gaps."""
    gaps = np.diff(values, prepend=values.dtype.type(0))
    planes = gaps.view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(packed[8:], n * width, "zstd", asbytes=True)
    gaps = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(kind).ravel()
    return np.cumsum(gaps, dtype=kind)


def squeeze(values: np.ndarray) -> bytes:
    """Any array as compressed byte planes."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(packed: bytes, width: int) -> np.ndarray:
    """The rows that :func:`squeeze` packed, each ``width`` bytes."""
    n = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], n * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T)


def place(keys: np.ndarray, ranges: int) -> np.ndarray:
    """A key's range in the high and 32 bits of its place there in the low half; keeps order."""
    x = (keys >> np.uint64(24)) * np.uint64(ranges)
    return (x >> np.uint64(40) << np.uint64(32)) | ((x >> np.uint64(8)) & np.uint64(0xFFFFFFFF))


def by_range(places: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The slices of ascending places that belong to one range."""
    if len(places):
        cuts = np.flatnonzero(np.diff(places >> np.uint64(32))) + 1
        for a, b in zip([0, *cuts], [*cuts, len(places)], strict=True):
            yield int(places[a] >> np.uint64(32)), slice(int(a), int(b))


def over_blocks(fn: Callable[[Block, dict], Iterator[list] | list], schema: str):
    """A ``mapInArrow`` function from one that gives the output columns of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row in read_blocks(batch):
                yield record(schema, fn(block, row))

    return run


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with the list of answers sent back to it (null if none)."""
    gathered = answers.groupBy("block").agg(
        F.collect_list(F.struct("range", "keys", "vals")).alias("answers"))
    return blocks.join(gathered, "block", "left")


def ask_shared(block: Block, keys: np.ndarray, marked: np.ndarray | None, ranges: int) -> list:
    """Send a block's distinct keys; ``marked`` keys belong to its index."""
    places = place(keys, ranges)
    if marked is None:
        places = np.unique(places)
        index = np.ones(len(places), bool)
    else:
        own = np.unique(places[marked])
        places = np.unique(places)
        index = np.zeros(len(places), bool)
        index[np.searchsorted(places, own)] = True
    parts = list(by_range(places))
    low = (places & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return [[r for r, _ in parts], [block.block] * len(parts), [pack(low[s]) for _, s in parts],
            [np.packbits(index[s]).tobytes() for _, s in parts]]


def answer_shared(table: pa.Table) -> pa.Table:
    """Tell each block which of its keys another block has too, if one of them indexes it."""
    rows, all_keys = table.num_rows, []
    for i in range(rows):
        keys = unpack(table["keys"][i].as_py(), np.uint32).astype(np.uint64)
        flags = np.unpackbits(np.frombuffer(table["vals"][i].as_py(), np.uint8), count=len(keys))
        all_keys.append((keys << np.uint64(32)) | np.uint64(2 * i) | flags.astype(np.uint64))
    flat = np.sort(np.concatenate(all_keys))
    key = flat >> np.uint64(32)
    same = key[1:] == key[:-1]
    head = np.flatnonzero(np.concatenate([[True], ~same]))
    count = np.diff(np.append(head, len(flat)))
    good = (count > 1) & (np.add.reduceat((flat & np.uint64(1)).astype(np.int64), head) > 0)
    flat = flat[np.repeat(good, count)]
    owner = ((flat & np.uint64(0xFFFFFFFF)) >> np.uint64(1)).astype(np.int64)
    flat = np.sort((owner.astype(np.uint64) << np.uint64(32)) | (flat >> np.uint64(32)))
    cuts = np.searchsorted(flat >> np.uint64(32), np.arange(rows + 1, dtype=np.uint64))
    low = (flat & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    told = [i for i in range(rows) if cuts[i] < cuts[i + 1]]
    return pa.Table.from_batches([record(KEY_SCHEMA, [
        [table["range"][i].as_py() for i in told], [table["block"][i].as_py() for i in told],
        [pack(low[cuts[i]:cuts[i + 1]]) for i in told], [b""] * len(told)])])


def shared_here(keys: np.ndarray, doc: np.ndarray, answers: list[dict] | None, ranges: int) -> np.ndarray:
    """Which keys of a block occur in another document, here or elsewhere."""
    places = place(keys, ranges)
    low = np.uint64(0xFFFFFFFF)
    order = np.sort((places * np.uint64(0x9E3779B97F4A7C15) & ~low) | doc.astype(np.uint64))
    other = (order[1:] >> np.uint64(32) == order[:-1] >> np.uint64(32)) & (order[1:] != order[:-1])
    local = np.unique(order[1:][other] >> np.uint64(32))
    out = found(local, places * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) >= 0
    if answers:
        told = np.sort(np.concatenate([
            unpack(a["keys"], np.uint32).astype(np.uint64) | np.uint64(a["range"] << 32) for a in answers]))
        out |= found(told, places) >= 0
    return out


def found(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in an ascending table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def ask_values(block: Block, keys: np.ndarray, vals: np.ndarray, ranges: int) -> list:
    """Send ascending distinct 64-bit keys, each with a row of ``vals``."""
    parts = list(by_range(place(keys, ranges)))
    return [[r for r, _ in parts], [block.block] * len(parts), [pack(keys[s]) for _, s in parts],
            [squeeze(vals[s]) for _, s in parts]]


def told_values(answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """The answered keys in ascending order, and their int64 values."""
    if not answers:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    answers = sorted(answers, key=lambda a: a["range"])
    return (np.concatenate([unpack(a["keys"], np.uint64) for a in answers]),
            np.concatenate([unsqueeze(a["vals"], 8).view(np.int64).ravel() for a in answers]))
