"""Nearest neighbours by inner product, searched through one-bit codes.

Vectors are turned by one random rotation and kept as the signs of their
coordinates, packed into 64-bit words, with two correction scalars.  Bit counts
against a query give an unbiased estimate of each inner product and a bound on
its error; only vectors whose bound reaches the best found are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.blocks import record

VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048
QUERY_BITS = 8
ERROR_WIDTH = 3.0
BLOCK = "dim int, ids binary, vectors binary, codes binary, scalars binary"
QUERIES = "query_dim int, query_ids binary, queries binary"
HITS = "query_id long, vec_id long, score double"


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation into a multiple of 64 dimensions."""
    wide = -(-dim // 64) * 64
    return np.linalg.qr(np.random.default_rng(dim).normal(size=(wide, wide)))[0][:dim]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits as 64-bit words; the length over the code's cosine, and the error of one unit."""
    turned = vectors @ rotation(vectors.shape[1])
    wide, norm = turned.shape[1], np.linalg.norm(vectors, axis=1)
    cosine = np.abs(turned).sum(axis=1) / np.sqrt(wide) / norm
    bits = np.packbits(turned > 0, axis=1).view(np.uint64)
    spread = np.sqrt(np.maximum(1 - cosine**2, 0) / (wide - 1)) / cosine
    return bits, np.stack([norm / cosine, norm * spread], axis=1)


def estimate(codes: np.ndarray, scalars: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products with a query, and how far off they may be."""
    turned = query @ rotation(len(query))
    wide, low = len(turned), turned.min()
    step = (turned.max() - low) / (2**QUERY_BITS - 1) or 1.0
    levels = np.rint((turned - low) / step).astype(np.int64)
    weighted = np.zeros(len(codes))
    for bit in range(QUERY_BITS):
        plane = np.packbits((levels >> bit) & 1 == 1).view(np.uint64)
        weighted += np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) * float(1 << bit)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    dot = (2 * (low * ones + step * weighted) - turned.sum()) / np.sqrt(wide)
    return dot * scalars[:, 0], ERROR_WIDTH * np.linalg.norm(query) * scalars[:, 1] + step * scalars[:, 0]


def _blocks(size: int, coded: bool):
    """Gather vectors of equal dimension; with their codes if ``coded``."""

    def row(dim: int, ids: np.ndarray, vectors: np.ndarray) -> list:
        extra = [[x.tobytes()] for x in encode(vectors.astype(np.float64))] if coded else []
        return [[dim], [ids.tobytes()], [vectors.tobytes()], *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            dims = pa.compute.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims).tolist():
                some = batch.filter(pa.array(dims == dim))
                held.setdefault(dim, []).append((
                    some["vec_id"].to_numpy(), some["vector"].flatten().to_numpy().reshape(-1, dim)))
                ids, vectors = (np.concatenate(x) for x in zip(*held[dim], strict=True))
                while len(ids) >= size:
                    yield record(BLOCK if coded else QUERIES, row(dim, ids[:size], vectors[:size]))
                    ids, vectors = ids[size:], vectors[size:]
                held[dim] = [(ids, vectors)]
        for dim, [(ids, vectors)] in held.items():
            if len(ids):
                yield record(BLOCK if coded else QUERIES, row(dim, ids, vectors))

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the queries among its rows,
    which are compared with all rows but those of their own id, block by block.  Ties go to the
    smaller id.  Rows without id, and vectors that are null, empty, zero or hold a null or
    non-finite component, take no part; vectors of other dimensions than the query's aren't compared.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)))
    vector = F.col("embedding").cast("array<double>").alias("vector")
    queries = usable.where(is_query).select("vec_id", vector).mapInArrow(_blocks(QUERY_BLOCK, False), QUERIES)
    data = usable.select("vec_id", vector).mapInArrow(_blocks(VECTOR_BLOCK, True), BLOCK)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                if x["dim"] != x["query_dim"]:
                    continue
                ids, vecs = np.frombuffer(x["ids"], np.int64), np.frombuffer(x["vectors"]).reshape(-1, x["dim"])
                codes = np.frombuffer(x["codes"], np.uint64).reshape(len(ids), -1)
                scalars = np.frombuffer(x["scalars"]).reshape(-1, 2)
                out = [], [], []
                for query_id, query in zip(np.frombuffer(x["query_ids"], np.int64).tolist(),
                                           np.frombuffer(x["queries"]).reshape(-1, x["dim"]), strict=True):
                    guess, error = estimate(codes, scalars, query)
                    lowest = np.where(ids == query_id, -np.inf, guess - error)
                    bar = np.partition(lowest, -k)[-k] if len(ids) > k else -np.inf
                    near = np.flatnonzero((guess + error >= bar) & (ids != query_id))
                    score = (vecs[near] * query).sum(axis=1)
                    best = np.lexsort((ids[near], -score))[:k]
                    out[0].extend([query_id] * len(best))
                    out[1].extend(ids[near[best]].tolist())
                    out[2].extend(score[best].tolist())
                yield record(HITS, list(out))

    hits = data.crossJoin(queries).mapInArrow(search, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
