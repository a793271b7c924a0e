"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document keeps its smallest values.
Two similar sets share many of them, so they share one of each document's rarest
values: inverted lists of these give candidate pairs.  The sketch of the two
sets' union estimates their similarity, and the whole sets confirm it.

A list never yields all its pairs.  Its most typical member, then some more, then
all that remain are offered to the members they aren't connected with.  What is
connected needs no further comparison, and a member once offered leaves the list,
so no link between two components is lost.

After the first round, mostly texts just short of similar are left.  Members and
offers then meet in blocks, where each set's parity bits (is the number of its
shingles in this bucket odd?) bound the difference of two sets from below.  The
sketches of pairs within the bound are compared there too, so that only likely
pairs become rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm import blocks as b

SKETCH = 64
#: Values that two documents' sketches share at least, if 80 % of their union is common: fewer
#: have a chance of about one in three million.
NEEDED = 34
#: Members of a list offered in each round; the last round offers all that are left.
OFFERS = (1, 32, None)
PARITY_BITS = 512
#: Members of a list that one row holds, on average.
LIST_BLOCK = 256
SETS = ("row long, doc_id long, n_shingles long, digest binary, sketch array<long>, parity binary, "
        "shingles binary")
LINKS = "a long, b long"
#: From here on numbers fill up the sketches of small sets; hashes are below.
FILLER = (1 << 63) - 4 * SKETCH
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Each document's distinct shingles (hashed), their number, a digest, the sketch and parity bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data = [x or b"" for x in part["text"].to_pylist()]
                ends = np.cumsum([len(x) for x in data], dtype=np.int64)
                block = b.Block(0, np.zeros(0, np.int64), ends, LOWER[np.frombuffer(b"".join(data), np.uint8)])
                start, end, last = b.word_spans(block)
                letters = b.prefix_hash(b.LETTERS[block.text])
                prefix = b.prefix_hash(b.span_hash(letters, start, end))
                out, first = [], 0
                for doc_id, stop in zip(part["doc_id"].to_pylist(), last.tolist(), strict=True):
                    n = stop - first
                    begin = np.arange(first, max(stop - words, first - (n == 0)) + 1)
                    values = np.unique(b.span_hash(prefix, begin, np.minimum(begin + words, stop)) >> np.uint64(1))
                    first = stop
                    raw = values.tobytes()
                    row += 1
                    out.append((row, doc_id, len(values), hashlib.blake2b(raw, digest_size=16).digest(),
                                values[:SKETCH].astype(np.int64), parity(values), b.pack(values >> np.uint64(23)) if n else b""))
                yield b.record(SETS, list(zip(*out, strict=True)))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(run, SETS)


def parity(values: np.ndarray) -> bytes:
    """For each bucket of hashes, whether an odd number of the values falls into it."""
    counts = np.bincount((values % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(counts & 1).tobytes()


def _alike(one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sketches let the sketch of their sets' union expect enough similarity.

    Each row holds a set's smallest hashes, filled up with numbers that occur in no other row of the
    pair.  A hash that both have stands twice in the sorted pair.
    """
    both = np.sort(np.concatenate([one, two], 1), 1)
    twice = both[:, 1:] == both[:, :-1]
    place = np.arange(twice.shape[1]) - np.cumsum(twice, 1) + twice
    shared = np.count_nonzero(twice & (place < SKETCH), 1)
    real = np.count_nonzero(both < FILLER, 1) - np.count_nonzero(twice, 1)
    return (shared >= NEEDED) | (100 * shared >= percent * np.minimum(real, SKETCH))


def _likely(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs of a member and an offer, not connected yet, whose sketches say that they may be similar.

    Parity bits are compared first: two sets differ in at least as many shingles as bits, and with
    ``percent`` of their union in common in at most (100 - percent) / (100 + percent) of their joint size.
    """

    def columns(rows: pa.Array, side: int) -> list[np.ndarray]:
        numbers = [rows.field(c).to_numpy(zero_copy_only=False) for c in ("node", "n", "component")]
        bits = np.frombuffer(b"".join(rows.field("parity").to_pylist()), np.uint64).reshape(len(rows), -1)
        hashes = rows.field("sketch")
        sizes = np.diff(hashes.offsets.to_numpy())
        sketch = np.tile(FILLER + 2 * np.arange(SKETCH) + side, (len(rows), 1))
        sketch[np.arange(SKETCH) < sizes[:, None]] = hashes.flatten().to_numpy()
        return [*numbers, bits, sketch]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, offers in zip(batch["members"], batch["offers"], strict=True):
                (x, n_x, in_x, bits_x, all_x), (y, n_y, in_y, bits_y, all_y) = columns(members.values, 0), columns(offers.values, 1)
                apart = np.zeros((len(x), len(y)), np.int64)
                for i in range(bits_x.shape[1]):
                    apart += np.bitwise_count(bits_x[:, i, None] ^ bits_y[:, i])
                one, two = np.nonzero(
                    (apart * (100 + percent) <= (n_x[:, None] + n_y) * (100 - percent))
                    & (np.minimum(n_x[:, None], n_y) * 100 >= np.maximum(n_x[:, None], n_y) * percent)
                    & (in_x[:, None] != in_y))
                for at in range(0, len(one), 10_000):
                    i, j = one[at:at + 10_000], two[at:at + 10_000]
                    fits = _alike(all_x[i], all_y[j], percent)
                    yield b.record(LINKS, [x[i[fits]], y[j[fits]]])

    return blocks.select("members", "offers").mapInArrow(run, LINKS)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, for the nodes of ``edges`` (``a``, ``b``).

    Alternates two steps that turn every component into a star: each node's larger neighbours, then
    its smaller ones, are tied to the smallest.  Only messages between neighbours are shuffled.
    """
    edges, sign = b.stored(edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        after = b.stored(larger.join(smallest, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b")).distinct(), "edges")
        before, sign = sign, after.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sign == before:
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = after


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets (``set_a``, ``set_b``) are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, known = [], {}
            for x, y, set_a, set_b in zip(*(batch[c].to_pylist() for c in ("a", "b", "set_a", "set_b")), strict=True):
                if y not in known:
                    known = {y: b.unpack(set_b, np.uint64)}
                one, two = b.unpack(set_a, np.uint64), known[y]
                common = int(np.count_nonzero(b.found(two, one) >= 0))
                if 100 * common >= percent * (len(one) + len(two) - common):
                    out.append((x, y))
            yield b.record(LINKS, list(zip(*out, strict=True)) or [[], []])

    return pairs.mapInArrow(run, LINKS)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    A document's set holds its distinct runs of ``words`` words (split at ASCII white space, A-Z
    lower-cased), or all its words as one run if it has fewer.  Sets with at least ``percent`` (80 or
    more) per cent of their union in common are linked; ``component_id`` is the smallest id that
    links reach, and only that document is kept.  Texts without words are linked with nothing.  Rows
    of equal ids are kept or dropped alike; a null id never stands for a component that has others.
    """
    if percent < 80:
        raise ValueError("the sketches are sized for similarities of 80 per cent or more")
    sets = b.stored(shingle_sets(docs, words), "shingle-sets")
    # Equal sets are one node, named by one of their rows.
    classes = b.stored(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node")), "set-classes")
    nodes = b.stored(sets.join(classes.select(F.col("node").alias("row")), "row", "left_semi").select(
        F.col("row").alias("node"), F.col("n_shingles").alias("n"), "sketch", "parity"), "sketches")
    n = F.col("n")
    # Small sets are their own sketch, and so is their union with any similar set.
    needed = F.when(n * 100 <= SKETCH * percent, F.ceil(n * percent / 100)).otherwise(F.lit(NEEDED))
    values = nodes.select("node", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    active = b.stored(
        values.join(common, "value").groupBy("node").agg(
            F.first("n").alias("n"), F.sum("uses").alias("typical"),
            F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("values"))
        .where(F.size("values") >= needed)
        .select("node", "n", "typical", F.slice(
            "values", 1, (F.size("values") - needed + 1).cast("int")).alias("values")), "sketched")
    lists = active.select("node", "n", "typical", F.explode("values.value").alias("value"))
    labels, links = None, None
    for offers in OFFERS:
        if labels is not None:
            lists = lists.drop("component").join(labels, "node", "left")
        lists = lists.withColumn("component", F.coalesce("component", "node") if labels is not None else F.col("node"))
        open_lists = lists.groupBy("value").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.ceil(F.count("*") / LIST_BLOCK).alias("blocks")).where("low < high").select("value", "blocks")
        lists = b.stored(lists.drop("blocks").join(open_lists, "value"), "lists")
        if lists.isEmpty():
            break
        offered = lists if offers is None else lists.groupBy(
            "value", F.pmod(F.xxhash64("node"), F.lit(offers)).alias("slot")).agg(
            F.max(F.struct("typical", "node", "n", "component", "blocks")).alias("offer")).select("value", "offer.*")
        if offers == 1:
            hubs = offered.select("value", F.col("node").alias("b"), F.col("n").alias("n_b"),
                                  F.col("component").alias("component_b"))
            pairs = lists.join(hubs, "value").where(
                (F.col("component") != F.col("component_b"))
                & (F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent)).select(F.col("node").alias("a"), "b")
            union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
            shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
            sketches = [nodes.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
            pairs = pairs.distinct().join(sketches[0], "a").join(sketches[1], "b").where(
                (shared >= NEEDED) | (100 * shared >= percent * F.size(union)))
        else:
            members, offer_blocks = (
                rows.join(nodes.select("node", "parity", "sketch"), "node")
                .groupBy("value", F.pmod(F.xxhash64("node"), "blocks").alias("part"))
                .agg(F.collect_list(F.struct("node", "n", "component", "parity", "sketch")).alias(name)).drop("part")
                for rows, name in ((lists, "members"), (offered, "offers")))
            pairs = _likely(members.join(offer_blocks, "value"), percent)
        likely = b.stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "likely")
        asked = b.stored(likely.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "asked")
        whole = b.stored(sets.select("row", "shingles").join(asked, "row"), "compared-sets")
        found = b.stored(_confirmed(
            likely.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b"), percent), "links")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = components(links)
        lists = lists.join(offered.select("value", "node"), ["value", "node"], "left_anti")
    sets = sets.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    if labels is not None:
        sets = sets.join(labels, "node", "left").withColumn("node", F.coalesce("component", "node"))
    least = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    return (sets.join(least, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
