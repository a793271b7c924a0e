"""Scores of whole texts by a log-bilinear language model trained on the corpus.

All training documents are counted: word totals are exact, however rare.  The
vectors of the words before, each through its place's matrix, add up to a
prediction whose inner products rank what comes next.  The most frequent words
have vectors of their own.  All others have digits, two from their last bytes
and two from their hash: a word's vector is the sum of its digits' vectors, and
it is predicted digit by digit, each choice weighing exact word counts by the
context.  The digits' base follows the vocabulary, so that on average no more
than :data:`WORDS_PER_CELL` words have the same digits, however large the
corpus; these share their probability by their counts.

Every partition trains on its own documents, by noise-contrastive estimation for
the frequent words, and the partitions' weights are averaged.  Scores normalise
over the whole vocabulary by batched matrix products.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm import blocks as b
from starflow.llm.near_dups import LOWER

CLASSES = 256
DIGITS = 4
WORDS_PER_CELL = 16
ENDINGS = np.uint64(0xFFFF)
CONTEXT = 4
WIDTH = 16
NOISE = 16
BATCH = 1024
STRETCH = 32
RATE = 0.05
SMOOTH = 0.1
END = np.uint64(1 << 63)
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")
TOP = "key long, uses long, tokens long, words long"
CELLS = "cell long, uses long"


def held_out(ids: np.ndarray) -> np.ndarray:
    """Documents kept from training: a tenth by the checksum of their id, and those without id."""
    return np.array([i == b.NO_ID or zlib.crc32(str(i).encode()) % 10 == 0 for i in ids.tolist()], bool)


def tokens(block: b.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and one end per document, in order, and each token's document.

    The low 16 bits of a word's hash are its last two bytes."""
    block = b.Block(block.block, block.ids, block.ends, LOWER[block.text])
    start, end, stop = b.word_spans(block)
    keys = b.span_hash(b.prefix_hash(b.LETTERS[block.text]), start, end)
    last, second = block.text[end - 1].astype(np.uint64), block.text[np.maximum(end - 2, start)].astype(np.uint64)
    keys = (keys & ~ENDINGS) | last << np.uint64(8) | second
    doc = np.repeat(np.arange(len(stop)), np.diff(stop, prepend=0))
    return np.insert(keys, stop, END), np.insert(doc, stop, np.arange(len(stop)))


def _ask(ranges: int):
    def ask(block: b.Block, _: dict) -> list:
        keys, doc = tokens(block)
        own, train = np.unique(keys), np.sort(keys[~held_out(block.ids)[doc]])
        uses = np.searchsorted(train, own, side="right") - np.searchsorted(train, own)
        return b.ask_values(block, own, uses.astype(np.int64), ranges)

    return ask


def _totals(table: pa.Table) -> pa.Table:
    """Answer every block with its words' training totals; block -1 gets the most frequent words,
    block -2 the range's tokens and distinct words, and block -3 all its training words."""
    keys = [b.unpack(x.as_py(), np.uint64) for x in table["keys"]]
    uses = np.concatenate([b.unsqueeze(x.as_py(), 8).view(np.int64).ravel() for x in table["vals"]])
    own, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, uses, len(own)).astype(np.int64)
    top = np.sort(np.argsort(-total, kind="stable")[:CLASSES])
    cuts = np.cumsum([0, *map(len, keys)])
    number = table["range"][0].as_py()
    rows = [(number, table["block"][i].as_py(), table["keys"][i].as_py(), b.squeeze(total[at[cuts[i]:cuts[i + 1]]]))
            for i in range(len(keys))]
    rows.append((number, -1, own[top].tobytes(), total[top].tobytes()))
    rows.append((number, -2, b"", np.array([total.sum(), np.count_nonzero(total)]).tobytes()))
    rows.append((number, -3, b.pack(own[total > 0]), b.squeeze(total[total > 0])))
    return pa.Table.from_batches([b.record(b.KEY_SCHEMA, list(zip(*rows, strict=True)))])


def _top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x in batch.to_pylist():
            vals = np.frombuffer(x["vals"], np.int64)
            if x["block"] == -2:
                yield b.record(TOP, [[None], [None], vals[:1], vals[1:]])
            else:
                keys = np.frombuffer(x["keys"], np.int64)
                yield b.record(TOP, [keys, vals, [None] * len(keys), [None] * len(keys)])


def digits(keys: np.ndarray, base: int) -> np.ndarray:
    """A row of :data:`DIGITS` digits below ``base`` per word: the first two from its last bytes."""
    parts = [keys >> np.uint64(8) & np.uint64(255), keys & np.uint64(255),
             keys >> np.uint64(16) & np.uint64(0xFFFFFF), keys >> np.uint64(40)]
    return np.stack([x % np.uint64(base) for x in parts], axis=1).astype(np.int64)


def _cells(words: np.ndarray, base: int):
    """Training tokens per combination of digits, without those of the frequent ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                keys, uses = b.unpack(x["keys"], np.uint64), b.unsqueeze(x["vals"], 8).view(np.int64).ravel()
                rare = b.found(words, keys) < 0
                cell, at = np.unique(digits(keys[rare], base) @ base ** np.arange(DIGITS)[::-1], return_inverse=True)
                yield b.record(CELLS, [cell.astype(np.int64), np.bincount(at, uses[rare], len(cell)).astype(np.int64)])

    return run


class LogBilinear:
    """The model's weights.  Classes are numbered like ``words``, and the last is the rest, whose
    training tokens ``cells`` counts by their digits."""

    def __init__(self, words: np.ndarray, share: np.ndarray, weights: np.ndarray | None = None,
                 cells: np.ndarray | None = None):
        self.words, self.share = words, share
        cells = np.ones((1,) * DIGITS, np.float32) if cells is None else cells
        self.base = base = len(cells)
        # How often each digit follows the ones before it.
        self.counts = [cells.sum(axis=tuple(range(i + 1, DIGITS))).reshape(-1, base) for i in range(DIGITS)]
        self.shapes = {"vectors": (CLASSES + 1, WIDTH), "parts": (DIGITS * base, WIDTH), "places": (CONTEXT * WIDTH, WIDTH),
                       "targets": (CLASSES, WIDTH), "digits": (DIGITS * base, WIDTH), "bias": (CLASSES,)}
        if weights is None:
            rng = np.random.default_rng(3)
            weights = np.concatenate([rng.normal(0, 0.1, np.prod(shape)) for shape in self.shapes.values()])
            weights[-CLASSES:] = np.log(share)
        self.weights, at = weights.astype(np.float32), 0
        for name, shape in self.shapes.items():
            setattr(self, name, self.weights[at:at + int(np.prod(shape))].reshape(shape))
            at += int(np.prod(shape))

    def classes(self, keys: np.ndarray) -> np.ndarray:
        at = b.found(self.words, keys)
        return np.where(at < 0, CLASSES - 1, at)

    def marks(self, own: np.ndarray) -> np.ndarray:
        """Rows of digits as ones in a row with a column per place and digit."""
        out = np.zeros((len(own), DIGITS * self.base), np.float32)
        out[np.arange(len(own))[:, None], own + np.arange(DIGITS) * self.base] = 1
        return out

    def token_vectors(self, kinds: np.ndarray, rare: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Each token's vector, and last that of the mark before a text; ``own`` are the digits of ``rare`` tokens."""
        out = self.vectors[np.append(kinds, CLASSES)]
        out[rare] += sum(self.parts[own[:, i] + i * self.base] for i in range(DIGITS))
        return out

    def digit_weights(self, guess: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each place, how the context weighs every digit, and how often each follows a word's digits before it."""
        weights, before = np.exp(guess @ self.digits.T), np.zeros(len(own), np.int64)
        for i, counts in enumerate(self.counts):
            yield weights[:, i * self.base:(i + 1) * self.base], counts[before]
            before = before * self.base + own[:, i]

    def digit_chances(self, guess: np.ndarray, own: np.ndarray) -> np.ndarray:
        """For each place, the probability of every digit there after a word's digits before it."""
        out = []
        for weight, count in self.digit_weights(guess, own):
            count *= weight
            count *= 1 / np.maximum(count.sum(axis=1, keepdims=True), np.float32(1e-30))
            out.append(count)
        return np.concatenate(out, axis=1)

    def train(self, kinds: np.ndarray, own: np.ndarray, doc: np.ndarray, rng: np.random.Generator,
              seen: np.ndarray) -> None:
        """One pass in batches of short stretches from anywhere: noise-contrastive estimation of the
        classes, and the digits' exact gradient; ``seen`` keeps the squared gradients."""
        level = np.log(NOISE * self.share).astype(np.float32)
        starts = rng.permutation(np.arange(0, len(kinds), STRETCH))
        for at in range(0, len(starts), BATCH // STRETCH):
            # Each stretch comes with the tokens before it, which are context only.
            place = (starts[at:at + BATCH // STRETCH, None] + np.arange(-CONTEXT, STRETCH)).ravel()
            inside = (place >= 0) & (place < len(kinds))
            learn = inside & (np.arange(len(place)) % (CONTEXT + STRETCH) >= CONTEXT)
            place = np.where(inside, place, 0)
            word, digit, size = kinds[place], own[place], int(learn.sum())
            rare = np.flatnonzero(word == CLASSES - 1)
            marks = self.marks(digit[rare])
            vectors, before = self.token_vectors(word, rare, digit[rare]), contexts(np.where(inside, doc[place], -1))
            noise = rng.choice(CLASSES, NOISE, p=self.share)
            known = vectors[before].reshape(len(word), -1)
            guess = known @ self.places
            true = 1 / (1 + np.exp((guess * self.targets[word]).sum(axis=1) + self.bias[word] - level[word]))
            false = -1 / (1 + np.exp(level[noise] - guess @ self.targets[noise].T - self.bias[noise]))
            true[~learn], false[~learn] = 0, 0
            back = true[:, None] * self.targets[word] + false @ self.targets[noise]
            ask = learn[rare]
            here = rare[ask]
            wrong = marks[ask] - self.digit_chances(guess[here], digit[here])
            back[here] += wrong @ self.digits
            # What each token's vector should change by, as part of the contexts after it.
            slope, change = (back @ self.places.T).reshape(-1, CONTEXT, WIDTH), np.zeros_like(vectors)
            told = (before < len(word)).astype(np.float32)
            for i in range(CONTEXT):
                change[:len(word) - i - 1] += slope[i + 1:, i] * told[i + 1:, i, None]
            change[-1] = slope[told == 0].sum(axis=0)
            step = {name: np.zeros(shape, np.float32) for name, shape in self.shapes.items()}
            step["vectors"] += _sums(np.append(word, CLASSES), change, CLASSES + 1)
            step["parts"] += marks.T @ change[rare]
            step["places"] += known.T @ back
            step["targets"] += _sums(word, true[:, None] * guess, CLASSES)
            np.add.at(step["targets"], noise, false.T @ guess)
            step["digits"] += wrong.T @ guess[here]
            step["bias"] += np.bincount(word, true, CLASSES)
            np.add.at(step["bias"], noise, false.sum(axis=0))
            slope = np.concatenate([x.ravel() for x in step.values()]) / size
            seen += slope * slope
            self.weights += RATE * slope / np.sqrt(seen + 1e-6)

    def log_probabilities(self, kinds: np.ndarray, context: np.ndarray, own: np.ndarray | None = None,
                          vectors: np.ndarray | None = None) -> np.ndarray:
        """Natural log-probability of each class given its context, normalised over all classes; with
        ``own``, of the digits of the rest too.  ``context`` numbers rows of ``vectors``, by default the classes'."""
        vectors, out = self.vectors if vectors is None else vectors, np.empty(len(kinds))
        for at in range(0, len(kinds), BATCH):
            part = slice(at, at + BATCH)
            guess = vectors[context[part]].reshape(-1, CONTEXT * WIDTH) @ self.places
            scores = guess @ self.targets.T
            scores += self.bias
            out[part] = scores[np.arange(len(scores)), kinds[part]]
            out[part] -= np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))
            if own is not None:
                rare = np.flatnonzero(kinds[part] == CLASSES - 1)
                mine, row = own[part][rare], np.arange(len(rare))
                chance = np.ones(len(rare))
                for i, (weight, count) in enumerate(self.digit_weights(guess[rare], mine)):
                    picked = weight[row, mine[:, i]] * count[row, mine[:, i]]
                    chance *= picked / np.maximum(np.einsum("ij,ij->i", weight, count), np.float32(1e-30))
                # Words without training tokens may have no chance here; the caller gives them theirs.
                out[at + rare] += np.log(np.maximum(chance, 1e-300))
        return out


def contexts(doc: np.ndarray) -> np.ndarray:
    """The places of the tokens before each one in its text, nearest first; before its start, one past the last."""
    out = np.full((len(doc), CONTEXT), len(doc))
    for i in range(1, CONTEXT + 1):
        out[i:, i - 1] = np.where(doc[i:] == doc[:-i], np.arange(len(doc) - i), len(doc)) if i < len(doc) else len(doc)
    return out


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The rows of ``values`` added up by number."""
    place = (rows[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(place, values.ravel(), size * WIDTH).reshape(size, WIDTH)


def score_texts(docs: DataFrame) -> DataFrame:
    """A row per document: ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (smoothed word frequencies) and ``score`` (this model), both log10 probabilities of the whole text.

    Words are split at ASCII white space with A-Z lower-cased; each text ends with one more token.
    Null and empty texts have only that.  A tenth of the documents, and those without id, are held
    out from training; rows with equal ids are scored one by one.
    """
    blocks = b.to_blocks(docs)
    ranges = b.range_count(blocks)
    answers = b.stored(blocks.mapInArrow(b.over_blocks(_ask(ranges), b.KEY_SCHEMA), b.KEY_SCHEMA)
                       .groupBy("range").applyInArrow(_totals, b.KEY_SCHEMA), "word-totals")
    counted = answers.where("block in (-1, -2)").mapInArrow(_top, TOP)
    n, v = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    top = counted.where("uses > 0").orderBy(F.desc("uses"), "key").limit(CLASSES - 1).collect()
    words = np.array([x.key for x in top], np.int64).view(np.uint64)
    order = np.argsort(words)
    words, uses = words[order], np.array([x.uses for x in top], np.int64)[order]
    rest, kinds_left = n - int(uses.sum()), v - len(words)
    unseen = SMOOTH / (rest + SMOOTH * (kinds_left + 1))
    share = np.full(CLASSES, SMOOTH)
    share[: len(words)] += uses
    share[-1] += rest
    share /= share.sum()
    base = max(1, math.ceil((kinds_left / WORDS_PER_CELL) ** (1 / DIGITS)))
    found = answers.where("block = -3").mapInArrow(_cells(words, base), CELLS).groupBy("cell").agg(
        F.sum("uses").alias("uses")).toArrow()
    cells = np.zeros(base ** DIGITS, np.float32)
    cells[found["cell"].to_numpy()] = found["uses"].to_numpy()
    cells = cells.reshape((base,) * DIGITS)
    start = LogBilinear(words, share, cells=cells).weights

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, size = LogBilinear(words, share, start.copy(), cells), np.random.default_rng(7), 0
        seen = np.zeros(len(start), np.float32)
        for batch in batches:
            for block, _ in b.read_blocks(batch):
                keys, doc = tokens(block)
                own = ~held_out(block.ids)[doc]
                keys, doc = keys[own], doc[own]
                model.train(model.classes(keys), digits(keys, base), doc, rng, seen)
                size += len(keys)
        if size:
            yield b.record("weight int, value double, size double", [
                np.arange(len(start), dtype=np.int32), model.weights.astype(float) * size, np.full(len(start), float(size))])

    mean = blocks.mapInArrow(train, "weight int, value double, size double").groupBy("weight").agg(
        (F.sum("value") / F.sum("size")).alias("value")).orderBy("weight").collect()
    weights = np.array([x.value for x in mean]) if mean else start

    def score(block: b.Block, row: dict) -> list:
        model = LogBilinear(words, share, weights, cells)
        keys, doc = tokens(block)
        told, total = b.told_values(row["answers"])
        uses = total[b.found(told, keys)]
        kinds, parts = model.classes(keys), digits(keys, base)
        rare, new = np.flatnonzero(kinds == CLASSES - 1), uses == 0
        vectors, context = model.token_vectors(kinds, rare, parts[rare]), contexts(doc)
        chance = model.log_probabilities(kinds, context, parts, vectors) / np.log(10)
        rare = rare[~new[rare]]
        chance[rare] += np.log10((1 - unseen) * uses[rare] / cells[tuple(parts[rare].T)])
        if new.any():
            chance[new] = model.log_probabilities(kinds[new], context[new], vectors=vectors) / np.log(10) + np.log10(unseen)
        plain = np.log10((uses + SMOOTH) / (n + SMOOTH * (v + 1)))
        size = len(block.ids)
        return [block.ids, held_out(block.ids), np.bincount(doc, minlength=size),
                np.bincount(doc, uses > 0, size).astype(np.int64), np.full(size, n),
                np.bincount(doc, plain, size), np.bincount(doc, chance, size)]

    return (b.with_answers(blocks, answers.where("block >= 0")).mapInArrow(b.over_blocks(score, SCORES), SCORES)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(int(b.NO_ID)))))
