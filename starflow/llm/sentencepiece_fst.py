"""SentencePiece encoding and decoding by shortest paths through a transducer.

A model compiles into arcs: the normaliser turns blanks into the blank mark, a
piece's arc reads its characters and writes its id, and a character without a
piece writes its bytes.  Composed with a text, the path of least weight in the
tropical semiring is its encoding.  In a unigram model a piece weighs its
negative score.  In a merge (BPE) model every arc weighs one, and an arc may
only follow another if merging their joint text gives back just these two
pieces; merges are local, so the only path left is the one that merging the
whole text would give.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starflow.llm.blocks import record
from starflow.llm.packing import Memo

BLANK = "▁"
UNIGRAM, MERGES = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNKNOWN_COST = 10.0
CODES = "doc_id long, ids binary"


class Transducer:
    """A compiled model; ``encode`` and ``decode`` work on one text."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that leave characters as they are and mark blanks in front are supported")
        if proto.trainer_spec.model_type not in (UNIGRAM, MERGES):
            raise ValueError("only unigram and merge models are supported")
        self.merging = proto.trainer_spec.model_type == MERGES
        self.prefix, self.trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == 2), 0)
        # Every beginning of a piece is a state (None); a whole piece is an arc that writes its id.
        self.arcs = {p[:n]: None for p in self.pieces for n in range(1, len(p))} | self.pieces
        self.worst = -min((s for _, s in self.pieces.values()), default=0) + UNKNOWN_COST
        self.written = [p.piece.replace(BLANK, " ").encode() if p.type in (NORMAL, USER_DEFINED)
                        else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                        else " ⁇ ".encode() if p.type == 2 else b"" for p in proto.pieces]
        self.joins = lru_cache(maxsize=1 << 18)(lambda a, b: self.merged(a + b) == [a, b])
        self.whole = lru_cache(maxsize=None)(lambda a: self.merged(a) == [a])
        # No arc crosses the place before a blank that follows another character, nor the sides of
        # white space that only stands alone; each stretch between such places is solved once.
        joined = [p for p in self.pieces if len(p) > 1]
        used = {" ", *(x for p in joined for x in p if x.isspace())}
        apart = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in joined)
        lone = re.escape("".join(x for x in map(chr, range(0x3001)) if x.isspace() and x not in used))
        self.stretches = re.compile(rf" +[^ {lone}]*|[^ {lone}]+|[{lone}]" if apart else "(?s:.+)").findall
        self.known = Memo(lambda part: np.array(self.shortest_path(part), "<u4").tobytes())

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, best piece first and leftmost on ties; used on short texts."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.pieces.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            best = max((x[1] for x in joined if x), default=None)
            if best is None:
                break
            at = next(i for i, x in enumerate(joined) if x and x[1] == best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the path of least weight through the transducer composed with ``text``."""
        text = text.replace(" ", BLANK)
        cost: list[float] = [0.0] + [float("inf")] * len(text)
        last: list[str] = [""] * (len(text) + 1)
        arcs, merging, joins = self.arcs, self.merging, self.joins
        for start in range(len(text)):
            if cost[start] == float("inf"):
                continue
            before = last[start]
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                arc = arcs.get(piece, ())
                if not arc and end > start + 1:
                    if arc is None:
                        continue
                    break
                total = cost[start] + (1.0 if merging else -arc[1] if arc else self.worst)
                if total < cost[end] and (not merging or (joins(before, piece) if before else self.whole(piece))):
                    cost[end], last[end] = total, piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            at -= len(piece)
            if piece in self.pieces:
                ids.append(self.pieces[piece][0])
            elif self.bytes:
                ids.extend(self.bytes[x] for x in reversed(piece.encode()))
            else:
                ids.append(self.unknown)
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        text = text.replace(BLANK, " ")
        if self.trim:
            text = re.sub(" +", " ", text).strip(" ")
        if self.prefix and text:
            text = " " + text
        data = b"".join(map(self.known.__getitem__, self.stretches(text)))
        if self.bytes:
            return data
        # Neighbouring characters without a piece are one unknown piece.
        ids = np.frombuffer(data, "<u4")
        same = (ids == self.unknown) & (np.concatenate([[self.unknown + 1], ids[:-1]]) == self.unknown)
        return ids[~same].tobytes()

    def decode(self, ids: bytes) -> str:
        data = b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return (data[1:] if self.prefix and data[:1] == b" " else data).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    with open(path, "rb") as model:
        return Transducer(model.read())


def _model(path: str | None) -> Transducer:
    return transducer(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole ``text``, as little-endian unsigned 32-bit numbers.

    ``model`` is a SentencePiece model file that every task can read; by default the one in the
    folder that ``TOKENIZER_DIR`` names.  Null and empty texts have no ids; every row gives a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _model(model).encode
        for batch in batches:
            yield record(CODES, [batch["doc_id"], [encode(x.as_py() or "") for x in batch["text"]]])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, CODES)


def decode_ids(codes: DataFrame, model: str | None = None) -> DataFrame:
    """``codes`` with the ``text`` of its ``ids``: what was encoded, but for blank marks, which become blanks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _model(model).decode
        for batch in batches:
            texts = pa.array([decode(x.as_py() or b"") for x in batch["ids"]], pa.string())
            yield batch.append_column("text", texts)

    codes = codes.drop("text")
    return codes.mapInArrow(run, StructType([*codes.schema.fields, StructField("text", StringType())]))
