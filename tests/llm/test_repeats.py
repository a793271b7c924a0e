"""Repeated passages and strings against brute force over small made-up texts."""

from __future__ import annotations

import random

import pytest

from starflow.llm.suffix_dedup import remove_repeated_strings
from starflow.llm.word_repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, range int, block string"


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented texts: shared passages, copies, an odd one of each kind, clashing extra columns."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 5 == 0 else f"w{i}" for i in range(40)]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 40))) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts.append(rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(1, 30))))
        rows.append((i * 3, rng.choice([" ", "\n", "\t "]).join(parts), 1, "x"))
    rows += [(500, rows[4][1], 1, "x"), (501, None, None, None), (502, "", 1, "x"), (503, "a" * 400, 1, "x"),
             (504, "b" + "a" * 300, 1, "x"), (505, " \n ", 1, "x"), (2, rows[9][1][7:], 1, "x"),
             (506, "from " * 200, 1, "x"), (507, "say " + "from " * 90, 1, "x")]
    rng.shuffle(rows)
    return rows


def brute(rows, length, split, join):
    """What each document keeps, by looking every window up in a dictionary."""
    texts = {d: split((t or "").encode()) for d, t, *_ in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - length + 1):
            first.setdefault(join(texts[d][i:i + length]), d)
    out = {}
    for d, x in texts.items():
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if first[join(x[i:i + length])] < d:
                gone[i:i + length] = [True] * length
        out[d] = (join([y for y, g in zip(x, gone, strict=True) if not g]), sum(gone), len(x),
                  sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)))
    return out


def test_passages_match_brute_force(spark, made_up):
    got = remove_repeated_passages(spark.createDataFrame(made_up, SCHEMA).repartition(3)).collect()
    want = brute(made_up, 13, bytes.split, b" ".join)
    assert {r.doc_id: (r.text.encode(), r.n_removed, r.n_words) for r in got} == {d: x[:3] for d, x in want.items()}
    assert len(got) == len(made_up)


def test_strings_match_brute_force(spark, made_up):
    got = remove_repeated_strings(spark.createDataFrame(made_up, SCHEMA).repartition(3)).collect()
    want = brute(made_up, 50, lambda x: [x[i:i + 1] for i in range(len(x))], b"".join)
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_bytes, r.n_spans) for r in got} == want


def test_many_blocks_match_brute_force(spark, made_up, monkeypatch):
    from starflow.llm import blocks

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "BLOCKS_PER_RANGE", 4)
    docs = spark.createDataFrame(made_up, SCHEMA).repartition(3)
    want = brute(made_up, 50, lambda x: [x[i:i + 1] for i in range(len(x))], b"".join)
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in remove_repeated_strings(docs).collect()} == {
        d: x[:2] for d, x in want.items()}
    want = brute(made_up, 13, bytes.split, b" ".join)
    assert {r.doc_id: (r.text.encode(), r.n_removed) for r in remove_repeated_passages(docs).collect()} == {
        d: x[:2] for d, x in want.items()}


def test_equal_and_null_ids_and_no_rows(spark):
    text = " ".join(f"x{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id long, text string")
    for out, whole in ((remove_repeated_passages(docs), 30), (remove_repeated_strings(docs), len(text))):
        assert sorted((r.doc_id or 0, r.n_removed) for r in out.collect()) == [(0, whole), (0, whole), (1, 0), (1, 0)]
    for remove in (remove_repeated_passages, remove_repeated_strings):
        assert remove(docs.limit(0)).collect() == []


def test_cut_characters_can_go_whole(spark):
    docs = spark.createDataFrame([(1, "é" * 10 + "x" * 60), (2, "è" + "x" * 60), (3, "è" * 40)], "doc_id long, text string")
    for row in remove_repeated_strings(docs, whole_characters=True).collect():
        bytes(row.kept).decode("utf-8")
