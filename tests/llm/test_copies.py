"""Large families of near copies against all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from starflow.llm.near_dups import FILLER, NEEDED, SKETCH, _alike, near_duplicates


def test_a_family_of_copies_larger_than_a_list_block(spark):
    """400 edited copies of one text; many are similar to some copies but not to the typical one."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for n in range(400):
        copy = base[:]
        for _ in range(rng.choice([0, 2, 5, 8, 11, 16, 22])):
            copy[rng.randrange(90)] = f"new{rng.randrange(40)}"
        texts.append(" ".join(copy))
    sets = [{(a, z) for a, z in zip(t.split(), t.split()[1:])} for t in texts]
    label = list(range(len(sets)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j, z in enumerate(sets[:i]):
            common = len(a & z)
            if 100 * common >= 80 * (len(a) + len(z) - common):
                one, two = sorted((root(i), root(j)))
                label[two] = one
    want = {i: root(i) for i in range(len(sets))}
    assert 100 < len(set(want.values())) < 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, words=2).collect()} == want


def test_sketches_of_pairs_equal_those_of_their_union():
    rng = random.Random(9)
    for _ in range(300):
        pool = rng.sample(range(10**6), 200)
        sets = [set(rng.sample(pool[:rng.choice([60, 100, 200])], rng.choice([3, 40, 60]))) for _ in range(2)]
        sketches = [sorted(s)[:SKETCH] for s in sets]
        union = set(sorted(sets[0] | sets[1])[:SKETCH])
        shared = len(union & set(sketches[0]) & set(sketches[1]))
        rows = [np.array([s + [FILLER + 2 * i + side for i in range(len(s), SKETCH)]]) for side, s in enumerate(sketches)]
        assert _alike(*rows, 80).tolist() == [shared >= NEEDED or 100 * shared >= 80 * len(union)]
