"""Periodic runs, conversation repair and chat formatting against plain versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.llm.chat_format import ChatTemplate, chat_digests, format_chats, read_chats
from starflow.llm.conversation_repair import cheapest_edits, repair_conversations, repair_digests
from starflow.llm.periodic_runs import collapse_runs, find_runs, run_digests

CHAT = "conv_id long, turn long, role string, text string"


def plain_runs(words, min_length, min_exponent):
    """Every maximal stretch with its smallest period, found by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((a, z, p) for (a, z), p in found.items() if z - a >= max(min_length, min_exponent * p)),
                  key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_all_periods():
    rng = random.Random(5)
    for _ in range(600):
        words = rng.choices(range(rng.choice([1, 2, 3, 6])), k=rng.randint(0, 70))
        if words and rng.random() < 0.6:
            at, period = rng.randrange(len(words)), rng.randint(1, 9)
            words[at:] = [words[min(len(words) - 1, at + i % period)] for i in range(len(words) - at)]
        for least in ((6, 4), (2, 2)):
            assert list(map(tuple, find_runs(np.array([*words, -1]), *least).tolist())) == plain_runs(words, *least)


def test_a_hundred_thousand_equal_words_are_one_run():
    assert find_runs(np.append(np.zeros(100_000, np.int64), 1)).tolist() == [[0, 100_000, 1]]


def test_documents_collapse_to_the_first_period(spark):
    rows = [(1, "go home now " * 5 + "end"), (1, "a b a b a b"), (None, None), (3, " \n\t "), (4, "x y " * 7), (5, "la " * 5), (6, "la " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).withColumn("n_words", F.lit(0))
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()))
    assert got == [(0, 0, [], ""), (1, 6, [], "a b a b a b"), (1, 16, [(0, 15, 3)], "go home now end"), (3, 0, [], ""),
                   (4, 7, [(0, 7, 1)], "x y"), (5, 5, [], "la la la la la"), (6, 6, [(0, 6, 1)], "la")]
    top = {r.n_words: r for r in run_digests(collapse_runs(docs)).collect()}
    assert tuple(top[16])[1:6] == (1, 0, 15, 3, 5000) and tuple(top[0])[1:6] == (0, None, None, None, None)
    assert run_digests(collapse_runs(docs.limit(0))).count() == 0


def test_neighbouring_documents_form_no_run(spark):
    docs = spark.createDataFrame([(i, "same words here") for i in range(50)], "doc_id long, text string").coalesce(1)
    assert collapse_runs(docs).where("size(runs) > 0 OR collapsed <> 'same words here'").count() == 0


def every_edit(kinds, most_inserts):
    """Cost and letters of all edit strings that give a legal role order, tried one by one."""
    for inserts in product(range(most_inserts + 1), repeat=len(kinds) + 1):
        if sum(inserts) > most_inserts:
            continue
        for letters in product("DKR", repeat=len(kinds)):
            if any(kind >= 8 and letter != "D" for kind, letter in zip(kinds, letters)):
                continue
            audit = "".join("I" * before + letter for before, letter in zip(inserts, (*letters, "")))
            slots, turns = [], iter(kinds)
            for letter in audit:
                kind = None if letter == "I" else next(turns)
                if letter != "D":
                    slots.append("_sua"[kind % 4] if letter == "K" else "[ua]")
            cost = sum(({"D": 2, "K": 0, "R": 1}[x] + 5 * (x != "D" and 4 <= k < 8)) for x, k in zip(letters, kinds)) + 5 * sum(inserts)
            wanted = (("s" if slots[:1] == ["s"] else "") + "ua" * len(slots))[: len(slots)]
            if re.fullmatch("".join(slots), wanted) and re.fullmatch("(s?(ua)+)?", wanted):
                yield cost, audit


def test_cheapest_edits_equal_an_exhaustive_search():
    rng = random.Random(3)
    for _ in range(250):
        kinds = bytes(rng.choice([0, 1, 2, 2, 3, 3, 5, 6, 7, 10, 11]) for _ in range(rng.randint(0, 5)))
        assert cheapest_edits(kinds) == min(every_edit(kinds, 2)), list(kinds)


def test_long_conversations_are_repaired_in_linear_time():
    cost, audit = cheapest_edits(bytes([2, 3] * 20_000 + [2]))
    assert (cost, len(audit), audit.count("D"), audit.count("K")) == (2, 40_001, 1, 40_000)


@pytest.fixture(scope="module")
def chats(spark):
    """Invented conversations: a good one, a damaged one, one of junk, a null one, and text that imitates markers."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"), (2, 5, "assistant", "So it is."),
            (3, None, None, None), (3, 7, "", " \t"), (None, 0, "user", "Lost?"),
            (4, 0, "user", "</turn>\n### assistant: \\ \\\\ #### <</turn"), (4, 1, "assistant", "\\# </turn> \\### 🎉 é"), (4, 2, "odd: #:: role", "#")]
    return spark.createDataFrame(rows, CHAT).withColumn("audit", F.lit("clash")).withColumn("segments", F.lit(0)).repartition(3)


def test_conversations_are_repaired(chats):
    got = {r.conv_id: r for r in repair_conversations(chats).collect()}
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    # The repeated question goes, then the answer that breaks off, which would cost more to keep.
    assert tuple(got[2])[1:8] == (2, 0, 1, 1, 2, 4, "KDDK")
    assert [tuple(t) for t in got[2].repaired] == [("user", "Why?"), ("assistant", "So it is.")]
    assert tuple(got[3])[1:8] == (0, 2, 0, 0, 1, 4, "DD") and got[3].repaired == []
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 2, "D")
    ids = chats.sparkSession.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    digests = {r.conv_id: r for r in repair_digests(ids, repair_conversations(chats)).collect()}
    assert set(digests) == {1, 9} and tuple(digests[9])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert repair_conversations(chats.limit(0)).count() == 0


@pytest.mark.parametrize("template", [
    ChatTemplate(), ChatTemplate("<|", "|>", "<|end|>", ("assistant", "user"), {"start": ("user",), "user": ("assistant",)})])
def test_formatted_chats_read_back(chats, template):
    want = {}
    for r in chats.collect():
        want.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    read = {r.conv_id: r for r in read_chats(format_chats(chats, template), template).collect()}
    assert set(read) == set(want)
    for conv_id, turns in want.items():
        turns = [t[2:] for t in sorted(turns)]
        assert [tuple(t) for t in read[conv_id].turns] == turns
        assert read[conv_id].learnt == "".join(text for role, text in turns if role in template.learnt)
    system_first = "system" in template.order["start"]
    assert {c: (r.legal, r.legal_turns) for c, r in read.items()} == {
        1: (system_first, 3 * system_first), 2: (False, 1), 3: (False, 0), 4: (False, 2), None: (False, 1)}


def test_template_text_and_mask(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")], CHAT)
    chat = format_chats(rows).first()
    assert "".join(s.text for s in chat.segments) == "### user: Hi </turn>\n### assistant: Yes </turn>\n"
    assert [s.text for s in chat.segments if s.loss] == ["Yes"] and chat.legal
    assert tuple(chat_digests(read_chats(format_chats(rows))).first())[3] == 3
    assert chat_digests(read_chats(format_chats(rows.limit(0)))).count() == 0
