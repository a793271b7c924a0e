"""Text operators against brute force, round trips and library results, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.llm import language_model, licenses, near_dups, packing, quality, vectors, warc
from starflow.llm.blocks import scratch
from starflow.llm.sentencepiece_fst import Transducer, decode_ids, encode_texts

ODD = [None, "", " \n\t ", "x", "one two", "a" * 3000, "from " * 300, "▁mark  two\r\n three ", "日本語 é é 🎉"]


@pytest.fixture(scope="module")
def rows():
    """Invented prose with near copies of one base text, exact copies and odd texts; ids repeat and miss."""
    rng = random.Random(11)
    words = [f"{a}{z}" for a in "bcdfghklm" for z in ("an", "or", "ing.", "é", "$", "IT")]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(120)]
    base = rng.choices(words, k=150)
    for n in range(40):
        copy = base[:]
        for _ in range(n % 12):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3].upper(), *ODD]
    return [(i, t, "en" if i % 3 else None, "here") for i, t in enumerate(texts)] + [
        (5, texts[9], "en", "here"), (None, texts[8], "en", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "n_words", F.lit("clash")).withColumn("node", F.lit(1)).repartition(3)


def test_sentencepiece_equals_library(spark, docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = decode_ids(encode_texts(docs.select("doc_id", "text")).withColumn("more", F.lit(1))).collect()
    want = Counter((r[0], tuple(library.encode(r[1] or "")), (r[1] or "").replace("▁", " ")) for r in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.text) for r in got) == want


def test_unigram_model_takes_the_best_path():
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    for piece, score, kind in (("<unk>", 0, 2), ("▁a", -2, 1), ("b", -3, 1), ("▁ab", -4.5, 1), ("▁", -1, 1), ("ab", -3.8, 1)):
        model.pieces.add(piece=piece, score=score, type=kind)
    compiled = Transducer(model.SerializeToString())
    assert compiled.shortest_path(" ab") == [3]
    assert compiled.shortest_path(" abab") == [3, 5]
    assert compiled.shortest_path("zb") == [0, 2]
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in ("a zzz b", "zz zz", "b\t\t\nb", "azbz z"):
        assert np.frombuffer(compiled.encode(text), "<u4").tolist() == library.encode(text), text


def test_near_duplicates_match_all_pairs(docs, rows):
    for words in (2, 5):
        sets = []
        for doc_id, text, *_ in rows:
            low = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets.append((doc_id, {tuple(low[i:i + words]) for i in range(max(1, len(low) - words + 1))} if low else set()))
        label = list(range(len(sets)))
        for i, (_, a) in enumerate(sets):
            for j, (_, z) in enumerate(sets[:i]):
                if a and z and 100 * len(a & z) >= 80 * len(a | z):
                    label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
        least = defaultdict(list)
        for x, (doc_id, _) in zip(label, sets, strict=True):
            if doc_id is not None:
                least[x].append(doc_id)
        want = Counter((d, len(s), min(least[x], default=None)) for x, (d, s) in zip(label, sets, strict=True))
        got = near_dups.near_duplicates(docs, words).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_statistics_match_plain_python(docs, rows):
    want = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        twice = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(twice) > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
             len(lines) - len(set(lines)), len(twice), failed] += 1
    got = quality.judge(docs).collect()
    assert Counter(tuple(r[:7]) for r in got) == want
    assert not any(r.kept for r in got if r.base_failed)


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(2)
    clean = [(i, " ".join(rng.choices(["lorem", "ipsum", "dolor", "sit", "amets"], k=80) + [f"w{j}{i}" for j in range(80)]),
              "en", "a") for i in range(200)]
    noisy = [(1000 + i, " ".join(f"{rng.randrange(999)}$%#*" for _ in range(200)), "en", "a") for i in range(20)]
    got = quality.judge(spark.createDataFrame(clean + noisy, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in got.where("kept").collect()}
    assert len([i for i in kept if i < 1000]) >= 198 and not [i for i in kept if i >= 1000]


def test_small_groups_are_judged_by_wider_ones(spark):
    """Noise in sources of a few documents: one in a language with many, one in a language of its own."""
    rng = random.Random(5)
    clean = [(i, " ".join(rng.choices(["lorem", "ipsum", "dolor", "sit", "amets"], k=80) + [f"w{j}{i}" for j in range(80)]),
              "en", "a" if i < 190 else "b") for i in range(200)]
    noisy = [(1000 + i, " ".join(f"{rng.randrange(999)}$%#*" for _ in range(200)), lang, "b") for i, lang in enumerate(["en", "fr", None])]
    got = quality.judge(spark.createDataFrame(clean + noisy, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in got.where("kept").collect()}
    assert len(kept) >= 198 and max(kept) < 1000


def test_junk_of_a_third_does_not_hide_itself(spark):
    """Made-up noise texts are a third of their source."""
    rng = random.Random(6)
    clean = [(i, " ".join(rng.choices(["lorem", "ipsum", "dolor", "sit", "amets"], k=80) + [f"w{j}{i}" for j in range(80)]),
              "en", "a") for i in range(200)]
    noisy = [(1000 + i, " ".join(f"{rng.randrange(999)}$%#*" for _ in range(rng.randint(60, 400))), "en", "a") for i in range(100)]
    got = quality.judge(spark.createDataFrame(clean + noisy, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in got.where("kept").collect()}
    assert len(kept) >= 198 and max(kept) < 1000


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = ids[at:at + 256]
            want[doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    got = packing.pack_documents(docs, 256).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(bins) <= 1.02 * sum(r.length for r in got) / 256 + 1


def test_exchanges_empty_a_sequence():
    lengths = [6, 4, 5, 4, 5, 3, 3]
    bins = packing.improve([[0, 5], [1, 2], [3, 4], [6]], lengths, 10)
    assert len(bins) == 3 and sorted(sum(bins, [])) == list(range(7))
    assert all(sum(lengths[i] for i in x) <= 10 for x in bins)


def test_search_packs_tighter_than_best_fit():
    rng = random.Random(1)
    lengths = [rng.randint(1000, 2000) for _ in range(600)]
    start = packing.best_fit(lengths, 4096)
    bins = packing.improve(start, lengths, 4096)
    assert len(start) == 245 and len(bins) <= 236
    assert sorted(sum(bins, [])) == list(range(600)) and all(sum(lengths[i] for i in x) <= 4096 for x in bins)
    # Two equal lengths may leave together, and a full or single bin needs no partner.
    assert packing.improve([[0], [1, 2, 3]], [7, 2, 2, 1], 10) == [[0], [1, 2, 3]]
    assert packing.improve([[0]], [10], 10) == [[0]] and packing.improve([], [], 10) == []


def test_memo_is_bounded_by_bytes():
    memo = packing.Memo(lambda word: word * 2, most=2000)
    for i in range(100):
        assert memo[b"%d" % i] == b"%d%d" % (i, i) and memo.held <= 2000
    assert memo[b"x" * 3000] == b"x" * 6000 and b"x" * 3000 not in memo


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(3000, 70))
    data[7] = data[2900]
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    rows += [(4000, None), (4001, [0.0] * 70), (4020, [float("nan")] * 70), (4040, [1.0, None]), (4060, [float("inf")] * 70),
             (4080, [3.0, 4.0]), (None, data[0].tolist())]
    found = vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2), F.col("vec_id") % 20 == 0)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for query, near in got.items():
        score = data @ data[query]
        score[query] = -np.inf
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(3000), -score))[:20].tolist()))
        assert len(near) == 20 and all(abs(score[i] - s) < 1e-9 for i, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.98 * 20 * len(got)


def test_archives_give_back_every_page(spark, monkeypatch):
    """The payloads are made up: some hold whole records, to lead a reader astray."""
    monkeypatch.setattr(warc, "FILE_RECORDS", 7)
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    endless = "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"
    pages = [(i, f"http://a.example/{i}\r\nX: y", "é" * i) for i in range(1, 20)]
    pages += [(20, "u", fake * 3), (21, None, "WARC/1.1\r\n"), (22, "u", endless + "x"), (23, "u", None), (24, "u", ""),
              (25, "u", "x" * 100), (26, "u", "x" * 100), (27, "u", "x" * 99), (28, "u", "x" * 99), (29, "u", fake * 3)]
    folder = scratch(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(pages)
    first = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        source = first.setdefault(data, page_id) if len(data) >= 100 else page_id
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if source == page_id else ("revisit", source))


def test_scores_normalise_and_beat_word_frequencies(spark):
    rng = random.Random(3)
    follow = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}
    texts = []
    for i in range(600):
        words = ["a"]
        while len(words) < 80:
            words.append(rng.choice(follow[words[-1]]))
        texts.append((i, " ".join(words) + (f" rare{i}" if i % 2 else "")))
    texts += [(601, None), (602, ""), (None, "a b")]
    got = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string").repartition(2)).collect()
    counts, total = Counter(), 0
    for i, text in texts:
        if i is not None and zlib.crc32(str(i).encode()) % 10:
            counts.update([*(text or "").split(), None])
    total = sum(counts.values())
    by_id = dict(texts)
    for r in got:
        parts = [*(by_id[r.doc_id] or "").split(), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in parts)
        assert abs(r.base_score - base) < 1e-6 and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(parts), sum(counts[w] > 0 for w in parts))
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    model = language_model.LogBilinear(np.arange(5, dtype=np.uint64), np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    kinds = np.arange(language_model.CLASSES)
    chances = model.log_probabilities(kinds, np.tile([1, 2, 3, 4], (len(kinds), 1)))
    assert abs(np.exp(chances).sum() - 1) < 1e-4


def test_rare_words_are_scored_by_their_context(spark):
    rng = random.Random(5)
    # Made-up words, far more than have vectors of their own: one kind follows "left", the other "right".
    kinds = {"left": [f"w{i}ax" for i in range(1500)], "right": [f"w{i}by" for i in range(1500)]}
    texts = [(i, " ".join(f"{side} {rng.choice(kinds[side])}" for side in rng.choices(["left", "right"], k=60)))
             for i in range(1200)]
    pairs = [("left", "right"), ("right", "left")] * 20
    right = " ".join(f"{side} {kinds[side][i]}" for i, (side, _) in enumerate(pairs))
    wrong = " ".join(f"{side} {kinds[other][i ^ 1]}" for i, (side, other) in enumerate(pairs))
    assert sorted(right.split()) == sorted(wrong.split())
    unseen = [i for i in range(5000, 5100) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    texts += zip(unseen, [right, wrong], strict=True)
    got = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(2)).collect()}
    fits, clashes = (got[i] for i in unseen)
    assert fits.held_out and fits.n_known == 81 and abs(fits.base_score - clashes.base_score) < 1e-6
    assert fits.score > clashes.score + 10


def test_chances_of_all_words_add_up_to_one():
    rng = np.random.default_rng(1)
    cells = rng.integers(0, 9, (3, 3, 3, 3)).astype(np.float32)
    share = np.full(language_model.CLASSES, 1 / language_model.CLASSES)
    model = language_model.LogBilinear(np.arange(language_model.CLASSES - 1, dtype=np.uint64), share, cells=cells)
    model.weights += rng.normal(0, 0.3, len(model.weights)).astype(np.float32)
    parts = np.argwhere(cells > 0)
    kinds = np.concatenate([np.arange(language_model.CLASSES - 1), np.full(len(parts), language_model.CLASSES - 1)])
    parts = np.concatenate([np.zeros((language_model.CLASSES - 1, 4), np.int64), parts])
    chances = model.log_probabilities(kinds, np.tile([1, 2, 3, 4], (len(kinds), 1)), parts)
    assert abs(np.exp(chances).sum() - 1) < 1e-4


def test_licences_are_found_and_inherited(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/b/COPYING", licenses.NOTICES["GPL-3.0"]),
             (4, "a/b/y.py", "x\nSPDX-License-Identifier: Licensed under the Apache License, Version 2.0\nz"), (5, "d/z.py", "licence to sail"),
             (6, None, None), (7, "z.py", ""), (8, "a/x.py", None), (9, "ab/x.py", "")]
    got = licenses.scan_licenses(spark.createDataFrame(files, "file_id long, path string, text string"), licenses.templates(spark))
    assert {r.file_id: (r.license, r.inherited_from) for r in got.collect()} == {
        1: ("MIT", None), 2: ("GPL-3.0", "a/b"), 3: ("GPL-3.0", None), 4: ("Apache-2.0", None), 5: (None, None),
        6: (None, None), 7: (None, None), 8: ("MIT", "a"), 9: (None, None)}


def test_no_rows_give_no_rows(spark, docs):
    none = docs.limit(0)
    for result in (encode_texts(none), near_dups.near_duplicates(none), quality.judge(none), packing.pack_documents(none),
                   language_model.score_texts(none),
                   licenses.scan_licenses(none.select(F.col("doc_id").alias("file_id"), F.lit("a").alias("path"), "text"), licenses.templates(spark)),
                   vectors.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True))):
        assert result.collect() == []
    folder = scratch(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).collect() == []


def test_pipeline_keeps_only_what_each_stage_keeps(spark, docs):
    import corpus_pipeline

    docs = docs.drop("node", "n_words").withColumn("n_chars", F.length("text").cast("int"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "").cache()
        assert after.dtypes == docs.dtypes and 0 < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.where("piece = 0").count() == docs.count()
