"""Importance resampling, against a plain version of its definition."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from dockflow.llm.resampling import crc32, highest_ranks, resample, resampling_ranks

DOCS = "doc_id bigint, text string, rank string"


def features(text, longest):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def by_definition(docs, target, longest=1, percent=10):
    s, t = (Counter(b for _, text in rows for b in features(text, longest)[1]) for rows in (docs, target))
    every_s, every_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (every_s + 10_000) / ((s[b] + 1) * (every_t + 10_000)))) for b in s}
    rows, long_enough = {}, []
    for i, text in docs:
        n, found = features(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows[i] = [len(found), weight, score, None]
        if n >= 20:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[:len(long_enough) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def sample_texts():
    draw = random.Random(9)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randrange(1, 7))) for _ in range(300)] + ["Ünï", "X2", "漢字"]
    texts = [(i, ", ".join(draw.choices(vocabulary[i % 7 * 40:], k=draw.randrange(0, 70)))) for i in range(400)]
    texts += [(1000, None), (1001, ""), (1002, "!!"), (1003, "z" * 200 + " end"), (1004, "LONG text. " * 40_000)]
    return texts, [(i, " ".join(draw.choices(vocabulary[:50], k=40))) for i in range(20)] + [(99, None)]


def test_draw_equals_its_definition(spark):
    texts, target = sample_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)
    wanted = spark.createDataFrame(target, "item_id bigint, text string")
    for longest in (1, 2):
        got = resampling_ranks(docs.repartition(5), wanted, longest=longest)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {r[0]: tuple(r[1:]) for r in got.collect()} == by_definition(texts, target, longest)
    drawn = resample(docs, wanted)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, r in by_definition(texts, target).items() if r[3]}


def test_odd_tables(spark):
    texts, target = sample_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)
    wanted = spark.createDataFrame(target, "item_id bigint, text string")
    assert resampling_ranks(docs.limit(0), wanted).collect() == []
    assert {r[0]: tuple(r[1:]) for r in resampling_ranks(docs, wanted.limit(0)).collect()} == by_definition(texts, [])
    repeated = docs.where("doc_id < 40").union(docs.where("doc_id < 40")).union(
        spark.createDataFrame([(None, "w " * 30, None)] * 2, DOCS))
    rows = resampling_ranks(repeated, wanted, percent=100).collect()
    ranks = sorted(r.rank for r in rows if r.rank)
    assert len(rows) == repeated.count() and ranks == list(range(1, len(ranks) + 1))


def test_ranks_of_many_ties_need_several_segments(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([5, 5, 5, 5, draw.randrange(50)])) for i in range(6000)]
    got = highest_ranks(spark.createDataFrame(rows, "doc_id bigint, score bigint").repartition(7), 60)
    want = {i: rank for rank, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0]))[:3600], 1)}
    assert {r.doc_id: r.rank for r in got.collect() if r.rank} == want and got.count() == 6000


def test_crc_of_words_at_once():
    words = [b"a", b"", b"some", bytes(range(1, 65)), bytes(200), "é漢".encode()]
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    data = np.frombuffer(b"".join(words), np.uint8)
    first = crc32(np.zeros(len(words), np.uint32), data, starts, ends)
    assert first.tolist() == [zlib.crc32(w) for w in words]
    assert crc32(first, data, starts, ends).tolist() == [zlib.crc32(w + w) for w in words]
