"""Decontamination, mixing, quality and language, on small invented texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from dockflow.llm.decontamination import contamination, drop_contaminated
from dockflow.llm.language import identify_language, language_prototypes
from dockflow.llm.mixture import mix, mixture
from dockflow.llm.quality import drop_low_quality, score_quality

DOCS = "doc_id bigint, text string, lang string, source string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def hit_words(text, items, length=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        test = words(item)
        size = min(length, len(test))
        for i in range(len(test) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == test[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item_id))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_contamination_equals_brute_force(spark):
    draw = random.Random(5)
    some = [draw.choice(["É1", "é1", "b", "c", "dd"]) for _ in range(400)]
    items = [(1, " ".join(some[:25])), (2, "Short, item"), (10, "b"), (3, None), (4, "!!"), (5, " ".join(some[40:50])),
             (6, "never seen " * 8)]
    rows = [(1, " ".join(some)), (2, "a SHORT--item here"), (3, None), (4, ""), (5, "clean text only"),
            (6, "x " * 3 + ". ".join(some[3:20])), (6, "the same id"), (7, " ".join(some[41:50]))]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], DOCS)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
                 for r in contamination(docs, benchmark).collect())
    assert got == sorted((i, *hit_words(t, items)) for i, t in rows)
    assert contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark).columns == docs.columns


def test_contamination_of_a_row_without_doc_id(spark):
    item = "nine of ten words here are enough to be found again"
    docs = spark.createDataFrame([(None, f"so {item} today", "en", "s"), (1, "clean text only", "en", "s")], DOCS)
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    got = {r.doc_id: (r.n_items, r.contaminated) for r in contamination(docs, benchmark).collect()}
    assert got == {None: (1, True), 1: (0, False)}
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [1]


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 60)), "en", draw.choice(["big"] * 6 + ["a", "b", None]))
            for i in range(300)]
    return spark.createDataFrame([*rows, (900, None, None, "a"), (901, "", None, "empty")], DOCS)


def test_mixture_reaches_its_targets(corpus):
    rows = mixture(corpus).collect()
    source = {r.doc_id: r.source for r in corpus.collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size
    order = ["a", "b", "big", "empty", None]
    weight = dict(zip(order, (5, 2, 1, 5, 2)))
    capped, want = set(), {}
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(weight[s] for s in order if s not in capped)
        over = {s for s in order if s not in capped and weight[s] * level > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    want = {s: 3 * sizes[s] if s in capped else weight[s] * level for s in order}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in order)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture(corpus).collect()))
    assert mixture(corpus.limit(0)).collect() == []


def test_mix_repeats_documents_as_often_as_counted(corpus):
    counted = {r.doc_id: r.taken for r in mixture(corpus).collect() if r.taken}
    mixed = Counter()
    for r in mix(corpus).collect():
        mixed[r.doc_id] += len(r.text.split())
    assert mixed == counted


def test_quality_learns_from_labels_and_reads_only_texts(spark):
    draw = random.Random(1)
    good = [" ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(60)) for _ in range(80)]
    bad = [" ".join(["SPAM!!"] * draw.randrange(20, 90)) for _ in range(40)]
    rows = [(i, t, "en", "s") for i, t in enumerate(good + bad)] + [(500, None, None, None), (501, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i < 80), 0) for i in range(0, 120, 2)] + [(7, None, 0), (999, 0, 0)],
                                   "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].predicted == int(i < 80) for i in range(120))
    assert {r.doc_id for r in drop_low_quality(docs, labels).collect()} >= set(range(80))
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {1.0}
    assert score_quality(docs.limit(0), labels).collect() == []


def test_languages(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    prototypes = language_prototypes(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1")
    right = identify_language(held_out, prototypes).join(held_out, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.97 * held_out.where("lang IS NOT NULL").count()
    odd = spark.createDataFrame([(1, None, "en", "s"), (2, "", "en", "s"), (3, "12 !", None, None), (4, "x", None, None)], DOCS)
    assert [r.lang_pred == "und" for r in identify_language(odd, prototypes).orderBy("doc_id").collect()] == [True] * 3 + [False]
    assert language_prototypes(docs.limit(0)) == {}
    assert {r.lang_pred for r in identify_language(odd, {}).collect()} == {"und"}
