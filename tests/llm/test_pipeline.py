"""The five stages from raw documents to a training mix, on made-up documents with known faults."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from dockflow.session import stored

DOCS = "doc_id bigint, text string, lang string, source string, repetition int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(12)
    folder = str(tmp_path_factory.mktemp("corpus"))

    def prose(n):
        return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(n))
    texts = {i: prose(draw.randrange(60, 160)) for i in range(150)}
    texts |= {200 + i: " ".join(["SPAM!!"] * (30 + i)) for i in range(60)}  # bad
    texts |= {300 + i: texts[i] for i in range(10)}  # exact copies; the larger doc_id stays
    texts |= {400 + i: texts[20 + i] + " one more sentence" for i in range(10)}  # near copies; the smaller one stays
    item = prose(12)
    texts |= {500 + i: f"{prose(40)} {item.upper()} {prose(40)}" for i in range(5)}  # hold a benchmark passage
    texts |= {600: prose(30_000)}
    rows = [(i, t, "en", draw.choice(["a", "a", "a", "b", None]), 7) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 200 <= i < 260), 0) for i in texts if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_removes_its_own_faults_and_nothing_else(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        columns, docs = docs.columns, stored(stage(spark, docs, corpus), "kept")
        assert docs.columns == columns, name
        gone.append(before - {r.doc_id for r in docs.select("doc_id").collect()})
    assert gone == [set(range(200, 260)), set(range(10)), set(range(400, 410)), set(range(500, 505))]
    mixed = stored(corpus_pipeline.STAGES[-1][1](spark, docs, corpus), "mixed")
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in docs.collect()}
    assert Counter(map(tuple, corpus_pipeline.run(spark, corpus).collect())) == Counter(map(tuple, mixed.collect()))


def test_empty_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, corpus), "none")
        assert docs.count() == 0
