"""Filter orders, against filtering the documents again in every order."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from dockflow.llm.filter_audit import filter_interactions, neighbour_swaps

DOCS = "doc_id bigint, text string, lang string, good string"


def failures(docs):
    """The letters of the filters that each document fails."""
    failed = []
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed.append("".join(name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text),
            "E": any((t or "") == text and j < i for j, t, *_ in docs)}.items() if fails))
    return failed


def by_filtering(docs, labels):
    failed, rows = failures(docs), {}
    for part in {d[2] or "" for d in docs}:
        own = [(f, *labels.get(d[0], (0, 0))) for d, f in zip(docs, failed) if (d[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in own) - len(gone), sum(d[0] == name for d in own),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_every_order_equals_filtering_anew(spark):
    draw = random.Random(4)
    base = [" ".join(draw.choices([f"w{i}" for i in range(draw.choice([20, 400]))] + draw.choice([[], ["LOUD", "#"], ["Mr"]]),
                                  k=draw.choice([30, 199, 200, 260]))) for _ in range(40)]
    docs = [(i, draw.choice(base), draw.choice(["en", "fr", None, ""]), "x") for i in range(150)]
    docs += [(500, None, "en", "x"), (501, "", "en", "x"), (502, "\u00a0 long " * 30_000, "xx", "x"), (3, docs[3][1], docs[3][2], "x")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)}
    table = spark.createDataFrame(docs, DOCS)
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    got = filter_interactions(table.repartition(3), known)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == by_filtering(docs, labels)
    assert filter_interactions(table.limit(0), known).collect() == []
    unlabelled = filter_interactions(table, known.limit(0)).collect()
    assert len(unlabelled) == len(got.collect()) and not any(r.good_lost or r.toxic_lost for r in unlabelled)


def test_own_filters_and_parts(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "p"), (2, "a b", "en", "q"), (3, "c", "fr", "q"), (None, "c", "fr", None)], DOCS)
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = filter_interactions(docs, none, part="good", filters={"S": F.size("words") < 2}, repeats="R").collect()
    steps = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant) for r in rows}
    assert steps["q", "SR", 1] == (1, 1, 0) and steps["q", "SR", 2] == (0, 1, 0)
    assert steps["", "SR", 2] == (0, 0, 1) and steps["p", "RS", 2] == (1, 0, 0)
    with pytest.raises(ValueError):
        filter_interactions(docs, none, filters={"long name": F.size("words") < 2})


def test_neighbour_swaps_visit_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), [tuple(range(n))]
        for i in neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.append(tuple(order))
        assert sorted(seen) == sorted(permutations(range(n)))
