"""How a chain of document filters acts in every possible order.

Which filters a document fails is a mask.  Counts per mask and part of the corpus
are all that any order of the filters needs, however large the corpus.  They form a
decision diagram with one filter per level; swapping neighbouring levels turns it
into the diagram of the next order, and its all-pass path reads off every step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import factorial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


class Node(NamedTuple):
    """Documents that took the same way through the levels above."""

    weights: tuple[int, int, int]  #: documents, good ones, toxic ones
    passed: Node | None = None  #: those that pass this level's filter
    failed: Node | None = None


def _joined(passed: Node, failed: Node) -> Node:
    return Node(tuple(p + f for p, f in zip(passed.weights, failed.weights)), passed, failed)


def _diagram(masks: dict[int, tuple[int, int, int]], level: int, levels: int, mask: int = 0) -> Node:
    """The diagram with filter ``i``, whose failures set bit ``i``, on level ``i``."""
    if level == levels:
        return Node(masks.get(mask, (0, 0, 0)))
    return _joined(_diagram(masks, level + 1, levels, mask), _diagram(masks, level + 1, levels, mask | 1 << level))


@cache
def _swapped(node: Node, level: int) -> Node:
    """The same documents with the filters of ``level`` and the next one exchanged."""
    if level:
        return _joined(_swapped(node.passed, level - 1), _swapped(node.failed, level - 1))
    return _joined(_joined(node.passed.passed, node.failed.passed), _joined(node.passed.failed, node.failed.failed))


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places whose exchange with the next one leads through all orders of ``n`` things, each once."""
    if n < 2:
        return
    down = True
    # The last thing wanders from end to end; in between, the others take their next step.
    for other in [*neighbour_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if other is not None:
            yield other + 1 if down else other
        down = not down


def _all_steps(names: str):
    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        masks = {r.mask: (r.docs, r.good, r.toxic) for r in rows.itertuples()}
        fails = [sum(w[0] for m, w in masks.items() if m >> i & 1) for i in range(len(names))]
        unique = [masks.get(1 << i, (0,))[0] for i in range(len(names))]
        order, node, found, credit = list(range(len(names))), _diagram(masks, 0, len(names)), [], [0] * len(names)
        for swap in [*neighbour_swaps(len(names)), None]:
            text, at = "".join(names[i] for i in order), node
            for step, i in enumerate(order, 1):
                removed, good, toxic = at.failed.weights
                at = at.passed
                credit[i] += removed
                found.append((text, step, at.weights[0], removed, fails[i] - removed, unique[i], good, toxic, i))
            if swap is not None:
                order[swap], order[swap + 1] = order[swap + 1], order[swap]
                node = _swapped(node, swap)
        _swapped.cache_clear()
        part = rows["part"].iloc[0]
        return pd.DataFrame([(part, *f[:-1], credit[f[-1]]) for f in found],
                            columns=[c.split()[0] for c in _STEPS.split(", ")])
    return steps


def text_filters() -> dict[str, Column]:
    """When a text fails each filter, over its columns text and words.

    A: it has under 200 words; B: under half of its words are distinct; C: over 3 %
    of its characters are capitals A-Z; D: it holds one of # $ % & * |.
    """
    words = F.size("words")
    return {
        "A": words < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * words,
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.char_length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, Column]) -> DataFrame:
    """part, mask, docs, good, toxic: documents by the filters that they fail.

    Bit i of mask stands for the i-th of ``filters``, and the bit after them for a
    text that equals that of a smaller doc_id anywhere in ``docs``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    judged = docs.select("doc_id", F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
                         text.alias("text"), words.alias("words"))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    judged = judged.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", *kind).count()
    # Copies become one row for each kind; only those with the text's smallest doc_id are no repeats.
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    copies = rows.groupBy(*kind).agg(F.sum("count").alias("n"), F.min(F.struct(place.alias("id"), "count")).alias("least"))
    first = F.col("least.id") == F.min("least.id").over(Window.partitionBy("digest"))
    copies = copies.withColumn("firsts", F.when(first, F.col("least.count")).otherwise(0))
    repeated = F.col("mask").bitwiseOR(1 << len(filters))
    both = F.array(F.struct("mask", F.col("firsts").alias("n")),
                   F.struct(repeated.alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))
    return (copies.select("part", "good", "toxic", F.inline(both)).where("n > 0").groupBy("part", "mask")
            .agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang",
                        filters: dict[str, Column] | None = None, repeats: str = "E") -> DataFrame:
    """What each filter removes at each place of every order of the filters, per part of the corpus.

    ``filters`` names each by one letter, with the condition under which a document
    fails (``text_filters`` unless given); ``repeats`` names the one that removes
    texts equal to that of a smaller doc_id.  There are as many orders as
    permutations, so use no more than about seven.

    Returns a row for each value of the column ``part``, filter_order and step:
    kept and removed (documents), redundant (that fail this filter but were gone),
    unique_fails (that fail no other), good_lost and toxic_lost (removed ones
    labelled so) and shapley (the filter's removals summed over all orders).

    A null part counts as the empty one, a null text as empty, and a missing label as
    neither good nor toxic.  Rows that repeat a doc_id count each and are no copies
    of each other; a null doc_id is larger than all others.  An empty table gives no
    rows.
    """
    filters = text_filters() if filters is None else filters
    names = "".join(filters) + repeats
    if len(names) != len(filters) + 1 or factorial(len(names)) > 50_000:
        raise ValueError("name up to seven filters by one letter each")
    # At most one row per mask and part reaches a task.
    return failure_counts(docs, labels, part, filters).groupBy("part").applyInPandas(_all_steps(names), _STEPS)


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of five usual filters over the ``documents`` table, per language."""
    return filter_interactions(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                               spark.read.parquet(f"{tables_dir}/labels.parquet"))
