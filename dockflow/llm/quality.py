"""Text quality by a sparse rule ensemble over document statistics.

Shallow trees propose rules, each the conjunction of conditions on the way to one
of their nodes.  A logistic regression with an L1 penalty weighs the rules and
drops most of them.  The remaining ones are compiled into one Spark expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.words import blocks, mix
from dockflow.session import stored

#: What is measured of a text.  Shares are of its bytes, words or letters.
STATISTICS = (
    "word_count", "word_length", "upper_share", "digit_share", "symbol_share", "bar_share", "space_share",
    "distinct_share", "top_word_share", "repeat_share", "distinct_pair_share", "words_per_line")

_KINDS = np.zeros((6, 256), dtype=np.int64)
_KINDS[0, 65:91] = 1  # upper case
_KINDS[1, 97:123] = 1  # lower case
_KINDS[2, 48:58] = 1  # digits
_KINDS[3, [ord(c) for c in "!\"#$%&*+/<=>@[\\]^_`{}~"]] = 1  # symbols that prose seldom has
_KINDS[4, ord("|")] = 1
_KINDS[5, 10] = 1


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for block in blocks(batch.column("text"), lower=False):
            lengths = block.ends - block.starts
            for _, a, b in block.rows():
                n = b - a
                if not n:
                    rows.append([0.0] * len(STATISTICS))
                    continue
                words = block.hashes[a:b]
                data = block.data[block.starts[a]:block.ends[b - 1]]
                upper, lower, digits, symbols, bars, breaks = _KINDS @ np.bincount(data, minlength=256)
                counts = np.unique(words, return_counts=True)[1]
                pairs = len(np.unique(mix(words[:-1]) + words[1:])) if n > 1 else 1
                letters = int(lengths[a:b].sum())
                rows.append([n, letters / n, upper / max(upper + lower, 1), digits / len(data), symbols / len(data),
                             bars / len(data), 1 - letters / len(data), len(counts) / n, counts.max() / n,
                             float((words[1:] == words[:-1]).mean()) if n > 1 else 0.0, pairs / max(n - 1, 1),
                             n / (breaks + 1)])
        values = np.array(rows, dtype=float).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, values.T)],
                                         names=["doc_id", *STATISTICS])


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``STATISTICS`` of every row's whole text; all 0 for a text without words."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _measured, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


Rule = tuple[tuple[str, str, float], ...]  #: conditions (statistic, "<=" or ">", threshold) that must all hold


def _tree_rules(tree: str) -> set[Rule]:
    """The rules of all nodes of a decision tree, from its printed form."""
    rules, path = set(), []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted({p[1] for p in path})))
    return rules


def _holds(rule: Rule) -> Column:
    return reduce(and_, (F.col(s) <= t if op == "<=" else F.col(s) > t for s, op, t in rule))


def fit_rules(measured: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001,
              seed: int = 7) -> Column:
    """The probability of quality 1, as an expression over ``STATISTICS``.

    ``measured`` has those and quality (0 or 1).  With one class only, or no rows,
    it is the constant (rows of quality 1 + 1) / (rows + 1), so that without any
    evidence nothing counts as bad.
    """
    n, good = measured.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    if good in (0, n):
        return F.lit((good + 1) / (n + 1))
    label = F.col("quality").cast("double").alias("label")
    rows = measured.select(label, array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(set().union(*(_tree_rules(t.toDebugString) for t in forest.trees)))
    if not rules:
        return F.lit((good + 1) / (n + 1))
    held = stored(measured.select(label, array_to_vector(F.array(*(_holds(r).cast("double") for r in rules)))
                                  .alias("features")), "rules")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    parts = [F.when(_holds(r), float(w)).otherwise(0.0) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return 1 / (1 + F.exp(-reduce(add, parts, F.lit(float(lasso.intercept)))))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  max_labelled: int = 20_000) -> DataFrame:
    """Score how likely each document's text is of quality 1.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1).  Rules
    are learnt from at most ``max_labelled`` labelled documents, drawn by a hash of
    doc_id, and only where ``learn_from``, a condition on doc_id, holds.

    Returns one row per row of ``docs``: doc_id, score (0 to 1) and predicted (1 if
    the score is 0.7 or more).  Only the text counts, so equal texts score alike.
    Null and empty texts are scored as texts without words.  Labels that are null
    or belong to no document are ignored; a doc_id that repeats in ``labels`` counts
    each time.  Without labels every document scores 1.  An empty table gives no
    rows.
    """
    measured = stored(statistics(docs), "statistics")
    known = labels.select("doc_id", "quality").where("quality IN (0, 1)")
    if learn_from is not None:
        known = known.where(learn_from)
    drawn = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", *STATISTICS).limit(max_labelled)
    score = fit_rules(stored(drawn.select("quality", *STATISTICS), "labelled"))
    return measured.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text is predicted to be of quality 0.

    Rows that share a doc_id but not a text are all kept if one of them is good.
    """
    scored = score_quality(docs, labels).groupBy("doc_id").agg(F.max("predicted").alias("good"))
    rejected = stored(scored.where("good = 0").select("doc_id"), "rejected")
    return docs.alias("d").join(rejected.alias("r"), F.expr("d.doc_id <=> r.doc_id"), "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt without the quarter of documents held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
