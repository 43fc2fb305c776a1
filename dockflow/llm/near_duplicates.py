"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

A document is the set of its distinct five-word shingles, and two documents are
linked when their sets' Jaccard similarity reaches the threshold.  Signatures
only propose pairs; every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.llm.components import connected_components
from dockflow.llm.words import blocks, mix, shingles
from dockflow.session import stored

#: Registers of a signature, and registers that make up one band.  At a
#: similarity of 0.75 two documents share no band with a chance of 5e-6.
REGISTERS = 128
BAND = 4

_SKETCH = "doc_id bigint, n_shingles bigint, set_digest binary, bands array<bigint>"


def super_min_hash(elements: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit element hashes.

    In step j every element offers j plus a random fraction to the register at
    place j of its own random permutation, so one element's offers are spread
    over all registers and all ranks.  Steps end once no register could still
    be lowered.  Offers are integers, j in the upper and the fraction in the
    lower 32 bits.
    """
    lowest = np.full(registers, registers << 32, dtype=np.uint64)
    every = np.arange(len(elements))
    order = None
    for j in range(registers):
        if int(lowest.max()) < j << 32:
            break
        random = mix(elements, j + 1)
        place = j + ((random >> np.uint64(32)) * np.uint64(registers - j) >> np.uint64(32)).astype(np.int64)
        if order is None and j:
            order = np.tile(np.arange(registers, dtype=np.uint16), (len(elements), 1))
            order[every, first] = 0
        if j:
            register = order[every, place]
            order[every, place] = order[:, j] if j > 1 else np.where(first == 1, 0, order[:, 1])
        else:
            register = first = place
        np.minimum.at(lowest, register, (random & np.uint64(0xFFFFFFFF)) + np.uint64(j << 32))
    return lowest


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ids = batch.column("text"), batch.column("doc_id")
        counts, digests, bands = [], [], []
        for block in blocks(texts):
            for _, a, b in block.rows():
                found = np.unique(shingles(block.hashes[a:b]))
                counts.append(len(found))
                if not len(found):
                    digests.append(None)
                    bands.append(None)
                    continue
                digests.append(np.array([mix(found, 1).sum(), mix(found, 2).sum()]).tobytes())
                lowest = mix(super_min_hash(found))
                rows = lowest.reshape(-1, BAND)
                key = mix(rows[:, 0], 1) + mix(rows[:, 1], 2) + mix(rows[:, 2], 3) + mix(rows[:, 3], 4)
                bands.append(mix(key + np.arange(len(rows), dtype=np.uint64)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_digest", "bands"])


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            found = [np.unique(shingles(block.hashes[a:b])).view(np.int64) for _, a, b in block.rows()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.row, len(found)), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "shingles"])


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for block in blocks(column):
                for _, a, b in block.rows():
                    yield np.unique(shingles(block.hashes[a:b]))

        for batch in batches:
            linked = []
            for one, other in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True):
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "named")
    texts = stored(docs.join(named, "doc_id").select("doc_id", "text").dropDuplicates(["doc_id"]), "texts")
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(percent), "a bigint, b bigint"),
                  "confirmed")


def _across_groups(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of ``members`` (doc_id, g) from different groups g that can be similar enough.

    Of a set's n shingles, all but the (similarity * n - 1) most frequent ones form
    its prefix.  Two sets that are similar enough share a shingle of both prefixes,
    so no link is missed, while passages that many documents share stay outside.
    """
    texts = docs.join(members, "doc_id").dropDuplicates(["doc_id"])
    rows = stored(texts.select("doc_id", "text").mapInArrow(_shingle_lists, "doc_id bigint, shingles array<bigint>")
                  .select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("frequency"), "shingle"))
    outside = F.ceil(F.col("n") * percent / 100) - 1
    prefixes = stored(rows.join(common, "shingle").withColumn("rank", rank).where(F.col("rank") > outside)
                      .join(members, "doc_id").select("shingle", "doc_id", "n", "rank", "g"), "prefixes")
    # The largest group of a shingle need not be compared with itself.
    largest = (prefixes.groupBy("shingle", "g").count().groupBy("shingle")
               .agg(F.max_by("g", F.struct("count", "g")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    mixed = stored(prefixes.join(largest, "shingle"), "mixed")
    x, y = mixed.where("g <> largest").alias("x"), mixed.alias("y")
    # The rarest shingle that two sets share and all more frequent ones must be enough for the similarity.
    enough = F.least("x.rank", "y.rank") * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.g") != F.col("y.g")) & enough)
            .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents linked by 100 * |A and B| >= percent * |A or B|.

    ``docs`` needs doc_id and text; other columns are ignored.  Words are runs
    of anything but ASCII white space, with A-Z lower-cased.  Returns one row per
    row of ``docs``: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id reachable over links, itself included) and kept (whether
    doc_id is that smallest one).

    A text of one to four words is one shingle.  A null, empty or blank text has
    no shingles and no links.  Rows that repeat a doc_id are all returned; such
    rows with the same text agree in every column.  An empty table gives no rows.

    Documents with equal sets form one class, of which only the smallest doc_id
    goes on.  In every band's bucket all classes are compared with the one that meets most others.
    Where that leaves a bucket with several groups, its members are joined exactly, by
    the rarest shingles of their sets, as far as their groups differ.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketches, _SKETCH), "sketches")
    classes = stored(sketches.where("set_digest IS NOT NULL").groupBy("set_digest")
                     .agg(F.min("doc_id").alias("class_id")), "classes")
    chosen = stored(sketches.where("set_digest IS NOT NULL")
                    .join(classes.withColumnRenamed("class_id", "doc_id"), ["doc_id", "set_digest"], "left_semi")
                    .dropDuplicates(["doc_id", "set_digest"]), "chosen")
    members = chosen.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    shared = stored(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "shared")
    # Of many edited copies of one text, the least edited one meets most others, and more of them are similar to it.
    central = shared.groupBy("a").agg(F.sum("n").alias("met"))
    hubs = shared.join(central, "a").groupBy("band").agg(F.max_by("a", F.struct("met", -F.col("a"))).alias("hub"))
    pairs = shared.join(hubs, "band").where("a <> hub").select(
        F.greatest("a", "hub").alias("a"), F.least("a", "hub").alias("b")).distinct()
    links = _confirm(pairs, docs, percent)
    groups = stored(connected_components(links), "groups")

    grouped = (shared.join(groups.withColumnRenamed("id", "a"), "a", "left")
               .select("band", "a", F.coalesce("component_id", "a").alias("g")))
    mixed = grouped.groupBy("band").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high")
    rest = stored(grouped.join(mixed, "band").select(F.col("a").alias("doc_id"), "g").distinct(), "rest")
    if not rest.isEmpty():
        groups = stored(connected_components(links.union(_confirm(_across_groups(rest, docs, percent), docs, percent))),
                        "groups")

    class_groups = classes.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "set_digest", F.coalesce("component_id", "class_id").alias("component_id"))
    return (sketches.join(class_groups, "set_digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with the document of smallest doc_id of each group; see ``near_duplicates``.

    All columns are unchanged, and rows that repeat a kept doc_id all stay.
    """
    groups = near_duplicates(docs, percent)
    dropped = stored(groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept").select("doc_id"),
                     "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group in the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
