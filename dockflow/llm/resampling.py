"""Documents drawn in proportion to how much they resemble a target corpus.

Importance resampling over hashed word features: a document weighs what its words
are likelier in the target than in the corpus, random noise turns weights into a
draw without replacement, and the highest scores win.  The ranks are exact and come
from a parallel sort by regular sampling, so no task sees more than its segment.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.llm.words import Block, blocks
from dockflow.session import stored

#: Bytes of words: ASCII digits and letters, and every non-ASCII character.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[:128] = [chr(c).isalnum() for c in range(128)]

#: Samples taken from the sorted runs for each segment that they are to mark out.
_SAMPLES = 32

_KEY = np.dtype([("low", np.int64), ("place", np.int64)])
_LONG_WORD = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def crc32(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Continue the CRC-32 values ``before`` with the bytes of one word each, all words at a time."""
    state = ~before
    lengths = ends - starts
    left = np.flatnonzero((lengths > 0) & (lengths <= _LONG_WORD))
    for byte in range(_LONG_WORD):
        if not len(left):
            break
        now = state[left]
        state[left] = _CRC[(now ^ data[starts[left] + byte]) & 0xFF] ^ now >> 8
        left = left[lengths[left] > byte + 1]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        state[i] = ~np.uint32(zlib.crc32(data[starts[i]:ends[i]], int(before[i])))
    return ~state


def _features(block: Block, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run length from 1 to ``longest``: first word and bucket of every run that lies within one text."""
    at = np.arange(len(block.starts))
    after = np.repeat(block.first[1:], np.diff(block.first))
    values = crc32(np.zeros(len(at), np.uint32), block.data, block.starts, block.ends)
    yield at, values % buckets
    for more in range(1, longest):
        inside = at + more < after[at]
        at, values = at[inside], values[inside]
        none = np.zeros(len(at), np.int64)
        values = crc32(values, np.frombuffer(b" ", np.uint8), none, none + 1)
        values = crc32(values, block.data, block.starts[at + more], block.ends[at + more])
        yield at, values % buckets


def _bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; ``buckets`` numbers in all come back."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column("text"), _IN_WORD):
                for _, found in _features(block, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = np.zeros(buckets)
    for bucket, n in (texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def _weighed(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean gain of the features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for block in blocks(batch.column("text"), _IN_WORD):
                gained, counted = (np.zeros(len(block.starts) + 1, np.int64) for _ in range(2))
                for at, found in _features(block, longest, len(gains)):
                    gained[at + 1] += gains[found]
                    counted[at + 1] += 1
                words.append(np.diff(block.first))
                features.append(np.diff(np.cumsum(counted)[block.first]))
                sums.append(np.diff(np.cumsum(gained)[block.first]))
            n = np.concatenate(features)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(words)), pa.array(n),
                 pa.array(np.concatenate(sums) // np.maximum(n, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _splitters(rows: DataFrame, count: int, segments: int) -> np.ndarray:
    """Keys that cut ``count`` rows into about ``segments`` equal parts.

    Every task sorts its rows into a run and gives each so-many-th of it; of all
    these samples in order, each so-many-th is a splitter.
    """
    step = max(1, count // (_SAMPLES * segments))
    place_in_run = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    samples = (rows.select("low", "place").sortWithinPartitions("low", "place")
               .withColumn("at", place_in_run).where(F.col("at") % step == step // 2).select("low", "place").collect())
    return np.sort(np.array([tuple(s) for s in samples], dtype=_KEY))[_SAMPLES::_SAMPLES]


def highest_ranks(rows: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to ``rows`` (score, doc_id, ...): 1, 2, 3 ... for the ``percent`` % of highest scores, else null.

    Equal scores rank by doc_id, a null one last.  Splitters deal the rows to
    segments; the counts of the segments before one say at which rank it starts.
    Only the segments that reach the drawn share are exchanged and sorted.
    """
    columns = rows.columns
    rows = rows.withColumns({"low": -F.col("score"), "place": F.coalesce("doc_id", F.lit((1 << 63) - 1))})
    count = rows.count()
    take = count * percent // 100
    splitters = _splitters(rows, count, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.empty(len(batch), dtype=_KEY)
            for name in _KEY.names:
                keys[name] = batch.column(name)
            segment = np.searchsorted(splitters, keys, side="right") if len(splitters) else np.zeros(len(keys), int)
            yield batch.append_column("segment", pa.array(segment, pa.int32()))

    dealt = rows.schema.simpleString()[len("struct<"):-1] + ",segment:int"
    dealt = stored(rows.mapInArrow(deal, dealt), "segments")
    sizes = np.zeros(len(splitters) + 1, dtype=np.int64)
    for segment, n in dealt.groupBy("segment").count().collect():
        sizes[segment] = n
    before = [0, *accumulate(sizes.tolist())][:-1]
    reached = sum(b < take for b in before)
    merged = F.row_number().over(Window.partitionBy("segment").orderBy("low", "place"))
    rank = F.lit(before[:max(reached, 1)])[F.col("segment")] + merged
    drawn = dealt.where(F.col("segment") < reached).withColumn("rank", F.when(rank <= take, rank).cast("long"))
    rest = dealt.where(F.col("segment") >= reached).withColumn("rank", F.lit(None).cast("long"))
    return drawn.union(rest).select(*columns, "rank")


def resampling_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw the ``percent`` % of documents that a target corpus makes likeliest.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z lower-cased.  Features are all runs of 1 to ``longest`` words, hashed into
    ``buckets``.  A bucket's gain is 1000 times the log of how much more frequent it
    is in ``target`` than in ``docs``, a document's weight the mean gain of its
    features, and its score the weight with Gumbel noise, which depends on
    ``seed`` and doc_id only.

    Returns one row per row of ``docs``: doc_id, n_features, weight, score and rank
    (1 for the highest score; null if not drawn).  Only documents of ``min_words``
    words or more take part.

    Null and empty texts have no features and weight 0.  Rows that repeat a doc_id
    take part each; a null doc_id draws its noise as an empty one and ranks last
    among equal scores.  An empty target makes rare features the better ones.  An
    empty table gives no rows.  Other columns are ignored.
    """
    here, there = _bucket_counts(docs, longest, buckets), _bucket_counts(target, longest, buckets)
    odds = (there + 1) * (here.sum() + buckets) / ((here + 1) * (there.sum() + buckets))
    gains = np.floor(1000 * np.log(odds)).astype(np.int64)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(_weighed(docs, gains, longest).withColumn("score", F.col("weight") + noise), "scored")
    result = ["doc_id", "n_features", "weight", "score"]
    ranked = highest_ranks(scored.where(F.col("n_words") >= min_words).select(*result), percent)
    short = scored.where(F.col("n_words") < min_words).select(*result, F.lit(None).cast("long").alias("rank"))
    return ranked.union(short)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, **options) -> DataFrame:
    """The documents that ``resampling_ranks`` draws, all columns unchanged."""
    drawn = resampling_ranks(docs, target, percent, **options).where("rank IS NOT NULL").select("doc_id").distinct()
    return docs.alias("d").join(drawn.alias("r"), F.expr("d.doc_id <=> r.doc_id"), "left_semi")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the ``documents`` table that resembles the ``benchmark`` table most, drawn at random by weight."""
    return resampling_ranks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
