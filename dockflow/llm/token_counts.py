"""Token totals by source, language and tokenizer, kept current by signed changes."""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import scratch_path

#: How a text is cut before byte pairs are merged; belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in pieces cut before a blank, where the pattern also cuts.
_PIECE = 100_000

_TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _PIECE:
        end = start + _PIECE
        while end < len(text) and not (text[end] == " " and text[end - 1].isalnum()):
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _counted(vocabulary: bytes):
    held = []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            # Needed on executors only, so that other operators work where it is not installed.
            import tiktoken
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines() if vocabulary else [])}
            held.append(tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
        encode = held[0].encode_ordinary
        for batch in batches:
            tokens = [sum(len(encode(p)) for p in _pieces(t)) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("lang"), batch.column("sign"), pa.array(tokens, pa.int64())],
                names=["source", "lang", "sign", "tokens"])
    return count


def token_delta(changes: DataFrame, vocabulary_path: str) -> DataFrame:
    """What ``changes`` add to the totals: source, lang, tokenizer, documents, tokens.

    ``changes`` has text, source, lang and sign: 1 for a document that comes in, -1
    for one that goes.  A revised document is both, with its old and its new text.
    The tokenizer's version is the name of its vocabulary file.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()
    counted = changes.select("text", "source", "lang", F.col("sign").cast("bigint").alias("sign")).mapInArrow(
        _counted(vocabulary), "source string, lang string, sign bigint, tokens bigint")
    version = os.path.splitext(os.path.basename(vocabulary_path))[0]
    return (counted.groupBy("source", "lang")
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
            .select("source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens"))


def _committed(spark: SparkSession, rollup: str) -> dict[str, str]:
    """Folder of each committed batch; a repeated batch counts by its first folder only."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{rollup}/*/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    folders = sorted(f.getPath().getParent().toString() for f in found or [])
    return {f.rsplit("/", 2)[1]: f for f in reversed(folders)}


def commit_changes(changes: DataFrame, rollup: str, batch: str, vocabulary_path: str) -> bool:
    """Add a batch of changes to the totals in folder ``rollup``, once.

    A batch that has been committed before is left alone and False is returned, so
    a job that fails can simply run again.  A batch counts from the moment that its
    folder is complete.
    """
    name = f"batch-{batch}"
    if name in _committed(changes.sparkSession, rollup):
        return False
    token_delta(changes, vocabulary_path).write.parquet(f"{rollup}/{name}/{uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current totals: source, lang, tokenizer, documents, tokens.

    Null sources and languages are groups of their own.  A group whose documents
    have all gone is left out.  Null and empty texts have no tokens but count as
    documents.  Without any batch there are no rows.
    """
    folders = list(_committed(spark, rollup).values())
    deltas = spark.read.schema(_TOTALS).parquet(*folders) if folders else spark.createDataFrame([], _TOTALS)
    return (deltas.groupBy("source", "lang", "tokenizer")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 OR tokens <> 0"))


def document_token_totals(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token totals after the whole ``documents`` table has come in as one batch.

    The vocabulary defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    vocabulary_path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rollup = scratch_path(spark, "token-totals")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    commit_changes(docs.withColumn("sign", F.lit(1)), rollup, "documents", vocabulary_path)
    return token_totals(spark, rollup)
