"""Exact duplicate documents by a stateful stream with disk-backed keyed state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.joins import broadcast_if_small
from dockflow.session import scratch_path, stored

#: Keyed state on disk.  Each partition's store is small, so none reserves disk space ahead.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _stream_state(spark: SparkSession, content: str, schema, checkpoint: str) -> DataFrame:
    """(digest, keep, n): what the keyed state holds after all of ``content`` has streamed in.

    Per digest the state retains the largest doc_id with the place of its row in
    the content table, and how many rows had that digest.  It never expires.
    """
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        arrivals = spark.readStream.schema(schema).parquet(content)
        state = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                               F.count("*").alias("n"))
        (state.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    held = spark.read.format("statestore").load(checkpoint)
    keep, n = (F.col("value").getField(f) for f in held.schema["value"].dataType.names)
    return held.select(F.col("key.digest").alias("digest"), keep.alias("keep"), n.alias("n"))


def _decide(docs: DataFrame, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The content table (document, doc_id, row, digest), and per row of it: row, doc_id, digest, keep, n."""
    spark = docs.sparkSession
    content = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), "doc_id",
                          digest(F.coalesce("text", F.lit(""))).alias("digest"), F.monotonically_increasing_id().alias("row"))
    path = scratch_path(spark, "content")
    content.write.parquet(path)
    schema = content.schema
    content = spark.read.schema(schema).parquet(path)
    text = F.coalesce("document.text", F.lit(""))
    state = stored(_stream_state(spark, path, schema, scratch_path(spark, "state")), "digests")

    # A hit is only a copy if all bytes agree: group the hits' whole texts.  Only those are shuffled.
    short = F.xxhash64("digest").alias("short")
    copied = stored(state.where("n > 1").select(short).distinct(), "copied")
    hits = (content.select("digest", text.alias("text"), short).join(broadcast_if_small(copied), "short", "left_semi")
            .select("digest", "text"))
    collided = stored(hits.distinct().groupBy("digest").count().where("count > 1").select("digest"), "collided")
    rows = content.select("row", "doc_id", "digest").join(state, "digest")
    if collided.isEmpty():
        return content, rows
    mixed = content.join(collided, "digest").select("row", "doc_id", "digest", text.alias("text"))
    split = mixed.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n"))
    return content, rows.join(collided, "digest", "left_anti").select("digest", "row", "doc_id", "keep", "n").union(
        mixed.join(split, ["digest", "text"]).select("digest", "row", "doc_id", "keep", "n"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which rows of ``docs`` have the same text, and which one of them stays.

    Returns one row per row of ``docs``: doc_id, keep_id (the largest doc_id with
    that text), group_size, kept and text_sha256.  Texts are compared unchanged,
    byte for byte; ``digest`` only brings candidates together.

    A null text counts as empty, so null and empty texts are copies of each other.
    Of rows that repeat both doc_id and text exactly one is kept.  A null doc_id
    is smaller than all others.  An empty table gives no rows.  Only doc_id and
    text are read.
    """
    content, rows = _decide(docs.select("doc_id", "text"), digest)
    if digest is not sha256:
        rows = rows.join(content.select("row", sha256(F.coalesce("document.text", F.lit(""))).alias("text_sha256")), "row")
    else:
        rows = rows.withColumn("text_sha256", F.col("digest"))
    return rows.select("doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                       (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged; see ``exact_duplicates``."""
    content, rows = _decide(docs, sha256)
    dropped = stored(rows.where(F.col("row") != F.col("keep.row")).select("row"), "dropped")
    return content.join(dropped, "row", "left_anti").select("document.*")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's exact-duplicate group in the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
