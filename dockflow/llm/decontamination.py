"""Benchmark decontamination: documents that contain passages of test items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.joins import broadcast_if_small
from dockflow.session import stored

#: A word is a run of ASCII letters and digits and of all non-ASCII characters.
_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """A text's words in order, with only A-Z lower-cased."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _NO_WORD), "")


def _block_size(length: int) -> int:
    """The largest size of which every run of ``length`` words holds a whole aligned block."""
    return (length + 1) // 2


def _runs(words: DataFrame, keys: list[str], size: int, step: int) -> DataFrame:
    """``keys``, size, pos (first word, from 0) and hash of the runs of ``size`` words that start every ``step`` words."""
    count = F.floor((F.size("words") - size) / step).cast("int")
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(0), count))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i * step + 1, F.lit(size))))
    # The outer form keeps the optimizer from filtering on the array first, which would compute it twice.
    return (words.select(*keys, F.posexplode_outer(hashes).alias("pos", "hash"))
            .select(*keys, F.lit(size).alias("size"), (F.col("pos") * step).alias("pos"), "hash"))


def _benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """item_id, length, hash, passage: every window of every item."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(length))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return stored(items.select("item_id", size.alias("length"), "words", F.explode(starts).alias("start"))
                  .select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("passage"))
                  .distinct(), "windows")


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Which words of which documents also stand in benchmark items.

    A window is ``length`` consecutive words of an item, or all words of a shorter
    one.  Every word of a document that lies in any occurrence of a window is hit.
    Hashes of windows only find candidates; each is confirmed word by word.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit, n_items (items
    with a window in the document), items_sha256 (of their item_ids, sorted as
    strings and joined by commas; of the empty string if there is none),
    contaminated (n_hit > 0) and hit_spans (array of first and last hit word,
    from 0; null if clean).

    Null and empty texts have no words, in documents and items alike.  Items
    without words match nothing.  An item_id that repeats counts once; a null
    item_id is not counted.  Rows that repeat a doc_id are judged by their own
    texts.  An empty benchmark leaves every document clean, and an empty table
    gives no rows.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    windows = _benchmark_windows(benchmark, length)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    counted = docs.select("doc_id", "text_key", F.greatest(F.size(_words(F.col("text"))), F.lit(0)).cast("long")
                          .alias("n_words"))
    keys = ["doc_id", "text_key"]
    if lengths:
        found = stored(_confirmed(docs, _candidates(docs, windows, lengths), windows), "found")
    else:
        found = None
    return _report(counted, found, keys)


def _candidates(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Places (pos, length) in documents at which a window may occur.

    A document is cut into aligned blocks, half as long as a window.  A window
    that occurs in it covers at least one whole block, so looking up the blocks
    in the set of all the benchmark's runs of that size finds every occurrence.
    """
    sizes = sorted({_block_size(n) for n in lengths})
    passages = windows.select("length", F.col("passage").alias("words")).distinct()
    runs = words = None
    texts = docs.select("doc_id", "text_key", _words(F.col("text")).alias("words"))
    for size in sizes:
        own = passages.where(F.col("length").isin([n for n in lengths if _block_size(n) == size]))
        some, every = _runs(own, ["length"], size, 1), _runs(texts, ["doc_id", "text_key"], size, size)
        runs, words = (some, every) if runs is None else (runs.union(some), words.union(every))
    runs = stored(runs.select("length", "size", "hash").distinct(), "runs")
    hits = words.join(broadcast_if_small(runs), ["size", "hash"])
    first = F.greatest(F.lit(0), F.col("pos") - F.col("length") + F.col("size"))
    return stored(hits.select("doc_id", "text_key", "length", F.explode(F.sequence(first, "pos")).alias("pos"))
                  .distinct(), "hits")


def _confirmed(docs: DataFrame, hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document with confirmed hits: n_hit, items and hit_spans."""
    keys = ["doc_id", "text_key"]
    places = hits.groupBy(*keys).agg(F.collect_list(F.struct("pos", "length")).alias("places"))
    same = F.expr("a.doc_id <=> b.doc_id AND a.text_key = b.text_key")
    # The scan keeps the few documents with hits before any text is shuffled.
    named = broadcast_if_small(stored(hits.select(keys).distinct(), "named"))
    texts = docs.alias("a").join(named.alias("b"), same, "left_semi").dropDuplicates(keys)
    texts = texts.alias("a").join(places.alias("b"), same).select("a.*", "places")
    # Stored, as each text would otherwise be split anew for every place in it.
    passages = (stored(texts.select(*keys, "places", _words(F.col("text")).alias("words")), "words")
                .select(*keys, F.explode(F.transform("places", lambda p: F.struct(
                    p["pos"].alias("pos"), F.slice("words", p["pos"] + 1, p["length"]).alias("passage")))).alias("p"))
                .select(*keys, "p.pos", "p.passage"))
    true = stored(passages.join(windows.select("passage").distinct(), "passage"), "true")
    items = (true.select(*keys, "passage").distinct().join(windows.where("item_id IS NOT NULL"), "passage")
             .groupBy(*keys).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    # Merge overlapping or touching runs of hit words, from left to right.
    spans = (true.groupBy(*keys)
             .agg(F.array_sort(F.collect_set(F.struct(F.col("pos").alias("first"),
                                                      (F.col("pos") + F.size("passage") - 1).alias("last")))).alias("s")))
    reach = F.aggregate(
        "s", F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(F.greatest(a["last"], x["last"]).alias("last"),
                              (a["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(a["last"], x["first"] - 1)))
                              .alias("n")))
    hit = spans.select(*keys, reach["n"].alias("n_hit"), F.col("s").alias("hit_spans"))
    return hit.alias("a").join(items.alias("b"), same, "left").select("a.*", "items")


def _report(counted: DataFrame, found: DataFrame | None, keys: list[str]) -> DataFrame:
    if found is None:
        joined = counted.withColumns({"n_hit": F.lit(None).cast("long"), "items": F.lit(None).cast("array<string>"),
                                      "hit_spans": F.lit(None).cast("array<struct<first:int,last:int>>")})
    else:
        joined = counted.alias("d").join(
            found.alias("f"), F.expr("d.doc_id <=> f.doc_id AND d.text_key = f.text_key"), "left").select(
            "d.*", "n_hit", "items", "hit_spans")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), "hit_spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; see ``contamination``."""
    found = stored(contamination(docs, benchmark, length).where("contaminated").select("doc_id").distinct(), "leaks")
    return docs.alias("d").join(found.alias("f"), F.expr("d.doc_id <=> f.doc_id"), "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the whole ``benchmark`` table."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
