"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.operators.numbering import number_rows
from dockflow.session import stored

#: Words are runs of anything but ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS_LOG2 = 12


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _ticket(seed: int) -> Column:
    """A document's place in its source's random order; the same in every run."""
    return F.xxhash64("doc_id", F.lit(seed))


def _bucket() -> Column:
    return F.shiftrightunsigned("ticket", 64 - _BUCKETS_LOG2)


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add each source's target to ``sources`` (weight, source_size, ...).

    All sources together get as many words as they hold, shared by weight.  A
    source that would exceed ``max_epochs`` times its size is clamped there, and
    the excess is shared out again by weight, until no source is above its cap.
    Only sums over sources come back to the caller in each turn.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = before = None
    while level is None or level != before:
        over = F.lit(False) if level is None else F.col("weight") * level > cap
        used, open_weight = sources.agg(F.sum(F.when(over, cap).otherwise(0.0)),
                                        F.sum(F.when(over, 0.0).otherwise(F.col("weight").cast("double")))).first()
        if not open_weight:
            break
        before, level = level, (total - used) / open_weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(float(level or 0.0))))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3,
                seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """What each document and each source contributes to the mix: (documents, sources).

    Sources in code-point order, null last, get ``weights`` in turn.  Every source
    is taken whole as often as its target allows.  The rest comes from its
    documents in a seeded random order; the one at which the target is reached
    gives only its first words, so a source's taken words equal its target up to
    rounding.
    """
    sized = stored(docs.select("doc_id", "source", _size(F.col("text")).alias("size"), _ticket(seed).alias("ticket")),
                   "sized")
    buckets = stored(sized.groupBy("source", _bucket().alias("bucket")).agg(F.sum("size").alias("words")), "buckets")
    sources = number_rows(buckets.groupBy("source").agg(F.sum("words").alias("source_size")),
                          F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = stored(water_fill(stored(sources.withColumn("weight", weight), "weights"), max_epochs), "targets")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumn("whole", whole).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))

    # The bucket, and in it the ticket, at which a source's rest is used up.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    last = (buckets.withColumn("before", before).alias("b").join(sources.alias("s"), F.expr("b.source <=> s.source"))
            .where("before < rest AND rest <= before + words").select("s.source", "bucket", "before", "rest"))
    in_last = (sized.withColumn("bucket", _bucket()).alias("d")
               .join(last.alias("l"), F.expr("d.source <=> l.source AND d.bucket = l.bucket"))
               .groupBy("l.source", "l.bucket", "before", "rest", "ticket").agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.partitionBy("source", "bucket").orderBy("ticket")) - F.col("words")
    ends = (in_last.withColumn("before", F.col("before") + upto)
            .where("before < rest AND rest <= before + words")
            .select("source", F.col("ticket").alias("end_ticket"), F.col("bucket").alias("end_bucket"),
                    ((F.col("rest") - F.col("before")) / F.col("words")).alias("end_share")))
    sources = stored(sources.alias("s").join(ends.alias("e"), F.expr("s.source <=> e.source"), "left")
                     .select("s.*", "end_ticket", "end_bucket", "end_share"), "sources")
    return sized, sources


def _with_share(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to ``docs`` its source's sizes, and ``whole`` and ``part``: how often and how far it is taken."""
    earlier = (_bucket() < F.col("end_bucket")) | (
        (_bucket() == F.col("end_bucket")) & (F.col("ticket") < F.col("end_ticket")))
    part = (F.when(earlier, F.col("size"))
            .when(F.col("ticket") == F.col("end_ticket"), F.round(F.col("size") * F.col("end_share")).cast("long"))
            .otherwise(0))
    return (docs.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source"))
            .select("d.*", "source_size", "target", "whole", part.alias("part")))


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3,
            seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row per row of ``docs``: doc_id, size (words; 0 for a null text),
    source_size, target (of its source, in words), taken (words, repeats counted),
    repeats (whole repetitions) and part (words of one more, partial repetition).

    Null is a source of its own.  Rows that repeat a doc_id within a source share
    one place in its random order and are taken alike.  Documents without words
    are taken zero times.  An empty table gives no rows.
    """
    sized, sources = mixing_plan(docs, weights, max_epochs, seed)
    return _with_share(sized, sources).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"),
        F.col("whole").alias("repeats"), "part")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` and ``repetition``, one row for each time a document is taken.

    A partly taken document comes with its first words only.  A column ``repetition``
    that ``docs`` already has is replaced.  See ``mixture``.
    """
    _, sources = mixing_plan(docs, weights, max_epochs, seed)
    kept = [docs[c] for c in docs.columns if c.lower() != "repetition"]
    own = docs.select(F.struct(*kept).alias("document"), "source",
                      _size(docs["text"]).alias("size"), _ticket(seed).alias("ticket"))
    shared = _with_share(own, sources)
    times = F.col("whole") + (F.col("part") > 0).cast("long")
    cut = (F.col("repetition") > F.col("whole")) & (F.col("part") < F.col("size"))
    words = F.slice(F.regexp_extract_all("document.text", F.lit(rf"\s*{_WORD}"), F.lit(0)), 1, F.col("part").cast("int"))
    text = F.when(cut, F.array_join(words, "")).otherwise(F.col("document.text"))
    return (shared.where("size > 0").where(times > 0)
            .withColumn("repetition", F.explode(F.sequence(F.lit(1).cast("long"), times)))
            .withColumn("document", F.col("document").withField("text", text))
            .select("document.*", "repetition"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mixture(spark.read.parquet(f"{tables_dir}/documents.parquet"))
