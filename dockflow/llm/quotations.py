"""Reply order of conversations whose messages quote each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.session import stored

#: Quote marks at the start of a line, one for each level, with or without blanks.
_MARKS = r"^(?:[ \t]*>)+[ \t]?"
_MESSAGE = ["conv_id", "turn"]


def _passages(messages: DataFrame, pieces: bool = False) -> DataFrame:
    """conv_id, turn, level and passage: each run of lines of one quote level, up to a blank line.

    level 0 is the message's own text.  A passage is the hash of its lower-cased
    words, so a client that wraps lines anew does not change it.  With ``pieces``
    there is a row for each of its lines and sentences, as piece.
    """
    # Rows that repeat a message may differ in text; their lines are kept apart.
    lines = messages.select(*_MESSAGE, F.xxhash64("text").alias("copy"),
                            F.posexplode(F.split("text", "\r?\n")).alias("line", "content"))
    marks = F.regexp_extract("content", _MARKS, 0)
    lines = (lines.withColumn("level", F.length(F.regexp_replace(marks, "[^>]", "")))
             .withColumn("content", F.lower(F.trim(F.regexp_replace("content", _MARKS, ""))))
             .where("content <> ''").distinct())
    run = F.col("line") - F.row_number().over(Window.partitionBy(*_MESSAGE, "copy", "level").orderBy("line"))
    contents = F.transform(F.array_sort(F.collect_list(F.struct("line", "content"))), lambda x: x["content"])
    words = F.regexp_replace(F.array_join(contents, " "), r"\s+", " ")
    parts = [F.transform(contents, lambda line: F.regexp_replace(line, r"\s+", " ")).alias("lines"),
             F.split(words, r"(?<=[.!?]) ").alias("sentences")] if pieces else []
    found = (lines.withColumn("run", run).groupBy(*_MESSAGE, "copy", "level", "run")
             .agg(F.xxhash64(words).alias("passage"), *parts))
    if pieces:
        found = found.withColumn("piece", F.explode(F.array_union("lines", "sentences"))).drop("lines", "sentences")
    return found.drop("copy", "run")


def _partly_quoted(messages: DataFrame, missing: DataFrame) -> DataFrame:
    """``missing`` quoted passages with the first message that has their longest known line or sentence as own text."""
    pieces = stored(_passages(messages.join(missing, "conv_id", "left_semi"), pieces=True), "pieces")
    origins = pieces.where("level = 0").groupBy("conv_id", "piece").agg(F.min("turn").alias("origin"))
    passage = [*_MESSAGE, "level", "passage"]
    return (pieces.join(missing, passage, "left_semi").join(origins, ["conv_id", "piece"]).where("origin < turn")
            .groupBy(*passage).agg(F.max_by("origin", F.struct(F.length("piece"), "origin")).alias("origin")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages by reply and take the quotes out of them.

    ``messages`` has conv_id, turn and text.  A quoted passage belongs to the first
    message of the conversation that has it as its own text; if none has, to the first
    that has its longest known line or sentence.  A message replies to the latest
    earlier message that it quotes at the lowest level found.

    Returns a row for each row of ``messages``: conv_id, turn, parent (the turn
    replied to; null without a known quote), root (first message of its thread),
    depth (replies between root and it) and text (without quoted lines).  In order
    of root, depth and turn, every message follows the one that it answers.

    Null and empty texts quote nothing and stay as they are.  Rows that repeat
    conv_id and turn are one message with the passages of all of them.  Messages
    without conv_id or turn are threads of their own.  An empty table gives no rows.
    """
    known = messages.select(*_MESSAGE, "text").where("conv_id IS NOT NULL AND turn IS NOT NULL")
    passages = stored(_passages(known), "passages")
    origins = (passages.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("origin")))
    quotes = stored(passages.where("level > 0").join(origins, ["conv_id", "passage"], "left")
                    .withColumn("origin", F.when(F.col("origin") < F.col("turn"), F.col("origin"))), "quotes")
    whole, missing = quotes.where("origin IS NOT NULL"), quotes.where("origin IS NULL").drop("origin")
    if not missing.isEmpty():
        whole = whole.unionByName(_partly_quoted(known, missing))
    quoted = (whole.groupBy(*_MESSAGE).agg(F.min(F.struct("level", -F.col("origin"))).alias("nearest"))
              .select(*_MESSAGE, (-F.col("nearest.col2")).alias("parent")))
    links = stored(quoted.withColumns({"root": F.col("parent"), "depth": F.lit(1).cast("long")}), "replies")
    parents = links.select(*_MESSAGE, "parent")
    # Each turn doubles how far up every message looks, until all have reached their root.
    while True:
        above = links.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("higher"),
                             F.col("depth").alias("more"))
        further = stored(links.select(*_MESSAGE, "root", "depth").join(above, ["conv_id", "root"], "left").select(
            *_MESSAGE, F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")),
            "replies")
        links = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(_MARKS)), "\n")
    text = F.when(F.col("text").rlike("(?m)" + _MARKS), F.trim(own)).otherwise(F.col("text"))
    return (messages.select(*_MESSAGE, text.alias("text"))
            .join(parents.join(links, _MESSAGE), _MESSAGE, "left")
            .select(*_MESSAGE, "parent", F.coalesce("root", "turn").alias("root"),
                    F.coalesce("depth", F.lit(0).cast("long")).alias("depth"), "text"))
