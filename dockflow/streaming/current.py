"""One current row per station, kept from status pages that arrive late, twice or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions import epoch_seconds_to_timestamp, floor_to_poll
from dockflow.sources.tables import overwrite_table, read_stored
from dockflow.streaming.feeds import REFRESH_INTERVAL, read_landed_stream

_ENTRIES = ("station_id bigint, polled_at timestamp, snapshot_id bigint, entry int, num_bikes_available bigint, "
            "num_docks_available bigint, last_reported bigint")


def newest_entries(entries: DataFrame) -> DataFrame:
    """The entries of each station's newest poll, copies of an entry once.

    A station with very many entries is reduced where they are read; what is left of
    it is one poll.
    """
    newest = entries.groupBy("station_id").agg(F.max("polled_at").alias("polled_at"))
    return entries.join(newest, ["station_id", "polled_at"]).dropDuplicates(["station_id", "snapshot_id", "entry"])


def current_status(newest: DataFrame) -> DataFrame:
    """One row per station over ``newest_entries``: entries, bikes and docks of its newest poll, and its last report."""
    return newest.groupBy("station_id", "polled_at").agg(
        F.count("*").alias("entries"), F.sum("num_bikes_available").alias("available_bikes"),
        F.sum("num_docks_available").alias("available_docks"),
        epoch_seconds_to_timestamp(F.max("last_reported")).alias("last_report"))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Take one micro-batch of landed entries into the table under ``root``.

    What is known goes from one of two tables to the other in turn, so a batch that
    failed half-way finds its input unchanged when it runs again.
    """
    arrived = batch.withColumn("polled_at", floor_to_poll("fetched_at")).select(*(c.split()[0] for c in _ENTRIES.split(", ")))
    known = f"{root}/newest_entries_{(batch_id + 1) % 2}"
    if batch_id:
        arrived = read_stored(spark, known, _ENTRIES).union(arrived)
    target = f"{root}/newest_entries_{batch_id % 2}"
    overwrite_table(newest_entries(arrived), target)
    overwrite_table(current_status(read_stored(spark, target, _ENTRIES)), f"{root}/current_status")


def stream_current_status(spark: SparkSession, source: str, root: str, checkpoint: str, once: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps ``root``/current_status at the newest poll of every station.

    A late page never replaces a newer poll but completes its own.  The result
    depends neither on the order of arrival nor on how the input falls into batches,
    and a stop and restart changes nothing.
    """
    writer = (read_landed_stream(spark, "status", source, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: merge_batch(spark, batch, batch_id, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=REFRESH_INTERVAL)
    return writer.start()
