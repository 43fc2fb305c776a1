"""Keep the hourly table current as status readings and forecasts arrive.

Each feed stream writes its micro-batch's flat rows under a folder named by
the batch id (a replayed batch overwrites its own folder, so rows are never
doubled), then recomputes the UTC dates the batch touches from the complete
flat tables and replaces those hourly date partitions.  The touched dates
are appended to a change log that the scoring stream follows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.flatten import flatten_status, flatten_weather
from dockflow.sources.tables import table_exists
from dockflow.streaming.feeds import REFRESH_INTERVAL, read_landed_stream
from dockflow.streaming.incremental import RECOMPUTE_LOCK, refresh_dates, touched_dates


class HourlyTables:
    """Locations of the incrementally maintained tables under one root."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.status = f"{root}/status"
        self.weather = f"{root}/weather"
        self.hourly = f"{root}/hourly"
        self.changes = f"{root}/hourly_changes"
        self.list_version = f"{root}/station_list_version"

    def flat(self, spark: SparkSession, feed: str) -> DataFrame | None:
        """All stored rows of ``feed``, or None before its first row.  Any other read error is raised."""
        path = self.status if feed == "status" else self.weather
        try:
            return spark.read.parquet(path).drop("batch")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None


def _write_batch_rows(flat: DataFrame, path: str, batch_id: int) -> list:
    """Store the flat rows of a batch by UTC date of their hour; returns these dates in order."""
    dated = flat.withColumn("date", F.to_date(F.date_trunc("hour", "timestamp")))
    folder = f"{path}/batch={batch_id}"
    dated.write.mode("overwrite").partitionBy("date").parquet(folder)
    # The stored folders name the dates, so a catch-up batch of any size is neither cached nor flattened again.
    dates = flat.sparkSession.read.schema(dated.schema).parquet(folder).select("date").where("date IS NOT NULL").distinct()
    return sorted(row["date"] for row in dates.collect())


def process_batch(spark: SparkSession, tables: HourlyTables, snapshot: DataFrame,
                  feed: str, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of ``feed`` snapshots and refresh its dates."""
    flat = flatten_status(batch) if feed == "status" else flatten_weather(batch)
    dates = _write_batch_rows(flat, tables.status if feed == "status" else tables.weather, batch_id)
    with RECOMPUTE_LOCK:
        status = tables.flat(spark, "status")
        weather = tables.flat(spark, "weather")
        if status is not None and weather is not None and dates:
            refresh_dates(status, weather, snapshot, dates, tables.hourly)
            _log_changes(spark, tables, dates, feed, batch_id)


def _log_changes(spark: SparkSession, tables: HourlyTables, dates: list, source: str,
                 batch_id: int) -> None:
    """Append the recomputed dates to the change log the scoring stream follows."""
    (spark.createDataFrame([(d, source, batch_id) for d in dates],
                           "date date, source string, batch_id bigint")
     .coalesce(1).write.mode("append").parquet(tables.changes))


def refresh_all(spark: SparkSession, tables: HourlyTables, snapshot: DataFrame) -> None:
    """Recompute every date, e.g. after a new station list arrived."""
    status, weather = tables.flat(spark, "status"), tables.flat(spark, "weather")
    if status is None or weather is None:
        return
    with RECOMPUTE_LOCK:
        dates = touched_dates(status)
        refresh_dates(status, weather, snapshot, dates, tables.hourly)
        if dates:
            _log_changes(spark, tables, dates, "station_list", -1)


def _recorded_list_version(spark: SparkSession, tables: HourlyTables):
    if not table_exists(spark, tables.list_version):
        return None
    row = spark.read.parquet(tables.list_version).first()
    return None if row is None else row["fetched_at"]


def apply_station_list(spark: SparkSession, tables: HourlyTables, snapshot: DataFrame,
                       list_fetched_at) -> bool:
    """Make the hourly table follow the station list fetched at
    ``list_fetched_at``: when it differs from the list the table was built
    with, every date is recomputed.  Returns True when it recomputed."""
    recorded = _recorded_list_version(spark, tables)
    if recorded == list_fetched_at:
        return False
    refresh_all(spark, tables, snapshot)
    (spark.createDataFrame([(list_fetched_at,)], "fetched_at timestamp")
     .write.mode("overwrite").parquet(tables.list_version))
    return recorded is not None


def stream_station_hourly(spark: SparkSession, feed: str, source: str, snapshot: DataFrame,
                          root: str, checkpoint: str, once: bool = True,
                          max_files_per_trigger: int | None = None,
                          list_fetched_at=None,
                          newest_list: Callable[[], tuple[DataFrame, dt.datetime]] | None = None) -> StreamingQuery:
    """Start the stream of one feed ("status" or "weather") that keeps the
    hourly table under ``root`` current.  Run one per feed.

    ``list_fetched_at`` is the fetch time of ``snapshot``; when given and it
    differs from the list the stored table was built with, every date is
    recomputed before the stream starts.  A stream that keeps running should
    get ``newest_list``, which returns the current list and its fetch time: it
    is asked before every batch, and a new list recomputes every date.
    """
    tables = HourlyTables(root)
    if list_fetched_at is not None:
        apply_station_list(spark, tables, snapshot, list_fetched_at)
    stream = read_landed_stream(spark, feed, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = snapshot
        if newest_list is not None:
            current, fetched_at = newest_list()
            apply_station_list(spark, tables, current, fetched_at)
        process_batch(spark, tables, current, feed, batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=REFRESH_INTERVAL)
    return writer.start()
