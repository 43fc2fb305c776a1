"""Feed-quality views: how trustworthy each station's reports and each
hour's forecasts are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import epoch_seconds_to_timestamp, floor_to_hour, parse_forecast_time


def feed_health_by_station(station_status: DataFrame) -> DataFrame:
    """Per station id: how many status rows it sent and how many of them
    carry no new information.  A page landed twice counts once.  A hub that
    sends an entry per terminal repeats itself where terminals report the same time.

    ``distinct_reports`` counts distinct report times; ``repeated_reports``
    the rows that repeat an earlier report time (a station that did not
    report again), ``missing_reports`` rows without a report time,
    ``epoch_zero_reports`` rows reporting 1970-01-01, ``future_reports``
    rows whose report time lies after the poll, ``missing_counts`` rows
    without a bike count.

    Rows are shuffled once, by station and report time, which copies of an entry
    share.  Copies are dropped and reports counted in place, and only these counts
    are brought together, so a station with a large share of all rows is spread too.
    """
    reported, report = F.col("last_reported"), ["station_id", "last_reported"]
    entries = (station_status.select(*report, "snapshot_id", "entry", "fetched_at", "num_bikes_available")
               .repartition(*report).dropDuplicates([*report, "snapshot_id", "entry"]))
    reports = entries.groupBy(*report).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(reported > F.unix_seconds("fetched_at")).alias("_future"),
        F.count_if(F.col("num_bikes_available").isNull()).alias("_missing"),
        F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))

    def rows_where(condition) -> Column:
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))
    return reports.groupBy("station_id").agg(
        F.sum("_rows").alias("status_rows"),
        F.count(reported).alias("distinct_reports"),
        (rows_where(reported.isNotNull()) - F.count(reported)).alias("repeated_reports"),
        rows_where(reported.isNull()).alias("missing_reports"),
        rows_where(reported == 0).alias("epoch_zero_reports"),
        F.sum("_future").alias("future_reports"),
        F.sum("_missing").alias("missing_counts"),
        F.min("_first").alias("first_fetched_at"),
        F.max("_last").alias("last_fetched_at"),
    )


def forecast_revision_spread(weather_polls: DataFrame) -> DataFrame:
    """Per forecast hour: how many revisions forecast it and how much they
    disagree, with the newest non-null forecast.

    The newest forecast is the one of the latest poll (by fetch time, then
    poll id) among rows with a temperature.
    """
    hourly = F.col("hourly")
    rows = (weather_polls
            .where(hourly["time"].isNotNull() & hourly["temperature_2m"].isNotNull())
            .select("poll_id", "fetched_at",
                    F.inline(F.arrays_zip(hourly["time"].alias("time"),
                                          hourly["temperature_2m"].alias("temperature"))))
            .withColumn("hour", floor_to_hour(parse_forecast_time("time")))
            .where(F.col("hour").isNotNull()))
    t = F.col("temperature")
    latest_key = F.when(t.isNotNull(), F.struct("fetched_at", "poll_id"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(t).alias("temperatures"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        (F.max(t) - F.min(t)).alias("spread"),
        F.max_by(t, latest_key).alias("latest_temperature"),
    )


def station_row_share(station_status: DataFrame) -> DataFrame:
    """Per station id: its status rows, their share of all rows, and the
    most entries it holds in one poll page.  A page landed twice counts with
    all its rows, but holds each of its entries once.

    A hub station reporting one entry per terminal stands out here, which
    helps size partitions before a refresh.  Both levels aggregate map-side,
    so the hub itself is reduced before any shuffle; the total is a scalar.
    """
    per_page = station_status.groupBy("snapshot_id", "station_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("entry").alias("_entries"))
    total = station_status.select(F.count(F.lit(1))).scalar()
    return (per_page.groupBy("station_id")
            .agg(F.sum("_rows").alias("status_rows"),
                 F.max("_entries").alias("max_entries_per_page"))
            .select("station_id", "status_rows",
                    (F.col("status_rows") / total).alias("share_of_rows"),
                    "max_entries_per_page"))


def clean_status_readings(station_status: DataFrame) -> DataFrame:
    """One row per distinct report of a station, with the reason why it is of no use, if any.

    Reports are the same if station, report time and both counts are, null being one
    value, so a report repeated in later polls or by a page landed twice is one row.
    Values are never corrected.  ``reject_reason`` is 'no_report_time' for a missing
    or zero report time, else 'no_bike_count' for a missing bike count, else null.
    """
    report = ["station_id", "last_reported", "num_bikes_available", "num_docks_available"]
    reason = (F.when(F.coalesce("last_reported", F.lit(0)) == 0, "no_report_time")
              .when(F.col("num_bikes_available").isNull(), "no_bike_count"))
    # Nearly every row is a report of its own, so rows are shuffled once as they are and then grouped in place.
    return (station_status.select(*report, "fetched_at", "snapshot_id").repartition(*report).groupBy(*report)
            .agg(F.min("fetched_at").alias("first_fetched_at"), F.count_distinct("snapshot_id").alias("pages"))
            .select("station_id", epoch_seconds_to_timestamp("last_reported").alias("timestamp"),
                    F.col("num_bikes_available").alias("available_bikes"),
                    F.col("num_docks_available").alias("available_docks"), "first_fetched_at", "pages",
                    reason.alias("reject_reason")))
