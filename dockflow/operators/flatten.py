"""Flatten nested feed documents into typed rows.

All three flatteners are narrow transformations (scan, generate, project):
they never shuffle, so they run at the speed of the scan on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import epoch_seconds_to_timestamp, parse_forecast_time

STATUS_COLUMNS = ["snapshot_id", "entry", "station_id", "available_bikes",
                  "available_docks", "timestamp"]
WEATHER_COLUMNS = ["poll_id", "array_index", "timestamp", "temperature"]


def flatten_status(station_status: DataFrame) -> DataFrame:
    """Status readings from landed status entries, one per entry row.

    The event time is the station's own ``last_reported`` (epoch seconds),
    not the poll time; repeated rows stay repeated and nothing is corrected.
    """
    return station_status.select(
        "snapshot_id", "entry", "station_id",
        F.col("num_bikes_available").alias("available_bikes"),
        F.col("num_docks_available").alias("available_docks"),
        epoch_seconds_to_timestamp("last_reported").alias("timestamp"),
    )


def flatten_weather(weather_polls: DataFrame) -> DataFrame:
    """One row per forecast position of each poll.

    Times and temperatures are paired by position; past the end of the
    shorter array the missing side is null.  A poll with a null ``hourly``
    or a null array gives no rows.  ``array_index`` counts from 1.
    """
    hourly = F.col("hourly")
    pairs = F.arrays_zip(hourly["time"].alias("time"),
                         hourly["temperature_2m"].alias("temperature_2m"))
    return (
        weather_polls
        .where(hourly["time"].isNotNull() & hourly["temperature_2m"].isNotNull())
        .select("poll_id", F.posexplode(pairs).alias("pos", "pair"))
        .select(
            "poll_id",
            (F.col("pos") + 1).alias("array_index"),
            parse_forecast_time(F.col("pair.time")).alias("timestamp"),
            F.col("pair.temperature_2m").alias("temperature"),
        )
    )


def flatten_station_lists(station_lists: DataFrame) -> DataFrame:
    """One row per station entry of every station-list page, every fetch kept.

    Names keep case, spaces and code points; nulls stay null.
    """
    return (
        station_lists
        .select("fetched_at", F.inline("data.stations"))
        .select(
            "fetched_at", "station_id",
            F.col("name").alias("station_name"),
            F.col("lat").alias("latitude"),
            F.col("lon").alias("longitude"),
            "capacity",
        )
    )
