"""The station-hour aggregate and its building blocks.

By definition, every status row of a station-hour pairs with every weather
row of that hour and every list entry of the station, and the pairs are
then averaged and counted.  Repeating all rows of a group equally leaves a
mean unchanged,
so the aggregate is computed eagerly (aggregation pushed below the joins):

1. status per (station, hour): mean bikes and row count B;
2. weather per hour: mean temperature and row count W;
3. station list per (id, name): least location and entry count D;
4. join 1 to 2 on hour, attach 3 by id, ``record_count = B * W * D``.

The large status table is shuffled once, already reduced by map-side
partial aggregation.  The two other sides are small (one row per hour, one
per listed station); adaptive execution measures them after their
aggregation stages and broadcasts them when they are under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling back to a
shuffle join beyond it.  No many-to-many product is ever materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import floor_to_hour, parse_forecast_time
from dockflow.operators.stations import station_dimension
from dockflow.schemas import HOURLY_COLUMNS


def status_station_hour(status: DataFrame) -> DataFrame:
    """Per (station_id, report hour): mean bikes and number of readings.

    Readings without a report time drop out; null bike counts are counted
    in ``status_rows`` but not averaged.
    """
    return (
        status
        .where(F.col("timestamp").isNotNull())
        .groupBy("station_id", floor_to_hour("timestamp").alias("hour"))
        .agg(F.avg("available_bikes").alias("avg_available_bikes"),
             F.count(F.lit(1)).alias("status_rows"))
    )


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Per forecast hour: mean temperature over every revision and row count."""
    return (
        weather
        .where(F.col("timestamp").isNotNull())
        .groupBy(floor_to_hour("timestamp").alias("hour"))
        .agg(F.avg("temperature").alias("avg_temperature"),
             F.count(F.lit(1)).alias("weather_rows"))
    )


def hourly_weather_from_polls(weather_polls: DataFrame) -> DataFrame:
    """``hourly_weather`` computed straight from weather polls.

    Polls repeat the same forecast hours over and over, so rows are first
    aggregated per raw time text (sum and count of temperatures, row count),
    and only the few distinct texts are parsed and rolled up to the hour.
    The result equals ``hourly_weather(flatten_weather(weather_polls))``.
    """
    hourly = F.col("hourly")
    pairs = (weather_polls
             .where(hourly["time"].isNotNull() & hourly["temperature_2m"].isNotNull())
             .select(F.inline(F.arrays_zip(hourly["time"].alias("time"),
                                           hourly["temperature_2m"].alias("temperature")))))
    by_text = pairs.groupBy("time").agg(
        F.sum("temperature").alias("_sum"), F.count("temperature").alias("_n"),
        F.count(F.lit(1)).alias("_rows"))
    return (by_text
            .withColumn("hour", floor_to_hour(parse_forecast_time("time")))
            .where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_temperature"),
                 F.sum("_rows").alias("weather_rows")))


def join_hourly(by_station_hour: DataFrame, by_hour: DataFrame, stations: DataFrame) -> DataFrame:
    """Combine the three pre-aggregated sides into the hourly table."""
    return (
        by_station_hour
        .join(by_hour, "hour", "inner")
        .join(stations, "station_id", "left")
        .select(
            "station_id", "station_name", "hour", "avg_available_bikes", "avg_temperature",
            (F.col("status_rows") * F.col("weather_rows")
             * F.coalesce(F.col("list_entries"), F.lit(1))).alias("record_count"),
            F.coalesce(F.col("location"), F.lit("")).alias("location"),
        )
        .select(*HOURLY_COLUMNS)
    )


def station_hourly(status: DataFrame, weather: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The hourly table: per (station_id, station_name, hour) availability.

    ``status`` and ``weather`` are the flat feed tables, ``snapshot`` the
    station list applied to all history.  Hours lacking status or weather
    vanish; an unlisted station keeps a null name and location ''.
    """
    return join_hourly(status_station_hour(status), hourly_weather(weather),
                       station_dimension(snapshot))


def station_hourly_from_polls(status: DataFrame, weather_polls: DataFrame,
                              snapshot: DataFrame) -> DataFrame:
    """``station_hourly`` with the weather side taken straight from polls."""
    return join_hourly(status_station_hour(status), hourly_weather_from_polls(weather_polls),
                       station_dimension(snapshot))


def status_with_stations(status: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every status reading with the names and coordinates of its station.

    A station listed twice gives two rows per reading; an unlisted station
    gives one row with null attributes.
    """
    stations = snapshot.where(F.col("station_id").isNotNull())
    return status.join(stations, "station_id", "left").select(
        "snapshot_id", "entry", "station_id", "available_bikes", "timestamp",
        "station_name", "latitude", "longitude")
