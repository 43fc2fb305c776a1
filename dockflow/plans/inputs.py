"""The three landed feeds of one network, read once per job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.flatten import flatten_station_lists, flatten_status, flatten_weather
from dockflow.operators.hourly import station_hourly_from_polls
from dockflow.operators.stations import latest_station_snapshot
from dockflow.session import apply_required_conf
from dockflow.sources.tables import read_feed


@dataclass(frozen=True)
class Feeds:
    """Landed station-status entries, weather polls and station-list pages."""

    station_status: DataFrame
    weather_polls: DataFrame
    station_lists: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Feeds":
        """Read ``station_status``, ``weather_polls`` and ``station_lists``
        from ``tables_dir`` with their declared schemas."""
        apply_required_conf(spark)
        return cls(
            station_status=read_feed(spark, tables_dir, "station_status"),
            weather_polls=read_feed(spark, tables_dir, "weather_polls"),
            station_lists=read_feed(spark, tables_dir, "station_lists"),
        )

    def status(self) -> DataFrame:
        """Flat status readings (event time = report time)."""
        return flatten_status(self.station_status)

    def weather(self) -> DataFrame:
        """Flat forecast rows, every revision kept."""
        return flatten_weather(self.weather_polls)

    def station_entries(self) -> DataFrame:
        """Entries of every station-list fetch."""
        return flatten_station_lists(self.station_lists)

    def snapshot(self) -> DataFrame:
        """The newest station list, applied to all history."""
        return latest_station_snapshot(self.station_lists)

    def hourly(self) -> DataFrame:
        """The hourly station aggregate over the whole history."""
        return station_hourly_from_polls(self.status(), self.weather_polls, self.snapshot())

    def now(self) -> Column:
        """The clock of the data: the newest status poll time (a scalar)."""
        return self.station_status.select(F.max("fetched_at")).scalar()


#: DuckDB SQL of the flat feeds over the landed tables (registered as views
#: under their table names), used to state results independently of Spark.
#: ``status``, ``weather``, ``entries`` (all list fetches) and ``snapshot``
#: (the newest list) are common table expressions for the queries below.
FLAT_FEEDS_SQL = """
WITH status AS (
  SELECT snapshot_id, entry, station_id, num_bikes_available AS available_bikes,
         num_docks_available AS available_docks,
         make_timestamp(last_reported * 1000000) AS "timestamp"
  FROM station_status
), weather_pos AS (
  SELECT poll_id, hourly.time AS times, hourly.temperature_2m AS temps,
         unnest(range(1, greatest(len(hourly.time), len(hourly.temperature_2m)) + 1)) AS array_index
  FROM weather_polls WHERE hourly.time IS NOT NULL AND hourly.temperature_2m IS NOT NULL
), weather AS (
  SELECT poll_id, CAST(array_index AS INTEGER) AS array_index,
         coalesce(try_strptime(times[array_index], '%Y-%m-%dT%H:%M'),
                  try_strptime(times[array_index], '%Y-%m-%dT%H:%M:%S'),
                  timezone('UTC', try_strptime(times[array_index], '%Y-%m-%dT%H:%M%z')),
                  timezone('UTC', try_strptime(times[array_index], '%Y-%m-%dT%H:%M:%S%z'))) AS "timestamp",
         temps[array_index] AS temperature
  FROM weather_pos
), entries AS (
  SELECT timezone('UTC', fetched_at) AS fetched_at, s.station_id, s.name AS station_name, s.lat AS latitude,
         s.lon AS longitude, s.capacity
  FROM (SELECT fetched_at, unnest(data.stations) AS s FROM station_lists)
), snapshot AS (
  SELECT station_id, station_name, latitude, longitude FROM entries
  WHERE fetched_at = (SELECT timezone('UTC', max(fetched_at)) FROM station_lists)
)
"""
