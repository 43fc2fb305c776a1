"""Jobs that build the flat feed tables and the hourly station aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import hourly as H
from dockflow.operators import stations as S
from dockflow.plans.inputs import FLAT_FEEDS_SQL, Feeds
from dockflow.session import scratch_path
from dockflow.sources.tables import overwrite_table, read_hourly_table, write_hourly_table


def flat_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status readings of every landed status entry."""
    return Feeds.read(spark, tables_dir).status()


def flat_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast rows of every landed weather poll."""
    return Feeds.read(spark, tables_dir).weather()


def flat_station_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station entries of every station-list fetch."""
    return Feeds.read(spark, tables_dir).station_entries()


def newest_station_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest station list, stored whole in place of the previous one.

    Returns the stored table as read back.
    """
    path = f"{out_dir or scratch_path(spark, 'stations')}/stations"
    overwrite_table(Feeds.read(spark, tables_dir).snapshot(), path)
    return spark.read.parquet(path).select(*S.SNAPSHOT_COLUMNS)


def status_readings_with_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status readings with the newest list's station attributes attached."""
    feeds = Feeds.read(spark, tables_dir)
    return H.status_with_stations(feeds.status(), feeds.snapshot())


def weather_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean forecast temperature and forecast row count per UTC hour."""
    return H.hourly_weather_from_polls(Feeds.read(spark, tables_dir).weather_polls)


def status_by_station_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bikes and reading count per station and UTC report hour."""
    return H.status_station_hour(Feeds.read(spark, tables_dir).status())


def station_dimension_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location text and entry count per (id, name) of the newest list."""
    return S.station_dimension(Feeds.read(spark, tables_dir).snapshot())


def compute_station_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly station aggregate over the whole history, not written."""
    return Feeds.read(spark, tables_dir).hourly()


def build_station_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: write the hourly table (replacing it, partitioned by UTC
    date of hour) and return it as read back."""
    path = f"{out_dir or scratch_path(spark, 'hourly')}/hourly"
    write_hourly_table(compute_station_hourly(spark, tables_dir), path)
    return read_hourly_table(spark, path)


#: DuckDB SQL of the flat tables and aggregates above.
FLAT_STATUS_SQL = FLAT_FEEDS_SQL + "SELECT * FROM status"
FLAT_WEATHER_SQL = FLAT_FEEDS_SQL + "SELECT * FROM weather"
FLAT_STATION_LISTS_SQL = FLAT_FEEDS_SQL + "SELECT * FROM entries"
NEWEST_STATION_LIST_SQL = FLAT_FEEDS_SQL + "SELECT * FROM snapshot"
STATUS_WITH_STATIONS_SQL = FLAT_FEEDS_SQL + """
SELECT s.snapshot_id, s.entry, s.station_id, s.available_bikes, s."timestamp",
       d.station_name, d.latitude, d.longitude
FROM status s LEFT JOIN snapshot d ON d.station_id = s.station_id
"""
WEATHER_BY_HOUR_SQL = FLAT_FEEDS_SQL + """
SELECT date_trunc('hour', "timestamp") AS hour, avg(temperature) AS avg_temperature,
       count(*) AS weather_rows
FROM weather WHERE "timestamp" IS NOT NULL GROUP BY 1
"""
STATUS_BY_STATION_HOUR_SQL = FLAT_FEEDS_SQL + """
SELECT station_id, date_trunc('hour', "timestamp") AS hour,
       avg(available_bikes) AS avg_available_bikes, count(*) AS status_rows
FROM status WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""
STATION_DIMENSION_SQL = FLAT_FEEDS_SQL + """
SELECT station_id, station_name,
       min(concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR))) AS location,
       count(*) AS list_entries
FROM snapshot GROUP BY 1, 2
"""
#: The hourly aggregate the plain way: join every status row with every
#: weather row of its hour and every list entry of its station, then group.
STATION_HOURLY_SQL = FLAT_FEEDS_SQL + """
SELECT s.station_id, d.station_name, date_trunc('hour', s."timestamp") AS hour,
  avg(s.available_bikes) AS avg_available_bikes, avg(w.temperature) AS avg_temperature,
  count(*) AS record_count,
  min(concat_ws(',', CAST(d.latitude AS VARCHAR), CAST(d.longitude AS VARCHAR))) AS location
FROM status s
JOIN weather w ON date_trunc('hour', s."timestamp") = date_trunc('hour', w."timestamp")
LEFT JOIN snapshot d ON d.station_id = s.station_id
GROUP BY 1, 2, 3
"""
