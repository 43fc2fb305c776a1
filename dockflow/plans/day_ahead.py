"""The 24-hour forecast, and training rows for it that hold nothing learnt later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import floor_to_hour
from dockflow.operators import day_ahead as A
from dockflow.operators.hourly import status_station_hour
from dockflow.plans.inputs import FLAT_FEEDS_SQL, Feeds
from dockflow.session import scratch_path, stored
from dockflow.sources.models import load_current_model, save_model_version
from dockflow.sources.tables import overwrite_table


def training_set_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for a 24-hour forecast: each station hour with what was known a day ahead."""
    feeds = Feeds.read(spark, tables_dir)
    return A.training_set_as_known(feeds.station_status, feeds.weather_polls)


def forecast_next_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the last 24 hours of the history from all that was fetched before them, beside what came.

    The model is saved as a new version and loaded again to forecast.  Writes the
    forecast as a table; returns it with ``actual_bikes``, and with ``station_mean``,
    the plain forecast to beat.  Without status polls there is nothing to forecast.
    """
    run = out_dir or scratch_path(spark, "next-day")
    feeds = Feeds.read(spark, tables_dir)
    newest = floor_to_hour(F.max("fetched_at"))
    start = feeds.station_status.select(F.unix_seconds(newest - F.expr("INTERVAL 23 HOURS"))).first()[0]
    rows = stored(A.day_ahead_rows(feeds.station_status, feeds.weather_polls, start or 0), "day-ahead")
    model = A.fit_day_ahead(rows)
    if model is not None:
        save_model_version(spark, model, f"{run}/models")
        model = load_current_model(spark, f"{run}/models")
    overwrite_table(A.forecast_day(rows, model), f"{run}/forecast")
    came = status_station_hour(feeds.status()).select("station_id", "hour", F.col("avg_available_bikes").alias("actual_bikes"))
    return spark.read.parquet(f"{run}/forecast").join(came, ["station_id", "hour"], "left").select(
        "station_id", "hour", "predicted_bikes", "actual_bikes", "station_mean")


#: DuckDB statement of ``training_set_as_known``.
TRAINING_SET_SQL = FLAT_FEEDS_SQL + """
, labels AS (
  SELECT station_id, date_trunc('hour', "timestamp") AS hour, avg(available_bikes) AS avg_available_bikes
  FROM status WHERE "timestamp" IS NOT NULL GROUP BY 1, 2 HAVING count(available_bikes) > 0
), forecasts AS (
  SELECT date_trunc('hour', "timestamp") AS forecast_hour, timezone('UTC', fetched_at) AS forecast_at, avg(temperature) AS temperature
  FROM weather JOIN weather_polls USING (poll_id) WHERE temperature IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
), seen AS (
  SELECT station_id AS seen_id, timezone('UTC', fetched_at) AS seen_at, avg(num_bikes_available) AS bikes
  FROM (SELECT DISTINCT ON (snapshot_id, entry) * FROM station_status) WHERE num_bikes_available IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, hour, avg_available_bikes, temperature AS forecast_temperature, bikes AS last_bikes, seen_at AS last_seen_at
FROM (SELECT *, hour - INTERVAL 24 HOUR AS known_at FROM labels)
ASOF LEFT JOIN forecasts ON hour = forecast_hour AND known_at >= forecast_at
ASOF LEFT JOIN seen ON station_id = seen_id AND known_at >= seen_at
"""
