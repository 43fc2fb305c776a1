"""Feed-quality jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import quality as Q
from dockflow.plans.inputs import FLAT_FEEDS_SQL, Feeds
from dockflow.session import scratch_path
from dockflow.sources.tables import overwrite_table, scan_table


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows sent and rows carrying no new report."""
    return Q.feed_health_by_station(Feeds.read(spark, tables_dir).station_status)


def forecast_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forecast hour: revisions, their disagreement and the newest value."""
    return Q.forecast_revision_spread(Feeds.read(spark, tables_dir).weather_polls)


def row_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: share of all status rows and most entries in one page."""
    return Q.station_row_share(Feeds.read(spark, tables_dir).station_status)


def clean_status_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct station reports: clean ones written to ``clean``, the others with
    their reason to ``quarantine``, both replacing what was there.  Returns both."""
    run = out_dir or scratch_path(spark, "readings")
    # The reason follows from the report alone, so each of the two writes groups only its own rows.
    reports = Q.clean_status_readings(Feeds.read(spark, tables_dir).station_status)
    overwrite_table(reports.where("reject_reason IS NULL"), f"{run}/clean")
    overwrite_table(reports.where("reject_reason IS NOT NULL"), f"{run}/quarantine")
    return scan_table(spark, f"{run}/clean", reports.schema).union(scan_table(spark, f"{run}/quarantine", reports.schema))


# --- DuckDB statements ---------------------------------------------------------
CLEAN_READINGS_SQL = """
SELECT station_id, make_timestamp(last_reported * 1000000) AS "timestamp", num_bikes_available AS available_bikes,
       num_docks_available AS available_docks, timezone('UTC', min(fetched_at)) AS first_fetched_at,
       count(DISTINCT snapshot_id) AS pages,
       CASE WHEN last_reported IS NULL OR last_reported = 0 THEN 'no_report_time'
            WHEN num_bikes_available IS NULL THEN 'no_bike_count' END AS reject_reason
FROM station_status GROUP BY station_id, last_reported, num_bikes_available, num_docks_available
"""
FEED_HEALTH_SQL = """
SELECT station_id, count(*) AS status_rows, count(DISTINCT last_reported) AS distinct_reports,
       count(last_reported) - count(DISTINCT last_reported) AS repeated_reports,
       count(*) FILTER (WHERE last_reported IS NULL) AS missing_reports,
       count(*) FILTER (WHERE last_reported = 0) AS epoch_zero_reports,
       count(*) FILTER (WHERE last_reported > epoch(fetched_at)) AS future_reports,
       count(*) FILTER (WHERE num_bikes_available IS NULL) AS missing_counts,
       timezone('UTC', min(fetched_at)) AS first_fetched_at,
       timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM (SELECT DISTINCT ON (snapshot_id, entry) * FROM station_status) GROUP BY 1
"""
FORECAST_SPREAD_SQL = FLAT_FEEDS_SQL + """
, rev AS (
  SELECT w.*, timezone('UTC', p.fetched_at) AS fetched_at
  FROM weather w JOIN weather_polls p USING (poll_id)
  WHERE w."timestamp" IS NOT NULL
)
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS revisions, count(temperature) AS temperatures,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       max(temperature) - min(temperature) AS spread,
       arg_max(temperature, {'f': fetched_at, 'p': poll_id}) FILTER (WHERE temperature IS NOT NULL)
         AS latest_temperature
FROM rev GROUP BY 1
"""
ROW_SHARE_SQL = """
WITH per_page AS (
  SELECT snapshot_id, station_id, count(*) AS n, count(DISTINCT entry) AS entries FROM station_status GROUP BY 1, 2
)
SELECT station_id, sum(n)::BIGINT AS status_rows,
       sum(n) / (SELECT count(*) FROM station_status) AS share_of_rows,
       max(entries) AS max_entries_per_page
FROM per_page GROUP BY 1
"""
