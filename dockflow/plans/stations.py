"""Jobs about the station list: coverage gaps and list changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import stations as S
from dockflow.plans.inputs import FLAT_FEEDS_SQL, Feeds


def unlisted_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting stations missing from the newest list, with their activity."""
    feeds = Feeds.read(spark, tables_dir)
    return S.unlisted_reporting_stations(feeds.station_status, feeds.snapshot())


def listed_silent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stations that never send a status reading."""
    feeds = Feeds.read(spark, tables_dir)
    return S.listed_silent_stations(feeds.station_status, feeds.snapshot())


def list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations added, removed, renamed or moved between consecutive fetches."""
    return S.station_list_changes(Feeds.read(spark, tables_dir).station_lists)


# --- DuckDB statements ---------------------------------------------------------
UNLISTED_REPORTING_SQL = FLAT_FEEDS_SQL + """
SELECT station_id, count(*) AS status_rows,
       timezone('UTC', min(fetched_at)) AS first_fetched_at,
       timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM station_status s
WHERE NOT EXISTS (SELECT 1 FROM snapshot d WHERE d.station_id = s.station_id)
GROUP BY 1
"""
LISTED_SILENT_SQL = FLAT_FEEDS_SQL + """
SELECT DISTINCT station_id, station_name FROM snapshot d
WHERE NOT EXISTS (SELECT 1 FROM station_status s WHERE s.station_id = d.station_id)
"""
LIST_CHANGES_SQL = FLAT_FEEDS_SQL + """
, fetches AS (SELECT DISTINCT timezone('UTC', fetched_at) AS fetched_at FROM station_lists)
, pairs AS (
  SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous FROM fetches
), state AS (
  SELECT fetched_at, station_id,
         list_sort(list(DISTINCT {'n': station_name})) AS names,
         list_sort(list(DISTINCT {'a': latitude, 'o': longitude})) AS points
  FROM entries GROUP BY 1, 2
), cur AS (
  SELECT s.* FROM state s JOIN pairs p USING (fetched_at) WHERE p.previous IS NOT NULL
), prev AS (
  SELECT p.fetched_at, s.station_id, s.names, s.points
  FROM state s JOIN pairs p ON s.fetched_at = p.previous
), both_sides AS (
  SELECT coalesce(c.fetched_at, v.fetched_at) AS fetched_at,
         coalesce(c.station_id, v.station_id) AS station_id,
         c.names AS cn, c.points AS cp, v.names AS vn, v.points AS vp
  FROM cur c FULL OUTER JOIN prev v ON c.fetched_at = v.fetched_at AND c.station_id = v.station_id
)
SELECT fetched_at, station_id, 'added' AS change_kind FROM both_sides WHERE cn IS NOT NULL AND vn IS NULL
UNION ALL
SELECT fetched_at, station_id, 'removed' FROM both_sides WHERE cn IS NULL AND vn IS NOT NULL
UNION ALL
SELECT fetched_at, station_id, 'renamed' FROM both_sides
WHERE cn IS NOT NULL AND vn IS NOT NULL AND cn IS DISTINCT FROM vn
UNION ALL
SELECT fetched_at, station_id, 'moved' FROM both_sides
WHERE cn IS NOT NULL AND vn IS NOT NULL AND cp IS DISTINCT FROM vp
"""
