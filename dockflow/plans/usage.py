"""Jobs about how riders use stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import usage as U
from dockflow.plans.inputs import Feeds


def station_bike_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bikes were taken from and returned to each station in each hour."""
    return U.station_bike_flow(Feeds.read(spark, tables_dir).station_status)


def station_usage_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four groups of stations by the hours at which they fill and empty, such as near homes or offices."""
    return U.usage_groups(U.fill_profiles(Feeds.read(spark, tables_dir).station_status))


#: DuckDB statement of ``station_bike_flow``.
BIKE_FLOW_SQL = """
WITH polls AS (
  SELECT station_id, make_timestamp(epoch_us(fetched_at) // 600000000 * 600000000) AS poll, sum(num_bikes_available) AS bikes
  FROM (SELECT DISTINCT ON (snapshot_id, entry) * FROM station_status)
  GROUP BY 1, 2 HAVING count(*) = count(num_bikes_available)
), changes AS (
  SELECT station_id, poll, bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY poll) AS change FROM polls
)
SELECT station_id, date_trunc('hour', poll) AS hour, count(*) AS changes,
       CAST(sum(greatest(-change, 0)) AS BIGINT) AS bikes_taken, CAST(sum(greatest(change, 0)) AS BIGINT) AS bikes_returned
FROM changes WHERE change IS NOT NULL GROUP BY 1, 2
"""
