"""Station dimension: the newest station list and how it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import location_text
from dockflow.operators.flatten import flatten_station_lists

SNAPSHOT_COLUMNS = ["station_id", "station_name", "latitude", "longitude"]


def newest_fetch(station_lists: DataFrame) -> DataFrame:
    """The pages of the newest fetch: every row with the greatest fetched_at."""
    newest = station_lists.select(F.max("fetched_at")).scalar()
    return station_lists.where(F.col("fetched_at") == newest)


def latest_station_snapshot(station_lists: DataFrame) -> DataFrame:
    """Entries of the newest fetch; older fetches leave no trace.

    An id listed twice gives two rows; names and coordinates are unchanged.
    """
    return flatten_station_lists(newest_fetch(station_lists)).select(*SNAPSHOT_COLUMNS)


def station_dimension(snapshot: DataFrame) -> DataFrame:
    """One row per (station_id, station_name) of a station snapshot.

    ``location`` is the least "lat,lon" text over the entries and
    ``list_entries`` their number: a station listed twice under one name
    multiplies the joined row count, as the hourly aggregate requires.
    """
    return (
        snapshot
        .groupBy("station_id", "station_name")
        .agg(F.min(location_text("latitude", "longitude")).alias("location"),
             F.count(F.lit(1)).alias("list_entries"))
    )


def unlisted_reporting_stations(station_status: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stations that report status but are absent from the station snapshot.

    Status rows are aggregated per station first (partial aggregation keeps
    the shuffle at one row per station and task, whatever the skew), then the
    small per-station result is anti-joined with the listed ids (broadcast
    by adaptive execution when small).
    """
    per_station = (
        station_status
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("status_rows"),
             F.min("fetched_at").alias("first_fetched_at"),
             F.max("fetched_at").alias("last_fetched_at"))
    )
    listed = snapshot.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    return per_station.join(listed, "station_id", "left_anti")


def listed_silent_stations(station_status: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct (station_id, station_name) of listed stations that never report."""
    reporting = station_status.select("station_id").distinct()
    return (
        snapshot
        .join(reporting, "station_id", "left_anti")
        .select("station_id", "station_name")
        .distinct()
    )


def station_list_changes(station_lists: DataFrame) -> DataFrame:
    """Per fetch after the first: stations added, removed, renamed or moved.

    Each fetch is compared by station id with the previous fetch.  Names are
    compared as sets (exactly, null equal to null), coordinates as sets of
    (lat, lon) pairs.  The list of fetch times is tiny (one row per fetch),
    so numbering it with a global window is cheap; entries are joined by
    (fetch, station) with a shuffle join.
    """
    entries = flatten_station_lists(station_lists)
    fetches = entries.select("fetched_at").union(station_lists.select("fetched_at")).distinct()
    order = Window.orderBy("fetched_at")
    next_fetch = fetches.select(
        F.col("fetched_at").alias("previous_fetched_at"),
        F.lead("fetched_at").over(order).alias("fetched_at"),
    ).where(F.col("fetched_at").isNotNull())

    state = (
        entries
        .groupBy("fetched_at", "station_id")
        .agg(F.array_sort(F.collect_set(F.struct("station_name"))).alias("names"),
             F.array_sort(F.collect_set(F.struct("latitude", "longitude"))).alias("points"))
    )
    current = state.join(F.broadcast(next_fetch.select("fetched_at")), "fetched_at", "left_semi")
    previous = (
        state.withColumnRenamed("fetched_at", "previous_fetched_at")
        .join(F.broadcast(next_fetch), "previous_fetched_at")
        .drop("previous_fetched_at")
        .withColumnRenamed("names", "previous_names")
        .withColumnRenamed("points", "previous_points")
    )
    both = current.join(previous, ["fetched_at", "station_id"], "full_outer")
    in_current = F.col("names").isNotNull()
    in_previous = F.col("previous_names").isNotNull()
    kinds = F.array(
        F.when(in_current & ~in_previous, F.lit("added")),
        F.when(~in_current & in_previous, F.lit("removed")),
        F.when(in_current & in_previous & ~F.col("names").eqNullSafe(F.col("previous_names")),
               F.lit("renamed")),
        F.when(in_current & in_previous & ~F.col("points").eqNullSafe(F.col("previous_points")),
               F.lit("moved")),
    )
    return (
        both.select("fetched_at", "station_id", F.explode(kinds).alias("change_kind"))
        .where(F.col("change_kind").isNotNull())
    )
