"""How riders use stations: bikes taken and returned, and stations that fill at like hours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import floor_to_hour, floor_to_poll
from dockflow.session import stored


def station_bike_flow(station_status: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per hour, from how its count changes between polls.

    A station's count is the sum over its entries in a poll, so a hub that sends one
    per terminal is one station.  A poll in which a count is missing is passed over,
    and the next change spans it.  Bikes taken and returned between two polls cancel
    out, so the figures are the least that must have moved.  Returns station_id, hour
    (of the later poll), changes, bikes_taken and bikes_returned.
    """
    poll = ["station_id", "poll"]
    # Spread by station and poll, which serves both groupings and splits a hub.
    entries = (station_status.select("station_id", floor_to_poll("fetched_at").alias("poll"), "snapshot_id", "entry",
                                     "num_bikes_available").repartition(*poll)
               .groupBy(*poll, "snapshot_id", "entry").agg(F.max("num_bikes_available").alias("bikes")))
    counts = (entries.groupBy(*poll).agg(F.sum("bikes").alias("bikes"), F.count_if(F.col("bikes").isNull()).alias("unknown"))
              .where("unknown = 0"))
    change = F.col("bikes") - F.lag("bikes").over(Window.partitionBy("station_id").orderBy("poll"))
    return (counts.withColumn("change", change).where("change IS NOT NULL")
            .groupBy("station_id", floor_to_hour("poll").alias("hour"))
            .agg(F.count("*").alias("changes"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("bikes_taken"),
                 F.sum(F.greatest("change", F.lit(0))).alias("bikes_returned")))


def fill_profiles(station_status: DataFrame) -> DataFrame:
    """station_id and profile: by how much its mean fill in each UTC hour of day differs from their mean.

    Fill is the share of its docks that hold a bike.  Stations without readings in
    all 24 hours of day are left out.
    """
    room = F.col("num_bikes_available") + F.col("num_docks_available")
    entries = station_status.where(room > 0).groupBy(
        "station_id", "fetched_at", "snapshot_id", "entry").agg(F.max(F.col("num_bikes_available") / room).alias("fill"))
    hours = (entries.groupBy("station_id", F.hour("fetched_at").alias("hour_of_day")).agg(F.avg("fill").alias("fill"))
             .withColumn("fill", F.col("fill") - F.avg("fill").over(Window.partitionBy("station_id"))))
    # At most 24 values a station.
    return (hours.groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct("hour_of_day", "fill"))).alias("hours"))
            .where(F.size("hours") == 24).select("station_id", F.col("hours.fill").alias("profile")))


def usage_groups(profiles: DataFrame, groups: int = 4, attempts: int = 20) -> DataFrame:
    """Stations sorted into groups of like ``profile``, with the distance to the mean profile of their group.

    Returns station_id, usage_group (from 1) and distance.  No group is empty unless
    there are fewer different profiles than groups; then each profile is a group.
    """
    profiles = stored(profiles, "profiles")
    # Equal profiles are one weighted point, so the groups start from different ones.
    points = stored(profiles.groupBy("profile").agg(F.count("*").cast("double").alias("stations"))
                    .withColumn("features", array_to_vector("profile")), "points")
    wanted = min(groups, points.count())
    if wanted < 2:
        grouped = points.withColumn("usage_group", F.lit(1))
    for seed in range(attempts if wanted > 1 else 0):
        model = KMeans(k=wanted, initMode="random", seed=seed, maxIter=500, tol=1e-9, weightCol="stations",
                       predictionCol="usage_group").fit(points)
        grouped = model.transform(points).withColumn("usage_group", F.col("usage_group") + 1)
        if grouped.select("usage_group").distinct().count() == wanted:
            break
    members = stored(profiles.join(grouped.select("profile", "usage_group"), "profile"), "members")
    centres = members.groupBy("usage_group").agg(F.array(*(F.avg(F.get("profile", F.lit(h))) for h in range(24))).alias("centre"))
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    return members.join(centres, "usage_group").select(
        "station_id", "usage_group", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("distance"))
