"""Forecasts for a whole day that use only what was known before it began."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import clamp_non_negative, floor_to_hour, parse_forecast_time
from dockflow.operators.flatten import flatten_status
from dockflow.operators.hourly import status_station_hour

DAY_SECONDS = 86_400

#: What the model learns from: a station's usual and latest count at that hour of
#: day, its mean count, its mean count on the day before, and how much warmer it will be.
FEATURES = ["usual", "latest", "station_mean", "day_before", "warmer"]


def known_forecasts(weather_polls: DataFrame, known: Column) -> DataFrame:
    """hour and temperature of the newest forecast for each hour, among those for which ``known`` holds.

    ``known`` is a condition on ``fetched_at`` and ``hour``.  Where several rows of
    the newest fetch time give a temperature for the hour, it is their mean.
    """
    series = F.col("hourly")
    rows = (weather_polls.where(series["time"].isNotNull() & series["temperature_2m"].isNotNull())
            .select("fetched_at", F.inline(F.arrays_zip(series["time"].alias("time"), series["temperature_2m"].alias("t"))))
            .withColumn("hour", floor_to_hour(parse_forecast_time("time"))))
    fetches = rows.where(known & F.col("t").isNotNull()).groupBy("hour", "fetched_at").agg(F.avg("t").alias("t"))
    return fetches.groupBy("hour").agg(F.max_by("t", "fetched_at").alias("temperature"))


def training_set_as_known(station_status: DataFrame, weather_polls: DataFrame) -> DataFrame:
    """Every station hour with a bike count as label, beside what was known 24 hours before it began.

    Returns station_id, hour, avg_available_bikes, forecast_temperature, last_bikes
    and last_seen_at (when that count was fetched); null where nothing was known.
    """
    day = F.expr("INTERVAL 24 HOURS")
    labels = (status_station_hour(flatten_status(station_status)).where("avg_available_bikes IS NOT NULL")
              .select("station_id", "hour", "avg_available_bikes"))
    # A count is first known to the hour that starts at or after its fetch, and only the last one before that matters.
    started = floor_to_hour(F.col("fetched_at") + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"))
    # Rows are shuffled once, by station and hour; the groups below all lie within one of those.
    entries = (station_status.where("num_bikes_available IS NOT NULL")
               .select("station_id", (started + day).alias("hour"), "fetched_at", "snapshot_id", "entry", "num_bikes_available")
               .repartition("station_id", "hour").groupBy("station_id", "hour", "fetched_at", "snapshot_id", "entry")
               .agg(F.max("num_bikes_available").alias("bikes")))
    seen = entries.groupBy("station_id", "hour", "fetched_at").agg(F.avg("bikes").alias("bikes"))
    seen = seen.groupBy("station_id", "hour").agg(F.max(F.struct("fetched_at", "bikes")).alias("seen"))
    so_far = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    both = labels.join(seen, ["station_id", "hour"], "full").withColumn("seen", F.last("seen", ignorenulls=True).over(so_far))
    temperatures = known_forecasts(weather_polls, F.col("fetched_at") <= F.col("hour") - day)
    return both.where("avg_available_bikes IS NOT NULL").join(temperatures, "hour", "left").select(
        "station_id", "hour", "avg_available_bikes", F.col("temperature").alias("forecast_temperature"),
        F.col("seen.bikes").alias("last_bikes"), F.col("seen.fetched_at").alias("last_seen_at"))


def day_ahead_rows(station_status: DataFrame, weather_polls: DataFrame, start: int) -> DataFrame:
    """The model's ``FEATURES`` for the day that begins at ``start`` (epoch seconds) and for the days before it.

    Days are counted from ``start``: 0 is the one to forecast, -1 the day before.
    The features of a day are taken from what was fetched before it began; ``bikes``
    is what came, null on day 0.  Day 0 has 24 rows for each station with a count on day -1.
    """
    def day_of(time: Column) -> Column:
        return F.floor((F.unix_seconds(time) - start) / DAY_SECONDS)
    begin = F.timestamp_seconds(F.lit(start))
    hours = (station_status.where(F.col("num_bikes_available").isNotNull() & (F.col("fetched_at") < begin))
             .groupBy("station_id", floor_to_hour("fetched_at").alias("hour"))
             .agg(F.sum("num_bikes_available").alias("total"), F.count("*").alias("readings"))
             .withColumn("day", day_of(F.col("hour"))))
    coming = hours.where("day = -1").select("station_id").distinct().select(
        "station_id", F.explode(F.sequence(begin, begin + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("hour"),
        F.lit(None).cast("bigint").alias("total"), F.lit(None).cast("bigint").alias("readings"), F.lit(0).cast("bigint").alias("day"))
    day_begins = F.timestamp_seconds(F.lit(start) + F.least(day_of(F.col("hour")), F.lit(0)) * DAY_SECONDS)
    temperatures = known_forecasts(weather_polls, F.col("fetched_at") < day_begins)
    rows = (hours.union(coming).join(temperatures, "hour", "left")
            .withColumns({"bikes": F.col("total") / F.col("readings"), "hour_of_day": F.hour("hour")}))
    station = Window.partitionBy("station_id").orderBy("day")
    before, day_before = station.rangeBetween(Window.unboundedPreceding, -1), station.rangeBetween(-1, -1)
    same_hour = Window.partitionBy("station_id", "hour_of_day").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    mean = F.sum("total").over(before) / F.sum("readings").over(before)
    return (rows.withColumn("station_mean", mean)
            .withColumn("day_before", F.coalesce(F.sum("total").over(day_before) / F.sum("readings").over(day_before), "station_mean"))
            .withColumn("usual", F.coalesce(F.avg("bikes").over(same_hour), "station_mean"))
            .withColumn("latest", F.coalesce(F.last("bikes", ignorenulls=True).over(same_hour), "usual"))
            .withColumn("warmer", F.coalesce(
                F.col("temperature") - F.last("temperature", ignorenulls=True).over(same_hour), F.lit(0.0)))
            .select("station_id", "hour", "day", "bikes", *FEATURES))


def fit_day_ahead(rows: DataFrame) -> PipelineModel | None:
    """Fit the forecast on the past days of ``day_ahead_rows``; ``None`` if none has a day before it."""
    past = rows.where("day < 0 AND station_mean IS NOT NULL")
    if past.isEmpty():
        return None
    # The slight penalty keeps weights small where features say the same, as on the second day.
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LinearRegression(labelCol="bikes", regParam=0.01)]).fit(past)


def forecast_day(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """station_id, hour, predicted_bikes and station_mean for day 0; without a model the usual count is forecast."""
    coming = rows.where("day = 0")
    coming = coming.withColumn("prediction", F.col("usual")) if model is None else model.transform(coming)
    return coming.select("station_id", "hour", clamp_non_negative("prediction").alias("predicted_bikes"), "station_mean")
