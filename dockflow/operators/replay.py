"""A model fitted every day at noon and used until the next, replayed over the whole history.

All versions are fitted in one pass.  What a least-squares fit needs of a station
is a few sums; summed up day by day they give every version its own training data,
and no row is read again for a later version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import clamp_non_negative

#: Variances below this count as none, so a constant feature gets no weight.
_CONSTANT = 1e-9

#: Sums over a station's usable rows: their number, temperature t and bikes y.
_SUMS = {"n": F.count, "t": F.sum, "tt": F.sum, "y": F.sum, "ty": F.sum}


def _noon(hour: Column) -> Column:
    """The last 12:00 UTC at or before ``hour``."""
    return F.timestamp_seconds(F.floor((F.unix_seconds(hour) - 43_200) / 86_400) * 86_400 + 43_200)


def _day(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("fitted_at", _noon(F.col("hour")))


def daily_models(hourly: DataFrame) -> DataFrame:
    """The model of every noon that has usable rows before it and rows to score in the next 24 hours.

    Returns the versions' station indexes with their coefficients in every row, so
    that neither can be used without the other: fitted_at, station_id,
    station_index, intercept, coef_temperature, coef_station_index, training_rows
    and stations.  Stations are numbered by their count of rows so far, ties by the
    id's text.  Only rows of hours before fitted_at play a part.
    """
    t, y = F.col("avg_temperature"), F.col("avg_available_bikes")
    usable = t.isNotNull() & y.isNotNull()
    values = {"n": F.lit(1), "t": t, "tt": t * t, "y": y, "ty": t * y}
    noon = F.col("fitted_at")
    days = _day(hourly)
    # Rows of a day are known at its end, the next noon.
    added = (days.withColumn("fitted_at", noon + F.expr("INTERVAL 24 HOURS")).groupBy("station_id", "fitted_at")
             .agg(F.count("*").alias("rows"), *(f(F.when(usable, values[k])).alias(k) for k, f in _SUMS.items())))
    scored = days.select("fitted_at").distinct()
    last = scored.select(F.max("fitted_at")).scalar()
    noons = (added.groupBy("station_id").agg(F.min("fitted_at").alias("first")).where(F.col("first") <= last)
             .select("station_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 24 HOURS"))).alias("fitted_at")))
    so_far = Window.partitionBy("station_id").orderBy("fitted_at")
    known = noons.join(added, ["station_id", "fitted_at"], "left").select(
        "station_id", "fitted_at", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("rows", *_SUMS)))

    by_rows = Window.partitionBy("fitted_at").orderBy(F.desc("rows"), F.col("station_id").cast("string"))
    index = (known.join(scored, "fitted_at", "left_semi")
             .withColumn("k", (F.row_number().over(by_rows) - 1).cast("double")))
    k, n, every = F.col("k"), F.col("n"), Window.partitionBy("fitted_at")

    def mean(total: Column) -> Column:
        return F.sum(total).over(every) / F.sum("n").over(every)
    sums = index.withColumns({
        "training_rows": F.sum("n").over(every), "stations": F.count("*").over(every),
        "mt": mean(F.col("t")), "mk": mean(n * k), "my": mean(F.col("y")), "mtt": mean(F.col("tt")), "mkk": mean(n * k * k),
        "mtk": mean(F.col("t") * k), "mty": mean(F.col("ty")), "mky": mean(F.col("y") * k)}).where("training_rows > 0")
    tt, kk, tk, ty, ky = (F.col(f"m{a}{b}") - F.col(f"m{a}") * F.col(f"m{b}") for a, b in ("tt", "kk", "tk", "ty", "ky"))
    free = tt * kk - tk * tk
    both = (tt > _CONSTANT) & (kk > _CONSTANT) & (free > _CONSTANT * tt * kk)
    of_t = F.when(both, (ty * kk - ky * tk) / free).when((tt > _CONSTANT) & (kk <= _CONSTANT), ty / tt).otherwise(0.0)
    of_k = F.when(both, (ky * tt - ty * tk) / free).when(kk > _CONSTANT, ky / kk).otherwise(0.0)
    return (sums.withColumns({"coef_temperature": of_t, "coef_station_index": of_k})
            .select("fitted_at", "station_id", k.alias("station_index"),
                    F.expr("my - coef_temperature * mt - coef_station_index * mk").alias("intercept"),
                    "coef_temperature", "coef_station_index", F.col("training_rows").cast("bigint").alias("training_rows"),
                    "stations"))


def score_days(hourly: DataFrame, models: DataFrame) -> DataFrame:
    """Every row of a day that has a version in ``models``, scored by that version alone.

    Returns fitted_at, station_id, station_name, hour, avg_available_bikes and
    predicted_available_bikes, floored at zero; null where the version does not know
    the station or the row has no temperature.
    """
    days = _day(hourly).join(models.select("fitted_at").distinct(), "fitted_at", "left_semi")
    prediction = F.expr("intercept + coef_temperature * avg_temperature + coef_station_index * station_index")
    return (days.join(models.drop("training_rows", "stations"), ["fitted_at", "station_id"], "left")
            .select("fitted_at", "station_id", "station_name", "hour", "avg_available_bikes",
                    F.when(prediction.isNotNull(), clamp_non_negative(prediction)).alias("predicted_available_bikes")))


def version_errors(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Per version: what it learnt from, how many rows it scored or skipped, and how wrong it was."""
    error = F.col("predicted_available_bikes") - F.col("avg_available_bikes")
    errors = predictions.groupBy("fitted_at").agg(
        F.count("predicted_available_bikes").alias("scored_rows"),
        F.count_if(F.col("predicted_available_bikes").isNull()).alias("skipped_rows"),
        F.avg(F.abs(error)).alias("mean_absolute_error"), F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"))
    versions = models.select("fitted_at", "training_rows", "stations").distinct()
    return versions.join(errors, "fitted_at").select(
        "fitted_at", "training_rows", "stations", "scored_rows", "skipped_rows", "mean_absolute_error",
        "root_mean_squared_error")
