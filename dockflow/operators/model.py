"""The availability model: station index, least-squares fit, scoring and the
24-hour forecast.

The model is one MLlib ``PipelineModel``: id-to-text cast, a frequency
station index, the feature vector ``[avg_temperature, station_index]`` and an
ordinary least-squares regression with intercept.  Index and coefficients
are fitted, saved and loaded together, so a scorer never pairs an index with
coefficients of another version.  Fitting aggregates sufficient statistics
in the executors (label counts for the index, normal-equation sums for the
regression); only those small summaries reach the driver.

The station index enters the regression as a number, so its frequency rank
acts as a quantity and time of day is not a feature: a weak model, kept as
the dashboard's users know it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import clamp_non_negative
from dockflow.operators.numbering import number_rows

TRAIN_COLUMNS = ("station_id", "avg_temperature", "avg_available_bikes")
SCORE_COLUMNS = ("station_id", "station_name", "hour", "avg_temperature")
FEATURES = ("avg_temperature", "station_index")
LABEL = "avg_available_bikes"


def missing_columns(df: DataFrame, required) -> list[str]:
    """Required column names that ``df`` lacks, in ascending order."""
    return sorted(set(required) - set(df.columns))


def station_index(hourly: DataFrame) -> DataFrame:
    """Number station ids by their count of hourly rows, most frequent first.

    Ties go by the id's decimal text in ascending text order ('10' before
    '2'), as the model's frequency index orders them.  Counts are aggregated
    and stations numbered in parallel.
    """
    counts = (hourly.groupBy("station_id").agg(F.count(F.lit(1)).alias("hourly_rows"))
              .withColumn("station_id_text", F.col("station_id").cast("string")))
    numbered = number_rows(counts, F.col("hourly_rows").desc(), F.col("station_id_text").asc(), name="station_index")
    return numbered.select("station_id", "station_id_text", "hourly_rows", F.col("station_index").cast("bigint").alias("station_index"))


def usable_training_rows(hourly: DataFrame) -> DataFrame:
    """Rows with both a temperature and a label: the rows a fit uses."""
    return hourly.where(F.col("avg_temperature").isNotNull() & F.col(LABEL).isNotNull())


def training_features(hourly: DataFrame) -> DataFrame:
    """The training view: temperature and station index as features, mean
    bikes as label, for every usable hourly row."""
    index = station_index(hourly).select("station_id", "station_index")
    return usable_training_rows(hourly).join(index, "station_id").select(
        "station_id", "station_name", "hour",
        F.col("avg_temperature").alias("temperature"),
        F.col("station_index").cast("double").alias("station_index"),
        F.col(LABEL).alias("label"))


def fit_availability_model(hourly: DataFrame, handle_invalid: str = "error") -> PipelineModel | None:
    """Fit index and regression on ``hourly``; ``None`` when it cannot train.

    Training is skipped silently when a column of ``TRAIN_COLUMNS`` is
    missing or there are no rows.  The index is fitted over all rows; the
    regression over the rows with both a temperature and a label.
    ``handle_invalid`` ("error" or "skip") is what the saved model does at
    scoring time with unseen stations and null temperatures.

    ``hourly`` is read several times, so it should be a stored table.  Its feature
    vectors are not cached: they take many times the space of the stored columns.
    """
    if missing_columns(hourly, TRAIN_COLUMNS) or hourly.isEmpty():
        return None
    as_text = SQLTransformer(
        statement="SELECT *, CAST(station_id AS STRING) AS station_id_text FROM __THIS__")
    indexer = StringIndexer(inputCol="station_id_text", outputCol="station_index",
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features",
                                handleInvalid=handle_invalid)
    regression = LinearRegression(featuresCol="features", labelCol=LABEL,
                                  predictionCol="prediction", fitIntercept=True,
                                  regParam=0.0, elasticNetParam=0.0, solver="normal")
    base = as_text.transform(hourly)
    index_model = indexer.fit(base)
    train = assembler.transform(index_model.transform(usable_training_rows(base)))
    return PipelineModel(stages=[as_text, index_model, assembler, regression.fit(train)])


def with_invalid_policy(model: PipelineModel, handle_invalid: str) -> PipelineModel:
    """The same model with unseen stations and null temperatures handled by
    ``handle_invalid``: "error" fails the run, "skip" drops those rows."""
    stages = []
    for stage in model.stages:
        if stage.hasParam("handleInvalid"):
            stage = stage.copy({stage.getParam("handleInvalid"): handle_invalid})
        stages.append(stage)
    return PipelineModel(stages=stages)


def model_summary(model: PipelineModel) -> dict:
    """Intercept, coefficients, fitted rows and indexed stations of a model."""
    index_model, regression = model.stages[1], model.stages[-1]
    coefficients = regression.coefficients.toArray()
    return {
        "intercept": float(regression.intercept),
        "coef_temperature": float(coefficients[0]),
        "coef_station_index": float(coefficients[1]),
        "training_rows": int(regression.summary.numInstances) if regression.hasSummary else None,
        "stations": len(index_model.labels),
    }


def score_availability(hourly: DataFrame, model: PipelineModel, handle_invalid: str = "error") -> DataFrame:
    """Predicted bikes for every hourly row, floored at zero (NaN as zero).

    Raises ``ValueError`` when a column of ``SCORE_COLUMNS`` is missing.  In
    "error" mode an unseen station or a null temperature fails the run; in
    "skip" mode those rows are dropped.
    """
    missing = missing_columns(hourly, SCORE_COLUMNS)
    if missing:
        raise ValueError(f"cannot score: missing columns {missing}")
    scored = with_invalid_policy(model, handle_invalid).transform(hourly)
    return scored.select("station_id", "station_name", "hour",
                         clamp_non_negative("prediction").alias("predicted_available_bikes"))


def next_hours_temperature(weather: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """Mean forecast temperature per UTC hour h with as_of < h <= as_of + hours.

    Every stored forecast revision counts alike; hours without any non-null
    temperature are left out.  ``forecasts`` counts the hour's rows.
    """
    hour = F.date_trunc("hour", F.col("timestamp"))
    horizon = as_of + F.make_interval(hours=F.lit(hours))
    return (weather.where(F.col("timestamp").isNotNull())
            .withColumn("hour", hour)
            .where((F.col("hour") > as_of) & (F.col("hour") <= horizon))
            .groupBy("hour")
            .agg(F.avg("temperature").alias("temperature"),
                 F.count(F.lit(1)).alias("forecasts"),
                 F.count("temperature").alias("_temperatures"))
            .where(F.col("_temperatures") > 0)
            .drop("_temperatures"))


def forecast_availability(stations: DataFrame, temperatures: DataFrame, model: PipelineModel) -> DataFrame:
    """Predicted bikes for every indexed station and each forecast hour.

    ``temperatures`` holds at most one row per coming hour (24 by default);
    it is gathered into one array value that every station row expands, so
    the station table is never shuffled or joined.
    """
    hours = temperatures.select(F.sort_array(F.collect_list(F.struct("hour", "temperature")))).scalar()
    grid = (stations.select("station_id")
            .withColumn("_h", F.explode(hours))
            .select("station_id", F.col("_h.hour").alias("hour"),
                    F.col("_h.temperature").alias("temperature")))
    scored = with_invalid_policy(model, "error").transform(
        grid.withColumn("avg_temperature", F.col("temperature")))
    return scored.select("station_id", "hour", "temperature",
                         clamp_non_negative("prediction").alias("predicted_available_bikes"))


def model_input_check(hourly: DataFrame) -> DataFrame:
    """One row saying whether training and strict scoring can run on
    ``hourly``, and how many rows would break strict scoring."""
    present = set(hourly.columns)
    missing = sorted({"station_id", "station_name", "hour", "avg_temperature",
                      "avg_available_bikes"} - present)
    def nulls(column: str) -> Column:
        if column in present:
            return F.count_if(F.col(column).isNull())
        return F.lit(None).cast("bigint")
    rows = F.count(F.lit(1))
    train_blocked = bool(missing_columns(hourly, TRAIN_COLUMNS))
    score_blocked = bool(missing_columns(hourly, SCORE_COLUMNS))
    return hourly.agg(
        rows.alias("hourly_rows"),
        nulls("avg_temperature").alias("null_temperature_rows"),
        nulls("avg_available_bikes").alias("null_label_rows"),
    ).select(
        "hourly_rows", "null_temperature_rows", "null_label_rows",
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
        F.when(F.lit(train_blocked) | (F.col("hourly_rows") == 0), F.lit("skip"))
         .otherwise(F.lit("train")).alias("train_action"),
        F.lit("fail" if score_blocked else "score").alias("score_action"),
    )
