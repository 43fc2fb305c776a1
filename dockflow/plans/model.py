"""Model jobs: index, training view, fit, score, forecast and input checks.

Each job first writes the hourly table to its run folder and reads it back,
so the several passes of a fit (index, regression, scoring) reuse stored
rows instead of recomputing the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators import model as M
from dockflow.operators import replay as Y
from dockflow.plans.hourly import build_station_hourly
from dockflow.plans.inputs import FLAT_FEEDS_SQL, Feeds
from dockflow.schemas import PREDICTIONS
from dockflow.session import scratch_path
from dockflow.sources import export as X
from dockflow.sources.models import load_current_model, save_model_version
from dockflow.sources.tables import overwrite_table, scan_table

MODEL_SUMMARY_SCHEMA = T.StructType([
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef_temperature", T.DoubleType()),
    T.StructField("coef_station_index", T.DoubleType()),
    T.StructField("training_rows", T.LongType()),
    T.StructField("stations", T.LongType()),
])


def _run_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def station_index_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station ids numbered by hourly-row frequency, most frequent first."""
    hourly = build_station_hourly(spark, tables_dir, _run_dir(spark, out_dir, "index"))
    return M.station_index(hourly)


def availability_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model's training view of the hourly table."""
    hourly = build_station_hourly(spark, tables_dir, _run_dir(spark, out_dir, "features"))
    return M.training_features(hourly)


def train_and_save(spark: SparkSession, hourly: DataFrame, model_root: str):
    """Fit a model on ``hourly`` and register it as a new version under
    ``model_root``.  Returns the model, or None when training was skipped."""
    model = M.fit_availability_model(hourly)
    if model is not None:
        save_model_version(spark, model, model_root)
    return model


def train_availability_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the availability model; one row of its coefficients, or
    no row when training was skipped."""
    run = _run_dir(spark, out_dir, "train")
    hourly = build_station_hourly(spark, tables_dir, run)
    model = train_and_save(spark, hourly, f"{run}/models")
    rows = [] if model is None else [tuple(M.model_summary(model).values())]
    return spark.createDataFrame(rows, MODEL_SUMMARY_SCHEMA)


def predict_bike_availability(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every hourly row with the saved model (strict mode) and export
    prediction documents.  Returns the predictions."""
    run = _run_dir(spark, out_dir, "predict")
    hourly = build_station_hourly(spark, tables_dir, run)
    trained = train_and_save(spark, hourly, f"{run}/models")
    predictions = (spark.createDataFrame([], PREDICTIONS) if trained is None else
                   M.score_availability(hourly, load_current_model(spark, f"{run}/models"), "error"))
    path = f"{run}/predictions"
    predictions.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    X.write_bulk_file(X.prediction_documents(stored), X.PREDICTION_INDEX,
                      X.PREDICTION_DOCUMENT_FIELDS, f"{run}/prediction_bulk")
    return stored


def prediction_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prediction documents with stable ids, written as a bulk file."""
    run = _run_dir(spark, out_dir, "prediction-docs")
    predictions = predict_bike_availability(spark, tables_dir, run)
    return spark.read.parquet(f"{run}/predictions").transform(X.prediction_documents)


def score_skip_invalid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score all hourly rows with a model fitted on hours before the previous
    station-list fetch, dropping rows of unseen stations or without
    temperature."""
    run = _run_dir(spark, out_dir, "score-skip")
    feeds = Feeds.read(spark, tables_dir)
    hourly = build_station_hourly(spark, tables_dir, run)
    fetches = feeds.station_lists.select("fetched_at")
    newest = fetches.select(F.max("fetched_at")).scalar()
    cutoff = fetches.where(F.col("fetched_at") < newest).select(F.max("fetched_at")).scalar()
    older = hourly.where(F.col("hour") < cutoff)
    model = train_and_save(spark, older, f"{run}/models")
    if model is None:
        return spark.createDataFrame([], PREDICTIONS)
    return M.score_availability(hourly, model, "skip")


def forecast_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean forecast temperature for each of the next 24 hours after the
    newest status poll."""
    feeds = Feeds.read(spark, tables_dir)
    return M.next_hours_temperature(feeds.weather(), feeds.now())


def forecast_availability(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted bikes for every indexed station over the next 24 hours;
    forecast documents are written as a bulk file."""
    run = _run_dir(spark, out_dir, "forecast")
    feeds = Feeds.read(spark, tables_dir)
    hourly = build_station_hourly(spark, tables_dir, run)
    trained = train_and_save(spark, hourly, f"{run}/models")
    if trained is None:
        return spark.createDataFrame([], "station_id bigint, hour timestamp, temperature double, "
                                         "predicted_available_bikes double")
    model = load_current_model(spark, f"{run}/models")
    temperatures = M.next_hours_temperature(feeds.weather(), feeds.now())
    forecast = M.forecast_availability(M.station_index(hourly), temperatures, model)
    path = f"{run}/forecast"
    forecast.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    X.write_bulk_file(X.forecast_documents(stored), X.FORECAST_INDEX,
                      X.FORECAST_DOCUMENT_FIELDS, f"{run}/forecast_bulk")
    return stored


def check_model_inputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the hourly table can be trained on and strictly scored."""
    hourly = build_station_hourly(spark, tables_dir, _run_dir(spark, out_dir, "check"))
    return M.model_input_check(hourly)


def replay_model_schedule(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the schedule of a model fitted daily at noon: how wrong each version was on its day.

    Writes the versions to ``daily_models`` and, from those alone, the predictions of
    every day to ``daily_predictions``.
    """
    run = _run_dir(spark, out_dir, "replay")
    hourly = build_station_hourly(spark, tables_dir, run)
    models = Y.daily_models(hourly)
    overwrite_table(models, f"{run}/daily_models")
    saved = scan_table(spark, f"{run}/daily_models", models.schema)
    predictions = Y.score_days(hourly, saved)
    overwrite_table(predictions, f"{run}/daily_predictions")
    return Y.version_errors(scan_table(spark, f"{run}/daily_predictions", predictions.schema), saved)


# --- DuckDB statements ---------------------------------------------------------
_HOURLY_SQL = FLAT_FEEDS_SQL + """
, sh AS (
  SELECT station_id, date_trunc('hour', "timestamp") AS hour, avg(available_bikes) AS b, count(*) AS nb
  FROM status WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
), wh AS (
  SELECT date_trunc('hour', "timestamp") AS hour, avg(temperature) AS t, count(*) AS nw
  FROM weather WHERE "timestamp" IS NOT NULL GROUP BY 1
), dim AS (
  SELECT station_id, station_name, count(*) AS nd FROM snapshot GROUP BY 1, 2
), hourly AS (
  SELECT sh.station_id, dim.station_name, sh.hour, sh.b AS avg_available_bikes,
         wh.t AS avg_temperature, sh.nb * wh.nw * coalesce(dim.nd, 1) AS record_count
  FROM sh JOIN wh USING (hour) LEFT JOIN dim USING (station_id)
), idx AS (
  SELECT station_id, CAST(station_id AS VARCHAR) AS station_id_text, count(*) AS hourly_rows,
         row_number() OVER (ORDER BY count(*) DESC, CAST(station_id AS VARCHAR)) - 1 AS station_index
  FROM hourly GROUP BY 1
)
"""
STATION_INDEX_SQL = _HOURLY_SQL + "SELECT station_id, station_id_text, hourly_rows, station_index FROM idx"
AVAILABILITY_FEATURES_SQL = _HOURLY_SQL + """
SELECT h.station_id, h.station_name, h.hour, h.avg_temperature AS temperature,
       CAST(i.station_index AS DOUBLE) AS station_index, h.avg_available_bikes AS label
FROM hourly h JOIN idx i USING (station_id)
WHERE h.avg_temperature IS NOT NULL AND h.avg_available_bikes IS NOT NULL
"""
#: Least squares with two features in closed form, from (co)variances.
TRAIN_AVAILABILITY_MODEL_SQL = AVAILABILITY_FEATURES_SQL.replace(
    "SELECT h.station_id", ", f AS (SELECT h.station_id", 1) + """)
, m AS (
  SELECT var_pop(temperature) AS vx, var_pop(station_index) AS vi,
         covar_pop(temperature, station_index) AS cxi, covar_pop(temperature, label) AS cxy,
         covar_pop(station_index, label) AS ciy, avg(temperature) AS mx, avg(station_index) AS mi,
         avg(label) AS my, count(*) AS n
  FROM f
), c AS (
  SELECT *, (cxy * vi - ciy * cxi) / (vx * vi - cxi * cxi) AS b1,
            (ciy * vx - cxy * cxi) / (vx * vi - cxi * cxi) AS b2
  FROM m
)
SELECT my - b1 * mx - b2 * mi AS intercept, b1 AS coef_temperature, b2 AS coef_station_index,
       n AS training_rows, (SELECT count(*) FROM idx) AS stations
FROM c
"""
PREDICT_BIKE_AVAILABILITY_SQL = TRAIN_AVAILABILITY_MODEL_SQL.replace(
    "SELECT my - b1 * mx", ", fit AS (SELECT my - b1 * mx", 1) + """)
SELECT h.station_id, h.station_name, h.hour,
       greatest(0.0, fit.intercept + fit.coef_temperature * h.avg_temperature
                     + fit.coef_station_index * i.station_index) AS predicted_available_bikes
FROM hourly h JOIN idx i USING (station_id), fit
"""
FORECAST_TEMPERATURES_SQL = FLAT_FEEDS_SQL + """
, clock AS (SELECT timezone('UTC', max(fetched_at)) AS now FROM station_status)
SELECT date_trunc('hour', "timestamp") AS hour, avg(temperature) AS temperature, count(*) AS forecasts
FROM weather, clock
WHERE "timestamp" IS NOT NULL AND date_trunc('hour', "timestamp") > now
  AND date_trunc('hour', "timestamp") <= now + INTERVAL 24 HOUR
GROUP BY 1 HAVING count(temperature) > 0
"""
FORECAST_AVAILABILITY_SQL = PREDICT_BIKE_AVAILABILITY_SQL.split("SELECT h.station_id, h.station_name, h.hour,\n       greatest")[0] + """
, clock AS (SELECT timezone('UTC', max(fetched_at)) AS now FROM station_status)
, ft AS (
  SELECT date_trunc('hour', "timestamp") AS hour, avg(temperature) AS temperature
  FROM weather, clock
  WHERE "timestamp" IS NOT NULL AND date_trunc('hour', "timestamp") > now
    AND date_trunc('hour', "timestamp") <= now + INTERVAL 24 HOUR
  GROUP BY 1 HAVING count(temperature) > 0
)
SELECT i.station_id, ft.hour, ft.temperature,
       greatest(0.0, fit.intercept + fit.coef_temperature * ft.temperature
                     + fit.coef_station_index * i.station_index) AS predicted_available_bikes
FROM idx i, ft, fit
"""
CHECK_MODEL_INPUTS_SQL = _HOURLY_SQL + """
SELECT count(*) AS hourly_rows, count(*) - count(avg_temperature) AS null_temperature_rows,
       count(*) - count(avg_available_bikes) AS null_label_rows,
       CAST([] AS VARCHAR[]) AS missing_columns,
       CASE WHEN count(*) = 0 THEN 'skip' ELSE 'train' END AS train_action,
       'score' AS score_action
FROM hourly
"""

#: Skip-mode scoring with a model fitted on hours before the previous
#: station-list fetch; rows of unseen stations or without temperature drop out.
SCORE_SKIP_INVALID_SQL = _HOURLY_SQL.replace("""), idx AS (
  SELECT station_id, CAST(station_id AS VARCHAR) AS station_id_text, count(*) AS hourly_rows,
         row_number() OVER (ORDER BY count(*) DESC, CAST(station_id AS VARCHAR)) - 1 AS station_index
  FROM hourly GROUP BY 1
)""", """), cutoff AS (
  SELECT max(fetched_at) AS c FROM station_lists
  WHERE fetched_at < (SELECT max(fetched_at) FROM station_lists)
), older AS (
  SELECT h.* FROM hourly h, cutoff WHERE h.hour < timezone('UTC', cutoff.c)
), idx AS (
  SELECT station_id, count(*) AS hourly_rows,
         row_number() OVER (ORDER BY count(*) DESC, CAST(station_id AS VARCHAR)) - 1 AS station_index
  FROM older GROUP BY 1
), f AS (
  SELECT o.avg_temperature AS temperature, CAST(i.station_index AS DOUBLE) AS station_index,
         o.avg_available_bikes AS label
  FROM older o JOIN idx i USING (station_id)
  WHERE o.avg_temperature IS NOT NULL AND o.avg_available_bikes IS NOT NULL
), m AS (
  SELECT var_pop(temperature) AS vx, var_pop(station_index) AS vi,
         covar_pop(temperature, station_index) AS cxi, covar_pop(temperature, label) AS cxy,
         covar_pop(station_index, label) AS ciy, avg(temperature) AS mx, avg(station_index) AS mi,
         avg(label) AS my
  FROM f
), c AS (
  SELECT *, (cxy * vi - ciy * cxi) / (vx * vi - cxi * cxi) AS b1,
            (ciy * vx - cxy * cxi) / (vx * vi - cxi * cxi) AS b2
  FROM m
), fit AS (
  SELECT my - b1 * mx - b2 * mi AS intercept, b1, b2 FROM c
)""") + """
SELECT h.station_id, h.station_name, h.hour,
       greatest(0.0, fit.intercept + fit.b1 * h.avg_temperature + fit.b2 * i.station_index)
         AS predicted_available_bikes
FROM hourly h JOIN idx i USING (station_id), fit
WHERE h.avg_temperature IS NOT NULL
"""
