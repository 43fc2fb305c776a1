"""The availability model: index order, closed-form least squares, scoring."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.operators import model as M
from dockflow.plans import model as P
from tests.compare import assert_matches_sql

CASES = [
    (P.station_index_table, P.STATION_INDEX_SQL, 1e-9),
    (P.availability_features, P.AVAILABILITY_FEATURES_SQL, 1e-9),
    (P.train_availability_model, P.TRAIN_AVAILABILITY_MODEL_SQL, 1e-6),
    (P.predict_bike_availability, P.PREDICT_BIKE_AVAILABILITY_SQL, 1e-6),
    (P.forecast_temperatures, P.FORECAST_TEMPERATURES_SQL, 1e-9),
    (P.forecast_availability, P.FORECAST_AVAILABILITY_SQL, 1e-6),
    (P.check_model_inputs, P.CHECK_MODEL_INPUTS_SQL, 0),
    (P.score_skip_invalid, P.SCORE_SKIP_INVALID_SQL, 1e-6),
]


@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_job_matches_sql(spark, sample_dir, job, sql, rel):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql, rel=rel)


def _hand_rows(spark):
    # Made-up hourly rows that fit bikes = 1 + 0.5 * temperature + 2 * index exactly.
    h = dt.datetime(2025, 3, 10, 8)
    rows = [(7, "A", h + dt.timedelta(hours=i), float(b), float(t))
            for i, (t, b) in enumerate([(0, 1), (4, 3), (10, 6)])]
    rows += [(10, "B", h + dt.timedelta(hours=i), float(b), float(t))
             for i, (t, b) in enumerate([(2, 4), (6, 6)])]
    rows += [(2, "C", h + dt.timedelta(hours=i), float(b), float(t))
             for i, (t, b) in enumerate([(0, 5), (8, 9)])]
    return spark.createDataFrame(
        rows, "station_id bigint, station_name string, hour timestamp, "
              "avg_available_bikes double, avg_temperature double")


def test_hand_worked_fit_and_clamp(spark):
    hourly = _hand_rows(spark)
    index = {r.station_id: r.station_index for r in M.station_index(hourly).collect()}
    assert index == {7: 0, 10: 1, 2: 2}
    model = M.fit_availability_model(hourly)
    s = M.model_summary(model)
    assert s["intercept"] == pytest.approx(1.0, abs=1e-9)
    assert s["coef_temperature"] == pytest.approx(0.5, abs=1e-9)
    assert s["coef_station_index"] == pytest.approx(2.0, abs=1e-9)
    cold = spark.createDataFrame([(7, "A", dt.datetime(2025, 3, 11), -10.0)],
                                 "station_id bigint, station_name string, hour timestamp, avg_temperature double")
    assert M.score_availability(cold, model).first().predicted_available_bikes == 0.0


def test_unseen_station_fails_strict_and_drops_in_skip(spark):
    model = M.fit_availability_model(_hand_rows(spark))
    odd = spark.createDataFrame(
        [(99, "Z", dt.datetime(2025, 3, 11), 5.0), (7, "A", dt.datetime(2025, 3, 11), None)],
        "station_id bigint, station_name string, hour timestamp, avg_temperature double")
    with pytest.raises(Exception):
        M.score_availability(odd, model, "error").collect()
    assert M.score_availability(odd, model, "skip").count() == 0


def test_training_skips_missing_columns_and_empty_input(spark):
    hourly = _hand_rows(spark)
    assert M.fit_availability_model(hourly.drop("avg_temperature")) is None
    assert M.fit_availability_model(hourly.limit(0)) is None
    with pytest.raises(ValueError):
        M.score_availability(hourly.drop("hour"), M.fit_availability_model(hourly))


def test_index_matches_model_labels(spark, small_dir):
    from dockflow.plans.hourly import compute_station_hourly
    hourly = compute_station_hourly(spark, small_dir)
    model = M.fit_availability_model(hourly)
    labels = model.stages[1].labels
    ordered = [r.station_id_text for r in M.station_index(hourly).orderBy("station_index").collect()]
    assert ordered == list(labels)


def test_check_reports_missing_columns(spark):
    hourly = _hand_rows(spark).drop("avg_temperature")
    row = M.model_input_check(hourly).first()
    assert row.missing_columns == ["avg_temperature"]
    assert (row.train_action, row.score_action) == ("skip", "fail")
    assert row.null_temperature_rows is None


def test_prediction_documents_match_predictions(spark, small_dir, tmp_out):
    docs = P.prediction_documents(spark, small_dir, tmp_out).toPandas()
    predictions = spark.read.parquet(f"{tmp_out}/predictions").toPandas()
    assert docs.doc_id.is_unique and len(docs) == len(predictions)
    merged = docs.merge(predictions.assign(hour=predictions.hour.dt.strftime("%Y-%m-%dT%H:%M:%S")),
                        on=["station_id", "station_name", "hour"], how="inner", suffixes=("", "_p"))
    assert len(merged) == len(docs)
    assert (merged.predicted_available_bikes == merged.predicted_available_bikes_p).all()
    assert (merged.predicted_available_bikes >= 0).all()
    lines = spark.read.text(f"{tmp_out}/prediction_bulk").count()
    assert lines == 2 * len(docs)


def test_constant_feature_gets_zero_coefficient(spark):
    # Made-up rows: every row has the same temperature.
    h = dt.datetime(2025, 3, 10, 8)
    rows = [(7, "A", h, 1.0, 5.0), (7, "A", h + dt.timedelta(hours=1), 3.0, 5.0),
            (10, "B", h, 4.0, 5.0), (2, "C", h, 9.0, 5.0)]
    hourly = spark.createDataFrame(rows, "station_id bigint, station_name string, hour timestamp, "
                                         "avg_available_bikes double, avg_temperature double")
    s = M.model_summary(M.fit_availability_model(hourly))
    assert s["coef_temperature"] == 0.0
    assert s["training_rows"] == 4 and s["stations"] == 3


def test_fit_caches_no_feature_vectors(spark, monkeypatch):
    rows = [(s, dt.datetime(2026, 1, 1, h), float(h), float(s + 2 * h)) for s in (1, 2) for h in range(6)]
    hourly = spark.createDataFrame(rows, "station_id bigint, hour timestamp, avg_temperature double, avg_available_bikes double")

    def refuse(*_):
        raise AssertionError("cached")
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(hourly), name, refuse)
    assert M.model_summary(M.fit_availability_model(hourly))["coef_temperature"] == pytest.approx(2)
