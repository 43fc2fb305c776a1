"""The replayed daily models, against fitting and scoring every version by itself."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dockflow.operators import replay as Y
from dockflow.operators.model import fit_availability_model, model_summary, score_availability
from dockflow.plans.hourly import build_station_hourly
from dockflow.plans.model import replay_model_schedule

DAY = dt.timedelta(days=1)


def test_versions_equal_fits_on_earlier_rows(spark, small_dir, tmp_out):
    hourly = build_station_hourly(spark, small_dir, f"{tmp_out}/one")
    got = {r.fitted_at: r for r in replay_model_schedule(spark, small_dir, f"{tmp_out}/all").collect()}
    first, last = hourly.where("hour > '2000-01-01'").agg(F.min("hour"), F.max("hour")).first()
    noon, versions = first.replace(hour=12), 0
    while noon <= last:
        before = hourly.where(F.col("hour") < F.lit(noon))
        day = hourly.where((F.col("hour") >= F.lit(noon)) & (F.col("hour") < F.lit(noon + DAY)))
        usable = before.where("avg_temperature IS NOT NULL AND avg_available_bikes IS NOT NULL").count()
        if usable and not day.isEmpty():
            versions += 1
            model = fit_availability_model(before)
            summary, r = model_summary(model), got[noon]
            assert (r.training_rows, r.stations) == (summary["training_rows"], summary["stations"])
            scored = score_availability(day, model, "skip")
            assert (r.scored_rows, r.skipped_rows) == (scored.count(), day.count() - scored.count())
            errors = [p.predicted_available_bikes - p.avg_available_bikes for p in
                      scored.join(day.select("station_id", "station_name", "hour", "avg_available_bikes").withColumnsRenamed(
                          {"station_id": "i", "station_name": "n", "hour": "h"}),
                          F.expr("station_id = i AND station_name <=> n AND hour = h")).collect()
                      if p.avg_available_bikes is not None]
            assert r.mean_absolute_error == pytest.approx(sum(map(abs, errors)) / len(errors), rel=1e-6)
            assert r.root_mean_squared_error == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)), rel=1e-6)
        noon += DAY
    assert versions == len(got) > 1


def test_later_rows_change_no_version_and_constant_features_get_no_weight(spark):
    start = dt.datetime(2026, 2, 2)
    rows = [(s, "x", start + dt.timedelta(hours=h), float(s * 3), 5.0, 1, "") for s in (1, 2) for h in range(60)]
    rows += [(3, "new", start + dt.timedelta(hours=59), 4.0, None, 1, "")]
    schema = ("station_id bigint, station_name string, hour timestamp, avg_available_bikes double, "
              "avg_temperature double, record_count bigint, location string")
    hourly = spark.createDataFrame(rows, schema)
    models = Y.daily_models(hourly)
    assert {r.coef_temperature for r in models.collect()} == {0.0}
    errors = {r.fitted_at: r for r in Y.version_errors(Y.score_days(hourly, models), models).collect()}
    assert {t - start: (r.training_rows, r.stations, r.scored_rows, r.skipped_rows) for t, r in errors.items()} == {
        dt.timedelta(hours=12): (24, 2, 48, 0), dt.timedelta(hours=36): (72, 2, 48, 1)}
    assert all(r.mean_absolute_error == pytest.approx(0, abs=1e-9) for r in errors.values())
    early = hourly.where(F.col("hour") < F.lit(start + dt.timedelta(hours=36)))
    assert set(Y.daily_models(early).collect()) == {r for r in models.collect() if r.fitted_at < start + dt.timedelta(hours=36)}
    assert Y.daily_models(hourly.limit(0)).collect() == []
