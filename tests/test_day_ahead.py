"""The 24-hour forecast: how good it is, and that nothing fetched later has any influence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.operators import day_ahead as A
from dockflow.plans import day_ahead as P
from dockflow.plans.inputs import Feeds
from dockflow.schemas import STATION_STATUS, WEATHER_POLLS
from tests.compare import assert_matches_sql

HOUR = dt.timedelta(hours=1)
NOON = dt.datetime(2026, 3, 2, 12)


def test_training_set_matches_sql(spark, sample_dir):
    assert_matches_sql(P.training_set_as_known(spark, sample_dir), sample_dir, P.TRAINING_SET_SQL)


def test_training_rows_hold_what_was_known_a_day_ahead(spark):
    def entry(page, at, station, bikes, reported):
        return (page, at, station, station, bikes, 1, int((reported - dt.datetime(1970, 1, 1)).total_seconds()), 1, 1, 1)
    day, second = 24 * HOUR, dt.timedelta(seconds=1)
    status = [entry(1, NOON - day - 3 * HOUR, 1, 2, NOON - day - 3 * HOUR), entry(2, NOON - day, 1, 5, NOON - day),
              entry(2, NOON - day, 1, 5, NOON - day), entry(3, NOON - day + second, 1, 9, NOON - day),
              entry(4, NOON, 1, 7, NOON), entry(5, NOON, 2, 4, NOON), entry(6, NOON, 3, None, NOON)]
    times = ["2026-03-02T12:00", "2026-03-02T13:00"]
    weather = [(1, NOON - 2 * day, 0.0, 0.0, (times, [1.0, 1.5])), (2, NOON - day, 0.0, 0.0, (times, [2.0, None])),
               (3, NOON - day + second, 0.0, 0.0, (times, [3.0, 3.5])), (4, NOON - day, 0.0, 0.0, None)]
    got = A.training_set_as_known(spark.createDataFrame(status, STATION_STATUS), spark.createDataFrame(weather, WEATHER_POLLS))
    rows = {(r.station_id, r.hour): tuple(r[2:]) for r in got.collect()}
    assert rows[1, NOON] == (7.0, 2.0, 5.0, NOON - day)
    assert rows[2, NOON] == (4.0, 2.0, None, None)
    assert rows[1, NOON - day] == (pytest.approx(19 / 3), None, None, None)
    assert {s for s, _ in rows} == {1, 2}


def test_forecast_beats_the_station_mean(spark, sample_dir, tmp_out):
    rows = P.forecast_next_day(spark, sample_dir, tmp_out).collect()
    stations = {r.station_id for r in rows}
    assert len(rows) == 24 * len(stations) and all(r.predicted_bikes >= 0 for r in rows)
    known = [r for r in rows if r.actual_bikes is not None]
    assert (sum(abs(r.predicted_bikes - r.actual_bikes) for r in known)
            <= 0.5 * sum(abs(r.station_mean - r.actual_bikes) for r in known))


def test_later_rows_do_not_change_the_forecast(spark, small_dir):
    feeds = Feeds.read(spark, small_dir)
    start = feeds.station_status.select(F.unix_seconds(F.date_trunc("hour", F.max("fetched_at")))).first()[0] - 23 * 3600
    later = F.unix_seconds("fetched_at") >= start
    status = feeds.station_status.withColumn("num_bikes_available", F.when(later, 999).otherwise(F.col("num_bikes_available")))

    def forecast(status, weather):
        rows = A.day_ahead_rows(status, weather, start)
        return {(r.station_id, r.hour): (r.predicted_bikes, r.station_mean) for r in A.forecast_day(rows, A.fit_day_ahead(rows)).collect()}
    want = forecast(feeds.station_status, feeds.weather_polls)
    got = forecast(status.withColumn("num_bikes_available", F.col("num_bikes_available").cast("bigint")), feeds.weather_polls.where(~later))
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-6) for k in want)


def test_forecast_of_a_first_day_is_the_usual_count(spark):
    status = [(h, NOON + h * HOUR, 0, 1, 4, 1, 0, 1, 1, 1) for h in range(5)]
    start = int((NOON + 24 * HOUR - dt.datetime(1970, 1, 1)).total_seconds())
    table, weather = spark.createDataFrame(status, STATION_STATUS), spark.createDataFrame([], WEATHER_POLLS)
    rows = A.day_ahead_rows(table, weather, start)
    assert A.fit_day_ahead(rows) is None
    assert [r.predicted_bikes for r in A.forecast_day(rows, None).collect()] == [4.0] * 24
    assert A.day_ahead_rows(table.limit(0), weather, start).collect() == []


def test_training_set_shuffles_counts_by_station_and_hour_only(spark, small_dir, capsys):
    feeds = Feeds.read(spark, small_dir)
    A.training_set_as_known(feeds.station_status, feeds.weather_polls).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("snapshot_id" in line for line in shuffles)
