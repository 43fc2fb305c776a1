"""Feed-quality views against DuckDB statements."""

import datetime as dt

import pytest

from dockflow.operators.quality import clean_status_readings, feed_health_by_station
from dockflow.plans import quality as P
from dockflow.plans.inputs import Feeds
from dockflow.schemas import STATION_STATUS
from tests.compare import assert_matches_sql

CASES = [(P.feed_health, P.FEED_HEALTH_SQL), (P.forecast_spread, P.FORECAST_SPREAD_SQL),
         (P.row_share, P.ROW_SHARE_SQL), (P.clean_status_readings, P.CLEAN_READINGS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_view_matches_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)


def test_reports_are_cleaned_and_set_aside(spark, small_dir, tmp_out):
    both = P.clean_status_readings(spark, small_dir, tmp_out).count()
    clean, rejected = (spark.read.parquet(f"{tmp_out}/{name}") for name in ("clean", "quarantine"))
    assert clean.where("reject_reason IS NOT NULL").isEmpty() and rejected.where("reject_reason IS NULL").isEmpty()
    assert clean.count() > 0 < rejected.count() and clean.count() + rejected.count() == both
    # A second run replaces the tables and leaves the same rows.
    assert P.clean_status_readings(spark, small_dir, tmp_out).count() == both

    t = dt.datetime(2026, 1, 5)
    rows = [(1, t, 0, 7, 2, 3, 100, 1, 1, 1), (1, t, 0, 7, 2, 3, 100, 1, 1, 1), (2, t + dt.timedelta(minutes=10), 0, 7, 2, 3, 100, 0, 1, 1),
            (2, t, 1, 7, None, 3, 100, 1, 1, 1), (2, t, 2, 7, None, 3, 0, 1, 1, 1), (3, t, 0, 7, None, None, None, 1, 1, 1),
            (3, t, 1, 8, 2, None, 4_000_000_000, 1, 1, 1)]
    got = clean_status_readings(spark.createDataFrame(rows, STATION_STATUS)).collect()
    epoch = dt.datetime(1970, 1, 1)
    assert {(r.station_id, r.timestamp and int((r.timestamp - epoch).total_seconds()), r.available_bikes, r.available_docks,
             r.pages, r.reject_reason) for r in got} == {
        (7, 100, 2, 3, 2, None), (7, 100, None, 3, 1, "no_bike_count"), (7, 0, None, 3, 1, "no_report_time"),
        (7, None, None, None, 1, "no_report_time"), (8, 4_000_000_000, 2, None, 1, None)}


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_reports_are_shuffled_once(spark, small_dir, capsys):
    status = Feeds.read(spark, small_dir).station_status
    assert _plan(clean_status_readings(status), capsys).count("Exchange") == 1


def test_feed_health_shuffles_rows_once_and_then_counts(spark, small_dir, capsys):
    status = Feeds.read(spark, small_dir).station_status
    assert _plan(feed_health_by_station(status), capsys).count("Exchange") == 2
