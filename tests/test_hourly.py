"""The flat feed tables and the hourly aggregate against DuckDB statements."""

import pytest

from dockflow.plans import hourly as P
from tests.compare import assert_matches_sql

CASES = [
    (P.flat_status, P.FLAT_STATUS_SQL),
    (P.flat_weather, P.FLAT_WEATHER_SQL),
    (P.flat_station_lists, P.FLAT_STATION_LISTS_SQL),
    (P.status_readings_with_stations, P.STATUS_WITH_STATIONS_SQL),
    (P.weather_by_hour, P.WEATHER_BY_HOUR_SQL),
    (P.status_by_station_hour, P.STATUS_BY_STATION_HOUR_SQL),
    (P.station_dimension_table, P.STATION_DIMENSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_flat_tables_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_newest_station_list_is_stored_whole(spark, small_dir, tmp_out):
    assert_matches_sql(P.newest_station_list(spark, small_dir, tmp_out), small_dir,
                       P.NEWEST_STATION_LIST_SQL)


def test_station_hourly_matches_join_then_group(spark, sample_dir, tmp_out):
    df = P.build_station_hourly(spark, sample_dir, tmp_out)
    assert_matches_sql(df, sample_dir, P.STATION_HOURLY_SQL)
