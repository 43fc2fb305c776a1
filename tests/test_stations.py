"""Station coverage and list changes against DuckDB statements."""

import datetime as dt

import pytest

from dockflow.operators.stations import station_list_changes
from dockflow.plans import stations as P
from tests.compare import assert_matches_sql

CASES = [
    (P.unlisted_reporting, P.UNLISTED_REPORTING_SQL),
    (P.listed_silent, P.LISTED_SILENT_SQL),
    (P.list_changes, P.LIST_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_station_job_matches_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)


def test_list_changes_hand_worked(spark):
    # Made-up station lists of two fetches.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    entry = "struct<station_id:bigint,name:string,lat:double,lon:double,capacity:bigint>"

    def page(page_id, t, stations):
        return (page_id, t, 0, {"stations": [
            {"station_id": s[0], "name": s[1], "lat": s[2], "lon": s[3], "capacity": 10}
            for s in stations]})

    lists = spark.createDataFrame([
        page(1, t1, [(1, "A", 1.0, 1.0), (2, "B", 2.0, 2.0), (3, None, 3.0, 3.0), (5, "E", 5.0, 5.0)]),
        page(2, t2, [(1, "A", 1.0, 1.0), (2, "B2", 2.5, 2.0), (3, None, 3.0, 3.0), (4, "D", 4.0, 4.0)]),
    ], f"page_id bigint, fetched_at timestamp, last_updated bigint, data struct<stations:array<{entry}>>")
    got = sorted((r.station_id, r.change_kind) for r in station_list_changes(lists).collect())
    assert got == [(2, "moved"), (2, "renamed"), (4, "added"), (5, "removed")]
