"""Property tests on generated inputs with nulls, copies and namesakes."""

import datetime as dt
import json

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockflow.operators.hourly import station_hourly
from tests.compare import assert_same_rows

BASE = dt.datetime(2025, 3, 10, 8)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

status_rows = st.lists(st.tuples(
    st.integers(1, 4),                                   # station id
    st.one_of(st.none(), st.integers(0, 30)),            # bikes
    st.one_of(st.none(), st.integers(0, 4 * 3600 - 1))), # seconds after BASE
    min_size=1, max_size=25)
weather_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 4 * 3600 - 1)),
    st.one_of(st.none(), st.floats(-10, 30, allow_nan=False))), min_size=1, max_size=15)
station_rows = st.lists(st.tuples(
    st.integers(1, 5), st.sampled_from([None, "A", "B", "b "]),
    st.one_of(st.none(), st.sampled_from([48.85, 48.9])),
    st.one_of(st.none(), st.sampled_from([2.3, 2.35]))), max_size=8)


def _ts(seconds):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


def _java_double(x):
    return repr(float(x))


def _brute_force(status, weather, stations):
    """Join every status row with every weather row of its hour and every
    list entry of its station, then group, as the plain definition says."""
    out = {}
    for sid, bikes, s_sec in status:
        if s_sec is None:
            continue
        hour = BASE + dt.timedelta(hours=s_sec // 3600)
        matches = [t for w_sec, t in weather if w_sec is not None and w_sec // 3600 == s_sec // 3600]
        if not matches:
            continue
        entries = [e for e in stations if e[0] == sid] or [(sid, None, None, None)]
        for _, name, lat, lon in entries:
            loc = ",".join(_java_double(v) for v in (lat, lon) if v is not None)
            for t in matches:
                acc = out.setdefault((sid, name, hour), {"b": [], "t": [], "n": 0, "loc": []})
                acc["n"] += 1
                if bikes is not None:
                    acc["b"].append(bikes)
                if t is not None:
                    acc["t"].append(t)
                acc["loc"].append(loc)
    rows = [(k[0], k[1], k[2], sum(v["b"]) / len(v["b"]) if v["b"] else None,
             sum(v["t"]) / len(v["t"]) if v["t"] else None, v["n"], min(v["loc"]))
            for k, v in out.items()]
    return pd.DataFrame(rows, columns=["station_id", "station_name", "hour", "avg_available_bikes",
                                       "avg_temperature", "record_count", "location"])


@SETTINGS
@given(status=status_rows, weather=weather_rows, stations=station_rows)
def test_eager_aggregation_equals_join_then_group(spark, status, weather, stations):
    s = spark.createDataFrame([(i, sid, b, _ts(sec)) for i, (sid, b, sec) in enumerate(status)],
                              "entry int, station_id bigint, available_bikes bigint, timestamp timestamp")
    w = spark.createDataFrame([(_ts(sec), t) for sec, t in weather],
                              "timestamp timestamp, temperature double")
    d = spark.createDataFrame(stations, "station_id bigint, station_name string, "
                                        "latitude double, longitude double")
    got = station_hourly(s.repartition(3), w, d).toPandas()
    expected = _brute_force(status, weather, stations)
    if expected.empty:
        assert got.empty
    else:
        assert_same_rows(got, expected)
