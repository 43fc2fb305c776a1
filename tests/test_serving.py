"""Serving types and the dashboard's row filters on edge rows."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from dockflow.operators import serving as V

H = dt.datetime(2026, 2, 2, 8)
SCHEMA = ("station_id bigint, station_name string, hour timestamp, avg_available_bikes double, "
          "avg_temperature double, record_count bigint, location string")


def _hourly(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_keyword_cap_and_geo_point(spark):
    # Made-up station names and locations at the edges of the serving rules.
    name_256, name_257 = "x" * 256, "y" * 257
    composed = "Bêta"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [
        (1, name_256, H, 1.0, 2.0, 1, "48.85,2.35"),
        (2, name_257, H, 1.0, 2.0, 1, ""),
        (3, composed, H, 1.0, 2.0, 1, "48.8"),
        (4, decomposed, H, 1.0, 2.0, 1, "91.0,2.0"),
        (5, None, H, None, None, 1, "48.8,-180.0"),
    ]
    got = {r.station_id: r for r in V.conform_serving_table(_hourly(spark, rows)).collect()}
    assert got[1].station_keyword == name_256 and (got[1].latitude, got[1].longitude) == (48.85, 2.35)
    assert got[2].station_keyword is None and got[2].latitude is None and got[2].longitude is None
    assert got[3].latitude is None and got[3].longitude is None
    assert got[3].station_keyword != got[4].station_keyword
    assert got[4].latitude is None
    assert (got[5].latitude, got[5].longitude) == (48.8, -180.0) and got[5].station_keyword is None


def test_bounds_are_included(spark):
    south, west, north, east = V.SAVED_VIEWPORT
    rows = [(i, "s", H, 1.0, 1.0, 1, f"{lat},{lon}") for i, (lat, lon) in enumerate(
        [(south, west), (north, east), (south - 1e-6, west), (north, east + 1e-6)])]
    serving = V.conform_serving_table(_hourly(spark, rows))
    kept = sorted(r.station_id for r in V.filter_bounding_box(serving).collect())
    assert kept == [0, 1]
    now = dt.datetime(2026, 2, 3, 8, 40)
    start = dt.datetime(2026, 2, 2, 8, 0)
    timed = _hourly(spark, [(1, "a", start, 1.0, 1.0, 1, ""),
                            (2, "a", start - dt.timedelta(hours=1), 1.0, 1.0, 1, ""),
                            (3, "a", dt.datetime(2026, 2, 3, 8, 0), 1.0, 1.0, 1, ""),
                            (4, "a", dt.datetime(2026, 2, 3, 9, 0), 1.0, 1.0, 1, "")])
    now_col = F.lit(now).cast("timestamp")
    kept = sorted(r.station_id for r in V.filter_time_range(
        timed, V.lookback_start(now_col), now_col).collect())
    assert kept == [1, 3]


def test_map_tiles_at_zoom_nine(spark):
    rows = [(1, "a", H, 1.0, 1.0, 1, "48.8566,2.3522")]
    points = V.map_points(V.conform_serving_table(_hourly(spark, rows))).first()
    assert (points.zoom, points.tile_x, points.tile_y) == (9, 259, 176)
