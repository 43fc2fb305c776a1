"""Dashboard panel tables against DuckDB statements, plus median rank bounds."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from dockflow.plans import dashboard as P
from tests.compare import assert_matches_sql, duck

CASES = [
    (P.serving_table, P.SERVING_TABLE_SQL),
    (P.last_24h, P.LAST_24H_SQL),
    (P.in_viewport, P.IN_VIEWPORT_SQL),
    (P.map_points, P.MAP_POINTS_SQL),
    (P.map_tile_counts, P.MAP_TILE_COUNTS_SQL),
    (P.mean_by_station, P.MEAN_BY_STATION_SQL),
    (P.median_by_station, P.MEDIAN_BY_STATION_SQL),
    (P.top_by_mean, P.TOP_BY_MEAN_SQL),
    (P.top_by_median, P.TOP_BY_MEDIAN_SQL),
    (P.document_histogram, P.DOCUMENT_HISTOGRAM_SQL),
    (P.gap_filled_station_hours, P.GAP_FILLED_SQL),
    (P.top_series_last_24h, P.TOP_SERIES_LAST_24H_SQL),
    (P.top_series_full_range, P.TOP_SERIES_FULL_RANGE_SQL),
    (P.median_heatmap_last_24h, P.MEDIAN_HEATMAP_LAST_24H_SQL),
    (P.median_heatmap_full_range, P.MEDIAN_HEATMAP_FULL_RANGE_SQL),
    (P.availability_weather_last_24h, P.AVAILABILITY_WEATHER_LAST_24H_SQL),
    (P.availability_weather_full_range, P.AVAILABILITY_WEATHER_FULL_RANGE_SQL),
    (P.availability_weather_correlation, P.AVAILABILITY_WEATHER_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_panel_matches_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql, rel=1e-6)


def _within_rank_bound(value, values) -> bool:
    """``value`` is one of ``values`` and its rank is within 1 % of the middle."""
    values = sorted(values)
    n = len(values)
    if n == 0:
        return value is None
    target = math.ceil(n / 2)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_approx_median_rank_bound(spark, sample_dir):
    got = {r.station_keyword: r for r in P.approx_median_by_station(spark, sample_dir).collect()}
    con = duck(sample_dir)
    exact = con.sql(P.SERVING_TABLE_SQL).df()
    exact = exact[exact.station_keyword.notna()]
    assert set(got) == set(exact.station_keyword)
    for keyword, group in exact.groupby("station_keyword"):
        row = got[keyword]
        assert row.hourly_rows == len(group)
        values = [float(v) for v in group.avg_available_bikes if v == v]
        assert _within_rank_bound(row.median_available_bikes, values), keyword


def test_approx_heatmap_cells_rank_bound(spark, sample_dir):
    """Every approximate cell obeys the rank bound over its own rows, and the
    series are the ten keywords whose reported medians rank highest."""
    got = P.median_heatmap_approx(spark, sample_dir).toPandas()
    serving = duck(sample_dir).sql(P.SERVING_TABLE_SQL).df()
    serving = serving[serving.station_keyword.notna()]
    top = set(got[~got.is_other].series)
    assert len(top) == 10
    width = int((got.bucket_start.drop_duplicates().sort_values().diff().dropna().min()).total_seconds())
    epoch = serving.hour.astype("datetime64[us]").astype("int64") // 10**6
    serving = serving.assign(bucket=(epoch // width) * width,
                             series=serving.station_keyword.where(serving.station_keyword.isin(top), "Other"))
    cells = {(s, b): [float(v) for v in g.avg_available_bikes if v == v]
             for (s, b), g in serving.groupby(["series", "bucket"])}
    for r in got.itertuples():
        b = int(r.bucket_start.value // 10**9)
        values = cells.get((r.series, b), [])
        if not values:
            assert r.median_available_bikes != r.median_available_bikes or r.median_available_bikes is None
        else:
            assert _within_rank_bound(r.median_available_bikes, values), (r.series, b)


def test_serving_over_a_stored_hourly_table(spark, small_dir, tmp_out):
    from pyspark.sql import functions as F

    from dockflow.plans.hourly import build_station_hourly
    from dockflow.plans.inputs import Feeds
    build_station_hourly(spark, small_dir, tmp_out)
    now = Feeds.read(spark, small_dir).station_status.agg(F.max("fetched_at")).first()[0]
    stored = P.Serving.from_table(spark, f"{tmp_out}/hourly", now)
    built = P.Serving(spark, small_dir)
    assert sorted(map(tuple, stored.last_24h().collect())) == sorted(map(tuple, built.last_24h().collect()))


def test_all_panels_from_one_stored_table(spark, small_dir, tmp_out):
    shown = P.refresh_dashboard(spark, small_dir, tmp_out)
    assert shown.columns == ["panel", "station_id", "series", "is_other", "bucket_start", "measure", "value"]
    got = defaultdict(Counter)
    for r in shown.collect():
        got[r.panel][tuple(r[1:])] += 1
    want = {
        "map": [(r.station_id, r.station_name, False, r.hour, "bikes", r.avg_available_bikes) for r in P.map_points(spark, small_dir).collect()],
        "bars": [(None, r.series, r.is_other, r.bucket_start, "bikes", r.mean_available_bikes)
                 for r in P.top_series_last_24h(spark, small_dir).collect()],
        "lines": [(None, None, False, r.bucket_start, m, v) for r in P.availability_weather_last_24h(spark, small_dir).collect()
                  for m, v in (("bikes", r.mean_available_bikes), ("temperature", r.mean_temperature))],
        "heatmap": [(None, r.series, r.is_other, r.bucket_start, "bikes", r.median_available_bikes)
                    for r in P.median_heatmap_last_24h(spark, small_dir).collect()],
    }

    def rounded(rows):
        return Counter((*r[:-1], None if r[-1] is None else round(r[-1], 6)) for r in rows)
    assert {panel: rounded(rows.elements()) for panel, rows in got.items()} == {panel: rounded(rows) for panel, rows in want.items()}
    assert spark.read.parquet(f"{tmp_out}/heatmap").count() == len(want["heatmap"])
