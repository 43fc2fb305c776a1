"""Dashboard jobs: the serving table and the tables behind each panel.

Order of operations for the ranked panels: filter the range, rank names
over the whole range, relabel rows into top series and "Other", aggregate
the original rows per series and bucket, then fill empty buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import ranking as R
from dockflow.operators import serving as V
from dockflow.operators.buckets import BucketRange, epoch_seconds, fill_empty_buckets
from dockflow.plans.inputs import FLAT_FEEDS_SQL, Feeds
from dockflow.schemas import HOURLY
from dockflow.session import scratch_path
from dockflow.sources.tables import (
    DATE_PARTITION,
    HOURLY_COLUMNS,
    overwrite_table,
    read_hourly_table,
    read_stored,
    scan_table,
    write_hourly_table,
)

KEY = "station_keyword"
VALUE = "avg_available_bikes"


class Serving:
    """The serving table of one network and the clock of its data.

    The hourly table is written once to the run folder (date-partitioned)
    and every panel branch (ranking, cells, series, bounds) scans that
    stored table instead of recomputing the aggregate from raw polls.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 out_dir: str | None = None, hourly_path: str | None = None, now=None,
                 store: bool = True):
        """Build the hourly table from the landed tables in ``tables_dir``
        (written under ``out_dir`` when ``store``; single-pass panels skip
        the write), or use a stored hourly table at ``hourly_path`` with
        the clock ``now`` (a timestamp or column)."""
        self.spark = spark
        self.hourly_path = hourly_path
        if hourly_path is None:
            feeds = Feeds.read(spark, tables_dir)
            now = feeds.now()
            if store:
                self.hourly_path = f"{out_dir or scratch_path(spark, 'serving')}/hourly"
                write_hourly_table(feeds.hourly(), self.hourly_path)
            else:
                self._hourly = feeds.hourly()
        source = (read_hourly_table(spark, self.hourly_path) if self.hourly_path
                  else self._hourly)
        self.rows = V.conform_serving_table(source)
        self.now = now if isinstance(now, Column) else F.lit(now).cast("timestamp")

    @classmethod
    def from_table(cls, spark: SparkSession, hourly_path: str, now) -> "Serving":
        """Panels over a stored hourly table (as written by the refresh)."""
        return cls(spark, hourly_path=hourly_path, now=now)

    def last_24h(self) -> DataFrame:
        """Serving rows of the default range; of a stored table only the
        dates it spans are read."""
        start = V.lookback_start(self.now)
        if not self.hourly_path:
            return V.filter_time_range(self.rows, start, self.now)
        stored = read_stored(self.spark, self.hourly_path, HOURLY, f"{DATE_PARTITION} date").where(
            F.col(DATE_PARTITION).between(F.to_date(start), F.to_date(self.now)))
        rows = V.conform_serving_table(stored.select(*HOURLY_COLUMNS))
        return V.filter_time_range(rows, start, self.now)

    def default_buckets(self) -> BucketRange:
        """Buckets of the default range: from its start to now."""
        return BucketRange(epoch_seconds(V.lookback_start(self.now)), epoch_seconds(self.now))


def serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table with serving types."""
    return Serving(spark, tables_dir, store=False).rows


def last_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows of the default time filter (last 24 hours to now)."""
    return Serving(spark, tables_dir, store=False).last_24h()


def in_viewport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows inside the map's saved viewport, whole history."""
    return V.filter_bounding_box(Serving(spark, tables_dir, store=False).rows)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map panel: one point per document in the default range and viewport."""
    return V.map_points(V.filter_bounding_box(Serving(spark, tables_dir, store=False).last_24h()))


def map_tile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map panel at scale: documents, stations and mean availability per tile."""
    return V.tile_document_counts(map_points(spark, tables_dir))


def _per_keyword(spark: SparkSession, tables_dir: str, aggregate, name: str) -> DataFrame:
    rows = Serving(spark, tables_dir, store=False).rows.where(F.col(KEY).isNotNull())
    return rows.groupBy(KEY).agg(aggregate(VALUE).alias(name), F.count(F.lit(1)).alias("hourly_rows"))


def mean_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean hourly availability per station keyword."""
    return _per_keyword(spark, tables_dir, R.mean_of, "mean_available_bikes")


def median_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median hourly availability per station keyword."""
    rows = Serving(spark, tables_dir).rows.where(F.col(KEY).isNotNull())
    return R.exact_median_by(rows, [KEY], VALUE, "median_available_bikes", rows_name="hourly_rows")


def approx_median_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median hourly availability per station keyword."""
    return _per_keyword(spark, tables_dir, R.approx_median_of, "median_available_bikes")


def top_by_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keywords with the highest mean hourly availability."""
    return R.top_n(mean_by_station(spark, tables_dir), KEY, "mean_available_bikes")


def top_by_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keywords with the highest exact median hourly availability."""
    return R.top_n(median_by_station(spark, tables_dir), KEY, "median_available_bikes")


def document_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and mean availability per automatic-width bucket, whole
    history, empty buckets kept with nulls."""
    rows = Serving(spark, tables_dir).rows
    buckets = BucketRange.over(rows)
    cells = (buckets.assign(rows).groupBy("bucket_start")
             .agg(F.count(F.lit(1)).alias("documents"),
                  F.avg(VALUE).alias("mean_available_bikes")))
    grid = buckets.grid(rows.sparkSession)
    return (fill_empty_buckets(grid, cells, [])
            .select("bucket_start", buckets.width.alias("width_seconds"),
                    "documents", "mean_available_bikes"))


def gap_filled_station_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, every UTC hour from the table's first to its last hour,
    with null availability and zero rows where a keyword has no data."""
    rows = Serving(spark, tables_dir).rows
    hours = BucketRange.over(rows)
    hours = BucketRange(hours.first, hours.last, F.lit(3600).cast("bigint"))
    named = rows.where(F.col(KEY).isNotNull())
    cells = (named.groupBy(KEY, F.col("hour").alias("bucket_start"))
             .agg(F.avg(VALUE).alias("mean_available_bikes"),
                  F.count(F.lit(1)).alias("hourly_rows")))
    # The grid has one row per keyword and hour; spread the keywords over
    # the shuffle partitions first so the expansion runs in parallel
    # rather than in the one task a small distinct result collapses into.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keywords = named.select(KEY).distinct().repartition(partitions, KEY)
    return (fill_empty_buckets(hours.expand(keywords), cells, [KEY])
            .select(KEY, F.col("bucket_start").alias("hour"), "mean_available_bikes",
                    F.coalesce("hourly_rows", F.lit(0)).alias("hourly_rows")))


def _series_panel(rows: DataFrame, buckets: BucketRange, aggregate, value_name: str,
                  n: int = 10) -> DataFrame:
    """Top-N series plus "Other" per bucket, empty buckets with null.

    ``aggregate(df, keys, value, name)`` computes the metric per group; it
    ranks the keywords over the whole range and fills every cell.
    """
    named = rows.where(F.col(KEY).isNotNull())
    per_key = aggregate(named, [KEY], VALUE, "_rank_value")
    top = R.top_keys(R.top_n(per_key, KEY, "_rank_value", n), KEY)
    labeled = buckets.assign(R.fold_into_other(named, top, KEY))
    keys = ["series", "is_other", "bucket_start"]
    cells = aggregate(labeled, keys, VALUE, value_name)
    series = labeled.select("series", "is_other").distinct()
    return (fill_empty_buckets(buckets.expand(series), cells, ["series", "is_other"])
            .select("series", "is_other", "bucket_start", value_name))


def top_series_last_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked bars: mean availability per hour for the top-10 names by mean
    and "Other", over the default range."""
    s = Serving(spark, tables_dir)
    return _series_panel(s.last_24h(), s.default_buckets(), R.mean_by, "mean_available_bikes")


def top_series_full_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked bars over the whole history at the automatic width."""
    rows = Serving(spark, tables_dir).rows
    return _series_panel(rows, BucketRange.over(rows), R.mean_by, "mean_available_bikes")


def median_heatmap_last_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap: exact median per hour for the top-10 names by median and
    "Other", over the default range."""
    s = Serving(spark, tables_dir)
    return _series_panel(s.last_24h(), s.default_buckets(), R.exact_median_by,
                         "median_available_bikes")


def median_heatmap_full_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap over the whole history at the automatic width, exact medians."""
    rows = Serving(spark, tables_dir).rows
    return _series_panel(rows, BucketRange.over(rows), R.exact_median_by,
                         "median_available_bikes")


def median_heatmap_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap over the whole history with approximate medians, for very
    large groups."""
    rows = Serving(spark, tables_dir).rows
    return _series_panel(rows, BucketRange.over(rows), R.approx_median_by,
                         "median_available_bikes")


def _line_panel(rows: DataFrame, buckets: BucketRange) -> DataFrame:
    cells = (buckets.assign(rows).groupBy("bucket_start")
             .agg(F.avg(VALUE).alias("mean_available_bikes"),
                  F.avg("avg_temperature").alias("mean_temperature")))
    grid = buckets.grid(rows.sparkSession)
    return fill_empty_buckets(grid, cells, []).select(
        "bucket_start", "mean_available_bikes", "mean_temperature")


def availability_weather_last_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines: mean availability and mean temperature per hour, default range."""
    s = Serving(spark, tables_dir)
    return _line_panel(s.last_24h(), s.default_buckets())


def availability_weather_full_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines over the whole history at the automatic width."""
    rows = Serving(spark, tables_dir).rows
    return _line_panel(rows, BucketRange.over(rows))


def availability_weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how strongly its hourly availability moves with temperature, from -1 to 1."""
    hourly = Feeds.read(spark, tables_dir).hourly()
    # A station listed under two names has the same means in both rows.
    once = hourly.groupBy("station_id", "hour").agg(F.min(VALUE).alias(VALUE), F.min("avg_temperature").alias("avg_temperature"))
    return R.correlation_by(once, ["station_id"], VALUE, "avg_temperature").withColumnRenamed("rows", "hours")


def refresh_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill all four panels for the default range from one stored hourly table.

    Each panel is written to a table of its own, named ``map``, ``bars``, ``lines``
    and ``heatmap``.  Returns every value shown: panel, station_id (map only), series,
    is_other, bucket_start, measure ('bikes' or 'temperature') and value.
    """
    run = out_dir or scratch_path(spark, "dashboard")
    s = Serving(spark, tables_dir, run)
    recent, buckets = s.last_24h(), s.default_buckets()
    panels = {
        "map": V.map_points(V.filter_bounding_box(recent)),
        "bars": _series_panel(recent, buckets, R.mean_by, "mean_available_bikes"),
        "lines": _line_panel(recent, buckets),
        "heatmap": _series_panel(recent, buckets, R.exact_median_by, "median_available_bikes"),
    }
    for name, panel in panels.items():
        overwrite_table(panel, f"{run}/{name}")
        panels[name] = scan_table(spark, f"{run}/{name}", panel.schema)

    def shown(panel: str, value: str, measure: str = "bikes", station="CAST(NULL AS bigint)",
              series="series", is_other="is_other", bucket="bucket_start") -> DataFrame:
        return panels[panel].selectExpr(
            f"'{panel}' AS panel", f"{station} AS station_id", f"{series} AS series", f"{is_other} AS is_other",
            f"{bucket} AS bucket_start", f"'{measure}' AS measure", f"CAST({value} AS double) AS value")
    lines = {"series": "CAST(NULL AS string)", "is_other": "false"}
    return (shown("map", VALUE, station="station_id", series="station_name", is_other="false", bucket="hour")
            .union(shown("bars", "mean_available_bikes")).union(shown("lines", "mean_available_bikes", **lines))
            .union(shown("lines", "mean_temperature", "temperature", **lines))
            .union(shown("heatmap", "median_available_bikes")))


# --- DuckDB statements of the panel tables, over the landed tables -----------
# The hourly table is stated by eager aggregation here (its plain join form
# is checked on its own); the serving table follows the serving types.
_SERVING_SQL = FLAT_FEEDS_SQL + """
, sh AS (
  SELECT station_id, date_trunc('hour', "timestamp") AS hour, avg(available_bikes) AS b, count(*) AS nb
  FROM status WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
), wh AS (
  SELECT date_trunc('hour', "timestamp") AS hour, avg(temperature) AS t, count(*) AS nw
  FROM weather WHERE "timestamp" IS NOT NULL GROUP BY 1
), dim AS (
  SELECT station_id, station_name, count(*) AS nd,
         min(concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR))) AS location
  FROM snapshot GROUP BY 1, 2
), hourly AS (
  SELECT sh.station_id, dim.station_name, sh.hour, sh.b AS avg_available_bikes,
         wh.t AS avg_temperature, sh.nb * wh.nw * coalesce(dim.nd, 1) AS record_count,
         coalesce(dim.location, '') AS location
  FROM sh JOIN wh USING (hour) LEFT JOIN dim USING (station_id)
), parsed AS (
  SELECT *, string_split(location, ',') AS parts FROM hourly
), pts AS (
  SELECT *, CASE WHEN len(parts) = 2 THEN TRY_CAST(parts[1] AS DOUBLE) END AS plat,
            CASE WHEN len(parts) = 2 THEN TRY_CAST(parts[2] AS DOUBLE) END AS plon
  FROM parsed
), serving AS (
  SELECT station_id, station_name,
         CASE WHEN length(station_name) <= 256 THEN station_name END AS station_keyword,
         hour, CAST(avg_available_bikes AS FLOAT) AS avg_available_bikes,
         CAST(avg_temperature AS FLOAT) AS avg_temperature, record_count,
         CASE WHEN plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180 THEN plat END AS latitude,
         CASE WHEN plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180 THEN plon END AS longitude
  FROM pts
), clock AS (
  SELECT timezone('UTC', max(fetched_at)) AS now FROM station_status
), last24 AS (
  SELECT s.* FROM serving s, clock
  WHERE s.hour BETWEEN date_trunc('hour', clock.now - INTERVAL 24 HOUR) AND clock.now
), viewport AS (
  SELECT * FROM serving
  WHERE latitude BETWEEN 48.69096 AND 49.15297 AND longitude BETWEEN 1.75781 AND 2.8125
)
"""

_AUTO_WIDTH_SQL = """CASE
  WHEN floor(hi / 3600) - floor(lo / 3600) + 1 <= 100 THEN 3600
  WHEN floor(hi / 10800) - floor(lo / 10800) + 1 <= 100 THEN 10800
  WHEN floor(hi / 43200) - floor(lo / 43200) + 1 <= 100 THEN 43200
  WHEN floor(hi / 86400) - floor(lo / 86400) + 1 <= 100 THEN 86400
  WHEN floor(hi / 604800) - floor(lo / 604800) + 1 <= 100 THEN 604800
  ELSE 2592000 END"""

_FULL_RANGE_SQL = f"""
, rng AS (
  SELECT lo, hi, {_AUTO_WIDTH_SQL} AS w
  FROM (SELECT epoch(min(hour)) AS lo, epoch(max(hour)) AS hi FROM serving)
)
"""

_DEFAULT_RANGE_SQL = f"""
, rng AS (
  SELECT lo, hi, {_AUTO_WIDTH_SQL} AS w
  FROM (SELECT epoch(date_trunc('hour', now - INTERVAL 24 HOUR)) AS lo, epoch(now) AS hi FROM clock)
)
"""

_GRID_SQL = """
, buckets AS (
  SELECT make_timestamp(CAST(b AS BIGINT) * 1000000) AS bucket_start, w
  FROM rng, range(CAST(floor(lo / w) * w AS BIGINT), CAST(floor(hi / w) * w AS BIGINT) + 1, CAST(w AS BIGINT)) r(b)
)
"""


def _series_sql(rows: str, rng: str, metric: str, name: str) -> str:
    return _SERVING_SQL + rng + _GRID_SQL + f"""
, named AS (SELECT * FROM {rows} WHERE station_keyword IS NOT NULL)
, top AS (
  SELECT station_keyword FROM named GROUP BY 1
  ORDER BY {metric.format(v='avg_available_bikes')} DESC NULLS LAST, station_keyword LIMIT 10
), labeled AS (
  SELECT CASE WHEN t.station_keyword IS NULL THEN 'Other' ELSE n.station_keyword END AS series,
         t.station_keyword IS NULL AS is_other,
         make_timestamp(CAST(floor(epoch(n.hour) / rng.w) * rng.w AS BIGINT) * 1000000) AS bucket_start,
         n.avg_available_bikes
  FROM named n LEFT JOIN top t ON n.station_keyword = t.station_keyword, rng
), cells AS (
  SELECT series, is_other, bucket_start, {metric.format(v='avg_available_bikes')} AS {name}
  FROM labeled GROUP BY 1, 2, 3
)
SELECT s.series, s.is_other, b.bucket_start, c.{name}
FROM (SELECT DISTINCT series, is_other FROM labeled) s CROSS JOIN buckets b
LEFT JOIN cells c ON c.series = s.series AND c.is_other = s.is_other AND c.bucket_start = b.bucket_start
"""


def _line_sql(rows: str, rng: str) -> str:
    return _SERVING_SQL + rng + _GRID_SQL + f"""
, cells AS (
  SELECT make_timestamp(CAST(floor(epoch(r.hour) / rng.w) * rng.w AS BIGINT) * 1000000) AS bucket_start,
         avg(r.avg_available_bikes) AS mean_available_bikes, avg(r.avg_temperature) AS mean_temperature
  FROM {rows} r, rng GROUP BY 1
)
SELECT b.bucket_start, c.mean_available_bikes, c.mean_temperature
FROM buckets b LEFT JOIN cells c USING (bucket_start)
"""


_MEAN = "avg({v})"
_MEDIAN = "median(CAST({v} AS DOUBLE))"

SERVING_TABLE_SQL = _SERVING_SQL + "SELECT * FROM serving"
LAST_24H_SQL = _SERVING_SQL + "SELECT * FROM last24"
IN_VIEWPORT_SQL = _SERVING_SQL + "SELECT * FROM viewport"
MAP_POINTS_SQL = _SERVING_SQL + """
, pts9 AS (
  SELECT l.station_id, l.station_name, l.hour, l.latitude, l.longitude, l.avg_available_bikes,
         CAST(9 AS INTEGER) AS zoom,
         CAST(floor((l.longitude + 180) / 360 * 512) AS BIGINT) AS tile_x,
         CAST(floor((1 - ln(tan(radians(l.latitude)) + 1 / cos(radians(l.latitude))) / pi()) / 2 * 512) AS BIGINT) AS tile_y
  FROM last24 l
  WHERE l.latitude BETWEEN 48.69096 AND 49.15297 AND l.longitude BETWEEN 1.75781 AND 2.8125
)
"""
MAP_TILE_COUNTS_SQL = MAP_POINTS_SQL + """
SELECT zoom, tile_x, tile_y, count(*) AS documents, count(DISTINCT station_id) AS stations,
       avg(avg_available_bikes) AS mean_available_bikes
FROM pts9 GROUP BY 1, 2, 3
"""
MAP_POINTS_SQL = MAP_POINTS_SQL + "SELECT * FROM pts9"
MEAN_BY_STATION_SQL = _SERVING_SQL + """
SELECT station_keyword, avg(avg_available_bikes) AS mean_available_bikes, count(*) AS hourly_rows
FROM serving WHERE station_keyword IS NOT NULL GROUP BY 1
"""
MEDIAN_BY_STATION_SQL = _SERVING_SQL + """
SELECT station_keyword, median(CAST(avg_available_bikes AS DOUBLE)) AS median_available_bikes,
       count(*) AS hourly_rows
FROM serving WHERE station_keyword IS NOT NULL GROUP BY 1
"""
TOP_BY_MEAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_available_bikes DESC NULLS LAST, station_keyword) AS INTEGER) AS place,
       station_keyword, mean_available_bikes
FROM ({MEAN_BY_STATION_SQL}) ORDER BY place LIMIT 10
"""
TOP_BY_MEDIAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY median_available_bikes DESC NULLS LAST, station_keyword) AS INTEGER) AS place,
       station_keyword, median_available_bikes
FROM ({MEDIAN_BY_STATION_SQL}) ORDER BY place LIMIT 10
"""
DOCUMENT_HISTOGRAM_SQL = _SERVING_SQL + _FULL_RANGE_SQL + _GRID_SQL + """
, cells AS (
  SELECT make_timestamp(CAST(floor(epoch(s.hour) / rng.w) * rng.w AS BIGINT) * 1000000) AS bucket_start,
         count(*) AS documents, avg(s.avg_available_bikes) AS mean_available_bikes
  FROM serving s, rng GROUP BY 1
)
SELECT b.bucket_start, CAST(b.w AS BIGINT) AS width_seconds, c.documents, c.mean_available_bikes
FROM buckets b LEFT JOIN cells c USING (bucket_start)
"""
GAP_FILLED_SQL = _SERVING_SQL + """
, hours AS (
  SELECT unnest(range(min(hour), max(hour) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM serving
), cells AS (
  SELECT station_keyword, hour, avg(avg_available_bikes) AS m, count(*) AS n
  FROM serving WHERE station_keyword IS NOT NULL GROUP BY 1, 2
)
SELECT k.station_keyword, h.hour, c.m AS mean_available_bikes, coalesce(c.n, 0) AS hourly_rows
FROM (SELECT DISTINCT station_keyword FROM serving WHERE station_keyword IS NOT NULL) k
CROSS JOIN hours h LEFT JOIN cells c ON c.station_keyword = k.station_keyword AND c.hour = h.hour
"""
TOP_SERIES_LAST_24H_SQL = _series_sql("last24", _DEFAULT_RANGE_SQL, _MEAN, "mean_available_bikes")
TOP_SERIES_FULL_RANGE_SQL = _series_sql("serving", _FULL_RANGE_SQL, _MEAN, "mean_available_bikes")
MEDIAN_HEATMAP_LAST_24H_SQL = _series_sql("last24", _DEFAULT_RANGE_SQL, _MEDIAN, "median_available_bikes")
MEDIAN_HEATMAP_FULL_RANGE_SQL = _series_sql("serving", _FULL_RANGE_SQL, _MEDIAN, "median_available_bikes")
AVAILABILITY_WEATHER_LAST_24H_SQL = _line_sql("last24", _DEFAULT_RANGE_SQL)
AVAILABILITY_WEATHER_FULL_RANGE_SQL = _line_sql("serving", _FULL_RANGE_SQL)
AVAILABILITY_WEATHER_CORRELATION_SQL = _SERVING_SQL + """
, once AS (
  SELECT DISTINCT station_id, hour, avg_available_bikes AS b, avg_temperature AS t FROM hourly
  WHERE avg_available_bikes IS NOT NULL AND avg_temperature IS NOT NULL
)
SELECT station_id, count(*) AS hours,
       CASE WHEN max(b) - min(b) >= 1e-9 AND max(t) - min(t) >= 1e-9 THEN corr(b, t) END AS correlation
FROM once GROUP BY 1
"""
