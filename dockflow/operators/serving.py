"""The serving table behind the dashboard and its row filters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import floor_to_hour, parse_geo_point

#: Longest station name kept as a keyword; longer names get a null keyword.
KEYWORD_MAX_CHARS = 256

#: The map's saved viewport: south, west, north, east (degrees).
SAVED_VIEWPORT = (48.69096, 1.75781, 49.15297, 2.8125)

#: The map's saved zoom level (9.78); tiles use its whole part.
SAVED_ZOOM = 9

#: The default time filter looks back this many hours from now.
DEFAULT_LOOKBACK_HOURS = 24

SERVING_COLUMNS = ["station_id", "station_name", "station_keyword", "hour",
                   "avg_available_bikes", "avg_temperature", "record_count",
                   "latitude", "longitude"]


def conform_serving_table(hourly: DataFrame) -> DataFrame:
    """Give the hourly table the serving types.

    Means become 32-bit floats; ``station_keyword`` is the name when it has
    at most 256 code points, untouched otherwise null; the location text
    becomes a (latitude, longitude) point, or nulls when it is not exactly
    two numbers within range.
    """
    point = parse_geo_point("location")
    name = F.col("station_name")
    return hourly.select(
        F.col("station_id").cast("bigint").alias("station_id"),
        name.alias("station_name"),
        F.when(F.char_length(name) <= KEYWORD_MAX_CHARS, name).alias("station_keyword"),
        "hour",
        F.col("avg_available_bikes").cast("float").alias("avg_available_bikes"),
        F.col("avg_temperature").cast("float").alias("avg_temperature"),
        F.col("record_count").cast("bigint").alias("record_count"),
        point["latitude"].alias("latitude"),
        point["longitude"].alias("longitude"),
    )


def lookback_start(now: Column, hours: int = DEFAULT_LOOKBACK_HOURS) -> Column:
    """Start of the default range: ``now - hours``, floored to the hour."""
    return floor_to_hour(now - F.make_interval(hours=F.lit(hours)))


def filter_time_range(df: DataFrame, start: Column, end: Column, column: str = "hour") -> DataFrame:
    """Rows whose ``column`` lies in [start, end], both bounds included."""
    return df.where(F.col(column).between(start, end))


def filter_bounding_box(df: DataFrame, box: tuple[float, float, float, float] = SAVED_VIEWPORT) -> DataFrame:
    """Rows whose point lies in (south, west, north, east), bounds included.

    Rows without a point drop out.
    """
    south, west, north, east = box
    return df.where(F.col("latitude").between(south, north)
                    & F.col("longitude").between(west, east))


def tile_x(longitude: Column, zoom: int) -> Column:
    """Web Mercator tile column of a longitude at ``zoom``."""
    return F.floor((longitude + 180.0) / 360.0 * float(2 ** zoom)).cast("bigint")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Web Mercator tile row of a latitude at ``zoom``."""
    phi = F.radians(latitude)
    mercator = F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi))
    return F.floor((F.lit(1.0) - mercator / math.pi) / 2.0 * float(2 ** zoom)).cast("bigint")


def map_points(serving: DataFrame, zoom: int = SAVED_ZOOM) -> DataFrame:
    """One map point per serving document, with its tile at ``zoom``."""
    return serving.select(
        "station_id", "station_name", "hour", "latitude", "longitude", "avg_available_bikes",
        F.lit(zoom).cast("int").alias("zoom"),
        tile_x(F.col("longitude"), zoom).alias("tile_x"),
        tile_y(F.col("latitude"), zoom).alias("tile_y"),
    )


def tile_document_counts(points: DataFrame) -> DataFrame:
    """Per map tile: documents, distinct stations and mean availability."""
    return (
        points.groupBy("zoom", "tile_x", "tile_y")
        .agg(F.count(F.lit(1)).alias("documents"),
             F.count_distinct("station_id").alias("stations"),
             F.avg("avg_available_bikes").alias("mean_available_bikes"))
    )
