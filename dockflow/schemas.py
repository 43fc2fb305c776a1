"""Declared schemas of the raw feeds and of the tables the jobs write.

Raw feeds are parsed with these schemas instead of schema inference, so a
scan reads only the fields the jobs use and a malformed document cannot
silently change a column type.
"""

from pyspark.sql import types as T

STATION_STATUS_ENTRY = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("num_bikes_available", T.LongType()),
    T.StructField("num_docks_available", T.LongType()),
    T.StructField("last_reported", T.LongType()),
    T.StructField("is_installed", T.LongType()),
    T.StructField("is_renting", T.LongType()),
    T.StructField("is_returning", T.LongType()),
])

STATION_LIST_ENTRY = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("capacity", T.LongType()),
])

HOURLY_FORECAST = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
])

#: One weather-forecast document as served by the weather API.
WEATHER_DOCUMENT = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("hourly", HOURLY_FORECAST),
])

#: One station-status page as served by the bike-share feed.
STATUS_DOCUMENT = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(STATION_STATUS_ENTRY)),
    ])),
])

#: One station-list page as served by the bike-share feed.
STATION_LIST_DOCUMENT = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(STATION_LIST_ENTRY)),
    ])),
])

#: Merged schema of all three feeds: a document of one feed has the fields
#: of the others null.  Station entries carry the fields of both station feeds.
RAW_DOCUMENT = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("hourly", HOURLY_FORECAST),
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(T.StructType(
            STATION_STATUS_ENTRY.fields
            + [f for f in STATION_LIST_ENTRY.fields if f.name != "station_id"]))),
    ])),
])

#: Landed station-status entries, one row per entry of a poll page.
STATION_STATUS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("entry", T.IntegerType()),
    *STATION_STATUS_ENTRY.fields,
])

#: Landed weather polls, one row per poll.
WEATHER_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    *WEATHER_DOCUMENT.fields,
])

#: Landed station-list pages, one row per page of a fetch.
STATION_LISTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(STATION_LIST_ENTRY)),
    ])),
])

#: Stored tables, as their jobs write them.
HOURLY = "station_id bigint, station_name string, hour timestamp, avg_available_bikes double, " \
         "avg_temperature double, record_count bigint, location string"
PREDICTIONS = "station_id bigint, station_name string, hour timestamp, predicted_available_bikes double"
STATUS_READINGS = "station_id bigint, available_bikes bigint, available_docks bigint, timestamp timestamp"
FORECAST_ROWS = "timestamp timestamp, temperature double"

HOURLY_COLUMNS = ["station_id", "station_name", "hour", "avg_available_bikes",
                  "avg_temperature", "record_count", "location"]
