"""Scalar column expressions.

Each function returns a ``Column`` built only from Spark's built-in
functions, so it stays inside whole-stage code generation and never calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Forecast hour text: ISO-8601 date and time, seconds optional, an optional
#: offset such as +02:00 or Z.  Text without an offset is read as UTC.
FORECAST_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][XXX]"

#: Hour text of the serving documents: ISO-8601 without an offset (UTC).
DOCUMENT_HOUR_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

#: Serving geo points must lie in these latitude and longitude ranges.
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 UTC as a timestamp; null stays null."""
    return F.timestamp_seconds(_col(seconds))


#: Shape of the usual forecast hour text, which Spark's own text-to-timestamp
#: cast reads directly (a numeric offset, or none).
_PLAIN_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?([+-]\d{2}:\d{2})?$"


def parse_forecast_time(text: Column | str) -> Column:
    """Forecast hour text as a UTC timestamp.

    A stated offset is honoured; empty text, ``NaN`` and impossible dates
    give null instead of failing the job.  Text of the usual shape goes
    through the fast built-in cast; anything else through the pattern
    parser, which gives the same result on the usual shape.
    """
    c = _col(text)
    return F.when(c.rlike(_PLAIN_ISO_TIME), c.try_cast("timestamp")).otherwise(
        F.try_to_timestamp(c, F.lit(FORECAST_TIME_PATTERN)))


def floor_to_hour(ts: Column | str) -> Column:
    """The timestamp floored to its UTC hour (the session zone is UTC)."""
    return F.date_trunc("hour", _col(ts))


def floor_to_poll(ts: Column | str) -> Column:
    """The timestamp floored to ten minutes, the interval at which feeds are polled."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 600) * 600)


def location_text(latitude: Column | str, longitude: Column | str) -> Column:
    """Latitude and longitude joined by ',', nulls skipped, '' when both null.

    Numbers are written by Spark's double-to-text cast: ``48.85``,
    ``2.3400002``, or exponent form such as ``5.0E-4`` below 0.001 and from
    10^7 on.
    """
    return F.concat_ws(",", _col(latitude).cast("string"),
                       _col(longitude).cast("string"))


def parse_geo_point(location: Column | str) -> Column:
    """``struct(latitude, longitude)`` from ``"lat,lon"`` text, else null.

    Only text of exactly two comma-separated numbers with the latitude in
    [-90, 90] and the longitude in [-180, 180] gives a point; '' and a lone
    number give null.
    """
    parts = F.split(_col(location), ",", -1)
    lat = F.try_element_at(parts, F.lit(1)).try_cast("double")
    lon = F.try_element_at(parts, F.lit(2)).try_cast("double")
    valid = ((F.size(parts) == 2)
             & lat.between(*LATITUDE_RANGE)
             & lon.between(*LONGITUDE_RANGE))
    return F.when(valid, F.struct(lat.alias("latitude"), lon.alias("longitude")))


def iso_hour_text(ts: Column | str) -> Column:
    """Timestamp written as ``yyyy-MM-ddTHH:mm:ss`` in UTC, no offset."""
    return F.date_format(_col(ts), DOCUMENT_HOUR_PATTERN)


def clamp_non_negative(x: Column | str) -> Column:
    """Floor a prediction at zero; NaN counts as zero.  No upper bound."""
    return F.greatest(F.lit(0.0), F.nanvl(_col(x).cast("double"), F.lit(0.0)))


def snapshot_file_name(prefix: str, fetched_at: Column | str) -> Column:
    """Landing file name built from the UTC fetch time.

    ``<prefix>_`` + the time as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` (the
    fraction left out when zero) + ``.json``; then ':' becomes '-', '+' is
    dropped and ' ' becomes '_'.
    """
    ts = _col(fetched_at)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    iso = F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))
    name = F.concat(F.lit(f"{prefix}_"), iso, F.lit(".json"))
    return F.translate(name, ": +", "-_")


def document_id(*key: Column | str) -> Column:
    """Stable text id of a document key.

    The SHA-256 of the key's JSON encoding: equal keys give equal ids in
    every run, and a null field is told apart from an empty one.
    """
    fields = [_col(k) for k in key]
    return F.sha2(F.to_json(F.array(F.struct(*fields))), 256)
