"""Column expressions used by the operators; all are built-in Spark functions."""

from dockflow.functions.columns import (
    clamp_non_negative,
    document_id,
    epoch_seconds_to_timestamp,
    floor_to_hour,
    floor_to_poll,
    iso_hour_text,
    location_text,
    parse_forecast_time,
    parse_geo_point,
    snapshot_file_name,
)

__all__ = [
    "clamp_non_negative",
    "document_id",
    "epoch_seconds_to_timestamp",
    "floor_to_hour",
    "floor_to_poll",
    "iso_hour_text",
    "location_text",
    "parse_forecast_time",
    "parse_geo_point",
    "snapshot_file_name",
]
