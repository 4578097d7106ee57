"""Air-quality payloads as hourly series: arrays of ``struct<hour_key, aqi>`` in source order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    get,
    sort_array,
    struct,
    transform,
)

from aqcast.functions.arrays import drop_consecutive_duplicates, let, zip_arrays
from aqcast.functions.times import parse_hour_key

POLLUTANTS = ("co", "no2", "o3", "pm10", "pm25", "so2")


def aqi_history(payload: Column) -> Column:
    """Extract the hourly series from a provider payload, reading only these two fields from storage."""
    return zip_arrays(hour_key=payload["datetime"], aqi=payload["aqi"])


def extract_seed_aqi(payload: Column) -> Column:
    """Return the forecast's initial AQI: the payload's first entry, regardless of its hour."""
    return get(payload["aqi"], 0)


def _valid_readings(series: Column) -> Column:
    def parse_reading(entry: Column, pos: Column) -> Column:
        hour_ts = parse_hour_key(entry["hour_key"])
        return struct(
            hour_ts.alias("hour_ts"), pos.alias("pos"), entry["aqi"].alias("aqi")
        )

    return F.filter(
        transform(series, parse_reading),
        lambda entry: entry["hour_ts"].isNotNull() & entry["aqi"].isNotNull(),
    )


def build_aqi_timeline(series: Column) -> Column:
    """Return entries with a valid hour and an AQI as ``struct<hour_ts, pos, aqi>``, oldest first.

    Entries are deduplicated by hour, keeping the first in source order.
    """
    return drop_consecutive_duplicates(sort_array(_valid_readings(series)), "hour_ts")


def get_latest_reading(series: Column) -> Column:
    """Return the last entry of the series' timeline, or null if the timeline is empty."""

    def select_latest(readings: Column) -> Column:
        hours = readings["hour_ts"]
        return get(readings, array_position(hours, array_max(hours)).cast("int") - 1)

    return let(_valid_readings(series), select_latest)
