"""User-facing formatting of AQI values and hour labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    floor,
    format_string,
    get,
    hour,
    lit,
    month,
    struct,
    year,
)

from aqcast.functions.arrays import literal_array

# Upper AQI limits of bands 0 to 4, and the colours of bands 0 to 5.
BAND_LIMITS = (50, 70, 100, 150, 200)
BAND_COLOURS = (
    "rgb(51, 164, 251)",
    "rgb(101, 207, 15)",
    "rgb(231, 215, 68)",
    "rgb(229, 137, 61)",
    "rgb(239, 89, 76)",
    "rgb(222, 74, 135)",
)

# Air quality is bad when the AQI is strictly above this threshold.
BAD_AQI_THRESHOLD = 100

# UTC offset of the fixed-offset labels, in hours.
LABEL_OFFSET_HOURS = 2

# Fallback shown when a city's name is unknown.
DEFAULT_CITY_NAME = "Aula 16"


def aqi_band(aqi: Column, limits: tuple[float, ...] = BAND_LIMITS) -> Column:
    """Return the band index: the number of limits that the untruncated AQI strictly exceeds."""
    return sum((aqi > limit).cast("int") for limit in limits)


def aqi_colour(aqi: Column) -> Column:
    """Return the colour of the AQI's band."""
    return get(literal_array(BAND_COLOURS, "string"), aqi_band(aqi))


def label_parts(timestamp: Column) -> Column:
    """Precompute the timestamp fields used in labels, to avoid recomputing them at every step."""
    suffix = format_string("/%d/%d", month(timestamp), year(timestamp))
    return struct(
        hour(timestamp).alias("hour"),
        day(timestamp).alias("day"),
        suffix.alias("ending"),
    )


def _concat_as_strings(*parts: Column | str) -> Column:
    return concat(*[lit(part).cast("string") for part in parts])


def fixed_offset_label(start: Column, step: Column) -> Column:
    """Format the label that users expect, from the ``label_parts`` of the request time.

    The UTC offset is fixed, and the day does not roll over at the end of the month.
    """
    hours = start["hour"] + step + LABEL_OFFSET_HOURS
    return _concat_as_strings(
        hours % 24, ".00 ", start["day"] + floor(hours / 24), start["ending"]
    )


def clock_label(ts: Column) -> Column:
    """Format a timestamp as ``H.00 D/M/YYYY``."""
    return _concat_as_strings(hour(ts), ".00 ", day(ts), "/", month(ts), "/", year(ts))
