"""Timezone-naive (``timestamp_ntz``) date and time arithmetic.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the
session time zone, which shifts timestamps that fall in a DST gap. These functions avoid that.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    convert_timezone,
    date_add,
    flatten,
    get,
    lit,
    lpad,
    rpad,
    sequence,
    timestamp_add,
    transform,
    translate,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from aqcast.functions.arrays import literal_array
from aqcast.settings import DAY_NAMES

EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_PATTERN = r"(?:[01]?\d|2[0-3])"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def time_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would produce a timezone-aware one."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(unix_micros(instant))


def to_local_time(time: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), time)


def add_hours(time: Column, hours: Column) -> Column:
    """Add a number of hours to a timestamp."""
    return timestamp_add("HOUR", hours, time)


def at_hour(date: Column, hour: Column) -> Column:
    """Build a timestamp from a date and an hour of the day."""
    return add_hours(date.cast("timestamp_ntz"), hour)


def floor_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(time.cast("date"), F.hour(time))


def epoch_hours(time: Column) -> Column:
    """Return whole hours since the Unix epoch, for differences and window ranges."""
    return unix_date(time.cast("date")) * 24 + F.hour(time)


def hour_of_week(time: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return weekday(time) * 24 + F.hour(time)


def lead_day(step: Column) -> Column:
    """Return the forecast lead day: 1 for 1 to 24 hours ahead, 2 for 25 to 48, and so on."""
    return ceil(step / 24).cast("int")


def day_name(time: Column) -> Column:
    """Return the English name of the weekday."""
    return get(literal_array(DAY_NAMES, "string"), weekday(time))


def _when_matches(text: Column, pattern: str, value: Column) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), value)


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null if invalid."""
    return _when_matches(text, _DATE_PATTERN, text.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Parse a one- or two-digit hour from 0 to 23; null if invalid."""
    return _when_matches(text, _HOUR_PATTERN, text.try_cast("int"))


def parse_hour_key(text: Column) -> Column:
    """Parse ``YYYY-MM-DD:H`` or ``YYYY-MM-DD:HH`` into a timestamp; null if invalid."""
    hour_ts = at_hour(
        text.substr(1, 10).try_cast("date"), text.substr(12, 2).try_cast("int")
    )
    return _when_matches(text, f"{_DATE_PATTERN}:{_HOUR_PATTERN}", hour_ts)


def parse_iso_time(text: Column, fraction: bool = True) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS``, with up to six decimals if ``fraction``; null if invalid."""
    fraction_pattern = r"(?:\.\d{1,6})?" if fraction else ""
    return _when_matches(
        text,
        f"{_DATE_PATTERN}T{_TIME_PATTERN}{fraction_pattern}",
        text.try_cast("timestamp_ntz"),
    )


def zero_pad_hour(hour: Column) -> Column:
    """Format an hour of the day as ``00`` to ``23``."""
    return lpad(hour.cast("string"), 2, "0")


def hour_keys(time: Column, n_hours: int) -> Column:
    """Build ``YYYY-MM-DD:HH`` keys for ``n_hours`` consecutive hours, starting at ``time``."""
    suffixes = literal_array([f":{hour:02d}" for hour in range(24)], "string")
    dates = transform(
        sequence(lit(0), lit(n_hours // 24 + 1)),
        lambda days: date_add(time.cast("date"), days).cast("string"),
    )
    keys = transform(
        dates, lambda date: transform(suffixes, lambda suffix: concat(date, suffix))
    )
    return F.slice(flatten(keys), F.hour(time) + 1, n_hours)


def slice_weekly_cycle(
    weekly_values: Sequence, element_type: str, time: Column, n_hours: int
) -> Column:
    """Take ``n_hours`` values from a repeating 168-hour weekly cycle, starting at ``time``."""
    repeated_values = literal_array(
        list(weekly_values) * (2 + n_hours // len(weekly_values)), element_type
    )
    return F.slice(repeated_values, hour_of_week(time) + 1, n_hours)


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff``, omitting the fraction if it is zero."""
    text = translate(time.cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
