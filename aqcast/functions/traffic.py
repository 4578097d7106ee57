"""Measured and typical traffic congestion levels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, get, hour, try_divide, weekday, when

from aqcast.functions.arrays import literal_array
from aqcast.functions.numbers import finite
from aqcast.functions.times import hour_of_week, slice_weekly_cycle
from aqcast.settings import CALENDAR_REST_DAYS, DAY_NAMES

# Labels that traffic profiles use for working days and rest days.
PROFILE_WORKING_DAY = "feriale"
PROFILE_REST_DAY = "festivo"


def congestion_level(speeds: Column) -> Column:
    """Compute the fraction of free-flow speed lost, which is negative above free-flow speed.

    Return null if a speed is missing or not finite, or if the free-flow speed is 0.
    """
    free_flow = finite(speeds["free_flow_speed"])
    return try_divide(free_flow - finite(speeds["current_speed"]), free_flow)


def is_rest_day(timestamp: Column, rest_days: Sequence[str]) -> Column:
    """Check whether the timestamp falls on one of ``rest_days``."""
    return weekday(timestamp).isin([DAY_NAMES.index(day) for day in rest_days])


def day_type(timestamp: Column, rest_days: Sequence[str]) -> Column:
    """Return ``rest`` if the timestamp falls on one of ``rest_days``, otherwise ``working``."""
    return when(is_rest_day(timestamp, rest_days), "rest").otherwise("working")


def profile_index(timestamp: Column) -> Column:
    """Return the hour's profile index: 0 to 23 on a calendar working day, 24 to 47 on a rest day."""
    return is_rest_day(timestamp, CALENDAR_REST_DAYS).cast("int") * 24 + hour(timestamp)


@dataclass(frozen=True)
class WeeklyTrafficProfile:
    """Typical congestion level for each of the week's 168 hours; ``None`` where unknown.

    The profile is embedded in the query plan as a literal, so projecting traffic needs no join.
    """

    week: tuple[float | None, ...]

    def at(self, timestamp: Column) -> Column:
        """Look up the typical level for the timestamp's hour of the week."""
        return get(literal_array(self.week, "double"), hour_of_week(timestamp))

    def projected(self, timestamp: Column, live_level: Column, horizon: int) -> Column:
        """Return the live level, then ``horizon`` hours of typical levels; null if no live level."""
        future_levels = F.slice(
            slice_weekly_cycle(self.week, "double", timestamp, horizon + 1), 2, horizon
        )
        return when(live_level.isNotNull(), concat(array(live_level), future_levels))
