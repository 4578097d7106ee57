"""Derive hourly readings and city profiles from the traffic sampler's log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    hour,
    sort_array,
)

from aqcast.functions.numbers import snap_to_zero
from aqcast.functions.times import floor_hour
from aqcast.functions.traffic import congestion_level, day_type
from aqcast.operators.keyed import keep_first_per_key
from aqcast.settings import CALENDAR_REST_DAYS
from aqcast.sources.schemas import CITY_HOUR_KEY


def with_traffic_level(samples_df: DataFrame) -> DataFrame:
    """Add ``hour_ts`` and ``traffic_level`` to each sample."""
    return samples_df.withColumns(
        {
            "hour_ts": floor_hour(col("request_time")),
            "traffic_level": congestion_level(col("request_data")),
        }
    )


def is_valid_sample() -> Column:
    """Return whether a row from ``with_traffic_level`` has a non-null city and traffic level."""
    return col("id_location").isNotNull() & col("traffic_level").isNotNull()


def earliest_of_hour(valid: DataFrame, **totals: Column) -> DataFrame:
    """Return the earliest sample per city and hour, breaking ties by the lowest ``sample_id``."""
    return keep_first_per_key(
        valid, CITY_HOUR_KEY, ["request_time", "sample_id"], **totals
    )


def hourly_levels(samples_df: DataFrame) -> DataFrame:
    """Keep one ``traffic_level`` per city and hour, so densely sampled hours are not overweighted."""
    valid_df = (
        with_traffic_level(samples_df).where(is_valid_sample()).drop("request_data")
    )
    return earliest_of_hour(valid_df).select(*CITY_HOUR_KEY, "traffic_level")


def mean_level() -> Column:
    """Return an aggregate expression for the unweighted mean of the hourly traffic levels."""
    return snap_to_zero(avg("traffic_level"))


def city_profiles(levels_df: DataFrame) -> DataFrame:
    """Compute each city's mean, median and 90th percentile traffic level by day type and hour of day.

    Each group has at most one level per calendar day, so a sorted array stays small and gives
    exact percentiles.
    """

    def level_at_decile(decile: int) -> Column:
        return element_at("levels", ceil(col("n_readings") * decile / 10).cast("int"))

    return (
        levels_df.groupBy(
            "id_location",
            day_type(col("hour_ts"), CALENDAR_REST_DAYS).alias("day_type"),
            hour("hour_ts").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("n_readings"),
            mean_level().alias("mean_level"),
            sort_array(collect_list("traffic_level")).alias("levels"),
        )
        .withColumns(
            {"median_level": level_at_decile(5), "p90_level": level_at_decile(9)}
        )
        .drop("levels")
    )
