"""The shared traffic profile: a JSON map of day type to two-digit hour to congestion level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    sort_array,
    struct,
    transform_values,
    when,
)

from aqcast.functions.json_values import json_number, json_object, parse_json_strict
from aqcast.functions.traffic import (
    PROFILE_REST_DAY,
    PROFILE_WORKING_DAY,
    WeeklyTrafficProfile,
)
from aqcast.settings import DAY_NAMES


def read_profile_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile file into the ``traffic_profile`` table schema."""
    day_types = parse_json_strict(col("value"), "map<string, string>")
    return spark.read.text(path, wholetext=True).select(
        explode(day_types).alias("day_type", "hourly_levels")
    )


def usual_traffic(
    profile_df: DataFrame, rest_days: Sequence[str]
) -> WeeklyTrafficProfile:
    """Expand a profile to a full week. Collects only two rows, one per day type."""
    level_map = parse_json_strict(col("hourly_levels"), "map<string, variant>")
    levels = dict(
        profile_df.where(col("day_type").isin(PROFILE_WORKING_DAY, PROFILE_REST_DAY))
        .select(
            "day_type", transform_values(level_map, lambda _, level: json_number(level))
        )
        .collect()
    )
    weekly_levels = []
    for day in DAY_NAMES:
        day_levels = (
            levels.get(PROFILE_REST_DAY if day in rest_days else PROFILE_WORKING_DAY)
            or {}
        )
        weekly_levels += [day_levels.get(f"{hour:02d}") for hour in range(24)]
    return WeeklyTrafficProfile(tuple(weekly_levels))


def build_profile_document(levels_df: DataFrame) -> DataFrame:
    """Serialize the 48 ``(day_type, hour_text, traffic_level)`` rows as a one-line JSON profile."""

    def build_level_map(day_type: str) -> Column:
        entry = when(col("day_type") == day_type, struct("hour_text", "traffic_level"))
        return map_from_entries(sort_array(collect_list(entry)))

    fields = {
        name: build_level_map(name) for name in (PROFILE_WORKING_DAY, PROFILE_REST_DAY)
    }
    return levels_df.agg(json_object(**fields).alias("value"))
