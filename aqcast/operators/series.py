"""Extract each feed's hourly series from the first document of each request.

Documents are parsed into series before deduplication, so the shuffle carries only a few numbers
per hour instead of the provider's raw payload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, posexplode

from aqcast.functions.air import aqi_history, get_latest_reading
from aqcast.functions.times import floor_hour, parse_hour_key, add_hours
from aqcast.functions.traffic import WeeklyTrafficProfile, congestion_level
from aqcast.functions.weather import parse_horizon_weather
from aqcast.settings import CORE_MODEL
from aqcast.sources.schemas import REQUEST_KEY


def _extract_from_first_document(
    documents_df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    return (
        documents_df.select(*REQUEST_KEY, "doc_id", value.alias(output_col))
        .groupBy(*REQUEST_KEY)
        .agg(min_by(output_col, "doc_id").alias(output_col))
        .withColumn("request_hour", floor_hour(col("request_time")))
    )


def request_hour_plus(hours: Column) -> Column:
    """Return the row's ``request_hour`` plus the given number of hours."""
    return add_hours(col("request_hour"), hours)


def extract_weather_arrays(
    documents_df: DataFrame, horizon: int = CORE_MODEL.horizon
) -> DataFrame:
    """Return one row per request with its ``weather`` series, which is null for an invalid document."""
    series = parse_horizon_weather(col("request_data"), col("request_time"), horizon)
    return _extract_from_first_document(documents_df, "weather", series)


def extract_air_arrays(documents_df: DataFrame) -> DataFrame:
    """Return one row per request with its ``air`` series."""
    return _extract_from_first_document(
        documents_df, "air", aqi_history(col("request_data"))
    )


def extract_weather_rows(
    documents_df: DataFrame, horizon: int = CORE_MODEL.horizon
) -> DataFrame:
    """Return one row per request and weather entry within the horizon, indexed by ``slot``."""
    return (
        extract_weather_arrays(documents_df, horizon)
        .select(
            *REQUEST_KEY, "request_hour", posexplode("weather").alias("slot", "hour")
        )
        .withColumn("hour_ts", request_hour_plus(col("hour.lead")))
        .select(
            *REQUEST_KEY,
            "slot",
            "hour_ts",
            "hour.precip",
            "hour.precip_prob",
            "hour.wind",
        )
    )


def extract_live_traffic_levels(documents_df: DataFrame) -> DataFrame:
    """Return one row per request with its congestion ``live_level``, which is null without valid speeds."""
    return _extract_from_first_document(
        documents_df, "live_level", congestion_level(col("request_data"))
    )


def project_traffic(
    requests_df: DataFrame, profile: WeeklyTrafficProfile, horizon: int
) -> DataFrame:
    """Explode ``extract_live_traffic_levels`` output into hourly ``slot``, ``hour_ts`` and ``traffic``."""
    projected_traffic = profile.projected(
        col("request_time"), col("live_level"), horizon
    )
    return requests_df.select(
        "*", posexplode(projected_traffic).alias("slot", "traffic")
    ).withColumn("hour_ts", request_hour_plus(col("slot")))


def extract_air_rows(documents_df: DataFrame) -> DataFrame:
    """Return one row per request and air entry, flagging the chronologically latest reading."""
    return (
        extract_air_arrays(documents_df)
        .withColumn("newest_pos", get_latest_reading(col("air"))["pos"])
        .select(*REQUEST_KEY, "newest_pos", posexplode("air").alias("pos", "entry"))
        .select(
            *REQUEST_KEY,
            "pos",
            "entry.hour_key",
            parse_hour_key(col("entry.hour_key")).alias("hour_ts"),
            "entry.aqi",
            col("pos").eqNullSafe(col("newest_pos")).alias("is_newest"),
        )
    )
