"""Build hourly observation history per city by merging overlapping documents.

Inputs are first deduplicated to one row per city and hour. This caps each city at 8,784 rows a year
regardless of request volume, so windows partitioned by city are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lead, least, lit, posexplode, when

from aqcast.functions.arrays import pushdown_barrier, zip_arrays
from aqcast.functions.numbers import finite
from aqcast.functions.times import epoch_hours, parse_hour_key
from aqcast.functions.weather import (
    WEATHER_FIELDS,
    deduplicate_by_hour,
    has_rain_figures,
)
from aqcast.operators.keyed import keep_last
from aqcast.operators.series import request_hour_plus, extract_weather_arrays
from aqcast.sources.schemas import CITY_HOUR_KEY, REQUEST_KEY


def with_hour_no(rows: DataFrame) -> DataFrame:
    """Add ``hour_no``, the hours since the epoch, which ``city_hour_window`` orders by."""
    return rows.withColumn("hour_no", epoch_hours(col("hour_ts")))


def city_hour_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by hour."""
    return Window.partitionBy("id_location").orderBy("hour_no")


def extract_air_readings(
    documents: DataFrame, pollutants: Sequence[str] = ()
) -> DataFrame:
    """Explode air documents into one row per entry with a valid hour and a non-null AQI."""
    field_arrays = {
        name: col("request_data")[name] for name in ("datetime", "aqi", *pollutants)
    }
    entries = posexplode(zip_arrays(**field_arrays)).alias("pos", "entry")
    return (
        documents.select("doc_id", *REQUEST_KEY, entries)
        .where(col("entry.aqi").isNotNull())
        .withColumn("hour_ts", pushdown_barrier(parse_hour_key(col("entry.datetime"))))
        .where(col("hour_ts").isNotNull())
        .select(
            *CITY_HOUR_KEY,
            "entry.aqi",
            *[finite(col("entry")[name]).alias(name) for name in pollutants],
            "doc_id",
            "request_time",
            "pos",
            lit(1).cast("bigint").alias("n_reports"),
        )
    )


def merge_air(reports: DataFrame) -> DataFrame:
    """Keep the latest report per city and hour. Associative, so it can be applied incrementally."""
    recency_order = ["request_time", "doc_id", -col("pos")]
    return keep_last(
        reports, CITY_HOUR_KEY, recency_order, n_reports=F.sum("n_reports")
    )


def air_history(documents: DataFrame, pollutants: Sequence[str] = ()) -> DataFrame:
    """Return the observed AQI and the given pollutants for each city and hour."""
    return merge_air(extract_air_readings(documents, pollutants)).select(
        *CITY_HOUR_KEY, "aqi", *pollutants
    )


def join_by_city_hour(
    rows: DataFrame, time_column: str, hourly: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per city-hour, on city and the hour of ``time_column``.

    Using the hour number as the join key forces a separate shuffle of that table, which adaptive
    query execution needs in order to split a skewed city-hour across tasks. The table is exploded
    from highly compressed files, so Spark underestimates its size; the merge hint prevents a
    broadcast join.
    """
    keyed_hourly = with_hour_no(hourly).drop("hour_ts").hint("merge")
    return (
        rows.withColumn("hour_no", epoch_hours(col(time_column)))
        .join(keyed_hourly, ["id_location", "hour_no"], how)
        .drop("hour_no")
    )


def with_observed_aqi(
    steps: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join forecast steps to the ``observed_aqi`` for their city and hour."""
    observed = history.select(*CITY_HOUR_KEY, col("aqi").alias("observed_aqi"))
    return join_by_city_hour(steps, "forecast_ts", observed, how)


def extract_weather_reports(documents: DataFrame) -> DataFrame:
    """Extract hourly reports over the forecast horizon from each request's first weather document."""
    return explode_weather_series(extract_weather_arrays(documents))


def explode_weather_series(
    series: DataFrame, counts: Column | bool = True
) -> DataFrame:
    """Explode ``weather`` into hourly reports, with ``n_forecasts`` 1 if ``counts``, else 0."""
    hours = deduplicate_by_hour(F.filter("weather", has_rain_figures))
    n_forecasts = lit(counts).cast("bigint").alias("n_forecasts")
    return series.select(
        *REQUEST_KEY, "request_hour", n_forecasts, inline(hours)
    ).select(
        "id_location",
        request_hour_plus(col("lead")).alias("hour_ts"),
        *WEATHER_FIELDS,
        col("request_time").alias("source_request_time"),
        col("lead").alias("lead_hours"),
        "n_forecasts",
    )


def merge_weather_reports(reports: DataFrame) -> DataFrame:
    """Keep the latest report per city and hour. Associative, so it can be applied incrementally."""
    return keep_last(
        reports,
        CITY_HOUR_KEY,
        ["source_request_time"],
        n_forecasts=F.sum("n_forecasts"),
    )


def build_hourly_facts(
    air: DataFrame, weather: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Enrich each observed city-hour with its weather, its traffic and the next hour's AQI."""
    window = city_hour_window()
    has_next_hour = lead("hour_no").over(window) == col("hour_no") + 1
    required_columns = ["next_aqi", *WEATHER_FIELDS, "traffic_level"]
    return (
        with_hour_no(air)
        .join(
            weather.select(*CITY_HOUR_KEY, *WEATHER_FIELDS).hint("merge"),
            CITY_HOUR_KEY,
            "left",
        )
        .join(
            traffic.select(*CITY_HOUR_KEY, "traffic_level").hint("merge"),
            CITY_HOUR_KEY,
            "left",
        )
        .withColumn("next_aqi", when(has_next_hour, lead("aqi").over(window)))
        .withColumn(
            "complete", least(*[col(name).isNotNull() for name in required_columns])
        )
        .select(*CITY_HOUR_KEY, "aqi", *required_columns, "complete")
    )
