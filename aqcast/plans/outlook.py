"""Jobs that read the forecast store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    hour,
    row_number,
    struct,
    transform,
)

from aqcast.functions.arrays import array_mean, zip_arrays
from aqcast.functions.display import BAD_AQI_THRESHOLD, aqi_band
from aqcast.functions.numbers import is_finite
from aqcast.functions.times import epoch_micros, epoch_hours
from aqcast.operators.cities import listed_cities
from aqcast.operators.documents import get_latest_documents
from aqcast.operators.forecasts import latest_per_city, build_hourly_outlook
from aqcast.operators.keyed import join_by_city, keep_last
from aqcast.operators.ordering import with_preceding_max, with_position
from aqcast.operators.report import (
    REPORT_COLUMNS,
    filter_by_city_and_dates,
    build_report_rows,
)
from aqcast.settings import LOCAL_ZONE
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import REQUEST_KEY
from aqcast.sources.store import Store


def current_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``outlook``: each city's stored forecasts merged into one hourly timeline.

    Each hour uses the latest forecast, falling back to older ones where its value is missing.
    """
    stored_forecasts = Inputs(spark, data_dir).read_for_parsing("prior_forecasts")
    return Store(spark, output_dir).save(
        "outlook", build_hourly_outlook(stored_forecasts)
    )


def forecast_report(
    spark: SparkSession,
    data_dir: str,
    zone: str = LOCAL_ZONE,
    city: int | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return each city's latest stored forecast as report rows, labelled in time zone ``zone``.

    If ``city`` is given, only that city is returned. If a date range is given, the latest forecast
    is chosen among those requested within it.
    """
    inputs = Inputs(spark, data_dir)
    latest = latest_per_city(
        filter_by_city_and_dates(
            inputs.read("prior_forecasts"), city, first_date, last_date
        )
    )
    return build_report_rows(latest, inputs.read("cities"), zone).select(
        *REQUEST_KEY, "step", "forecast_ts", *REPORT_COLUMNS
    )


def worst_cities_daily(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` cities by peak forecast AQI, then by hours of bad air quality."""
    inputs = Inputs(spark, data_dir)
    hourly_aqi = build_hourly_outlook(
        inputs.read_for_parsing("prior_forecasts")
    ).select(
        col("forecast_ts").cast("date").alias("forecast_date"),
        "id_location",
        col("aqi").alias("peak_aqi"),
        col("forecast_ts").alias("peak_ts"),
    )
    daily_peaks = keep_last(
        hourly_aqi,
        ["forecast_date", "id_location"],
        ["peak_aqi", -hour("peak_ts")],
        hours_over_100=count_if(col("peak_aqi") > BAD_AQI_THRESHOLD).cast("int"),
    )
    rank_window = Window.partitionBy("forecast_date").orderBy(
        desc("peak_aqi"), desc("hours_over_100"), "id_location"
    )
    # Spark also applies the rank limit before the shuffle, so each date's task receives few rows.
    ranked = daily_peaks.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    city_names = listed_cities(inputs.read("cities")).select(
        "id_location", "city_name", "province"
    )
    return join_by_city(ranked, city_names, "forecast_date").select(
        "forecast_date",
        "place",
        *city_names.columns,
        "peak_aqi",
        "peak_ts",
        "hours_over_100",
    )


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored forecast with its city's previous one over their overlapping hours."""
    stored_forecasts = (
        Inputs(spark, data_dir).read("prior_forecasts").drop("stored_at", "exp_traffic")
    )
    forecasts = get_latest_documents(
        with_position(stored_forecasts, epoch_micros(col("request_time")))
    )
    previous_time = col("previous.request_time")
    previous_values = col("previous.predictions")
    elapsed_hours = epoch_hours(col("request_time")) - epoch_hours(previous_time)
    aligned_previous = F.slice(
        previous_values, elapsed_hours + 1, array_size("predictions")
    )
    overlap = F.filter(
        zip_arrays(now=col("predictions"), before=aligned_previous),
        lambda pair: is_finite(pair["now"]) & is_finite(pair["before"]),
    )
    abs_changes = transform("shared", lambda pair: F.abs(pair["now"] - pair["before"]))
    band_changes = F.filter(
        "shared", lambda pair: aqi_band(pair["now"]) != aqi_band(pair["before"])
    )
    return (
        with_preceding_max(
            forecasts,
            ["id_location"],
            struct("request_time", "predictions"),
            "previous",
        )
        .where(col("previous").isNotNull())
        .withColumn("shared", coalesce(overlap, array()))
        .withColumn("moves", abs_changes)
        .select(
            *REQUEST_KEY,
            previous_time.alias("previous_request_time"),
            array_size("moves").alias("n_shared"),
            array_mean(col("moves")).alias("mean_abs_change"),
            array_max("moves").alias("max_abs_change"),
            array_size(band_changes).alias("n_band_changes"),
        )
    )
