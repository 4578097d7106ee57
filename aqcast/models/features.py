"""Shared features for the trained models, derived only from each request's own bundle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    reverse,
    sort_array,
    when,
)

from aqcast.functions.air import build_aqi_timeline
from aqcast.functions.arrays import array_mean, let


def with_air_summary(requests: DataFrame) -> DataFrame:
    """Add ``readings`` (AQI history, newest first), their ``mean_aqi`` and the current ``level``.

    The level is the median of the latest three readings, which makes it robust to a single spike.
    """
    readings = let(
        reverse(build_aqi_timeline(col("air"))["aqi"]),
        lambda values: when(array_size(values) > 0, values).otherwise(
            array("seed_aqi")
        ),
    )
    latest_sorted = sort_array(F.slice("readings", 1, 3))
    return requests.withColumn("readings", readings).withColumns(
        {
            "level": coalesce(get(latest_sorted, 1), get(latest_sorted, 0)),
            "mean_aqi": array_mean(col("readings")),
        }
    )


def hourly_inputs(hour: Column) -> dict[str, Column]:
    """Return an hour's traffic congestion, expected rainfall in mm, and wind, keyed by term."""
    return {
        "traffic": hour["traffic"],
        "rain": hour["precip"] * hour["precip_prob"] / 100,
        "wind": hour["wind"],
    }
