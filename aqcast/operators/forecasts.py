"""Compute forecast documents and explode stored ones into hourly rows.

A document holds the parallel arrays ``predictions`` and ``exp_traffic``. Element ``i`` corresponds
to the request hour plus ``i`` hours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    get,
    pmod,
    posexplode_outer,
    xxhash64,
)

from aqcast.functions.display import aqi_band
from aqcast.functions.numbers import finite, is_finite
from aqcast.functions.recurrence import forecast_core
from aqcast.functions.times import floor_hour, to_utc_ntz
from aqcast.operators.documents import get_latest_documents
from aqcast.operators.keyed import keep_last, get_shuffle_partitions, union_by_name
from aqcast.operators.series import request_hour_plus
from aqcast.settings import CORE_MODEL, Model
from aqcast.sources.schemas import REQUEST_KEY


def with_forecast(ready_bundles: DataFrame, model: Model = CORE_MODEL) -> DataFrame:
    """Add ``predictions`` and ``exp_traffic``, the traffic input that produced each step."""
    return ready_bundles.withColumns(
        {
            "predictions": forecast_core(col("seed_aqi"), col("hours"), model),
            "exp_traffic": concat(F.slice("traffic", 1, 1), col("traffic")),
        }
    )


def request_message_id() -> Column:
    """Return a deterministic message id by hashing the request key."""
    return xxhash64(*REQUEST_KEY)


def get_max_doc_id(*tables: DataFrame, at_least: int = 0) -> int:
    """Return the maximum ``doc_id`` across ``tables``, with ``at_least`` as a lower bound."""
    max_id = (
        union_by_name(*(table.select("doc_id") for table in tables))
        .agg(F.max("doc_id"))
        .first()[0]
    )
    return max(max_id or 0, at_least)


def with_forecast_no(requests: DataFrame) -> DataFrame:
    """Assign each request a unique, positive ``forecast_no``.

    Row numbers are computed per hash bucket and interleaved, avoiding a single-partition window.
    """
    n_buckets = 4 * get_shuffle_partitions(requests)
    bucket = pmod(request_message_id(), n_buckets)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*REQUEST_KEY))
        .cast("bigint")
    )
    return requests.withColumn("forecast_no", row_number * n_buckets + bucket)


def build_forecast_documents(
    ready_bundles: DataFrame, after_id: int, model: Model = CORE_MODEL
) -> DataFrame:
    """Compute a forecast for each ready bundle, in the schema of the forecast store.

    Readers treat a request's highest id as its latest document, so all new ids exceed ``after_id``.
    Assigning ids shuffles the forecasts, unless ``with_forecast_no`` was applied to the bundles.
    """
    forecasts = with_forecast(ready_bundles, model)
    if "forecast_no" not in ready_bundles.columns:
        forecasts = with_forecast_no(forecasts)
    return forecasts.select(
        (after_id + col("forecast_no")).alias("doc_id"),
        *REQUEST_KEY,
        to_utc_ntz(current_timestamp()).alias("stored_at"),
        "predictions",
        "exp_traffic",
    )


def explode_forecast_steps(forecasts: DataFrame) -> DataFrame:
    """Return one row per finite prediction, with its ``step``, ``aqi`` and ``forecast_ts``.

    The outer explode stops Spark from inferring a non-empty array filter, which would evaluate
    each forecast twice.
    """
    steps = (
        forecasts.withColumn("request_hour", floor_hour(col("request_time")))
        .select("*", posexplode_outer("predictions").alias("step", "aqi"))
        .where(is_finite(col("aqi")))
        .withColumn("forecast_ts", request_hour_plus(col("step")))
    )
    if "exp_traffic" in forecasts.columns:
        steps = steps.withColumn("exp_traffic", finite(get("exp_traffic", "step")))
    return steps.drop("predictions")


def latest_per_city(stored: DataFrame, **totals: Column) -> DataFrame:
    """Return each city's latest document by request time, breaking ties by highest ``doc_id``."""
    return keep_last(stored, ["id_location"], ["request_time", "doc_id"], **totals)


def build_hourly_outlook(stored: DataFrame) -> DataFrame:
    """Return one row per city and forecast hour, from the latest request with a value for it."""
    steps = explode_forecast_steps(get_latest_documents(stored)).select(
        "id_location",
        "forecast_ts",
        "aqi",
        "step",
        col("request_time").alias("source_request_time"),
        "exp_traffic",
        aqi_band(col("aqi")).alias("band"),
    )
    return keep_last(
        steps,
        ["id_location", "forecast_ts"],
        ["source_request_time"],
        n_forecasts=count("*"),
    )
