"""Operators that build the user-facing forecast report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from aqcast.functions.display import (
    DEFAULT_CITY_NAME,
    aqi_colour,
    clock_label,
    fixed_offset_label,
    label_parts,
)
from aqcast.functions.times import to_local_time
from aqcast.operators.cities import listed_cities
from aqcast.operators.forecasts import explode_forecast_steps
from aqcast.operators.keyed import join_by_city, keep_first_per_key
from aqcast.operators.messages import filter_valid_messages, with_reply_arrays
from aqcast.operators.payloads import join_payloads
from aqcast.sources.schemas import REQUEST_KEY
from aqcast.sources.topics import OUTPUT

REPORT_COLUMNS = ["city_name", "label", "aqi_shown", "colour", "exp_traffic"]


def filter_by_city_and_dates(
    df: DataFrame, city_id: int | None, first_date: date | None, last_date: date | None
) -> DataFrame:
    """Filter by city and an inclusive range of request dates; ``None`` disables that filter."""
    request_date = col("request_time").cast("date")
    if city_id is not None:
        df = df.where(col("id_location") == city_id)
    if first_date:
        df = df.where(request_date >= first_date)
    if last_date:
        df = df.where(request_date <= last_date)
    return df


def judged_replies(messages: DataFrame) -> DataFrame:
    """Parse valid ``output`` messages into reply arrays; invalid replies get a ``defect`` and payload."""
    payload = when(col("defect").isNotNull(), col("payload")).alias("payload")
    return with_reply_arrays(filter_valid_messages(messages, OUTPUT)).select(
        "message_id", *REQUEST_KEY, "predictions", "exp_traffic", "defect", payload
    )


def get_first_valid_replies(replies_df: DataFrame) -> DataFrame:
    """Return the valid reply with the lowest ``message_id`` for each request."""
    valid_df = replies_df.where(col("defect").isNull()).drop("defect", "payload")
    return keep_first_per_key(valid_df, REQUEST_KEY, ["message_id"])


def get_invalid_replies(replies_df: DataFrame) -> DataFrame:
    """Return the deduplicated replies to quarantine, with the rejection reason and raw payload."""
    return (
        replies_df.where(col("defect").isNotNull())
        .select("message_id", *REQUEST_KEY, col("defect").alias("reason"), "payload")
        .distinct()
    )


def build_report_rows(
    replies_df: DataFrame,
    city_lines_df: DataFrame,
    timezone: str | None = None,
    payloads_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per prediction in each reply, with ``step`` and the ``REPORT_COLUMNS``.

    Labels use local time if ``timezone`` is given, and the fixed offset otherwise.
    ``replies_df`` may hold only keys, with the arrays in ``payloads_df``, keyed by request and
    ``message_id``. The output is then partitioned by date without an extra shuffle; see
    ``join_payloads``.
    """
    city_names_df = listed_cities(city_lines_df).select("id_location", "city_name")
    enriched_df = join_by_city(replies_df, city_names_df, "request_time")
    if payloads_df is not None:
        enriched_df = join_payloads(enriched_df, payloads_df, "message_id")
    return build_named_report_rows(enriched_df, timezone)


def build_named_report_rows(
    replies_df: DataFrame, timezone: str | None = None
) -> DataFrame:
    """Like ``build_report_rows``, but for replies that already have a ``city_name``."""
    enriched_df = replies_df.fillna({"city_name": DEFAULT_CITY_NAME})
    if timezone:
        label = clock_label(to_local_time(col("forecast_ts"), timezone))
    else:
        enriched_df = enriched_df.withColumn("start", label_parts(col("request_time")))
        label = fixed_offset_label(col("start"), col("step"))
    aqi = col("aqi")
    return explode_forecast_steps(enriched_df).withColumns(
        {"label": label, "aqi_shown": aqi.try_cast("bigint"), "colour": aqi_colour(aqi)}
    )
