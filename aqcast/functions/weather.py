"""Weather payloads as hourly series.

A series is an array of ``struct<lead, precip, precip_prob, wind>``, where ``lead`` is the offset
in hours from the request's hour.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    flatten,
    forall,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from aqcast.functions.arrays import drop_consecutive_duplicates, let, zip_arrays
from aqcast.functions.numbers import parse_numbers
from aqcast.functions.times import epoch_hours, parse_date, parse_hour

WEATHER_FIELDS = ("precip", "precip_prob", "wind")


def extract_weather_days(payload: Column) -> Column:
    """Extract the array of daily forecasts from a provider's weather payload."""
    return payload["localita"]["previsione_giorno"]


def extract_weather_fields(entry: Column) -> dict[str, Column]:
    """Extract rain (mm), rain probability (%) and wind speed from an hourly entry or an array of them."""
    return {
        "precip": entry["precipitazioni"],
        "precip_prob": entry["probabilita_prec"],
        "wind": entry["vento"]["intensita"],
    }


def parse_horizon_weather(
    payload: Column, request_time: Column, horizon: int
) -> Column:
    """Parse the entries with a lead from 0 to ``horizon``, preserving source order.

    Return null if the payload is invalid: an array is null, or any entry lacks a valid hour or wind.
    """
    dates = extract_weather_days(payload)["data"]
    hourly_arrays = extract_weather_days(payload)["previsione_oraria"]

    def compute_midnight_lead(date: Column) -> Column:
        return unix_date(parse_date(date)) * 24 - epoch_hours(request_time)

    def compute_hourly_leads(entries: Column, midnight_lead: Column) -> Column:
        return transform(entries["ora"], lambda hour: midnight_lead + parse_hour(hour))

    def parse_entries(entries: Column) -> Column:
        leads = flatten(
            zip_with(
                hourly_arrays,
                transform(dates, compute_midnight_lead),
                compute_hourly_leads,
            )
        )
        numeric_fields = {
            name: parse_numbers(texts)
            for name, texts in extract_weather_fields(entries).items()
        }
        return zip_arrays(lead=leads, **numeric_fields)

    def validate_and_filter(series: Column) -> Column:
        is_valid = forall(
            series, lambda hour: hour["lead"].isNotNull() & hour["wind"].isNotNull()
        )
        within_horizon = F.filter(
            series, lambda hour: (hour["lead"] >= 0) & (hour["lead"] <= horizon)
        )
        return when(is_valid, within_horizon)

    return let(let(flatten(hourly_arrays), parse_entries), validate_and_filter)


def has_rain_figures(hour: Column) -> Column:
    """Check whether an entry has both a rain amount and a rain probability."""
    return hour["precip"].isNotNull() & hour["precip_prob"].isNotNull()


def _is_strictly_increasing(series: Column) -> Column:
    """Check whether the hours are already sorted and unique, which is nearly always the case."""
    return series["lead"] == sort_array(array_distinct(series["lead"]))


def sort_by_hour(series: Column) -> Column:
    """Stable-sort the series by hour, so that duplicate hours keep their source order."""
    sort_keys = transform(
        series, lambda hour, index: struct(hour["lead"], index.alias("slot"))
    )
    sorted_series = transform(sort_array(sort_keys), lambda key: series[key["slot"]])
    return when(_is_strictly_increasing(series), series).otherwise(sorted_series)


def deduplicate_by_hour(series: Column) -> Column:
    """Sort and deduplicate the series by hour, keeping the first entry in source order."""

    def deduplicate(entries: Column) -> Column:
        return when(_is_strictly_increasing(entries), entries).otherwise(
            drop_consecutive_duplicates(sort_by_hour(entries), "lead")
        )

    return let(series, deduplicate)
