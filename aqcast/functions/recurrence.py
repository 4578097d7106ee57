"""AQI recurrence models: each hour's value depends on the previous value and that hour's inputs.

The floor makes forecasts path-dependent, and a running sum would change the floating-point
summation order and flip values on a band boundary. Every model is therefore a left fold over the
request's hourly array, which needs neither a shuffle nor a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, greatest, lit

from aqcast.functions.arrays import elements_at, let, array_scan, zip_arrays
from aqcast.functions.weather import WEATHER_FIELDS, has_rain_figures, sort_by_hour
from aqcast.settings import Coefficients, Model


def _zip_with_traffic(weather: Column, traffic: Column) -> Column:
    fields = {name: weather[name] for name in ("lead", *WEATHER_FIELDS)}
    return zip_arrays(**fields, traffic=traffic)


def paired_by_position(weather: Column, traffic: Column) -> Column:
    """Pair each traffic value with the weather entry at the same index, regardless of its hour."""
    return F.slice(_zip_with_traffic(weather, traffic), 1, array_size(traffic))


def paired_by_hour(weather: Column, traffic: Column) -> Column:
    """Pair weather and traffic by hour, in chronological order, dropping incomplete pairs."""

    def attach_traffic(sorted_weather: Column) -> Column:
        return _zip_with_traffic(
            sorted_weather, elements_at(traffic, sorted_weather["lead"])
        )

    return F.filter(
        let(sort_by_hour(weather), attach_traffic),
        lambda hour: has_rain_figures(hour) & hour["traffic"].isNotNull(),
    )


def apply_floor(aqi: Column, floor: float | None) -> Column:
    """Clamp the AQI to a minimum of ``floor``, if one is set."""
    return aqi if floor is None else greatest(aqi, lit(float(floor)))


def compute_hourly_effects(
    hour: Column, weights: Coefficients | Column, prob_as_fraction: bool = False
) -> dict[str, Column]:
    """Compute the individual contributions of traffic, rain and wind to the AQI in one hour.

    ``weights`` may also be a struct column with the fields of ``Coefficients``.
    """
    probability = hour["precip_prob"] / 100 if prob_as_fraction else hour["precip_prob"]
    return {
        "traffic": hour["traffic"] * weights.traffic,
        "rain": (hour["precip"] * probability) * weights.rain,
        "wind": hour["wind"] * weights.wind,
    }


def compute_raw_next_aqi(
    aqi: Column,
    hour: Column,
    weights: Coefficients | Column,
    prob_as_fraction: bool = False,
) -> Column:
    """Compute the next hour's AQI before the floor is applied."""
    return sum(
        compute_hourly_effects(hour, weights, prob_as_fraction).values(), start=aqi
    )


def forecast_core(
    seed: Column, hours: Column, model: Model, prob_as_fraction: bool = False
) -> Column:
    """Return the seed followed by one forecast per paired hour. Rain is amount times probability."""

    def update(aqi: Column, hour: Column) -> Column:
        raw_aqi = compute_raw_next_aqi(aqi, hour, model.coefficients, prob_as_fraction)
        return apply_floor(raw_aqi, model.floor)

    return array_scan(hours, seed, update)


def forecast_additive(seed: Column, hours: Column, model: Model) -> Column:
    """Return one value per paired hour, the first being the seed. Rain is amount plus probability."""
    weights = model.coefficients

    def update(aqi: Column, hour: Column) -> Column:
        raw_aqi = (
            aqi
            + hour["traffic"] * weights.traffic
            + (hour["precip"] + hour["precip_prob"]) * weights.rain
            + hour["wind"] * weights.wind
        )
        return apply_floor(raw_aqi, model.floor)

    return array_scan(F.slice(hours, 2, model.horizon), seed, update)


def weather_effect(hour: Column, weights: Coefficients) -> Column:
    """Compute the combined contribution of rain and wind to the AQI in one hour."""
    return (hour["precip_prob"] * hour["precip"]) * weights.rain + hour[
        "wind"
    ] * weights.wind


def forecast_weather_only(seed: Column, weather: Column, model: Model) -> Column:
    """Return the seed followed by one forecast per weather entry, ignoring traffic."""

    def update(aqi: Column, hour: Column) -> Column:
        return apply_floor(aqi + weather_effect(hour, model.coefficients), model.floor)

    return array_scan(weather, seed, update)
