"""Jobs for the AQI forecast, its model variants, and what-if analyses."""

from dataclasses import asdict
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_prepend,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    forall,
    get,
    lit,
    map_from_entries,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from aqcast.functions.air import get_latest_reading
from aqcast.functions.arrays import array_sum, let, literal_array, pushdown_barrier
from aqcast.functions.display import BAD_AQI_THRESHOLD, aqi_band, clock_label
from aqcast.functions.recurrence import (
    forecast_additive,
    forecast_core,
    compute_hourly_effects,
    paired_by_hour,
    paired_by_position,
    compute_raw_next_aqi,
    weather_effect,
    forecast_weather_only,
)
from aqcast.functions.times import to_local_time
from aqcast.functions.traffic import profile_index
from aqcast.functions.weather import deduplicate_by_hour, has_rain_figures
from aqcast.operators.forecasts import explode_forecast_steps, with_forecast
from aqcast.operators.keyed import join_by_city
from aqcast.operators.regression import TERMS, beta_columns
from aqcast.operators.samples import mean_level
from aqcast.operators.scenarios import run_scenarios
from aqcast.operators.series import request_hour_plus, extract_weather_arrays
from aqcast.plans.common import (
    compute_forecast_steps,
    ready_requests,
    load_sampled_traffic,
    load_stored_bundles,
)
from aqcast.settings import (
    ADDITIVE_MODEL,
    CORE_MODEL,
    CORRECTED_MODEL,
    LOCAL_ZONE,
    WEATHER_ONLY_MODEL,
    WEATHER_ONLY_SEED,
    Coefficients,
    Model,
)
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import REQUEST_KEY

_STEP_COLUMNS = [*REQUEST_KEY, "step", "forecast_ts", "aqi", "exp_traffic"]

# Scenario grid: every combination of these traffic, rain and wind coefficients.
SCENARIOS = tuple(
    Coefficients(*weights)
    for weights in product((0.0, 7.5, 15.0), (0.0, -0.05, -0.1), (-0.05, -0.1, -0.2))
)


def aqi_forecast(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Forecast four days of hourly AQI with the core model for each request with ready feeds.

    Step 0 is the first stored reading. Each later step adds the hour's traffic effect, subtracts
    its rain and wind effects, and is clamped to the model's floor.
    """
    return compute_forecast_steps(Inputs(spark, data_dir), model).select(*_STEP_COLUMNS)


def aqi_forecast_corrected(
    spark: SparkSession, data_dir: str, model: Model = CORRECTED_MODEL
) -> DataFrame:
    """Forecast steps 1 to the horizon with the core model's known issues corrected.

    Seeds from the latest reading by timestamp, aligns weather by hour, interprets rain probability
    as a fraction, and treats only Sunday as a non-working day.
    """
    traffic = F.slice("traffic", 1, model.horizon)
    hours = let(
        deduplicate_by_hour(col("weather")),
        partial(paired_by_position, traffic=traffic),
    )
    contiguous = try_element_at("hours.lead", lit(-1)) == model.horizon - 1
    complete = forall(
        "hours", lambda hour: has_rain_figures(hour) & hour["traffic"].isNotNull()
    )
    forecasts = (
        load_stored_bundles(Inputs(spark, data_dir), model)
        .withColumn("seed_aqi", pushdown_barrier(get_latest_reading(col("air"))["aqi"]))
        .withColumn("hours", pushdown_barrier(hours))
        .where(col("seed_aqi").isNotNull() & contiguous & complete)
        .select(
            *REQUEST_KEY,
            forecast_core(
                col("seed_aqi"), col("hours"), model, prob_as_fraction=True
            ).alias("predictions"),
            array_prepend("traffic", lit(None).cast("double")).alias("exp_traffic"),
        )
    )
    return (
        explode_forecast_steps(forecasts).where(col("step") > 0).select(*_STEP_COLUMNS)
    )


def aqi_forecast_additive(
    spark: SparkSession, data_dir: str, model: Model = ADDITIVE_MODEL
) -> DataFrame:
    """Forecast AQI with the additive model: weather and traffic matched by hour, with no floor.

    Hours with incomplete inputs are skipped, so requests do not have to be ready.
    """
    return (
        load_stored_bundles(Inputs(spark, data_dir), model)
        .where(col("seed_aqi").isNotNull())
        .withColumn(
            "hours", pushdown_barrier(paired_by_hour(col("weather"), col("traffic")))
        )
        .where(array_size("hours") > 0)
        .withColumn("path", forecast_additive(col("seed_aqi"), col("hours"), model))
        .select("*", posexplode_outer("path").alias("step", "aqi"))
        .withColumn("hour_ts", request_hour_plus(get("hours", "step")["lead"]))
        .select(*REQUEST_KEY, "step", "hour_ts", "aqi")
    )


def aqi_forecast_weather_only(
    spark: SparkSession,
    data_dir: str,
    model: Model = WEATHER_ONLY_MODEL,
    seed: float = WEATHER_ONLY_SEED,
) -> DataFrame:
    """Forecast AQI as a fixed seed plus cumulative rain and wind effects, clamped to the floor."""
    previous_hour = get("weather", col("step") - 1)
    return (
        extract_weather_arrays(
            Inputs(spark, data_dir).read_for_parsing("raw_weather"), model.horizon
        )
        .where((array_size("weather") > 0) & forall("weather", has_rain_figures))
        .withColumn("path", forecast_weather_only(lit(seed), col("weather"), model))
        .select("*", posexplode_outer("path").alias("step", "aqi"))
        .withColumn("weather_effect", weather_effect(previous_hour, model.coefficients))
        .select(*REQUEST_KEY, "step", "aqi", "weather_effect")
    )


def aqi_forecast_city_profile(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Compare each forecast's final and peak AQI under the city and shared traffic profiles.

    Hours with no traffic samples for the city fall back to the shared profile.
    """

    def lookup_city_level(_: Column, slot: Column) -> Column:
        return when(
            slot > 0, try_element_at("levels", profile_index(request_hour_plus(slot)))
        )

    inputs = Inputs(spark, data_dir)
    requests = ready_requests(inputs, model).drop("air")
    profiles = (
        load_sampled_traffic(inputs)
        .groupBy("id_location", profile_index(col("hour_ts")).alias("cell"))
        .agg(mean_level().alias("level"))
        .groupBy("id_location")
        .agg(map_from_entries(collect_list(struct("cell", "level"))).alias("levels"))
    )
    city_traffic = zip_with(
        "own", "traffic", lambda city, shared: coalesce(city, shared)
    )
    city_forecast = forecast_core(
        col("seed_aqi"), paired_by_position(col("weather"), city_traffic), model
    )
    return (
        with_forecast(join_by_city(requests, profiles, "request_time"), model)
        .withColumn("own", transform("traffic", lookup_city_level))
        .withColumn("own_path", city_forecast)
        .select(
            *REQUEST_KEY,
            array_size(array_compact("own")).alias("n_own_slots"),
            element_at("own_path", -1).alias("final_aqi"),
            array_max("own_path").alias("peak_aqi"),
            element_at("predictions", -1).alias("shared_final_aqi"),
            array_max("predictions").alias("shared_peak_aqi"),
        )
    )


def local_day_outlook(
    spark: SparkSession,
    data_dir: str,
    model: Model = CORE_MODEL,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Aggregate each forecast by local calendar day, accounting for daylight saving time."""
    aqi = col("aqi")
    peak = F.max(struct(aqi, -col("step"), "local_ts"))
    return (
        compute_forecast_steps(Inputs(spark, data_dir), model)
        .withColumn("local_ts", to_local_time(col("forecast_ts"), zone))
        .groupBy(*REQUEST_KEY, col("local_ts").cast("date").alias("local_date"))
        .agg(
            count("*").cast("int").alias("n_hours"),
            F.min(aqi).alias("min_aqi"),
            avg(aqi).alias("mean_aqi"),
            F.max(aqi).alias("max_aqi"),
            aqi_band(F.max(aqi)).alias("worst_band"),
            count_if(aqi > BAD_AQI_THRESHOLD).cast("int").alias("hours_over_100"),
            clock_label(peak["local_ts"]).alias("peak_label"),
        )
    )


def forecast_attribution(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Decompose each forecast's total change into traffic, rain, wind and floor contributions."""
    weights = model.coefficients

    def sum_effect(term: str) -> Column:
        return array_sum(
            transform("hours", lambda hour: compute_hourly_effects(hour, weights)[term])
        )

    def floor_adjustment(hour: Column, slot: Column) -> Column:
        predictions = col("predictions")
        adjustment = predictions[slot + 1] - compute_raw_next_aqi(
            predictions[slot], hour, weights
        )
        return struct((slot + 1).alias("step"), adjustment.alias("by"))

    return (
        with_forecast(ready_requests(Inputs(spark, data_dir), model), model)
        .withColumn(
            "lifts",
            F.filter(transform("hours", floor_adjustment), lambda x: x["by"] > 0),
        )
        .select(
            *REQUEST_KEY,
            "seed_aqi",
            element_at("predictions", -1).alias("final_aqi"),
            *[sum_effect(term).alias(f"{term}_total") for term in TERMS],
            coalesce(array_sum(col("lifts.by")), lit(0.0)).alias("floor_total"),
            array_size("lifts").alias("n_floored"),
            array_min("lifts.step").alias("first_floored_step"),
        )
    )


def coefficient_scenarios(
    spark: SparkSession,
    data_dir: str,
    model: Model = CORE_MODEL,
    scenarios: tuple[Coefficients, ...] = SCENARIOS,
) -> DataFrame:
    """Compute mean AQI, peak AQI and exceedance hours per city and coefficient scenario."""
    grid = literal_array(
        [asdict(scenario) for scenario in scenarios],
        "struct<traffic: double, rain: double, wind: double>",
    )
    requests = ready_requests(Inputs(spark, data_dir), model)
    metrics = {
        "n_requests": count("*"),
        "mean_aqi": avg("mean_aqi"),
        "peak_aqi": F.max("peak_aqi"),
        "hours_over_100": F.sum("n_bad"),
    }
    return (
        run_scenarios(requests, scenarios, model.floor, BAD_AQI_THRESHOLD)
        .groupBy("id_location", "scenario")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(
            "id_location", "scenario", *beta_columns(grid[col("scenario")]), *metrics
        )
    )
