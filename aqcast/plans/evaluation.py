"""Jobs that evaluate forecasts and their inputs against later observations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    get,
    inline,
    lit,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from aqcast.functions.display import BAND_LIMITS, aqi_band
from aqcast.functions.numbers import mean_absolute_error, root_mean_squared_error
from aqcast.functions.recurrence import (
    forecast_additive,
    apply_floor,
    forecast_weather_only,
)
from aqcast.functions.times import lead_day, time_literal
from aqcast.functions.weather import WEATHER_FIELDS
from aqcast.operators.forecasts import explode_forecast_steps, with_forecast
from aqcast.operators.history import (
    city_hour_window,
    join_by_city_hour,
    merge_weather_reports,
    extract_weather_reports,
    with_hour_no,
    with_observed_aqi,
)
from aqcast.operators.keyed import union_by_name
from aqcast.operators.ordering import get_values_at_ranks
from aqcast.operators.regression import TERMS, with_regression_terms
from aqcast.plans.common import (
    compute_forecast_steps,
    load_observed_air,
    load_observed_facts,
    ready_requests,
)
from aqcast.settings import (
    ADDITIVE_MODEL,
    CORE_MODEL,
    TRAINING_CUTOFF,
    WEATHER_ONLY_MODEL,
    WEATHER_ONLY_SEED,
    Model,
)
from aqcast.sources.folders import checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import CITY_HOUR_KEY, REQUEST_KEY


def _join_steps_with_observations(steps_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Join the forecast steps after the seed to the observed AQI, dropping unobserved hours."""
    return with_observed_aqi(steps_df.where(col("step") > 0), load_observed_air(inputs))


def forecast_backtest(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Compare the core model's error per lead time with a persistence baseline that repeats the seed."""
    inputs = Inputs(spark, data_dir)
    error = col("aqi") - col("observed_aqi")
    return (
        _join_steps_with_observations(compute_forecast_steps(inputs, model), inputs)
        .groupBy("step")
        .agg(
            count("*").alias("n_pairs"),
            count_distinct("id_location").alias("n_cities"),
            avg(error).alias("bias"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
            mean_absolute_error(col("seed_aqi") - col("observed_aqi")).alias(
                "baseline_mae"
            ),
        )
    )


def band_confusion(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Compute the confusion matrix of forecast versus observed AQI bands for each lead day."""
    inputs = Inputs(spark, data_dir)
    counts_df = (
        _join_steps_with_observations(
            compute_forecast_steps(inputs, model).where(col("step") <= model.horizon),
            inputs,
        )
        .groupBy(
            lead_day(col("step")).alias("lead_day"),
            aqi_band(col("aqi")).alias("forecast_band"),
            aqi_band(col("observed_aqi")).alias("observed_band"),
        )
        .agg(count("*").alias("n_pairs"))
    )
    all_bands = explode(sequence(lit(0), lit(len(BAND_LIMITS))))
    grid_df = (
        spark.range(1, numPartitions=1)
        .select(
            explode(sequence(lit(1), lead_day(lit(model.horizon)))).alias("lead_day")
        )
        .withColumn("forecast_band", all_bands)
        .withColumn("observed_band", all_bands)
    )
    forecast_band_total = F.sum("n_pairs").over(
        Window.partitionBy("lead_day", "forecast_band")
    )
    return (
        grid_df.join(counts_df, grid_df.columns, "left")
        .fillna({"n_pairs": 0})
        .withColumn("share", try_divide("n_pairs", forecast_band_total))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-city errors of the three models and a persistence baseline on the same observed hours.

    Only requests whose weather series aligns with the forecast hours are included, so that every
    model gets the same inputs.
    """
    inputs = Inputs(spark, data_dir)
    is_aligned = col("weather.lead") == sequence(lit(0), lit(CORE_MODEL.horizon))
    alternative_forecasts = {
        "additive": forecast_additive(col("seed_aqi"), col("hours"), ADDITIVE_MODEL),
        "weather_only": forecast_weather_only(
            lit(WEATHER_ONLY_SEED), col("hours"), WEATHER_ONLY_MODEL
        ),
    }
    forecasts_df = with_forecast(ready_requests(inputs, CORE_MODEL).where(is_aligned))
    steps_df = (
        explode_forecast_steps(forecasts_df.withColumns(alternative_forecasts))
        .where(col("step") <= CORE_MODEL.horizon)
        .withColumns({name: get(name, "step") for name in alternative_forecasts})
        .withColumnsRenamed({"aqi": "live", "seed_aqi": "no_change"})
    )

    def build_error_metrics(model_name: str) -> Column:
        error = col(model_name) - col("observed_aqi")
        return struct(
            lit(model_name).alias("model"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
        )

    return (
        _join_steps_with_observations(steps_df, inputs)
        .groupBy("id_location")
        .agg(
            count_distinct("request_time").alias("n_requests"),
            count("*").alias("n_points"),
            array(
                *map(build_error_metrics, ("live", *alternative_forecasts, "no_change"))
            ).alias("scores"),
        )
        .select("*", inline("scores"))
        .select("id_location", "model", "n_requests", "n_points", "mae", "rmse")
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Return forecasts requested at or after the cutoff, with empirical 80% prediction intervals.

    Intervals are estimated per lead time from the exact 10th and 90th percentiles of the residuals
    before the cutoff.
    """
    inputs = Inputs(spark, data_dir)
    cutoff = time_literal(cutoff)
    forecasts_df = with_forecast(ready_requests(inputs, model), model).select(
        *REQUEST_KEY, "predictions"
    )
    steps_df = explode_forecast_steps(checkpointed(forecasts_df)).where(col("step") > 0)
    training_df = _join_steps_with_observations(
        steps_df.where(col("forecast_ts") < cutoff), inputs
    )
    residuals_df = training_df.select(
        "step", (col("observed_aqi") - col("aqi")).alias("residual")
    )
    quantiles_df = get_values_at_ranks(
        checkpointed(residuals_df),
        ["step"],
        col("residual"),
        low=lambda n: ceil(n / 10),
        high=lambda n: ceil(9 * n / 10),
    )

    def compute_bound(residual: Column) -> Column:
        return when(
            residual.isNotNull(), apply_floor(col("aqi") + residual, model.floor)
        )

    # The quantiles table has one row per step, so it is small enough to broadcast.
    return (
        steps_df.where(col("request_time") >= cutoff)
        .join(broadcast(quantiles_df), "step", "left")
        .select(
            *REQUEST_KEY,
            "step",
            "aqi",
            coalesce("n_values", lit(0)).alias("n_residuals"),
            compute_bound(col("low")).alias("lower_aqi"),
            compute_bound(col("high")).alias("upper_aqi"),
        )
    )


def weather_lead_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare earlier weather forecasts with the latest one for the same hour, by lead time."""
    reports_df = extract_weather_reports(
        Inputs(spark, data_dir).read_for_parsing("raw_weather")
    )
    latest_df = merge_weather_reports(reports_df).select(
        *CITY_HOUR_KEY, struct("source_request_time", *WEATHER_FIELDS).alias("last")
    )

    def compute_mae(field: str) -> Column:
        return mean_absolute_error(col(field) - col("last")[field])

    return (
        join_by_city_hour(reports_df, "hour_ts", latest_df)
        .where(col("source_request_time") < col("last.source_request_time"))
        .groupBy("lead_hours")
        .agg(
            count("*").alias("n_pairs"),
            compute_mae("wind").alias("wind_mae"),
            compute_mae("precip").alias("precip_mae"),
            compute_mae("precip_prob").alias("prob_mae"),
            count_if((col("precip") > 0) != (col("last.precip") > 0)).alias(
                "n_rain_flips"
            ),
        )
    )


def driver_lag_correlation(
    spark: SparkSession, data_dir: str, max_lag_hours: int = 24
) -> DataFrame:
    """Compute the correlation of traffic, rain and wind with the hourly change in AQI at each lag."""
    change = col("change")
    lagged_terms = collect_list(struct("hour_no", *TERMS)).over(
        city_hour_window().rangeBetween(-max_lag_hours, 0)
    )
    pairs_df = (
        with_hour_no(
            with_regression_terms(load_observed_facts(Inputs(spark, data_dir)))
        )
        .withColumn("recent", lagged_terms)
        .where(change.isNotNull())
        .select("hour_no", change, explode("recent").alias("then"))
        .select(
            (col("hour_no") - col("then.hour_no")).alias("lag_hours"), change, "then"
        )
    )
    all_lags_df = spark.range(max_lag_hours + 1, numPartitions=1).select(
        col("id").cast("int").alias("lag_hours")
    )

    def build_correlation_stats(term: str) -> Column:
        x = col("then")[term]
        y = when(x.isNotNull(), change)
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return struct(
            lit(term).alias("driver"),
            count(x).alias("n_pairs"),
            when(has_variance, correlation).alias("correlation"),
        )

    return (
        union_by_name(pairs_df, all_lags_df)
        .groupBy("lag_hours")
        .agg(array(*map(build_correlation_stats, TERMS)).alias("figures"))
        .select("lag_hours", inline("figures"))
        .select("driver", "lag_hours", "n_pairs", "correlation")
    )
