"""Jobs that fit coefficients and train models on the observed history."""

from dataclasses import replace
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    broadcast,
    col,
    count,
    date_add,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regr_slope,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from aqcast.functions.air import build_aqi_timeline
from aqcast.functions.arrays import array_mean, literal_array, pushdown_barrier
from aqcast.functions.numbers import root_mean_squared_error
from aqcast.functions.times import epoch_hours, time_literal
from aqcast.models import aqi_history, exceedance, traffic_outlook
from aqcast.models.calibration import calibrate, build_calibration_cases
from aqcast.models.clusters import cluster_patterns, working_day_patterns
from aqcast.operators.forecasts import with_forecast
from aqcast.operators.history import join_by_city_hour, with_observed_aqi
from aqcast.operators.regression import (
    TERMS,
    beta_columns,
    change_residual,
    pooled_sum_aggregates,
    product_sum_aggregates,
    solve_least_squares,
    with_regression_terms,
)
from aqcast.operators.samples import city_profiles
from aqcast.operators.series import (
    extract_air_arrays,
    request_hour_plus,
    extract_live_traffic_levels,
    project_traffic,
)
from aqcast.plans.common import (
    load_observed_air,
    load_observed_facts,
    ready_requests,
    load_sampled_traffic,
)
from aqcast.settings import CORE_MODEL, TRAINING_CUTOFF, Coefficients, Model
from aqcast.sources.folders import checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import CITY_HOUR_KEY, REQUEST_KEY
from aqcast.sources.store import Store

_COEFFICIENTS_TABLE = "coefficients"


def load_fitted_model(
    spark: SparkSession, output_dir: str, base: Model = CORE_MODEL
) -> Model:
    """Return ``base`` with coefficients from ``fit_coefficients`` or ``calibrate_recurrence``."""
    reader = spark.read.schema(", ".join(f"beta_{term} double" for term in TERMS))
    saved = (
        reader.json(Store(spark, output_dir).latest(_COEFFICIENTS_TABLE))
        .dropna()
        .first()
    )
    if saved is None:
        raise ValueError(f"the fit saved in {output_dir} found no coefficients")
    return replace(base, coefficients=Coefficients(*saved))


def _load_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete city-hours, checkpointed because both fitting and scoring read them."""
    facts = with_regression_terms(
        load_observed_facts(Inputs(spark, data_dir)).where("complete")
    )
    return checkpointed(facts.select(*CITY_HOUR_KEY, *TERMS, "change"))


def _rmse(weights: Coefficients | Column) -> Column:
    return root_mean_squared_error(change_residual(weights))


def _fit_error_columns(
    fitted: Coefficients | Column, defaults: Coefficients
) -> list[Column]:
    """Return RMSE columns for the fitted and default coefficients.

    A fit is never worse than the defaults; ``least`` enforces this despite floating-point error.
    """
    rmse = when(_rmse(fitted).isNotNull(), least(_rmse(fitted), _rmse(defaults)))
    return [rmse.alias("rmse"), _rmse(defaults).alias("default_rmse")]


def fit_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Fit least-squares coefficients to all observed hourly changes; null if not unique.

    Saves them to ``coefficients`` for use by ``load_fitted_model``.
    """
    changes = _load_hourly_changes(spark, data_dir)
    weights = (
        changes.agg(*product_sum_aggregates()).select(solve_least_squares()).first()[0]
    )
    fitted = Coefficients(*(weights or [None] * len(TERMS)))
    fit = changes.agg(
        count("*").alias("n_rows"),
        *beta_columns(fitted),
        *_fit_error_columns(fitted, model.coefficients),
    )
    return Store(spark, output_dir).save(_COEFFICIENTS_TABLE, fit, format="json")


def fit_city_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Write ``city_coefficients``: per-city fits regularised towards the model's coefficients."""
    changes = _load_hourly_changes(spark, data_dir)
    weights = col("weights")
    fits = (
        changes.groupBy("id_location")
        .agg(*product_sum_aggregates())
        .select(
            "id_location",
            "n_rows",
            solve_least_squares(model.coefficients).alias("weights"),
        )
    )
    scored = (
        changes.join(fits, "id_location")
        .groupBy("id_location", "n_rows", *beta_columns(weights))
        .agg(*_fit_error_columns(weights, model.coefficients))
    )
    return Store(spark, output_dir).save("city_coefficients", scored)


def rolling_refit_validation(
    spark: SparkSession,
    data_dir: str,
    model: Model = CORE_MODEL,
    training_days: int = 7,
) -> DataFrame:
    """Run walk-forward validation, fitting on the ``training_days`` before each test date.

    Reports daily RMSE for the fitted coefficients, the defaults and a no-change baseline.
    """
    day = col("hour_ts").cast("date")
    changes = _load_hourly_changes(spark, data_dir).withColumn("test_date", day)
    fits = (
        changes.groupBy(day.alias("day"))
        .agg(*product_sum_aggregates())
        .withColumn("days_later", explode(sequence(lit(1), lit(training_days))))
        .groupBy(date_add("day", "days_later").alias("test_date"))
        .agg(*pooled_sum_aggregates())
        .withColumn("weights", solve_least_squares(model.coefficients))
        .select("test_date", col("n_rows").alias("n_train"), "weights")
    )
    weights_by_metric = {
        "test_rmse": col("weights"),
        "default_rmse": model.coefficients,
        "no_change_rmse": Coefficients(0.0, 0.0, 0.0),
    }
    # Safe to broadcast: the table has only one row per calendar date.
    return (
        changes.join(broadcast(fits), "test_date")
        .groupBy(*fits.columns)
        .agg(
            count("*").alias("n_test"),
            *[_rmse(w).alias(name) for name, w in weights_by_metric.items()],
        )
        .select(
            "test_date",
            "n_train",
            "n_test",
            *beta_columns(col("weights")),
            *weights_by_metric,
        )
    )


def calibrate_recurrence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Calibrate coefficients so full forecasts, including the floor, best fit later observations.

    Saves them to ``coefficients`` for use by ``load_fitted_model``. Returns an empty DataFrame if
    no forecast hour has been observed.
    """
    inputs = Inputs(spark, data_dir)
    cases = build_calibration_cases(
        ready_requests(inputs, model), load_observed_air(inputs), model
    )
    rows = []
    if scores := calibrate(cases, model):
        default, tuned = scores
        rows.append((tuned.n_pairs, default.rmse, *tuned.weights.tolist(), tuned.rmse))
    schema = """n_pairs bigint, default_rmse double,
        beta_traffic double, beta_rain double, beta_wind double, rmse double"""
    result = spark.createDataFrame(rows, schema).hint("rebalance")
    return Store(spark, output_dir).save(_COEFFICIENTS_TABLE, result, format="json")


def aqi_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each request's AQI history and forecast four days ahead.

    The slope is clamped to [0, 1], so the forecast reverts from the latest reading to the mean.
    """
    readings = col("readings")

    def pair_with_next(reading: Column, index: Column) -> Column:
        next_reading = get(readings, index + 1)
        is_consecutive = (
            epoch_hours(next_reading["hour_ts"]) - epoch_hours(reading["hour_ts"]) == 1
        )
        pair = struct(reading["aqi"].alias("x"), next_reading["aqi"].alias("y"))
        return when(is_consecutive, pair)

    def forecast_ahead(hours: int) -> Column:
        return aggregate(
            sequence(lit(1), lit(hours)),
            col("last_aqi").cast("double"),
            lambda aqi, _: greatest(
                lit(1.0), col("mean_y") + col("slope") * (aqi - col("mean_x"))
            ),
        )

    last_reading = try_element_at(readings, lit(-1))
    slope = when(F.min("x") < F.max("x"), regr_slope("y", "x")).otherwise(0.0)
    return (
        extract_air_arrays(Inputs(spark, data_dir).read_for_parsing("raw_air"))
        .withColumn("readings", pushdown_barrier(build_aqi_timeline(col("air"))))
        .select(
            *REQUEST_KEY,
            last_reading["hour_ts"].alias("last_hour"),
            last_reading["aqi"].alias("last_aqi"),
            inline(array_compact(transform(readings, pair_with_next))),
        )
        .groupBy(*REQUEST_KEY, "last_hour", "last_aqi")
        .agg(
            count("*").cast("int").alias("n_pairs"),
            greatest(lit(0.0), least(lit(1.0), slope)).alias("slope"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
        )
        .select(
            *REQUEST_KEY,
            "n_pairs",
            "slope",
            "last_hour",
            "last_aqi",
            *[forecast_ahead(hours).alias(f"aqi_{hours}h") for hours in (1, 24, 96)],
        )
    )


def aqi_history_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Train a four-day AQI model on data before the cutoff and score later requests.

    Saves the model to ``models/aqi_history`` and reloads it for prediction. Each step also includes
    the seed AQI, the core model's forecast and the observed AQI for comparison.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    cutoff = time_literal(cutoff)
    history = checkpointed(load_observed_air(inputs))
    requests = aqi_history.build_request_features(
        with_forecast(ready_requests(inputs, model), model)
    )
    steps = aqi_history.build_step_features(checkpointed(requests), model.horizon)
    train_steps = steps.where(
        (col("request_time") < cutoff) & (col("forecast_ts") < cutoff)
    )
    train_df = checkpointed(
        aqi_history.build_training_examples(with_observed_aqi(train_steps, history))
    )
    fitted = None
    if not train_df.isEmpty():
        store.save_model("models/aqi_history", aqi_history.train(train_df))
        fitted = LinearRegressionModel.load(store.latest("models/aqi_history"))
    predictions = aqi_history.predict(
        fitted, steps.where(col("request_time") >= cutoff)
    )
    return with_observed_aqi(predictions, history, "left").select(
        *REQUEST_KEY,
        "step",
        "predicted_aqi",
        "seed_aqi",
        col("aqi").alias("heuristic_aqi"),
        "observed_aqi",
    )


def exceedance_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Predict the probability of AQI exceeding 100 within a day, for requests from the cutoff on.

    Trains on requests whose label window ended before the cutoff, saves the classifier to
    ``models/exceedance`` and reloads it for prediction. If the training labels contain only one
    class, the probability falls back to ``base_rate``.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    cutoff = time_literal(cutoff)
    features = checkpointed(exceedance.request_features(ready_requests(inputs, model)))
    requests = checkpointed(
        exceedance.with_exceedance_label(features, load_observed_air(inputs))
    )
    exceeded = col("exceeded")
    last_hour = request_hour_plus(lit(exceedance.HORIZON_HOURS))
    train_df = requests.where(exceeded.isNotNull() & (last_hour < cutoff))
    base_rate = train_df.agg(avg(exceeded.cast("double"))).first()[0] or 0.0
    test_df = requests.where(col("request_time") >= cutoff)
    if 0 < base_rate < 1:
        store.save_model("models/exceedance", exceedance.train(train_df))
        fitted = LogisticRegressionModel.load(store.latest("models/exceedance"))
        scored = exceedance.predict(fitted, test_df)
    else:
        scored = test_df.withColumn("probability", lit(base_rate))
    return scored.select(
        *REQUEST_KEY, "probability", lit(base_rate).alias("base_rate"), exceeded
    )


def traffic_outlook_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Train a per-city traffic model on samples before the cutoff and score later requests.

    Saves the model to ``models/traffic_outlook`` and reloads it for prediction. Each slot also
    includes the shared profile's level and the observed level for comparison.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    cutoff = time_literal(cutoff)
    levels = checkpointed(load_sampled_traffic(inputs))
    traffic_outlook.train(levels.where(col("hour_ts") < cutoff)).save(store)
    fitted = traffic_outlook.TrafficOutlook.load(store)
    documents = inputs.read_for_parsing("raw_traffic").where(
        col("request_time") >= cutoff
    )
    requests = fitted.with_outlook(extract_live_traffic_levels(documents))
    slots = (
        project_traffic(requests, inputs.usual_traffic(model), model.horizon)
        .where(col("slot") > 0)
        .withColumn(
            "predicted_level", fitted.predicted_level(col("hour_ts"), col("slot"))
        )
    )
    return join_by_city_hour(slots, "hour_ts", levels, "left").select(
        *REQUEST_KEY,
        "slot",
        "hour_ts",
        "predicted_level",
        col("traffic").alias("profile_level"),
        col("traffic_level").alias("observed_level"),
    )


def traffic_pattern_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster cities by working-day traffic pattern so they can share a small set of profiles.

    Writes each centroid to ``cluster_profiles`` as one traffic level per hour of the day.
    """
    profiles = city_profiles(load_sampled_traffic(Inputs(spark, data_dir)))
    assignments, centroids = cluster_patterns(
        checkpointed(working_day_patterns(profiles)), n_clusters
    )
    Store(spark, output_dir).save(
        "cluster_profiles",
        spark.range(1, numPartitions=1)
        .select(
            posexplode(literal_array(centroids, "array<double>")).alias(
                "cluster_no", "centre"
            )
        )
        .select(
            "cluster_no", posexplode("centre").alias("hour_of_day", "traffic_level")
        ),
    )
    return assignments.select(
        "id_location",
        array_mean(col("pattern")).alias("daily_mean"),
        "cluster_no",
        "cluster_size",
        "distance",
    )
