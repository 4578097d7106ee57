"""Test model accuracy on a time-based holdout set and convergence of iterative fits."""

import math
from datetime import datetime

import numpy as np
import pytest

from aqcast.models.registry import (
    PromotionRules,
    ModelRegistry,
    RegistryState,
    ModelVersion,
    decide_promotion,
    evaluate_and_retrain,
)
from aqcast.plans.learning import (
    aqi_history_model,
    calibrate_recurrence,
    exceedance_classifier,
    fit_coefficients,
    load_fitted_model,
    traffic_outlook_model,
    traffic_pattern_clusters,
)
from aqcast.settings import TRAINING_CUTOFF, Coefficients
from aqcast.sources.store import Store
from aqcast.streaming.retraining import model_retrain_promote
from aqcast.streaming.worker import forecast_worker_stream
from tests.builders import (
    HOUR,
    MONDAY,
    air,
    document,
    make_message,
    make_ready_feeds,
    collect_sorted,
    sample,
    weather,
    write_tables,
)
from tests.compare import (
    STATEMENTS,
    assert_tables_equal,
    database,
    run_sql_statement,
    read_committed_rows,
)
from tests.rough_data import generate_dirty_tables

LONG_AGO = datetime(2000, 1, 1)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def query(data_dir: str, sql_template: str):
    """Run a SQL template, replacing each ``{name}`` with that job's statement as a subquery."""
    subqueries = {name: f"({statement})" for name, statement in STATEMENTS.items()}
    return database(data_dir).sql(sql_template.format(**subqueries)).to_arrow_table()


def test_history_model_outperforms_seed_and_heuristic_baselines(spark, large_dir):
    predictions = aqi_history_model(spark, large_dir).toArrow().to_pandas().dropna()
    errors = predictions[["predicted_aqi", "seed_aqi", "heuristic_aqi"]].sub(
        predictions.observed_aqi, axis=0
    )
    mae = errors.abs().groupby(predictions.id_location).mean().mean()
    assert predictions.id_location.nunique() >= 50
    assert mae.predicted_aqi < min(mae.seed_aqi, mae.heuristic_aqi)


def test_history_model_predicts_every_holdout_step(spark, rough_dir):
    predictions = aqi_history_model(spark, rough_dir).toArrow()
    expected_sql = """
        SELECT f.id_location, request_time, step, seed AS seed_aqi, f.aqi AS heuristic_aqi,
            o.aqi AS observed_aqi
        FROM {aqi_forecast} f JOIN {ready_requests} USING (id_location, request_time)
        LEFT JOIN {air_history_merge} o ON o.id_location = f.id_location AND hour_ts = forecast_ts
        WHERE step BETWEEN 1 AND 96 AND request_time >= '2024-04-01'"""
    assert_tables_equal(
        predictions.drop("predicted_aqi"), query(rough_dir, expected_sql)
    )
    assert all(1 <= aqi < math.inf for aqi in predictions["predicted_aqi"].to_pylist())


def test_classifier_outperforms_base_rate(spark, large_dir):
    predictions = exceedance_classifier(spark, large_dir).toArrow().to_pandas().dropna()
    errors = predictions[["probability", "base_rate"]].sub(
        predictions.exceeded.astype(float), axis=0
    )
    assert (errors.probability**2).mean() < (errors.base_rate**2).mean()


def test_classifier_labels_and_base_rate_match_reference_sql(spark, rough_dir):
    predictions = exceedance_classifier(spark, rough_dir).toArrow()
    expected_sql = """
        SELECT id_location, request_time,
            avg(exceeded::INT) FILTER (request_time < '2024-03-31') OVER () AS base_rate, exceeded
        FROM (
            SELECT r.id_location, request_time, max(aqi) > 100 AS exceeded
            FROM {ready_requests} r LEFT JOIN {air_history_merge} o ON o.id_location = r.id_location
                AND date_diff('hour', request_time, hour_ts) BETWEEN 1 AND 24
            GROUP BY ALL)
        QUALIFY request_time >= '2024-04-01'"""
    assert_tables_equal(predictions.drop("probability"), query(rough_dir, expected_sql))
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )


def test_traffic_model_outperforms_shared_profile(spark, sample_dir):
    predictions = (
        traffic_outlook_model(spark, sample_dir).toArrow().to_pandas().dropna()
    )
    errors = predictions[["predicted_level", "profile_level"]].sub(
        predictions.observed_level, axis=0
    )
    assert len(predictions) >= 1000
    assert (
        errors.predicted_level.abs().mean() <= 0.8 * errors.profile_level.abs().mean()
    )


def test_traffic_model_has_no_leakage_from_holdout_samples(spark, rough_dir, tmp_path):
    predictions = traffic_outlook_model(spark, rough_dir).toArrow()
    expected_sql = """
        SELECT id_location, request_time, slot, hour_ts, traffic AS profile_level,
            traffic_level AS observed_level
        FROM {traffic_series} LEFT JOIN {traffic_sampler_stream} USING (id_location, hour_ts)
        WHERE slot > 0 AND request_time >= '2024-04-01'"""
    assert_tables_equal(
        predictions.drop("predicted_level"), query(rough_dir, expected_sql)
    )
    assert all(
        -math.inf < level <= 1 for level in predictions["predicted_level"].to_pylist()
    )

    tables = generate_dirty_tables()
    train_samples = [
        row
        for row in tables["traffic_samples"]
        if row["request_time"] < TRAINING_CUTOFF
    ]
    train_only_dir = write_tables(
        tmp_path, raw_traffic=tables["raw_traffic"], traffic_samples=train_samples
    )
    assert_tables_equal(
        traffic_outlook_model(spark, train_only_dir).drop("observed_level"),
        predictions.drop("observed_level"),
    )


def test_models_fall_back_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_ready_feeds(MONDAY, seed=0))
    assert set(
        collect_sorted(
            aqi_history_model(spark, data_dir, cutoff=LONG_AGO), "predicted_aqi"
        )
    ) == {1}
    assert collect_sorted(
        exceedance_classifier(spark, data_dir, cutoff=LONG_AGO), "probability"
    ) == [0]
    predictions_df = traffic_outlook_model(spark, data_dir, cutoff=LONG_AGO)
    assert set(collect_sorted(predictions_df, "predicted_level")) == {0}


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_calibration_converges_to_local_minimum(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    fit = calibrate_recurrence(spark, data_dir, tmp_path).first()
    hourly_data = query(
        data_dir,
        """SELECT r.seed, traffic, precip * precip_prob AS rain, wind, observed
        FROM (SELECT *, slot + 1 AS step FROM {align_by_position})
        JOIN {ready_requests} r USING (id_location, request_time)
        LEFT JOIN {scored_steps} USING (id_location, request_time, step)
        ORDER BY step, id_location, request_time""",
    )
    by_step = hourly_data.to_pandas().to_numpy().reshape(97, -1, 5)

    def compute_rmse(weights) -> float:
        aqi, errors = by_step[0, :, 0], []
        for step in by_step:
            aqi = np.maximum(1, aqi + step[:, 1:4] @ weights)
            errors.append(aqi - step[:, 4])
        return math.sqrt(np.nanmean(np.square(errors)))

    fitted_weights = np.array([fit.beta_traffic, fit.beta_rain, fit.beta_wind])
    assert fit.n_pairs == len(hourly_data["observed"].drop_null())
    assert (fit.rmse, fit.default_rmse) == pytest.approx(
        (compute_rmse(fitted_weights), compute_rmse([15, -0.05, -0.1]))
    )
    assert fit.rmse <= min(fit.default_rmse, compute_rmse([0, 0, 0]))
    for delta in np.diag([0.5, 0.002, 0.005]):
        assert (
            min(
                compute_rmse(fitted_weights + delta),
                compute_rmse(fitted_weights - delta),
            )
            >= 0.999 * fit.rmse
        )
    assert load_fitted_model(spark, tmp_path).coefficients == Coefficients(
        *fitted_weights
    )


def test_fit_without_rain_has_no_unique_solution(spark, tmp_path):
    samples = [sample(i, MONDAY + i * HOUR, i * i) for i in range(5)]
    data_dir = write_tables(
        tmp_path / "in",
        raw_air=[
            document(
                1, MONDAY + 5 * HOUR, air(MONDAY + 5 * HOUR, [50, 53, 51, 58, 52, 50])
            )
        ],
        raw_weather=[
            document(1, MONDAY, weather(MONDAY, {i: (0, 0, i) for i in range(5)}))
        ],
        traffic_samples=samples,
    )
    fit = fit_coefficients(spark, data_dir, tmp_path / "out").first()
    assert (fit.n_rows, fit.beta_rain, fit.rmse) == (5, None, None)
    assert fit.default_rmse > 0
    with pytest.raises(ValueError, match="no coefficients"):
        load_fitted_model(spark, tmp_path / "out")


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_clustering_converges(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    clusters_df = traffic_pattern_clusters(spark, data_dir, tmp_path)
    cities = clusters_df.toArrow().to_pandas().set_index("id_location").sort_index()
    profiles = (
        run_sql_statement("city_traffic_profiles", data_dir)
        .to_pandas()
        .query("day_type == 'working'")
    )
    patterns = profiles.pivot(
        index="id_location", columns="hour_of_day", values="mean_level"
    ).dropna()
    centroids = patterns.groupby(cities.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(patterns.to_numpy()[:, None] - centroids, axis=2)

    assert list(cities.index) == list(patterns.index)
    assert list(cities.cluster_no.unique()) == [0, 1, 2, 3]
    assert list(cities.cluster_size) == list(
        cities.cluster_no.map(cities.cluster_no.value_counts())
    )
    assert list(cities.daily_mean) == pytest.approx(list(patterns.mean(axis=1)))
    assert list(cities.distance) == pytest.approx(
        distances[range(len(cities)), cities.cluster_no]
    )
    assert (cities.distance <= 1.01 * distances.min(axis=1) + 1e-12).all()
    saved_profiles = sorted(
        tuple(row.values()) for row in read_committed_rows(tmp_path, "cluster_profiles")
    )
    assert [level for _, _, level in saved_profiles] == pytest.approx(centroids.ravel())


def test_identical_patterns_share_a_cluster(spark, tmp_path):
    samples = [
        sample(24 * i + hour, MONDAY + hour * HOUR, current_speed, id_location=i)
        for i, current_speed in enumerate([45, 20, 45, 45, 20])
        for hour in range(24)
    ]
    clusters_df = traffic_pattern_clusters(
        spark, write_tables(tmp_path, traffic_samples=samples)
    )
    assert collect_sorted(clusters_df, "cluster_no") == [0, 1, 0, 0, 1]


OLD, SERVING, NEW = (ModelVersion(number, Coefficients(number)) for number in range(3))


@pytest.mark.parametrize(
    ("fallback_rmse", "candidate_rmse", "action", "serving", "fallback"),
    [
        (3.0, 1.99, "keep", SERVING, OLD),
        (3.0, 1.5, "promote", NEW, SERVING),
        (1.0, 1.5, "roll_back", OLD, None),
    ],
)
def test_promotion_and_rollback_require_minimum_improvement(
    fallback_rmse, candidate_rmse, action, serving, fallback
):
    rmse_by_role = {
        "serving": 2.0,
        "fallback": fallback_rmse,
        "candidate": candidate_rmse,
    }
    actual_action, state = decide_promotion(
        RegistryState(SERVING, OLD, NEW), rmse_by_role, PromotionRules()
    )
    assert (actual_action, state.serving, state.fallback) == (action, serving, fallback)


def test_drift_triggers_rollback_and_retrains_on_post_drift_data_only(spark):
    def make_examples(traffic_weight: float):
        features_df = spark.range(600).selectExpr(
            "id % 7 / 7 traffic", "id % 5 rain", "id % 3 wind"
        )
        return features_df.selectExpr(
            "*", f"{traffic_weight} * traffic - rain / 20 - wind / 10 change"
        )

    state = RegistryState(ModelVersion(0, Coefficients()))
    decisions = []
    for version, weight in enumerate([5, 5, 15], start=1):
        state, metrics = evaluate_and_retrain(
            state, make_examples(weight), version, Coefficients(), PromotionRules()
        )
        decisions.append((metrics["action"], metrics["drifted"], state.serving.number))
    assert decisions == [
        ("keep", False, 0),
        ("promote", False, 1),
        ("roll_back", True, 0),
    ]
    assert state.candidate.coefficients.traffic == pytest.approx(15)


def test_retraining_promotes_better_version_to_serving(
    spark, sample_dir, tmp_path, stopping
):
    registry_dir = tmp_path / "registry"
    with stopping("model_registry", after=1):
        model_retrain_promote(spark, sample_dir, registry_dir, n_batches=2)
    first_batch, second_batch = sorted(
        model_retrain_promote(spark, sample_dir, registry_dir).collect()
    )
    assert (first_batch.action, first_batch.serving_version) == ("keep", 0)
    assert (second_batch.action, second_batch.serving_version) == ("promote", 1)
    assert second_batch.candidate_rmse < second_batch.serving_rmse
    example_keys = [
        (row["id_location"], row["hour_ts"])
        for row in read_committed_rows(registry_dir, "training_examples")
    ]
    assert (
        len(set(example_keys))
        == len(example_keys)
        == first_batch.n_rows + second_batch.n_rows
    )
    assert (
        ModelRegistry(Store(spark, registry_dir), Coefficients())
        .state()
        .fallback.number
        == 0
    )

    ack_message = make_message(
        1, "data_status", {"request_time": MONDAY.isoformat(), "status": "GREAT"}
    )
    data_dir = write_tables(
        tmp_path / "in", topic_messages=[ack_message], **make_ready_feeds(MONDAY)
    )
    forecast_row = forecast_worker_stream(
        spark, data_dir, registry_dir=registry_dir
    ).first()
    congestion = forecast_row.traffic_sum - 0.2
    assert forecast_row.final_aqi == pytest.approx(
        forecast_row.seed_aqi + second_batch.beta_traffic * congestion
    )
